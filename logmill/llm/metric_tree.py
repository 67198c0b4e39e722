"""Exact nearest vectors by inner product, with a metric tree over stored pages.

The tree has three levels.  Its root holds up to ``PIVOTS`` vectors of the table;
every vector belongs to the nearest one.  The vectors of a pivot are cut into pages
of bounded size, and each page into nodes around vectors of its own, its routers.
Stored with each page, node and vector are its covering radius or its distance to
the parent.

For a query q, the inner products with two vectors differ by at most |q| times
their distance, and distances obey the triangle inequality.  So a page, a node or a
vector cannot hold a better result than its parent's inner product plus |q| times
the stored distances.  Where that is too little it is passed over, without an inner
product of its own.

A search first reads the page nearest to each query.  The scores found there decide
which other pages are read.  Within a page, each query visits the nodes in order of
what they can hold at best, and ends when that is below what it has.  The result is
exact; ties go to the smaller id, and a vector's own row is no result.  Rows that
take no part: see :func:`logmill.llm.vector_blocks.whole_vectors`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import schema_with, stored
from logmill.llm.vector_blocks import best, choose, entries, matrix, read_chosen, results, smallest, whole_vectors

#: Vectors of the root, at most.
PIVOTS = 256
#: Vectors of a page, on average at most, and of its nodes.
PAGE = 8192
NODE = 128
#: Allowance for rounding in bounds, as a part of their size.
SLACK = 1e-9

_PAGE_FIELDS = (
    "block bigint, pivot array<double>, radius double, ids array<array<bigint>>, vectors binary, reach binary, "
    "starts array<bigint>, routers binary, radii binary, parents binary"
)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre of each vector."""
    half = np.einsum("cd,cd->c", centres, centres) / 2
    return (half - vectors @ centres.T).argmin(axis=1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a - b, axis=-1) * (1 + SLACK)


def build_page(vectors: np.ndarray, pivot: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """An order of the vectors, node by node, and what is stored with them."""
    routers = vectors[:: max(1, min(NODE, len(vectors) // 8))]
    node = _nearest(vectors, routers)
    order = np.argsort(node, kind="stable")
    used, starts = np.unique(node[order], return_index=True)
    reach = _distance(vectors[order], routers[node[order]])
    stats = {"vectors": vectors[order], "reach": reach, "starts": np.append(starts, len(order))}
    return order, stats | {"routers": routers[used], "radii": np.maximum.reduceat(reach, starts), "parents": _distance(routers[used], pivot)}


def search_page(page: dict[str, np.ndarray], ties: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, place in the page, inner product) of the ``k`` best vectors of each query that reach its ``floor``."""
    length = np.linalg.norm(queries, axis=1)
    floor = floor.copy()
    slack = SLACK * (length * np.linalg.norm(page["vectors"], axis=1).max() + 1)
    low = lambda: floor - slack
    # What a node can hold, first by its parent alone, then by its router where that is needed.
    hope = (queries @ page["pivot"])[:, None] + length[:, None] * (page["parents"] + page["radii"])
    needed = (hope >= low()[:, None]).any(axis=0)
    at_router = np.full(hope.shape, -np.inf)
    at_router[:, needed] = queries @ page["routers"][needed].T
    hope[:, needed] = np.minimum(hope[:, needed], at_router[:, needed] + length[:, None] * page["radii"][needed])
    order = np.argsort(-hope, axis=1)
    query, place, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    done, width = 0, 1
    while done < order.shape[1]:  # the best node first, then more and more at a time
        asked = np.repeat(np.arange(len(queries)), min(width, order.shape[1] - done))
        nodes = order[:, done : done + width].ravel()
        going = hope[asked, nodes] >= low()[asked]
        if not going.any():
            break
        asked, nodes = asked[going], nodes[going]
        by_node = np.argsort(nodes, kind="stable")
        found = [(query, place, score)]
        for some in np.split(by_node, np.flatnonzero(np.diff(nodes[by_node])) + 1):
            node, who = nodes[some[0]], asked[some]
            inside = np.arange(page["starts"][node], page["starts"][node + 1])
            can = at_router[who, node][:, None] + length[who][:, None] * page["reach"][inside] >= low()[who][:, None]
            inside = inside[can.any(axis=0)]
            products = queries[who] @ page["vectors"][inside].T
            q, v = np.nonzero(products >= floor[who][:, None])
            found.append((who[q], inside[v], products[q, v]))
        query, place, score = (np.concatenate(x) for x in zip(*found))
        kept = best(query, score, ties[place], k)
        query, place, score = query[kept], place[kept], score[kept]
        last = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        floor[last] = np.maximum(floor[last], score[np.searchsorted(query, last, "right") - 1])
        done, width = done + width, 2 * width
    return query, place, score


class MetricTree:
    """Pages of the different vectors among ``rows`` (vec_id, vector), stored once; each keeps its ``keep`` smallest ids."""

    def __init__(self, rows: DataFrame, keep: int):
        spark = rows.sparkSession
        self.keep, nodes = keep, stored(spark, entries(rows, keep, "vector"), "vectors")
        pivots = min(PIVOTS, -(-nodes.count() // PAGE))
        chosen = nodes.orderBy(F.xxhash64("vector"), "vector").limit(pivots).select("vector").collect()
        self.pivots = np.array([r.vector for r in chosen], float)
        near = stored(spark, self.with_pivot(nodes), "near_pivots")
        pages = near.groupBy("pivot").agg(F.ceil(F.count("*") / PAGE).alias("pages"))  # a row per pivot
        cut = near.join(F.broadcast(pages), "pivot").withColumn("block", F.col("pivot") + PIVOTS * F.pmod(F.xxhash64("vector", F.lit(1)), "pages"))
        centres = self.pivots

        def build(table: pa.Table) -> pa.Table:
            block, ids = table.column("block")[0].as_py(), table.column("ids").combine_chunks()
            ordered = table.take(pa.array(np.argsort(np.array([i[0].as_py() for i in ids]))))  # by smallest id
            vectors, pivot = matrix(ordered.column("vector"), len(table)), centres[block % PIVOTS]
            order, parts = build_page(vectors, pivot)
            row = {"block": block, "pivot": pivot.tolist(), "radius": float(_distance(vectors, pivot).max()), "ids": ordered.column("ids").take(pa.array(order)).to_pylist()}
            row |= {n: x.tolist() if n == "starts" else x.tobytes() for n, x in parts.items()}
            names = [f.split()[0] for f in _PAGE_FIELDS.split(", ")]
            return pa.table({n: [row[n]] for n in names})

        self.pages = stored(spark, cut.select("block", "vector", "ids").groupBy("block").applyInArrow(build, _PAGE_FIELDS), "metric_pages")

    def with_pivot(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of the pivot nearest to their ``vector``."""
        centres = self.pivots

        def add(batches):
            for batch in batches:
                vectors = matrix(batch.column(batch.schema.get_field_index("vector")), batch.num_rows) if batch.num_rows else np.zeros((0, 1))
                pivot = _nearest(vectors, centres) if batch.num_rows else np.zeros(0, int)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot, pa.int64())], [*batch.schema.names, "pivot"])

        return rows.mapInArrow(add, schema_with(rows, "pivot bigint"))

    def search(self, queries: DataFrame) -> DataFrame:
        """(asked, vec_id, score): for each of ``queries`` (asked, vector) the ``keep`` best rows."""
        spark, keep = queries.sparkSession, self.keep

        def find(page: dict, asked: pa.Table) -> list[pa.Array]:
            wanted = matrix(asked.column("vector"), len(asked))
            width = wanted.shape[1]
            parts = {n: np.frombuffer(page[n].as_buffer()) for n in ("vectors", "reach", "routers", "radii", "parents")}
            parts |= {n: parts[n].reshape(-1, width) for n in ("vectors", "routers")}
            parts |= {n: page[n].values.to_numpy() for n in ("pivot", "starts")}
            ids = page["ids"].values
            floor = asked.column("floor").to_numpy()
            query, place, score = search_page(parts, smallest(ids), wanted, floor, keep)
            return results(asked.column("asked").to_numpy()[query], score, ids, place)

        schema = "asked bigint, vec_id bigint, score bigint"
        home = stored(spark, self.with_pivot(queries).select("asked", "vector", F.lit(float("-inf")).alias("floor"), F.col("pivot").alias("block")), "queries")
        first = stored(spark, self._kept(read_chosen(self.pages, home, find, schema)), "nearest_at_home")
        floor = first.groupBy("asked").agg(F.when(F.count("*") >= keep, F.min("score").cast("double")).alias("found"))
        known = home.join(floor, "asked", "left").select("asked", "vector", F.coalesce("found", F.lit(float("-inf"))).alias("floor"), F.col("block").alias("home"))

        def hopeful(pages: pa.Table, asked: pa.Table) -> np.ndarray:
            wanted, pivots = matrix(asked.column("vector"), len(asked)), matrix(pages.column("pivot"), len(pages))
            most = wanted @ pivots.T + np.linalg.norm(wanted, axis=1)[:, None] * pages.column("radius").to_numpy() * (1 + SLACK) + 1
            other = pages.column("block").to_numpy() != asked.column("home").to_numpy()[:, None]
            return other & (most >= asked.column("floor").to_numpy()[:, None])

        chosen = stored(spark, choose(self.pages.select("block", "pivot", "radius"), known, hopeful), "chosen_pages")
        return self._kept(first.union(read_chosen(self.pages, chosen, find, schema)))

    def _kept(self, found: DataFrame) -> DataFrame:
        ranked = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= self.keep).drop("n")


def nearest_whole_vectors(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` nearest rows of each row of ``vectors`` (vec_id, embedding) that fulfils ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    scaled and rounded vectors.
    """
    spark = vectors.sparkSession
    rows = stored(spark, whole_vectors(vectors, scale), "whole_vectors")
    tree = MetricTree(rows, k + 1)  # one more, as a query's own row is left out
    queries = rows.where(is_query)
    different = stored(spark, queries.groupBy("vector").agg(F.min("vec_id").alias("asked")), "different_queries")
    found = stored(spark, tree.search(different.select("asked", "vector")), "nearest")
    asked = queries.join(different, "vector").select(F.col("vec_id").alias("query_id"), "asked")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = asked.join(found, "asked").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
