"""Nearest vectors by inner product, with a navigable small-world graph per shard.

Distinct vectors are dealt by hash into shards of bounded size.  Within a shard
their order is random; the first n / 16, n / 256 ... of them form the upper
levels of a hierarchy.  On each level a vector is linked to near ones of
different directions, found by searching the graph as far as it is built, and
links lead back.  A shard is stored as one row: its vectors and, per level, one
flat array of neighbour numbers.

A search descends the levels from the top and widens on the lowest one, many
queries in step.  Queries meet each shard in blocks, and the best results of all
shards are merged.

Largest inner products become smallest distances by one more component that
brings all vectors of a shard to the same length.  Equal vectors are one node
that keeps its smallest ids, so thousands of copies neither crowd the graph nor
lose results.  Ties go to the smaller id; a vector's own row is no result.
Vectors that are null, zero or hold null or non-finite components take no part;
nor do those of another length than the most frequent one.  Results are the best that the search meets,
not always the best there are: the tests measure a recall above 0.9.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import stored

SHARD = 16_384
QUERY_BLOCK = 16_384
LINKS = 48
#: Links that a new node gets; the other places are for links that lead back to it.
OWN_LINKS = 24
#: Nodes that a walk keeps while the graph is built, and in a search.
BUILD_WIDTH = 48
WIDTH = 160
#: Each level holds this part of the one below.
THINNING = 16
#: Queries searched in step; bounds the memory of a search.
TOGETHER = 512


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that a best-first walk from ``entry`` (queries x k nodes) meets, best first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((n, width), -1)
    score = np.full((n, width), -np.inf, np.float32)
    k = min(entry.shape[1], width)
    found[:, :k] = entry[:, :k]
    score[:, :k] = np.where(entry[:, :k] >= 0, np.einsum("qd,qkd->qk", queries, vectors[entry[:, :k]]), -np.inf)
    done = score == -np.inf
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column takes the number -1
    seen[rows, found] = True
    seen[:, -1] = True
    active = np.arange(n)
    while len(active):
        open_score = np.where(done[active], -np.inf, score[active])
        best = open_score.argmax(axis=1)
        going = open_score[np.arange(len(active)), best] > -np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        done[active, best] = True
        near = links[found[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        value = np.einsum("qd,qkd->qk", queries[active], vectors[near])
        value[~fresh] = -np.inf
        ids = np.concatenate([found[active], near], axis=1)
        values = np.concatenate([score[active], value], axis=1)
        was = np.concatenate([done[active], value == -np.inf], axis=1)
        top = np.argpartition(-values, width - 1, axis=1)[:, :width]
        found[active], score[active], done[active] = (np.take_along_axis(x, top, axis=1) for x in (ids, values, was))
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` links per node, best first: those nearer to the node than to a chosen one, then the rest."""
    order = np.argsort(-np.where((near >= 0) & (near != nodes[:, None]), score, -np.inf), axis=1, kind="stable")[:, : 2 * LINKS]
    near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
    valid = (near >= 0) & (near != nodes[:, None])
    there = vectors[near]
    among = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        blocked = (chosen & (among[:, j, :] > score[:, j, None])).any(axis=1)
        chosen[:, j] = valid[:, j] & ~blocked & (chosen.sum(axis=1) < keep)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
    out = np.where(np.take_along_axis(valid, order, axis=1), np.take_along_axis(near, order, axis=1), -1)
    return np.pad(out, ((0, 0), (0, keep - out.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add the links from ``new`` nodes to the nodes they point at, which keep the most useful ones."""
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    for lo in range(0, int(count.max(initial=0)), LINKS):  # a node can gain more links than fit at once
        some = np.flatnonzero(count > lo)
        at = first[some, None] + lo + np.arange(LINKS)
        more = np.where(at < (first + count)[some, None], source[np.minimum(at, len(source) - 1)], -1)
        own = nodes[some]
        more = np.where((more[:, :, None] == links[own][:, None, :]).any(axis=2), -1, more)
        near = np.concatenate([links[own], more], axis=1)
        near = np.take_along_axis(near, np.argsort(near < 0, axis=1, kind="stable"), axis=1)
        links[own] = near[:, :LINKS]
        full = np.flatnonzero(near[:, LINKS] >= 0)
        for part in np.array_split(full, len(full) // 256 + 1):
            score = np.einsum("nd,nkd->nk", vectors[own[part]], vectors[near[part]])
            links[own[part]] = _spread(vectors, own[part], near[part], score, LINKS)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all levels, the top one first; a level holds the first rows of ``vectors``."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int32)
        built = 0
        while built < size:
            new = np.arange(built, min(size, built + max(64, min(TOGETHER, built // 4))))
            near = np.tile(new, (len(new), 1))  # the others of the batch
            score = vectors[new] @ vectors[new].T
            if built:
                entry = descend(vectors, levels, vectors[new]) if levels else np.zeros((len(new), 1), int)
                entry = np.where(entry < built, entry, 0)
                older, older_score = _search(vectors, links[:built], vectors[new], entry, BUILD_WIDTH)
                top = np.argsort(-score, axis=1)[:, : LINKS + 1]
                near = np.concatenate([older, np.take_along_axis(near, top, axis=1)], axis=1)
                score = np.concatenate([older_score, np.take_along_axis(score, top, axis=1)], axis=1)
            for part in np.array_split(np.arange(len(new)), len(new) // 128 + 1):
                links[new[part], :OWN_LINKS] = _spread(vectors, new[part], near[part], score[part], OWN_LINKS)
            _link_back(vectors, links, new)
            built = new[-1] + 1
        levels.append(links)
    return levels


def descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Nodes near each query on the lowest of ``levels``, found from the top level down."""
    near = np.zeros((len(queries), 1), int)
    for k, links in enumerate(levels):
        if k == 0:
            near = np.argsort(-(queries @ vectors[: len(links)].T), axis=1)[:, :8]
        else:
            near = _search(vectors, links, queries, near, 16)[0][:, :8]
    return near


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes them equally long."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))[:, None]]).astype(np.float32)


def search(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The ``WIDTH`` best nodes found for each query (-1: none); small shards are compared whole."""
    flat = np.hstack([queries, np.zeros((len(queries), 1), np.float32)])
    found = [np.zeros((0, WIDTH), int)]
    for lo in range(0, len(flat), TOGETHER):
        some = flat[lo : lo + TOGETHER]
        entry = np.tile(np.arange(len(vectors)), (len(some), 1)) if len(vectors) <= WIDTH else descend(vectors, levels[:-1] or levels, some)
        found.append(_search(vectors, levels[-1], some, entry, WIDTH)[0])
    return np.concatenate(found)


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, dimensions)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part, each once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, dimensions: int, keep: int) -> DataFrame:
    """One row per shard: shard, vectors, ids (up to ``keep`` smallest of each vector) and levels."""
    first = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = vectors.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= keep)
    nodes = stored(vectors.sparkSession, smallest.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        graph = _level(_matrix(table.column("embedding"), dimensions))
        row = [table.column("shard")[0].as_py(), graph.tobytes(), table.column("ids").to_pylist(), [x.tobytes() for x in build(graph)]]
        types = [pa.int64(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.binary())]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], ["shard", "vectors", "ids", "levels"])

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).withColumn("turn", F.xxhash64("embedding", F.lit(1)))
    built = dealt.groupBy("shard").applyInArrow(index, "shard bigint, vectors binary, ids array<array<bigint>>, levels array<binary>")
    return stored(vectors.sparkSession, built, "vector_index")


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each row of ``vectors`` (vec_id, embedding) that fulfils ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = lengths["d"] if lengths else 1
    rows = rows.where(F.size("embedding") == dimensions)
    index = build_index(rows, dimensions, k + 1)  # one more, as a query's own row is left out
    asked = rows.where(is_query).distinct()
    queries = stored(spark, asked.groupBy("embedding").agg(F.min("vec_id").alias("asked")), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    last = index.agg(F.max("shard")).first()[0] or 0

    def find(shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["asked", "vec_id", "score"]
        if not len(shard) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        graph = np.frombuffer(shard.column("vectors")[0].as_py(), np.float32).reshape(-1, dimensions + 1)
        levels = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in shard.column("levels")[0].as_py()]
        ids = shard.column("ids")[0].as_py()
        asked, wanted = queries.column("asked").to_pylist(), _matrix(queries.column("embedding"), dimensions)
        out = []
        for query, vector, nodes in zip(asked, wanted.astype(np.float64), search(graph, levels, wanted)):
            nodes = nodes[nodes >= 0]
            scores = (graph[nodes, :-1].astype(np.float64) * vector).sum(axis=1)
            best = sorted(((-s, i) for s, n in zip(scores.tolist(), nodes.tolist()) for i in ids[n]))[: k + 1]
            out += [(query, i, -s) for s, i in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))], names)

    at_shards = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(blocks)))
    to_shards = dealt.withColumn("shard", F.explode(F.expr(f"sequence(0L, {last}L)")))
    found = at_shards.groupBy("shard", "block").cogroup(to_shards.groupBy("shard", "block")).applyInArrow(find, "asked bigint, vec_id bigint, score double")
    merged = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    best = stored(spark, found.withColumn("n", F.row_number().over(merged)).where(F.col("n") <= k + 1).drop("n"), "nearest")
    same = asked.join(queries, "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = same.join(best, "asked").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
