"""Stored blocks of whole-number vectors, and searches that read the blocks they need.

Components are multiplied by a scale and rounded down, so that inner products are
whole numbers and ties are real.  Equal vectors are one entry that keeps its
smallest ids: thousands of copies cost no more than one, and as ties go to the
smaller id, no other copy can be among the first results.

Searches come in two steps.  A small directory row per block tells what the block
can hold at best, and gives the (query, block) pairs worth reading; then the
queries of each block meet its vectors, in parts of bounded size.

Inner products are exact below 2^53; larger ones are rounded, and cut to the range
of a 64-bit number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Queries that meet a block at once, and blocks whose directory rows are read at once.
QUERIES = 4096
DIRECTORY = 512
#: Inner products held at once while a block is searched.
PRODUCTS = 1 << 21


def whole_vectors(vectors: DataFrame, scale: int, *more: str) -> DataFrame:
    """(vec_id, vector, *more) of the rows that take part, each once.

    Left out are null ids, vectors that are null, empty or hold null or non-finite
    components, and vectors of another length than the most frequent one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(finite)
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where(F.size("embedding") == (lengths["d"] if lengths else 0))
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"), *more).distinct()


def entries(rows: DataFrame, keep: int, *key: str) -> DataFrame:
    """One row per different ``key``, with its ``keep`` smallest ids in order."""
    smallest = Window.partitionBy(*key).orderBy("vec_id")
    few = rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= keep)
    together = smallest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # the rows are in this order already
    return few.withColumn("ids", F.collect_list("vec_id").over(together)).where("n = 1").select(*key, "ids")


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of lists of equal length as numbers, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def best(query: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores of each query, ties to the smaller ``tie``; by query and rank."""
    order = np.lexsort((tie, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def smallest(ids: pa.ListArray) -> np.ndarray:
    """The first id of each entry."""
    offsets = np.asarray(ids.offsets)
    return ids.flatten().to_numpy()[offsets[:-1] - offsets[0]]


def results(asked: np.ndarray, score: np.ndarray, ids: pa.ListArray, entry: np.ndarray) -> list[pa.Array]:
    """Columns asked, vec_id and score with one row per id of each found entry."""
    found = ids.take(pa.array(entry, pa.int64()))
    row = np.repeat(np.arange(len(found)), np.diff(np.asarray(found.offsets)))
    whole = np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    return [pa.array(asked[row], pa.int64()), found.flatten(), pa.array(whole[row])]


def _in_parts(df: DataFrame, size: int) -> int:
    return max(1, -(-df.count() // size))


def choose(directory: DataFrame, queries: DataFrame, hopeful: Callable[[pa.Table, pa.Table], np.ndarray]) -> DataFrame:
    """``queries`` (with a column asked) once per ``block`` of ``directory`` that is worth reading.

    ``hopeful`` gets some directory rows and some queries and returns a matrix of
    queries x blocks.
    """
    blocks, parts = _in_parts(directory, DIRECTORY), _in_parts(queries, QUERIES)
    number = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def pairs(known: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.drop_columns(["_i", "_j"])
        query, block = np.nonzero(hopeful(known, asked)) if len(known) and len(asked) else (np.zeros(0, int),) * 2
        return asked.take(pa.array(query)).append_column("block", known.column("block").take(pa.array(block)).cast(pa.int64()))

    known = directory.withColumn("_i", number("block", blocks)).withColumn("_j", every(parts)).groupBy("_i", "_j")
    asked = queries.withColumn("_i", every(blocks)).withColumn("_j", number("asked", parts)).groupBy("_i", "_j")
    schema = T.StructType([*queries.schema.fields, T.StructField("block", T.LongType())])
    return known.cogroup(asked).applyInArrow(pairs, schema)


def read_chosen(blocks: DataFrame, chosen: DataFrame, find: Callable[[dict, pa.Table], list[pa.Array]], schema: str) -> DataFrame:
    """What ``find`` returns for each block and the queries that chose it; ``chosen`` is read twice."""
    names = [field.split()[0] for field in schema.split(", ")]
    parts = _in_parts(chosen.select("asked").distinct(), QUERIES)
    dealt = chosen.withColumn("_part", F.pmod(F.xxhash64("asked"), F.lit(parts)))
    wanted = blocks.join(dealt.select("block", F.col("_part").alias("_for")).distinct(), "block")

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(block):
            size = len(block.column("ids")[0])
            step = max(1, PRODUCTS // max(size, 1))
            for lo in range(0, len(queries), step):
                columns = find({n: block.column(n)[0] for n in block.column_names}, queries.slice(lo, step).combine_chunks())
                out.append(pa.table(columns, names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64())] * len(names), names)

    return wanted.groupBy("block", "_for").cogroup(dealt.groupBy("block", "_part")).applyInArrow(search, schema)
