"""Hard negatives: vectors of other labels that score almost as high as a positive.

The candidates are sorted along a Hilbert curve, which keeps near vectors together,
and stored as Parquet blocks.  Each block has a zone map: the smallest and largest
value of every component, and its labels.  Interval arithmetic on the zone map bounds
the inner products that an anchor can have with the block's vectors.

1. The positives of an anchor, its nearest rows of the same label, are first sought in
   the anchor's own block; after that in every block whose upper bound reaches the
   last of them.
2. Each positive gives a window of scores for its negatives.  An anchor reads the
   blocks whose bounds meet one of its windows.

Anchors of equal vector and label have the same positives' scores, so they are
searched for once.  Results are exact.  Rows with a null label take no part; for the
others see :func:`logmill.llm.vector_blocks.whole_vectors`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import schema_with, stored
from logmill.llm.vector_blocks import best, choose, entries, matrix, read_chosen, results, smallest, whole_vectors

#: Vectors of a block at most, and of a task that writes blocks on average.
BLOCK = 4096
PER_TASK = 8 * BLOCK
#: Bits of each component that place a vector on the curve.
BITS = 4


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Places on the Hilbert curve of cells (n x d numbers below 2**BITS), as rows of bytes in order of the curve."""
    x = cells.astype(np.uint8).T.copy()
    for shift in range(BITS - 1, 0, -1):  # undo the rotations and reflections of each finer level
        bit = np.uint8(1 << shift)
        low = np.uint8(bit - 1)
        for i in range(len(x)):
            turned = (x[i] & bit) > 0
            change = np.where(turned, low, (x[0] ^ x[i]) & low)
            x[0] ^= change
            x[i] ^= np.where(turned, 0, change).astype(np.uint8)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint8)
    for shift in range(BITS - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint8(1 << shift), np.uint8((1 << shift) - 1), np.uint8(0))
    x ^= flip
    planes = [(x >> np.uint8(shift)) & np.uint8(1) for shift in range(BITS - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def with_curve_key(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``key`` on the curve; components that vary most come first on it."""
    numbers = nodes.select(F.posexplode("vector").alias("i", "x"))
    spread = numbers.groupBy("i").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("s")).orderBy(F.desc("s"), "i")
    found = spread.collect()  # one row per component
    axes, low = np.array([r.i for r in found], int), np.array([r.low for r in found], float)
    width = np.maximum(np.array([r.high for r in found], float) - low, 1)

    def add(batches):
        for batch in batches:
            keys = pa.array([], pa.binary())
            if batch.num_rows:
                vectors = matrix(batch.column(batch.schema.get_field_index("vector")), batch.num_rows)[:, axes]
                cells = np.floor((vectors - low) / width * 2**BITS).clip(0, 2**BITS - 1)
                keys = pa.array([k.tobytes() for k in hilbert_keys(cells)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "key"])

    return nodes.mapInArrow(add, schema_with(nodes, "key binary"))


def curve_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (vector, label, ids) in order of the curve: block, zone map (low, high, labels), and contents."""

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(lo, BLOCK)
                vectors = matrix(rows.column(0), rows.num_rows)
                labels = rows.column(1).to_pylist()
                row = {"block": number, "low": vectors.min(axis=0), "high": vectors.max(axis=0), "labels": sorted(set(labels)), "vectors": vectors.tobytes(), "label": labels, "ids": rows.column(2).to_pylist()}
                yield pa.RecordBatch.from_pylist([row])
                number += 1

    keyed, tasks = with_curve_key(nodes), -(-nodes.count() // PER_TASK)
    # Many vectors can share a place on the curve; a hash keeps them from piling up in one task.
    order = ["key", F.xxhash64("vector", "label")]
    ranged = keyed.repartitionByRange(max(1, tasks), *order).sortWithinPartitions(*order)
    fields = "block bigint, low array<double>, high array<double>, labels array<bigint>, vectors binary, label array<bigint>, ids array<array<bigint>>"
    return stored(nodes.sparkSession, ranged.select("vector", "label", "ids").mapInArrow(pack, fields), "curve_blocks")


def _bounds(zones: pa.Table, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest inner product that each anchor can have in each block, with room for rounding."""
    low, high = matrix(zones.column("low"), len(zones)), matrix(zones.column("high"), len(zones))
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    room = 1e-9 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - room, up @ high.T + down @ low.T + room


def _scores(block: dict, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of anchors and the block's vectors, and where their labels agree."""
    wanted = matrix(anchors.column("vector"), len(anchors))
    vectors = np.frombuffer(block["vectors"].as_buffer()).reshape(-1, wanted.shape[1])
    return wanted @ vectors.T, anchors.column("label").to_numpy()[:, None] == block["label"].values.to_numpy()


def in_reach(scores: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and column of the ``scores`` in each window, with at least its ``k`` largest.

    A window takes the scores of its ``row`` whose hundredfold is ``low`` to ``high``.
    Most windows hold few scores, which are returned as they are; only crowded ones
    are cut to their largest.
    """
    near = 100 * scores[row]
    inside = (near >= low) & (near <= high)
    crowded = np.flatnonzero(np.count_nonzero(inside, axis=1) > max(k, inside.shape[1] // 16))
    if len(crowded):
        held = np.where(inside[crowded], scores[row[crowded]], -np.inf)
        inside[crowded] &= held >= np.partition(held, -k, axis=1)[:, -k, None]
    return np.nonzero(inside)


class HardNegatives:
    """Blocks of ``rows`` (vec_id, vector, label), stored once, and the searches over them."""

    def __init__(self, rows: DataFrame, positives: int, negatives: int, least: int, most: int):
        self.spark, self.positives, self.negatives, self.least, self.most = rows.sparkSession, positives, negatives, least, most
        nodes = entries(rows, max(positives + 1, negatives), "vector", "label")
        self.blocks = curve_blocks(stored(self.spark, nodes, "vectors"))

    def nearest_positives(self, anchors: DataFrame) -> DataFrame:
        """(asked, vec_id, score): the best rows of the same label as ``anchors``, one more than wanted.

        ``anchors`` holds different vectors and labels, with the smallest id of each as ``asked``.
        """
        k = self.positives + 1

        def find(block: dict, asked: pa.Table) -> list[pa.Array]:
            scores, same = _scores(block, asked)
            query, place = np.nonzero(same & (scores >= asked.column("floor").to_numpy()[:, None]))
            kept = best(query, scores[query, place], smallest(block["ids"].values)[place], k)
            query, place = query[kept], place[kept]
            return results(asked.column("asked").to_numpy()[query], scores[query, place], block["ids"].values, place)

        def reaches(zones: pa.Table, asked: pa.Table) -> np.ndarray:
            most = _bounds(zones, matrix(asked.column("vector"), len(asked)))[1]
            other = zones.column("block").to_numpy() != asked.column("home").to_numpy()[:, None]
            labels = asked.column("label").to_numpy()
            held = np.stack([np.isin(labels, x) for x in zones.column("labels").to_pylist()], axis=1)
            return other & held & (most >= asked.column("floor").to_numpy()[:, None])

        schema, unknown = "asked bigint, vec_id bigint, score bigint", F.lit(float("-inf"))
        at = self.blocks.select("block", F.explode(F.transform("ids", lambda i: i[0])).alias("asked"))
        home = stored(self.spark, anchors.join(at, "asked").withColumn("floor", unknown), "anchors")
        first = stored(self.spark, self._kept(read_chosen(self.blocks, home, find, schema), k), "positives_at_home")
        floor = first.groupBy("asked").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("found"))
        known = home.join(floor, "asked", "left").select("asked", "vector", "label", F.coalesce("found", unknown).alias("floor"), F.col("block").alias("home"))
        chosen = stored(self.spark, choose(self._zones(), known, reaches), "chosen_for_positives")
        return self._kept(first.drop("n").union(read_chosen(self.blocks, chosen, find, schema)), k)

    def in_windows(self, anchors: DataFrame) -> DataFrame:
        """(asked, positive_score, vec_id, score): the best rows of other labels in the window of each of ``scores`` of ``anchors``."""
        k, least, most = self.negatives, self.least, self.most

        def windows(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            """Anchor and positive's score of every window."""
            scores = asked.column("scores")
            scores = scores.combine_chunks() if isinstance(scores, pa.ChunkedArray) else scores
            return np.repeat(np.arange(len(asked)), np.diff(np.asarray(scores.offsets))), scores.flatten().to_numpy().astype(float)

        def find(block: dict, asked: pa.Table) -> list[pa.Array]:
            scores, same = _scores(block, asked)
            scores[same] = -np.inf
            anchor, positive = windows(asked)
            names, parts = asked.column("asked").to_numpy(), [[pa.array([], pa.int64())] * 4]
            for lo in range(0, len(anchor), len(asked)):  # as many windows at once as anchors
                some, score = anchor[lo : lo + len(asked)], positive[lo : lo + len(asked), None]
                window, place = in_reach(scores, some, least * score, most * score, k)
                kept = best(window, scores[some[window], place], smallest(block["ids"].values)[place], k)
                window, place = window[kept], place[kept]
                number, *found = results(window, scores[some[window], place], block["ids"].values, place)
                number = number.to_numpy()
                parts.append([pa.array(names[some[number]]), pa.array(score[number, 0].astype(np.int64)), *found])
            return [pa.concat_arrays(x) for x in zip(*parts)]

        def meets(zones: pa.Table, asked: pa.Table) -> np.ndarray:
            low, high = _bounds(zones, matrix(asked.column("vector"), len(asked)))
            anchor, positive = windows(asked)
            out = np.zeros(low.shape, bool)
            np.logical_or.at(out, anchor, (100 * high[anchor] >= least * positive[:, None]) & (100 * low[anchor] <= most * positive[:, None]))
            return out

        chosen = stored(self.spark, choose(self._zones(), anchors, meets), "chosen_for_negatives")
        found = read_chosen(self.blocks, chosen, find, "asked bigint, positive_score bigint, vec_id bigint, score bigint")
        return self._kept(found, k, "positive_score")

    def _zones(self) -> DataFrame:
        return self.blocks.select("block", "low", "high", "labels")

    def _kept(self, found: DataFrame, k: int, *more: str) -> DataFrame:
        ranked = Window.partitionBy("asked", *more).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """Hard negatives for the first positives of each row of ``vectors`` (vec_id, embedding, label) that fulfils ``is_anchor``.

    A negative's score is ``least`` to ``most`` per cent of its positive's.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without negatives has no rows.
    """
    spark = vectors.sparkSession
    labelled = vectors.where("label IS NOT NULL").withColumn("label", F.col("label").cast("bigint"))
    rows = stored(spark, whole_vectors(labelled, scale, "label"), "whole_vectors")
    search = HardNegatives(rows, positives, negatives, least, most)
    grouped = rows.groupBy("vector", "label").agg(F.min("vec_id").alias("asked"), F.bool_or(F.expr(is_anchor)).alias("is_anchor"))
    different = stored(spark, grouped.where("is_anchor").drop("is_anchor"), "different_anchors")
    near = stored(spark, search.nearest_positives(different), "positives")
    scores = near.groupBy("asked").agg(F.collect_set("score").alias("scores"))  # a few per anchor
    found = stored(spark, search.in_windows(different.join(scores, "asked")), "negatives")
    mine = rows.where(is_anchor).join(different, ["vector", "label"]).select(F.col("vec_id").alias("anchor_id"), "asked")
    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = mine.join(near.select("asked", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "asked")
    pairs = pairs.where("positive_id <> anchor_id").withColumn("turn", F.row_number().over(ranked)).where(F.col("turn") <= positives)
    negative = found.select("asked", "positive_score", F.col("n").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(negative, ["asked", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
