"""Passages that repeat across documents, found with a sparse suffix array.

Words are those of :mod:`logmill.llm.words`, so case and white space do not
matter.  Of all suffixes of a text only those stay that begin at a minimiser:
the word whose next eight words hash lowest among 25 neighbours.  Both copies of
a passage select the same places.  A suffix is kept as the hash of its first 26
words and short hashes of the 25 words after and before them.

The suffixes of all documents are sorted.  Suffixes that begin alike are
neighbours then, and each is compared with the nearest one of another document
on either side, first to the right and then to the left of its place.  A match
of at least ``min_words`` is part of a passage.  It need not hold a whole
passage: the places are dense enough for the matches of one passage to overlap,
and a document's overlapping matches are merged.

The nearest suffix need not hold every window of ``min_words`` that others
share: it may agree further to the right and less to the left.  So all windows
around a key that several documents hold are hashed, and those that two
documents have in common are matches too.

The sort deals out suffixes by content and document, so a passage that a third
of all documents share is spread over many tasks.  Where two tasks meet, the
suffixes at their ends are compared once more, and the windows around their
keys are counted across tasks.

Texts under ``min_words``, null and empty ones have no passages.  Rows of equal
ids count as one document, which does not repeat itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import stored
from logmill.llm.words import mix, shingle_hashes, text_blocks, word_bounds, word_hashes

#: Words that choose a minimiser.
CHOOSING = 8


def _binary(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    offsets = (np.arange(len(matrix) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix)])


def minimisers(words: np.ndarray, first: np.ndarray, window: int, shortest: int) -> np.ndarray:
    """Places of all selected suffixes; ``first`` has where each text's words begin."""
    grams = shingle_hashes(words, CHOOSING)
    if len(grams) < window:
        return np.zeros(0, int)
    chosen = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(grams) - window + 1)
    text_end = np.repeat(first[1:], np.diff(first))
    start = np.arange(len(chosen))
    return np.unique(chosen[start + shortest <= text_end[: len(chosen)]])


def suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id, place, key and around (words after the key, then words before the place) of every selected suffix."""
    window = min_words // 2
    length = min_words - window + 1

    def select(batches):
        for batch in batches:
            for row, data, rows in text_blocks(batch.column(1)):
                starts, ends, first = word_bounds(data, rows)
                words = word_hashes(data, starts, ends)
                at = minimisers(words, first, window, min_words)
                text = np.searchsorted(first, at, "right") - 1
                keep = at + length <= first[text + 1]
                at, text = at[keep], text[keep]
                if not len(at):
                    continue
                short = np.append((words % np.uint64(65535) + np.uint64(1)).astype(np.uint16), np.uint16(0))
                after = at[:, None] + length + np.arange(window)
                before = at[:, None] - 1 - np.arange(window)
                after = np.where(after < first[text + 1][:, None], after, len(words))  # 0 where the text is over
                before = np.where(before >= first[text][:, None], before, len(words))
                keys = shingle_hashes(words, length)[at].view(np.int64)
                around = _binary(np.hstack([short[after], short[before]]))
                ids = batch.column(0).take(pa.array(row + text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(at - first[text]), pa.array(keys), around], ["doc_id", "place", "key", "around"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(select, "doc_id bigint, place bigint, key bigint, around binary")


def _common_windows(doc: np.ndarray, key: np.ndarray, around: np.ndarray, reach: np.ndarray):
    """Windows around the keys of sorted suffixes, as (suffixes, words before the key, other documents, hashes).

    First those that another document here holds and no match in ``reach``
    covers, without hashes.  Then, with hashes, those whose key may go on in
    another partition: all that one document alone holds here, and one of each
    other kind.
    """
    window = around.shape[1] // 2
    runs = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
    run = np.repeat(np.arange(len(runs)), np.diff([*runs, len(key)]))
    several = np.minimum.reduceat(doc, runs) != np.maximum.reduceat(doc, runs)
    outer = (run == 0) | (run == run[-1])
    chosen = np.flatnonzero(several[run] | outer)
    after, before = around[chosen, :window].astype(np.uint64), around[chosen, window:].astype(np.uint64)
    power = np.multiply.accumulate(np.full(window, 0x9E3779B97F4A7C15, np.uint64))
    right, left = (after[:, : window - 1] * power[: window - 1]).sum(axis=1, dtype=np.uint64), np.zeros(len(chosen), np.uint64)
    for back in range(window):
        ahead = window - 1 - back
        whole = np.ones(len(chosen), bool)
        if ahead:
            whole &= after[:, ahead - 1] > 0
        if back:
            whole &= before[:, back - 1] > 0
        hashes = mix(key[chosen].view(np.uint64) + mix(right + mix(left + np.uint64(back))))[whole]
        order = np.argsort(hashes)
        at, hashes = chosen[whole][order], hashes[order]
        if len(at):
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            kinds, kind = np.flatnonzero(new), np.cumsum(new) - 1
            least, most = np.minimum.reduceat(doc[at], kinds)[kind], np.maximum.reduceat(doc[at], kinds)[kind]
            common = least != most
            covered = ((reach[:, 0, at] >= back) & (reach[:, 1, at] >= ahead)).any(axis=0)
            found, beyond = common & ~covered, outer[at] & (new | ~common)
            yield at[found], back, np.where(doc[at] == least, most, least)[found], None
            yield at[beyond], back, None, hashes[beyond]
        if ahead:
            right -= after[:, ahead - 1] * power[ahead - 1]
            left += before[:, back] * power[back]


_MATCH = "doc_id bigint, start bigint, end_at bigint, other_doc_id bigint"


def _compared(ordered: DataFrame, min_words: int) -> DataFrame:
    """Matches within each partition, the suffixes at its ends, and windows that may recur in others.

    Suffixes have a ``place``; windows have none, and their hash as ``key``.
    """
    window = min_words // 2
    length = min_words - window + 1

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.logical_and.accumulate((a == b) & (a > 0), axis=1).sum(axis=1)

    def compare(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        n = len(table)
        doc, place, key = (table.column(c).fill_null(-1).to_numpy() for c in ("doc_id", "place", "key"))
        around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint16)
        around = around.reshape(n, 2 * window)
        change = np.flatnonzero((doc[1:] != doc[:-1]) | (key[1:] != key[:-1])) + 1
        runs = np.concatenate([[0], change, [n]])
        run = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
        reach = np.full((2, 2, n), -1)
        for side, other in enumerate((runs[run] - 1, runs[run + 1])):
            here = np.flatnonzero((other >= 0) & (other < n))
            there = other[here]
            same = (key[here] == key[there]) & (doc[here] != doc[there])
            here, there = here[same], there[same]
            right = alike(around[here, :window], around[there, :window])
            left = alike(around[here, window:], around[there, window:])
            good = left + length + right >= min_words
            here, there, left, right = here[good], there[good], left[good], right[good]
            reach[side][:, here] = left, right
            none = pa.nulls(len(here), pa.int64())
            found = [pa.array(x) for x in (doc[here], place[here] - left, place[here] + length + right, doc[there])]
            yield pa.RecordBatch.from_arrays([*found, none, none, pa.nulls(len(here), pa.binary())], names)
        for at, back, other, hashes in _common_windows(doc, key, around, reach):
            start, none = pa.array(place[at] - back), pa.nulls(len(at), pa.int64())
            if hashes is None:
                found = [start, pa.array(place[at] - back + min_words), pa.array(other), none, none]
            else:
                found = [start, none, none, none, pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), *found, pa.nulls(len(at), pa.binary())], names)
        ends = np.unique(np.concatenate([np.arange(runs[1]), np.arange(runs[-2], n)]))
        none = pa.nulls(len(ends), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[ends]), none, none, none, pa.array(place[ends]), pa.array(key[ends]), _binary(around[ends])], names
        )

    names = ["doc_id", "start", "end_at", "other_doc_id", "place", "key", "around"]
    return ordered.mapInArrow(compare, f"{_MATCH}, place bigint, key bigint, around binary")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Stretches of each document that occur in another one.

    Returns doc_id, first_word, end_word (exclusive), n_words and other_doc_id,
    a document that holds the stretch's longest match.
    """
    order = ["key", "around", "doc_id", "place"]
    found = suffixes(docs.where("doc_id IS NOT NULL"), min_words)
    dealt = found.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = stored(docs.sparkSession, _compared(dealt, min_words), "suffix_matches")
    ends = compared.where("place IS NOT NULL").select("doc_id", "place", "key", "around")  # a few rows of each task
    again = _compared(ends.coalesce(1).sortWithinPartitions(*order), min_words)
    windows = compared.where("key IS NOT NULL AND place IS NULL").select("doc_id", "start", "key")
    common = windows.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    other = F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    across = windows.join(common, "key").select("doc_id", "start", (F.col("start") + min_words).alias("end_at"), other.alias("other_doc_id"))
    matches = compared.where("key IS NULL").unionByName(again.where("key IS NULL")).drop("place", "key", "around").unionByName(across)
    by_start = Window.partitionBy("doc_id").orderBy("start", "end_at")
    reach = F.max("end_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    merged = matches.withColumn("reach", reach).withColumn("stretch", stretch).groupBy("doc_id", "stretch")
    longest = F.max(F.struct(F.col("end_at") - F.col("start"), -F.col("other_doc_id")))
    out = merged.agg(F.min("start").alias("first_word"), F.max("end_at").alias("end_word"), longest["col2"].alias("other"))
    return out.select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), (-F.col("other")).alias("other_doc_id"))
