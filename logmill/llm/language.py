"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, permuted by their position; a text is the sum
of its runs, and a language is the sum over its training texts.  A text gets
the language whose prototype has the largest cosine with it.

The runs of a text enter its cosine with a prototype one by one and add up, so
the products of all possible runs with all prototypes are tabulated once.  The
table has a fixed size, and predicting is a look-up per letter; the length of
the text's own vector is the same for every language and cancels out.

Letters are counted on the training texts: the most frequent ones have symbols
of their own, the rest share some by code point.  Anything that is no letter
ends a word.  A text without letters, also a null or empty one, is ``und``
with score 0.  Rows are independent, so repeated ids need no care.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import schema_with, stored
from logmill.llm.words import text_blocks

UNKNOWN = "und"
SYMBOLS = 64
#: Symbols shared by rare letters, after the gap (0) and the frequent letters.
SHARED = 12
DIMENSIONS = 4096
#: End of the first two planes, which hold all letters but rare ideographs.
CODE_POINTS = 1 << 17


def _letter_table() -> np.ndarray:
    """The lower-case code point of each letter, 0 for anything else."""
    table = np.zeros(CODE_POINTS, np.int32)
    for c in range(CODE_POINTS):
        if (x := chr(c)).isalpha():
            table[c] = ord(x.lower()[0])
    return table


_LETTERS: list[np.ndarray] = []


def _letters(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of a block of texts (0: none) and where each text starts."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    first = (data & 0xC0) != 0x80  # bytes that begin a code point
    starts = np.concatenate([[0], np.cumsum(first)])[rows]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    beyond = points >= CODE_POINTS
    if beyond.any():  # the two ideographic planes, as letters of the first block; later planes hold no letters
        points = np.where(beyond, np.where(points < 2 * CODE_POINTS, 0x4E00 + points % 4096, 0), points)
    return _LETTERS[0][points], starts


@dataclass
class Profiles:
    """Learned languages: the symbol of each letter and the table of run products."""

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray

    def products(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the run products of each text with each language, and its number of letters."""
        letters, starts = _letters(data, rows)
        runs = _runs(self.symbols[letters], starts)
        sums = np.zeros((len(rows) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            total = np.concatenate([[0.0], np.cumsum(self.table[k][runs], dtype=np.float64)])
            sums[:, k] = total[starts[1:]] - total[starts[:-1]]
        count = np.concatenate([[0], np.cumsum(letters > 0)])
        return sums, count[starts[1:]] - count[starts[:-1]]


def _runs(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of the run that ends at each place; texts do not run into each other."""
    one, two = np.zeros_like(symbols), np.zeros_like(symbols)
    one[1:], two[2:] = symbols[:-1], symbols[:-2]
    inner = starts[starts < len(symbols)]
    one[inner], two[inner] = 0, 0
    two[inner[inner + 1 < len(symbols)] + 1] = 0
    return (two * SYMBOLS + one) * SYMBOLS + symbols


def _counted(docs: DataFrame, key, value_name: str) -> pd.DataFrame:
    """Totals of ``key(data, rows, labels)`` (label, value, n) over all texts; the values are few by construction."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            for row, data, rows in text_blocks(batch.column(1)):
                key(totals, labels[row : row + len(rows) - 1], data, rows)
        for label, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at)), pa.array(at), pa.array(n[at])], ["lang", value_name, "n"])

    counts = docs.select("lang", "text").mapInArrow(count, f"lang string, {value_name} bigint, n bigint")
    return counts.groupBy("lang", value_name).agg(F.sum("n").alias("n")).toPandas()


def learn(docs: DataFrame, sample: int = 20_000, seed: int = 7) -> Profiles:
    """Prototypes of the values of ``lang``, learned from ``text`` of rows where neither is null.

    The classifier is fitted on a hash sample of about ``sample`` different
    texts, an equal share of each language, so that a rare one is learned from
    all it has; everything it predicts is whole.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text", F.lit(seed)).alias("key"))
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    share = F.lit(sample) / F.greatest(F.count("*").over(Window.partitionBy()), F.lit(1))  # one row per language
    rates = sizes.select("lang", (share / F.col("texts") * 1_000_000).alias("rate"))
    drawn = docs.join(F.broadcast(rates), "lang").where(F.pmod("key", F.lit(1_000_000)) < F.col("rate"))
    docs = stored(docs.sparkSession, drawn.groupBy("lang", "key").agg(F.first("text").alias("text")), "language_sample")

    def letters(totals, labels, data, rows):
        found, _ = _letters(data, rows)
        totals["all"] = totals.get("all", 0) + np.bincount(found, minlength=CODE_POINTS)

    counts = _counted(docs, letters, "letter")
    counts = counts[counts.letter > 0].sort_values(["n", "letter"], ascending=[False, True])
    symbols = np.zeros(CODE_POINTS, np.int32)
    every = np.arange(1, CODE_POINTS)
    own = SYMBOLS - SHARED
    symbols[1:] = own + every % SHARED
    frequent = counts.letter.to_numpy()[: own - 1]
    symbols[frequent] = np.arange(1, len(frequent) + 1)

    def runs(totals, labels, data, rows):
        found, starts = _letters(data, rows)
        numbers = _runs(symbols[found], starts)
        for label in set(labels):
            mine = np.repeat(labels == label, np.diff(starts))
            totals[label] = totals.get(label, 0) + np.bincount(numbers[mine], minlength=SYMBOLS**3)

    counts = _counted(docs, runs, "run")
    languages = sorted(counts.lang.unique())
    vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for k, language in enumerate(languages):
        mine, cube = counts[counts.lang == language], np.zeros(SYMBOLS**3, np.float32)
        cube[mine.run] = mine.n / mine.n.sum()
        for letter, runs_of_letter in enumerate(cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)):
            prototypes[k] += ((runs_of_letter @ vectors) * second).sum(axis=0) * first[letter]
    if len(languages) > 1:
        prototypes -= prototypes.mean(axis=0)  # what all languages share tells none apart
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    table = np.zeros((len(languages), SYMBOLS, SYMBOLS, SYMBOLS), np.float32)
    for k, prototype in enumerate(prototypes):
        for letter in range(SYMBOLS):
            table[k, letter] = (second * (first[letter] * prototype)) @ vectors.T / np.sqrt(DIMENSIONS)
    return Profiles(languages, symbols, table.reshape(-1, SYMBOLS**3))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share among the cosines above the lowest one (0 to 1)."""
    model = docs.sparkSession.sparkContext.broadcast(profiles)  # a table of fixed size

    def predict(batches):
        for batch in batches:
            languages = np.array([*model.value.languages, UNKNOWN], object)
            best, scores = [np.zeros(0, int)], [np.zeros(0)]
            for _, data, rows in text_blocks(batch.column(batch.schema.get_field_index("text"))):
                sums, letters = model.value.products(data, rows)
                if not sums.shape[1]:
                    sums, letters = np.zeros((len(rows) - 1, 1)), letters * 0
                above = sums - sums.min(axis=1, keepdims=True)
                share = above.max(axis=1) / np.maximum(above.sum(axis=1), 1e-12)
                known = letters > 0
                best.append(np.where(known, sums.argmax(axis=1), -1))
                scores.append(np.where(known, share.clip(0, 1), 0.0))
            columns = [pa.array(languages[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(predict, schema_with(docs, "lang_pred string, score double"))
