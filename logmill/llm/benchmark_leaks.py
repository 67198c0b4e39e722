"""Benchmark questions that leaked into documents, also with other numbers or names.

Texts are read as templates: numbers, names and units become typed
placeholders, all other words count without case and punctuation.  A name is a
capitalised word inside a sentence; a unit is one of ``UNITS`` right after a
number.  Texts in capitals or in small letters show no names, so each text is
also read with its names as plain words.  Windows of eight words of a document,
read either way, are hash-joined with those of the benchmark.  A window of
placeholders alone is looked up with the nearest literal word of its text on
either side, and by its own words.  Matches at the same distance between
document and question are one occurrence.

An occurrence counts with ``MATCHED`` windows (13 words in a row), or with all
windows of a shorter question.  Either their words are those of the question,
or each value in the question's placeholders has one value in the document
throughout these windows, which tells a re-parameterised question from a text
of similar build.  Two values may become equal, but a quarter of the words must
be unchanged.  Questions of fewer than ``SHORTEST`` words say too little and
are never found.  Null and empty texts match nothing; repeated rows of one id
give one result row.

Every window of every document is looked up.  A bitmap of fixed size, filled
with the hashes of all benchmark windows, drops most windows before the join;
its false hits end in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.words import mix, shingle_hashes, text_blocks, word_bounds, word_hashes

WINDOW = 8
MATCHED = 6
SHORTEST = 5
BITMAP_BITS = 1 << 24
UNITS = """mm cm m km inch inches ft foot feet yd yards mile miles mg g kg t ton tons lb lbs oz ml l liter liters litre litres
s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
mph kmh kph w kw mw v kv a hz khz mhz ghz kb mb gb tb percent degrees c f k dollars euros pounds cents usd eur gbp""".split()

_DIGIT, _UPPER, _WORD, _STOP = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58] = True
_UPPER[65:91] = True
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_STOP[[ord(c) for c in ".!?:\n"]] = True
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.sort(word_hashes(data, starts, ends))


_UNIT_HASHES = _unit_hashes()


def _word_bytes(data: np.ndarray) -> np.ndarray:
    word = _WORD[data]
    if len(data) > 2:  # 3.14 and 1,000 are one number each
        point = (data[1:-1] == 46) | (data[1:-1] == 44)
        word[1:-1] |= point & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    return word


def _folded_hashes(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash per word whatever its case; folding changes neither the number of words nor their order."""
    if (data > 127).any():
        texts = [data[a:b].tobytes().decode("utf-8", "surrogateescape").casefold() for a, b in zip(rows[:-1], rows[1:])]
        folded = [text.encode("utf-8", "surrogateescape") for text in texts]
        data, rows = np.frombuffer(b"".join(folded), np.uint8), np.cumsum([0, *map(len, folded)])
    starts, ends, _ = word_bounds(data, rows, _word_bytes(data))
    return word_hashes(data, starts, ends)


@dataclass
class Words:
    """The words of a block of texts: own hashes, which are numbers or units, which are names, and where each text begins."""

    own: np.ndarray
    number: np.ndarray
    unit: np.ndarray
    name: np.ndarray
    first: np.ndarray

    def readings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Template hashes and placeholders, with names as placeholders and with names as plain words."""
        plain = np.where(self.number, _NUMBER, np.where(self.unit, _UNIT, self.own))
        values = self.number | self.unit
        return [(np.where(self.name, _NAME, plain), values | self.name), (plain, values)]


def read_words(data: np.ndarray, rows: np.ndarray) -> Words:
    starts, ends, first = word_bounds(data, rows, _word_bytes(data))
    own = _folded_hashes(data, rows)
    digits, stops = (np.concatenate([[0], np.cumsum(x)]) for x in (_DIGIT[data] | ~_WORD[data], _STOP[data]))
    number = digits[ends] - digits[starts] == ends - starts
    opening = first[:-1][first[:-1] < len(starts)]
    inside = np.zeros(len(starts), bool)
    inside[1:] = stops[starts[1:]] == stops[ends[:-1]]
    inside[opening] = False
    unit = np.zeros(len(starts), bool)
    if len(starts):
        unit[1:] = number[:-1] & (_UNIT_HASHES[np.searchsorted(_UNIT_HASHES, own[1:]) % len(_UNIT_HASHES)] == own[1:])
    unit[opening] = False
    unit &= ~number
    return Words(own, number, unit, inside & _UPPER[data[starts]] & ~number & ~unit, first)


def _windows(own: np.ndarray, marks: np.ndarray, placeholder: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of all windows of ``n`` words that lie in one text; those without a literal word have up to three keys."""
    if len(marks) < n:
        return np.zeros(0, np.uint64), np.zeros(0, int)
    hashes = shingle_hashes(marks, n)
    begin, end = (np.repeat(x, np.diff(first))[: len(hashes)] for x in (first[:-1], first[1:]))
    slots = np.concatenate([[0], np.cumsum(placeholder)])
    whole, bare = np.arange(len(hashes)) + n <= end, slots[n:] - slots[:-n] == n
    at, alone = np.flatnonzero(whole & ~bare), np.flatnonzero(whole & bare)
    keys, places = [hashes[at], shingle_hashes(own, n)[alone]], [at, alone]
    literal = np.concatenate([[-1], np.flatnonzero(~placeholder), [len(marks)]])
    after = np.searchsorted(literal, alone)
    for near in (literal[after - 1], literal[after]):
        inside = (near >= begin[alone]) & (near < end[alone])
        here, near = alone[inside], near[inside]
        keys.append(mix(hashes[here] + mix(marks[near] + (near - here).astype(np.uint64))))
        places.append(here)
    return np.concatenate(keys), np.concatenate(places)


def _lists(values: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    """The ``n`` values from each place on."""
    flat = pa.array(values[at[:, None] + np.arange(n)].ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * n, pa.int32()), flat)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all questions: item_id, hash, at, words, slots (which are placeholders), window (its words) and of (windows of the question)."""

    def read(batches):
        for batch in batches:
            for row, data, rows in text_blocks(batch.column(1)):
                words = read_words(data, rows)
                slots = words.number | words.unit | words.name
                for i, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
                    n = min(WINDOW, hi - lo)
                    if n < SHORTEST:
                        continue
                    texts = [(marks[lo:hi], placeholder[lo:hi]) for marks, placeholder in words.readings()]
                    opened, taken = texts[0][0].copy(), texts[0][1].copy()
                    opened[0], taken[0] = _NAME, True  # inside a document the first word can look like a name
                    for marks, placeholder in (*texts, (opened, taken)):
                        hashes, at = _windows(words.own[lo:hi], marks, placeholder, np.array([0, hi - lo]), n)
                        ids = batch.column(0).take(pa.array(np.full(len(at), row + i)))
                        found = [pa.array(hashes.view(np.int64)), pa.array(at), _lists(words.own[lo:hi].view(np.int64), at, n), _lists(slots[lo:hi], at, n)]
                        sizes = [pa.array(np.full(len(at), v)) for v in (n, hi - lo - n + 1)]
                        yield pa.RecordBatch.from_arrays([ids, *found, *sizes], ["item_id", "hash", "at", "words", "slots", "window", "of"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    fields = f"item_id {kind}, hash bigint, at bigint, words array<bigint>, slots array<boolean>, window bigint, of bigint"
    return benchmark.select("item_id", "text").mapInArrow(read, fields).distinct()


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit per hash value modulo ``BITMAP_BITS``: 2 MB whatever the number of windows."""
    bit = F.pmod(F.col("hash"), F.lit(BITMAP_BITS))
    rows = windows.select((bit / 32768).cast("long").alias("part"), (bit % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in rows.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _reparameterised(matched, need):
    """Whether ``need`` successive windows give each value of the question one value in the document, and leave enough words unchanged."""
    windows = sorted(matched or [], key=lambda w: w["item_at"])
    for i in range(len(windows) - need + 1):
        pairs = {(a, b) for w in windows[i : i + need] for a, slot, b in zip(w["item_words"], w["slots"], w["words"]) if slot or a != b}
        same = {w["item_at"] + k: a == b for w in windows[i : i + need] for k, (a, b) in enumerate(zip(w["item_words"], w["words"]))}
        if len({a for a, _ in pairs}) == len(pairs) and 4 * sum(same.values()) >= len(same):
            return True
    return False


def leaked_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Occurrences of questions: ``key``, item_id, first_word (its place in the document), windows, changed_slots and exact."""
    from logmill.llm.store import stored

    spark = docs.sparkSession
    items = stored(spark, benchmark_windows(benchmark), "benchmark_windows")
    lengths = [r["window"] for r in items.select("window").distinct().collect()]  # at most WINDOW values
    bits = spark.sparkContext.broadcast(_bitmap(items))

    def look_up(batches):
        for batch in batches:
            for row, data, rows in text_blocks(batch.column(1)):
                words = read_words(data, rows)
                for n in lengths:
                    known = np.zeros(0, np.uint64)
                    for marks, placeholder in words.readings():
                        hashes, at = _windows(words.own, marks, placeholder, words.first, n)
                        bit = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
                        hit = (bits.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                        hashes, at = hashes[hit], at[hit]
                        new = ~np.isin(hashes + at.astype(np.uint64), known)  # windows without names read the same both ways
                        known = hashes + at.astype(np.uint64)
                        hashes, at = hashes[new], at[new]
                        text = np.searchsorted(words.first, at, "right") - 1
                        out = [batch.column(0).take(pa.array(row + text)), pa.array(hashes.view(np.int64)), pa.array(at - words.first[text])]
                        yield pa.RecordBatch.from_arrays([*out, _lists(words.own.view(np.int64), at, n)], [key, "hash", "at", "words"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, "text").mapInArrow(look_up, f"`{key}` {kind}, hash bigint, at bigint, words array<bigint>")
    item = items.select("item_id", "hash", "of", F.col("at").alias("item_at"), F.col("words").alias("item_words"), "slots")
    changes = F.filter(F.arrays_zip("item_words", "words"), lambda p: p["item_words"] != p["words"])
    matches = found.join(item, "hash").withColumn("changes", changes)
    need = F.least(F.col("of"), F.lit(MATCHED))
    occurrence = matches.groupBy(key, "item_id", "of", (F.col("at") - F.col("item_at")).alias("first_word")).agg(
        F.count_distinct("item_at").alias("windows"),
        F.count_distinct(F.when(F.size("changes") == 0, F.col("item_at"))).alias("unchanged"),
        F.size(F.array_distinct(F.flatten(F.collect_set("changes")))).cast("long").alias("changed_slots"),
        F.collect_set(F.struct("item_at", "item_words", "slots", "words")).alias("matched"),  # at most the question's windows
    )
    verbatim = F.col("unchanged") >= need
    judged = occurrence.where(F.col("windows") >= need).withColumn("alike", F.udf(_reparameterised, "boolean", useArrow=True)(F.when(~verbatim, F.col("matched")), need))
    return judged.where(verbatim | F.col("alike")).select(
        key, "item_id", "first_word", "windows", "changed_slots", (F.col("changed_slots") == 0).alias("exact")
    )
