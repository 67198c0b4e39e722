"""Groups of near-duplicate documents, found with HyperMinHash sketches.

A document is the set of its distinct word shingles (see
:mod:`logmill.llm.words` for words).  Documents link when the Jaccard
similarity of their sets reaches a threshold; a group is everything reachable
over links.

1. Documents with the same set form one class, identified by a 128-bit digest;
   from here on a class is one row, however many copies it has.
2. Each class gets a HyperMinHash sketch: shingle hashes fall into 128 buckets,
   and a bucket keeps its smallest hash as a 6-bit count of leading zeros and
   the 10 bits after them.  An empty bucket copies another one chosen by a
   fixed sequence, so short texts compare like long ones.
3. Runs of four registers are hashed into 32 band keys.  Two sets of similarity
   0.8 share no key with a probability of 5e-8.
4. Classes that share a key are compared: the collision-corrected estimate of
   the sketches drops clear misses (six standard deviations below the
   threshold), and the full shingle sets decide.

Comparing all pairs within a key would grow with the square of a group of
copies.  Instead every class is compared with one leader of its key, linked
classes are merged, and only keys that still hold several components go on, once
more with another leader for each key.  The classes that then remain are
compared by their rarest shingles.  Two sets that reach the similarity must
share one among the rarest ones of each, in any order of shingles, so no link
is lost; and in a large group of texts that are merely alike, what they share is
frequent and what is rare is each text's own, so few of its pairs appear.  Pairs whose
sets are seen to differ in too many shingles are passed over in the same join.

Null and empty texts have an empty set and link with nothing.  A text of fewer
words than a shingle is one shingle.  Repeated rows are copies like any other,
also with equal or null ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.components import connected, merged
from logmill.llm.store import schema_with, stored
from logmill.llm.words import mix, shingle_hashes, text_blocks, word_bounds, word_hashes

REGISTERS = 128
BAND_ROWS = 4
MANTISSA_BITS = 10
#: Counters of the table that tells rare shingles from frequent ones.
COUNTERS = 1 << 20

#: Columns of the bits that tell, for 256 parts of all shingles, whether a set has an odd number of the part.
MARKS = ("mark_0", "mark_1", "mark_2", "mark_3")

_BUCKET_BITS = REGISTERS.bit_length() - 1
_EDGES = np.arange(REGISTERS + 1, dtype=object) << (64 - _BUCKET_BITS)
_STARTS = _EDGES[:-1].astype(np.uint64)


def compress(least: np.ndarray) -> np.ndarray:
    """Registers of bucket minima (hash bits below the bucket's number, left-aligned)."""
    zeros = np.minimum(63 - np.floor(np.log2(np.maximum(least >> np.uint64(11), 1).astype(float))).astype(int) - 11, 63)
    shifted = least << (zeros + 1).clip(0, 63).astype(np.uint64)
    return ((zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | (shifted >> np.uint64(64 - MANTISSA_BITS))).astype(np.uint16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of one sorted, non-empty set of shingle hashes."""
    at = np.searchsorted(shingles, _STARTS)
    found = np.append(at[1:], len(shingles)) > at
    registers = np.zeros(REGISTERS, np.uint16)
    registers[found] = compress(shingles[at[found]] << np.uint64(_BUCKET_BITS))
    empty, turn = np.flatnonzero(~found), 0
    while len(empty):  # the source of an empty bucket depends on its number and the turn alone
        source = (mix(empty.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(turn)) % np.uint64(REGISTERS)).astype(int)
        use = found[source]
        registers[empty[use]] = registers[source[use]]
        empty, turn = empty[~use], turn + 1
    return registers


def chance_matches() -> np.ndarray:
    """Probability that unrelated sets agree on a register, by the log2 of both sizes.

    A bucket's minimum of n hashes is about exponential with rate n / buckets;
    the probabilities of falling into the same register are summed over all.
    """
    zeros, mantissa = np.meshgrid(np.arange(54), np.arange(2**MANTISSA_BITS), indexing="ij")
    low = (1 + mantissa / 2**MANTISSA_BITS) * 2.0 ** -(zeros + 1)
    high = low + 2.0 ** -(zeros + 1 + MANTISSA_BITS)
    rate = np.maximum(2.0 ** np.arange(32) / REGISTERS, 1)[:, None, None]
    each = (np.exp(-rate * low) - np.exp(-rate * high)).reshape(32, -1)
    return each @ each.T


_CHANCE = chance_matches()


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches, corrected for registers that agree by chance."""
    chance = _CHANCE[np.log2(size_a).astype(int).clip(0, 31), np.log2(size_b).astype(int).clip(0, 31)]
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def plausible(a, b, size_a, size_b, similarity: float) -> np.ndarray:
    """Whether the sizes and the estimate leave room for ``similarity``."""
    least, most = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    slack = 6 * np.sqrt(similarity * (1 - similarity) / np.minimum(least, REGISTERS))
    return (least >= similarity * most * (1 - 1e-9)) & (estimate(a, b, size_a, size_b) >= similarity - slack)


def document_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    for _, data, rows in text_blocks(texts):
        starts, ends, first = word_bounds(data, rows)
        words = word_hashes(data, starts, ends)
        for lo, hi in zip(first[:-1], first[1:]):
            yield np.unique(shingle_hashes(words[lo:hi], n))


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)]).tobytes()


def with_class(docs: DataFrame, words: int, sketches: bool = False) -> DataFrame:
    """``docs`` with the class of each text, the size of its set and, if asked for, its sketch."""

    def classify(batches):
        for batch in batches:
            sets = document_sets(batch.column(batch.schema.get_field_index("text")), words)
            ids, sizes, registers = [], [], []
            for s in sets:
                ids.append(digest(s) if len(s) else None)
                sizes.append(len(s))
                if sketches:
                    registers.append(sketch(s).tobytes() if len(s) else None)
            columns = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int64())] + [pa.array(registers, pa.binary())] * sketches
            kept = [c for f, c in zip(batch.schema, batch.columns) if not (sketches and f.name == "text")]
            names = [f.name for f in batch.schema if not (sketches and f.name == "text")]
            yield pa.RecordBatch.from_arrays(kept + columns, names + ["class_id", "n_shingles", "sketch"][: 2 + sketches])

    more = "class_id binary, n_shingles bigint" + ", sketch binary" * sketches
    return docs.mapInArrow(classify, schema_with(docs, more, without=("text",) * sketches))


def _band_keys(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        sketches = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS // BAND_ROWS, BAND_ROWS)
        keys = np.tile(np.arange(sketches.shape[1], dtype=np.uint64), (len(sketches), 1))
        for i in range(BAND_ROWS):
            keys = mix(keys * np.uint64(1 << 16) + sketches[:, :, i].astype(np.uint64))
        at = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(keys.ravel().view(np.int64))], ["class_id", "key"])


def _numbers(members: pa.BinaryScalar) -> np.ndarray:
    """The shingle hashes of a stored set."""
    return np.frombuffer(members.as_buffer(), np.uint64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """The bits of :data:`MARKS` for a set, as four numbers."""
    return np.packbits(np.bincount((shingles >> np.uint64(56)).astype(int), minlength=256) & 1).view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


class NearDuplicates:
    """Classes of equal sets and the components that links between them form."""

    def __init__(self, docs: DataFrame, words: int = 5, similarity: float = 0.8):
        self.spark, self.words, self.similarity = docs.sparkSession, words, similarity
        self.docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        self.rows = stored(self.spark, with_class(self.docs, words, sketches=True), "sketches")
        classes = self.rows.where("n_shingles > 0").groupBy("class_id")
        self.classes = stored(
            self.spark,
            classes.agg(
                F.min("doc_id").alias("doc_id"),
                F.min(F.struct("text_key", "doc_id")).alias("row"),  # where its text can be read
                F.first("n_shingles").alias("size"),
                F.first("sketch").alias("sketch"),
            ),
            "classes",
        )
        self.roots = self._components()

    def _shared_keys(self) -> DataFrame:
        """(class_id, key) of every band key that several classes have."""
        keys = self.classes.select("class_id", "sketch").mapInArrow(_band_keys, "class_id binary, key bigint")
        shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        return stored(self.spark, keys.join(shared, "key"), "band_keys")

    def _components(self) -> DataFrame:
        keys = self._shared_keys()
        roots = connected(self.spark, self._linked(self._pairs_with_leader(keys.withColumn("root", F.col("class_id")), turn=0)))
        open_keys = self._open(keys, roots)
        more = self._linked(self._pairs_with_leader(open_keys, turn=1))
        if not more.isEmpty():
            roots = merged(self.spark, roots, more)
            open_keys = self._open(open_keys.select("class_id", "key"), roots)
        more = self._linked_by_rare_shingles(open_keys.select("class_id", "root").distinct())
        return roots if more.isEmpty() else merged(self.spark, roots, more)

    def _open(self, keys: DataFrame, roots: DataFrame) -> DataFrame:
        """The keys that hold several components, with the component of each class."""
        named = keys.join(roots, keys.class_id == roots.node, "left").select("class_id", "key", F.coalesce("root", "class_id").alias("root"))
        split = named.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("key")
        return stored(self.spark, named.join(split, "key"), "open_keys")

    def _pairs_with_leader(self, keys: DataFrame, turn: int) -> DataFrame:
        """Each class with one class of its key: the smallest, in later turns the first in an order of the key's own."""
        order = F.col("class_id") if turn == 0 else F.xxhash64("class_id", "key", F.lit(turn))
        first = keys.groupBy("key").agg(F.min(F.struct(order.alias("o"), "class_id", "root")).alias("first"))
        pairs = keys.join(first, "key").where("root <> first.root")
        return self._sketched(pairs.select(F.least("class_id", "first.class_id").alias("a"), F.greatest("class_id", "first.class_id").alias("b")).distinct())

    def _sketched(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sketches leave room for a link."""
        similarity = self.similarity

        def keep(batches):
            for batch in batches:
                if batch.num_rows:
                    size_a, size_b = batch.column(2).to_numpy(), batch.column(4).to_numpy()
                    good = plausible(_matrix(batch.column(3)), _matrix(batch.column(5)), size_a, size_b, similarity)
                    yield batch.select([0, 1]).filter(pa.array(good))

        side = lambda x: self.classes.select(F.col("class_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b").mapInArrow(keep, "a binary, b binary")

    def _linked_by_rare_shingles(self, classes: DataFrame) -> DataFrame:
        """Links between different components of ``classes`` (class_id, root)."""
        similarity = self.similarity
        sets = self._sets(classes)

        def count(batches):
            totals = np.zeros(COUNTERS, np.int64)
            for batch in batches:
                for members in batch.column(0):
                    np.add.at(totals, (_numbers(members) % COUNTERS).astype(int), 1)
            parts = [part.tobytes() for part in totals.reshape(-1, 1 << 12)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts)], ["part", "counts"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
            return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()])})

        partial = sets.select("members").mapInArrow(count, "part bigint, counts binary")
        parts = sorted(partial.groupBy("part").applyInArrow(add, "part bigint, counts binary").collect())  # 8 MB in all
        totals = np.frombuffer(b"".join(bytes(p["counts"]) for p in parts) or bytes(8 * COUNTERS), np.int64)
        frequency = self.spark.sparkContext.broadcast(np.minimum(totals, 2**31 - 1).astype(np.int32))

        def rarest(batches):
            for batch in batches:
                at, shingles, sizes, first, left, marks = [], [], [], [], [], []
                for i, members in enumerate(batch.column(1)):
                    numbers = _numbers(members)
                    n = len(numbers)
                    # n - overlap + 1 shingles, for the least overlap with a smaller set and with one of at least this size
                    many = n - int(np.ceil(similarity * n - 1e-9)) + 1
                    few = n - int(np.ceil(2 * similarity / (1 + similarity) * n - 1e-9)) + 1
                    order = np.lexsort((numbers, frequency.value[(numbers % COUNTERS).astype(int)]))[:many]
                    at.append(np.full(len(order), i))
                    shingles.append(numbers[order])
                    sizes.append(np.full(len(order), n))
                    first.append(np.arange(len(order)) < few)
                    left.append(n - np.arange(len(order)))
                    marks.append(np.tile(parity(numbers), (len(order), 1)))
                if at:
                    columns = [pa.array(np.concatenate(x)) for x in (shingles, sizes, first, left)]
                    columns += [pa.array(np.ascontiguousarray(x)) for x in np.concatenate(marks).T]
                    columns[0] = columns[0].view(pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(at))), *columns], ["class_id", "shingle", "size", "first", "rest", *MARKS])

        found = sets.select("class_id", "members").mapInArrow(rarest, "class_id binary, shingle bigint, size bigint, first boolean, rest bigint, " + ", ".join(f"{m} bigint" for m in MARKS))
        found = stored(self.spark, found.join(classes, "class_id"), "rare_shingles")
        frequency.destroy()
        small = found.where("first").select("shingle", F.col("class_id").alias("a"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"), F.col("root").alias("root_a"), *[F.col(m).alias(f"{m}_a") for m in MARKS])
        large = found.withColumnsRenamed({"class_id": "b", "size": "size_b", "rest": "rest_b", "root": "root_b"}).drop("first")
        # Two sets share at most what follows their first common shingle, and that must suffice.
        enough = F.least("rest_a", "rest_b") >= (F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity)) - 1e-6
        # Each bit that differs stands for a shingle that only one of the sets has.
        apart = sum(F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(m))) for m in MARKS)
        enough &= apart <= (F.col("size_a") + F.col("size_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6
        fits = (F.col("size_a") <= F.col("size_b")) & (F.col("size_a") >= F.col("size_b") * similarity - 1e-6) & enough
        pairs = small.join(large, "shingle").where("root_a <> root_b").where(fits)
        # Sketches would drop few of these pairs and cost a join of their own, so the full sets decide at once.
        return self._linked(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets)

    def _sets(self, classes: DataFrame) -> DataFrame:
        """The full shingle set of each class: class_id and members, the hashes of its shingles."""
        words = self.words
        wanted = self.classes.join(classes.select("class_id"), "class_id").select("row", F.col("class_id").alias("wanted"))

        def read(batches):
            for batch in batches:
                ids, kept = [], []
                for wanted_id, s in zip(batch.column(0).to_pylist(), document_sets(batch.column(1), words)):
                    if len(s) and digest(s) == wanted_id:  # rows can agree in id and hash
                        ids.append(wanted_id)
                        kept.append(s.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(kept, pa.binary())], ["class_id", "members"])

        there = (self.docs.text_key == wanted["row.text_key"]) & self.docs.doc_id.eqNullSafe(wanted["row.doc_id"])
        texts = self.docs.join(wanted, there).select("wanted", "text")
        return stored(self.spark, texts.mapInArrow(read, "class_id binary, members binary").dropDuplicates(["class_id"]), "sets")

    def _linked(self, pairs: DataFrame, sets: DataFrame | None = None) -> DataFrame:
        """The pairs whose full sets reach the similarity."""
        parts = round(self.similarity * 1000)
        pairs = stored(self.spark, pairs, "pairs")
        if pairs.isEmpty():
            return pairs
        if sets is None:
            sets = self._sets(pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct())

        def confirm(batches):
            for batch in batches:
                good = []
                for a, b in zip(batch.column(2), batch.column(3)):
                    x, y = _numbers(a), _numbers(b)
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(1000 * both >= parts * (len(x) + len(y) - both))
                yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

        side = lambda x: sets.select(F.col("class_id").alias(x), F.col("members").alias(f"members_{x}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "members_a", "members_b")
        return stored(self.spark, both.mapInArrow(confirm, "a binary, b binary").distinct(), "linked")

    def members(self) -> DataFrame:
        """Per document: doc_id, n_shingles, component_id (the group's smallest doc_id) and whether it is that document."""
        of_class = self.classes.join(self.roots, self.classes.class_id == self.roots.node, "left").select(
            "class_id", "doc_id", F.coalesce("root", "class_id").alias("root")
        )
        least = of_class.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        merged = of_class.join(least, "root").select("class_id", "component_id")
        out = self.rows.join(merged, "class_id", "left")
        component = F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))

    def kept_classes(self) -> DataFrame:
        """(class_id, keeper): per component its smallest document and that document's class."""
        of_class = self.classes.join(self.roots, self.classes.class_id == self.roots.node, "left")
        first = of_class.groupBy(F.coalesce("root", "class_id").alias("root")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "class_id")).alias("k"))
        return first.select("k.class_id", F.col("k.doc_id").alias("keeper"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with its group: see :meth:`NearDuplicates.members`."""
    return NearDuplicates(docs, words, similarity).members()
