"""Packing documents into training sequences of several context sizes.

Texts become token ids with a closing id.  Documents are routed by length: as
many windows of the largest context as they fill, and a rest that goes to the
smallest context it fits in.  Each context is packed from the largest down; the
gap a rest leaves in its window is filled with documents of shorter contexts,
whole ones while they fit and then a cut one, so windows come out full.  Only
the last window of a task can hold padding.

Windows are dealt to step groups so that every group of a task holds about the
same number of tokens and the same mix of contexts, and heavy attention (long
pieces) is spread over the groups.

Tasks pack the documents they read: nothing is shuffled, and memory is bounded
by ``POOL_TOKENS`` and the longest text.  A retried task gives the same
sequences.  A null text is an empty one: it has the closing id alone.  Repeated
ids are documents of their own.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 64 * 1024
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 20
#: Words kept with their ids before the memory starts anew.
REMEMBERED = 400_000

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class _Words(dict):
    """Ids of words with the space before them, as little-endian 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space next to a space is one token with it")
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids


class Encoder:
    """Byte-level BPE that remembers words.

    The vocabulary never merges across a single space between two other
    characters, so a text can be cut there and each part encoded once.
    """

    _single = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.words = _Words(self._encode)

    def _encode(self, text: str) -> bytes:
        ids = self.bpe.encode(text, allowed_special="all") if SPECIAL in text else self.bpe.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise ValueError
            return self._encode(first) + b"".join(map(self.words.__getitem__, rest))
        except ValueError:
            first, *rest = self._single.split(text)
            return self._encode(first) + b"".join([self._encode(" " + part) for part in rest])


class Piece(NamedTuple):
    """Consecutive ids of one document; ``row`` is the document's (doc_id, number of tokens)."""

    row: tuple
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.row, self.start, self.ids[: 4 * n]), Piece(self.row, self.start + n, self.ids[4 * n :])


def pack(pieces: list[Piece], contexts: tuple[int, ...] = CONTEXTS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows (context, pieces) and what is left over, less than the largest context."""
    tiers: dict[int, deque[Piece]] = {c: deque() for c in contexts}
    windows: list[tuple[int, list[Piece]]] = []

    def route(piece: Piece) -> None:
        while len(piece) >= contexts[0]:
            full, piece = piece.cut(contexts[0])
            windows.append((contexts[0], [full]))
        if len(piece):
            tiers[min(c for c in contexts if c >= len(piece))].append(piece)

    for p in pieces:
        route(p)
    for k, context in enumerate(contexts):
        while tiers[context]:
            window, gap = [tiers[context].popleft()], context
            gap -= len(window[0])
            while gap:
                whole = next((c for c in contexts[k + 1 :] if c <= gap and tiers[c]), None)
                source = whole or next((c for c in reversed(contexts) if tiers[c]), None)
                if source is None:
                    return windows, window
                piece = tiers[source].popleft()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    route(rest)
                window.append(piece)
                gap -= len(piece)
            windows.append((context, window))
    return windows, []


def steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """The step group of each window: every context is dealt back and forth, the heaviest windows first."""
    groups = max(1, round(sum(c for c, _ in windows) / step_tokens))
    order = sorted(range(len(windows)), key=lambda i: (-windows[i][0], -sum(len(p) ** 2 for p in windows[i][1]), i))
    out = [0] * len(windows)
    for turn, i in enumerate(order):
        lap, at = divmod(turn, groups)
        out[i] = groups - 1 - at if lap % 2 else at
    return out


def pack_documents(docs: DataFrame, ranks_path: str, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, end_id: int = 0) -> DataFrame:
    """Every piece of every document of ``docs`` (doc_id, text) with its place.

    Returns doc_id, doc_tokens (with the closing ``end_id``), start (ids of the
    document before the piece), length, ids (little-endian 32-bit), sequence_id,
    offset (in the sequence), context (its size) and step.
    ``ranks_path`` names the vocabulary's rank file on every executor.
    """
    closing = array("I", [end_id]).tobytes()
    names = ["doc_id", "doc_tokens", "start", "length", "ids", "sequence_id", "offset", "context", "step"]

    def rows(windows, first: int, first_step: int) -> pa.RecordBatch:
        out = []
        for i, ((context, pieces), step) in enumerate(zip(windows, steps(windows, step_tokens))):
            offset = 0
            for p in pieces:
                out.append((*p.row, p.start, len(p), p.ids, first + i, offset, context, first_step + step))
                offset += len(p)
        types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    def run(batches) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_path)
        first = first_step = TaskContext.get().partitionId() << 32
        pool, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + closing
                pool.append(Piece((doc_id, len(ids) // 4), 0, ids))
                held += len(ids) // 4
                if held >= POOL_TOKENS:
                    windows, pool = pack(pool, contexts)
                    held = sum(map(len, pool))
                    yield rows(windows, first, first_step)
                    first, first_step = first + len(windows), first_step + len(windows)
        windows, rest = pack(pool, contexts)
        if rest:
            windows.append((min(c for c in contexts if c >= sum(map(len, rest))), rest))
        if windows:
            yield rows(windows, first, first_step)

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names)
    )


def padding_share(packed: DataFrame) -> float:
    """Padding over all positions, each sequence counted at its context size."""
    from pyspark.sql import functions as F

    size = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.first("context").alias("context"))
    used, places = size.agg(F.sum("used"), F.sum("context")).first()
    return 1 - used / places if places else 0.0
