"""Words of whole texts as 64-bit hashes, many documents at a time.

Text columns arrive as Arrow arrays; everything below works on their UTF-8
bytes with numpy, so no Python object is made for a word.  A word is a run of
bytes other than the six ASCII white-space characters; A-Z count as a-z unless
asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once: bounds the memory of the arrays below.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CASED = np.random.default_rng(20240303).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE = _CASED[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept between blocks."""

    up = _powers(_BASE, 2 * BLOCK_BYTES)
    down = _powers(_INVERSE, 2 * BLOCK_BYTES)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(_INVERSE, n)  # one very long text


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as (first row, bytes, row offsets into them).

    A null text has no bytes.  A block ends once it holds ``BLOCK_BYTES``; a
    longer text is a block of its own.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, everything[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_bounds(data: np.ndarray, rows: np.ndarray, word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and where each row's words begin.

    ``word`` tells which bytes belong to words; by default all but white space.
    """
    word = ~_SPACE[data] if word is None else word
    first = np.ones(len(data) + 1, bool)  # a row's first byte starts a word whatever precedes it
    first[1:-1] = ~word[:-1]
    first[rows] = True
    starts = np.flatnonzero(word & first[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~word[1:]
    last[rows[(rows > 0)] - 1] = True
    return starts, np.flatnonzero(word & last) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """One 64-bit hash per word, the same wherever the word stands; ``cased`` tells A-Z from a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED if cased else _BYTE)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words make one run of them all."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + words[i : len(words) - n + 1 + i] + np.uint64(n))
    return out
