"""Stretches of a text in which a few words repeat over and over.

A run is a stretch of consecutive words that has a period: words a period apart
are equal, no shorter period does, and no neighbouring word continues it.  Runs
count from a smallest length and a smallest number of periods on.

A run of period p holds a long range of places i where the word windows at i and
i + p agree.  So it is enough to look at a grid of places per period whose step
grows with the period: the grids of all periods together have about n log n
points.  Where the windows at a point agree, two longest common extensions give
the run's exact ends.

Extensions come from a difference cover: of every 31 places, six are sampled such
that any two places reach sampled ones after the same few words.  Only suffixes
at sampled places are sorted, in blocks of 31 words by prefix doubling; the
smallest common length between two of them in that order is a range minimum,
looked up in a sparse table.  The words before and after are compared one by one.

Words are runs of anything but ASCII white space and are told apart by 64-bit
hashes.  Documents are handled together in blocks, each text whole.  A null or
empty text has no runs.  Rows are independent, so repeated ids need no care.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmill.llm.store import schema_with
from logmill.llm.words import shingle_hashes, text_blocks, word_bounds, word_hashes

#: Members of the difference cover: every distance modulo 31 lies between two of them.
COVER = np.array([0, 1, 3, 8, 12, 18])
MODULUS = 31
#: Words in a row that must agree at a grid point.
PROBE = 8
#: Grid points looked at together; bounds the memory of a very long text.
TOGETHER = 1 << 21


def _shifts() -> np.ndarray:
    """How many words on two places, given modulo 31, are both sampled."""
    place = np.arange(MODULUS)
    sampled = np.isin(place, COVER)
    both = sampled[(place[:, None, None] + place) % MODULUS] & sampled[(place[None, :, None] + place) % MODULUS]
    return both.argmax(axis=2)


_SHIFTS = _shifts()


def _named(keys: np.ndarray) -> np.ndarray:
    """Numbers 0, 1, ... for the keys, in their order."""
    return np.unique(keys, return_inverse=True)[1].ravel()


class Extensions:
    """Longest common extensions of any two places of ``words`` (numbers from 0)."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1)]).astype(np.int32)
        places = [np.arange(r, self.size + MODULUS, MODULUS) for r in COVER]  # each chain ends with a block past the text
        chain = np.concatenate(places)
        ends = np.repeat(np.cumsum([len(p) for p in places]), [len(p) for p in places])
        self.index = np.zeros(self.size + MODULUS, np.int64)
        self.index[chain] = np.arange(len(chain))
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[chain])
        names = [_named(blocks.view(np.dtype((np.void, blocks.itemsize * MODULUS))).ravel())]
        reach, at = 1, np.arange(len(chain))
        while names[-1].max() < len(chain) - 1:  # until all sampled suffixes differ
            after = np.where(at + reach < ends, names[-1][np.minimum(at + reach, len(chain) - 1)] + 1, 0)
            # A chain that ended counts by its residue, so equal suffixes of different chains come apart.
            after = np.where(at + reach < ends, after + len(COVER), np.searchsorted(np.cumsum([len(p) for p in places]), at, "right"))
            names.append(_named(names[-1] * (len(chain) + len(COVER) + 1) + after))
            reach *= 2
        self.rank = names[-1]
        order = np.argsort(self.rank)
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(chain) - 1, np.int64)
        for k in range(len(names) - 2, -1, -1):  # blocks that neighbours in the order share
            inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
            same = inside & (names[k][np.minimum(left, len(chain) - 1)] == names[k][np.minimum(right, len(chain) - 1)])
            step = same.astype(np.int64) << k
            left, right, common = left + step, right + step, common + step
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``most``."""
        same, going, k = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
        while len(going):
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            k += 1
            same[going] = k
            going = going[most[going] > k]
        return same

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` < ``b`` on, up to the end."""
        left = self.size - b
        shift = np.minimum(_SHIFTS[a % MODULUS, b % MODULUS], left)
        out = self._compare(a, b, shift)
        on = np.flatnonzero((out == shift) & (shift < left))
        x, y = self.rank[self.index[a[on] + shift[on]]], self.rank[self.index[b[on] + shift[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            some = level == k
            blocks[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << k)])
        out[on] = np.minimum(out[on] + blocks * MODULUS, left[on])
        out[on] += self._compare(a[on] + out[on], b[on] + out[on], np.minimum(left[on] - out[on], MODULUS))
        return out


def _grid(first: np.ndarray, shortest: int, periods: int):
    """Grid points (place, period, text) of all texts; text i has the words first[i] to first[i + 1]."""
    lengths = np.diff(first)
    most = np.where(lengths >= shortest, lengths // periods, 0)
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    # A run has at least this many places whose word equals the one a period on.
    span = np.maximum((periods - 1) * period, shortest - period)
    step = np.maximum(span - PROBE + 1, 1)
    points = np.maximum(lengths[text] - period - PROBE, -1) // step + 1
    total = np.cumsum(points)
    lo = 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(total, (total[lo - 1] if lo else 0) + TOGETHER, "right")))
        some = np.repeat(np.arange(lo, hi), points[lo:hi])
        number = np.arange(len(some)) - np.repeat(total[lo:hi] - points[lo:hi] - (total[lo - 1] if lo else 0), points[lo:hi])
        yield first[text[some]] + number * step[some], period[some], text[some]
        lo = hi


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = 24, periods: int = 3) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period; ``first`` is where each text's words begin."""
    none = np.zeros((0, 4), np.int64)
    if len(words) < PROBE:
        return none
    windows = shingle_hashes(words, PROBE)
    hits = [np.stack(x, axis=1)[windows[x[0]] == windows[x[0] + x[1]]] for x in _grid(first, shortest, periods)]
    hits = np.concatenate(hits) if hits else np.zeros((0, 3), np.int64)
    if not len(hits):
        return none
    # Extensions are needed in texts with agreeing windows only; these are laid end to end.
    texts, text = np.unique(hits[:, 2], return_inverse=True)
    text, lengths = text.ravel(), np.diff(first)[texts]
    begins = np.cumsum(lengths) - lengths
    sequence = _named(words[np.repeat(first[texts] - begins, lengths) + np.arange(lengths.sum())])
    place, period = hits[:, 0] - first[hits[:, 2]] + begins[text], hits[:, 1]
    begin, end, size = begins[text], (begins + lengths)[text], len(sequence)
    ahead = np.minimum(Extensions(sequence).common(place, place + period), end - place - period)
    back = np.minimum(Extensions(sequence[::-1]).common(size - place - period, size - place), place - begin)
    runs = np.stack([texts[text], place - back - begin, back + period + ahead, period], axis=1)
    runs = runs[runs[:, 2] >= np.maximum(shortest, periods * period)]
    runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
    # The same stretch is found again with multiples of its period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def _joined(data: np.ndarray, rows: np.ndarray, ends: np.ndarray, starts: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    lengths = np.where(kept, ends - starts + 1, 0)  # each with a space after it
    out = np.full(int(lengths.sum()), 0x20, np.uint8)
    to = np.cumsum(lengths) - lengths
    change = np.zeros(len(data) + 1, np.int64)
    change[starts[kept]] += 1
    change[ends[kept]] -= 1
    inside = np.cumsum(change[:-1]) > 0
    word = np.repeat(np.flatnonzero(kept), (ends - starts)[kept])
    out[np.flatnonzero(inside) - starts[word] + to[word]] = data[inside]
    total = np.concatenate([[0], np.cumsum(lengths)])[first]
    texts = [out[lo : max(hi - 1, lo)].tobytes() for lo, hi in zip(total[:-1], total[1:])]
    return pa.array(texts, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, shortest: int = 24, periods: int = 3) -> DataFrame:
    """``docs`` without its text, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start (word number), length and period of every run of at
    least ``shortest`` words and ``periods`` periods, by start and period;
    ``periods`` is 3 or more.  ``collapsed`` is the text with only the first
    period of each run left, its words joined by single spaces.
    """
    if periods < 3 or shortest < 3 * PROBE:
        raise ValueError(f"runs have at least 3 periods and {3 * PROBE} words")

    def collapse(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            names = [n for k, n in enumerate(batch.schema.names) if k != at]
            counts, runs, texts = [np.zeros(0, int)], [np.zeros((0, 4), int)], [pa.array([], pa.string())]
            for row, data, rows in text_blocks(batch.column(at)):
                starts, ends, first = word_bounds(data, rows)
                found = find_runs(word_hashes(data, starts, ends, cased=True), first, shortest, periods)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, first[found[:, 0]] + found[:, 1] + found[:, 3], 1)
                np.add.at(change, first[found[:, 0]] + found[:, 1] + found[:, 2], -1)
                texts.append(_joined(data, rows, ends, starts, first, np.cumsum(change[:-1]) == 0))
                counts.append(np.diff(first))
                runs.append(found + [row, 0, 0, 0])
            every = np.concatenate(runs)
            fields = [pa.array(every[:, k]) for k in (1, 2, 3)]
            offsets = pa.array(np.searchsorted(every[:, 0], np.arange(batch.num_rows + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            new = [pa.array(np.concatenate(counts)), lists, pa.concat_arrays(texts)]
            yield pa.RecordBatch.from_arrays([*columns, *new], [*names, "n_words", "runs", "collapsed"])

    docs = docs.drop("n_words", "runs", "collapsed")
    more = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.mapInArrow(collapse, schema_with(docs, more, without=("text",)))
