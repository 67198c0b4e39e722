"""Passwords, keys and other secrets in texts, found with built-in Spark functions.

Three fixed kinds are always reported: values assigned to names like
``password`` or ``api_key``, access key ids, and long hexadecimal strings.  On
top of them every long run of key characters is a candidate.  A window of
``WINDOW`` characters slides over it; the counts of the characters in the window
are updated with the one that enters and the one that leaves, and give the
window's Shannon entropy.  A candidate is reported as ``entropy`` when a window
reaches the threshold of its character class, it mixes letters and digits, no
pattern of the allow-list fits it, it holds no fixed kind, and it is no part of an
assignment to one of the names.

Positions count code points; ends are exclusive.  A null text is an empty one.
Each row is judged by its text alone, so repeated ids need no care.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of key characters; access key ids and long hexadecimal strings lie inside them.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
WINDOW = 20
#: Pieces of a text whose places are summed up together.
TOGETHER = 256
#: Character classes of a whole candidate and the bits a window must reach; 20 characters hold 4.32 at most.
CLASSES = ((r"^(?:[0-9a-f-]+|[0-9A-F-]+)$", 2.9), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
#: Strings that look random and are no secrets: UUIDs, dates and times, paths of words, documentation samples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9T_-]*$",
    r"^/?(?=[A-Za-z])(?:[A-Za-z]++[/_=-]++)*+[A-Za-z]*+[0-9]{0,4}$",  # possessive: such repeats need no stack
    r"(?i)example|x{6}|0123456789|abcdefgh",
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def pieces(text: Column, pattern: str) -> Column:
    """``text`` cut at the matches of ``pattern``: array<struct<at, before, part>>.

    ``at`` is the place of the text ``before`` the match ``part``; the last piece
    has no part.  Places are sums of lengths, made for a block of pieces at a time,
    as a list that grows by one piece is copied each time.
    """
    cut = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda b, p: F.struct(b.alias("before"), p.alias("part")))
    length = lambda x: F.length(x["before"]) + F.coalesce(F.length(x["part"]), F.lit(0))
    number = F.lit(0).cast("bigint")

    def starts(lengths: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("found"))
        add = lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["found"], F.array(s["at"])).alias("found"))
        return F.aggregate(lengths, start, add, lambda s: s["found"])

    def located(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, number, lambda s, x: s + length(x)))
        place = lambda b, first: F.zip_with(b, starts(F.transform(b, length), first), lambda x, at: F.struct(at.alias("at"), x["before"].alias("before"), x["part"].alias("part")))
        return F.flatten(F.zip_with(blocks, starts(totals, number), place))

    last = lambda c: F.floor((F.size(c) - 1) / TOGETHER).cast("int")
    in_blocks = lambda c: F.transform(F.sequence(F.lit(0), last(c)), lambda b: F.slice(c, b * TOGETHER + 1, TOGETHER))
    return _with(_with(cut, in_blocks), located)


def matches(found: Column) -> Column:
    """The matches among :func:`pieces` as array<struct<start, part>>."""
    some = F.filter(found, lambda x: x["part"].isNotNull())
    return F.transform(some, lambda x: F.struct((x["at"] + F.length(x["before"])).alias("start"), x["part"].alias("part")))


def reaches_entropy(text: Column, bits: Column) -> Column:
    """Whether some ``WINDOW`` characters in a row of ``text`` have an entropy of at least ``bits``."""

    def largest(chars: Column, alphabet: Column) -> Column:
        start = F.struct(F.transform(alphabet, lambda a: F.lit(0)).alias("counts"), F.lit(0.0).alias("most"))

        def slide(state: Column, i: Column) -> Column:
            enters, leaves = F.get(chars, i), F.get(chars, i - WINDOW)
            change = lambda a: (a == enters).cast("int") - F.coalesce((a == leaves).cast("int"), F.lit(0))
            return F.zip_with(alphabet, state["counts"], lambda a, n: n + change(a))

        def measure(state: Column, counts: Column, i: Column) -> Column:
            weight = F.aggregate(counts, F.lit(0.0), lambda s, n: s + F.when(n > 1, n * F.log2(n)).otherwise(0.0))
            found = F.when(i >= WINDOW - 1, F.log2(F.lit(WINDOW)) - weight / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), F.greatest(state["most"], found).alias("most"))

        step = lambda s, i: F.when(s["most"] >= bits, s).otherwise(measure(s, slide(s, i), i))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["most"])

    return _with(F.split(text, "(?!^)(?!$)", -1), lambda chars: _with(F.array_distinct(chars), lambda alphabet: largest(chars, alphabet))) >= bits


def _random(text: Column) -> Column:
    """Whether a candidate looks like a secret; the cheap conditions come first."""
    needed = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        needed = F.when(text.rlike(pattern), F.lit(bits)).otherwise(needed)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, reaches_entropy(text, needed)).otherwise(False)


def _span(kind: str, start: Column, part: Column) -> Column:
    return F.struct(
        start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(part)).alias("end_at"), F.lit(kind).alias("kind")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``secrets``: start, rank, end_at and kind of each span in order of start and kind."""
    text = F.coalesce("text", F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "secrets")]
    found = docs.select(*rest, pieces(text, ASSIGN).alias("__pieces"), matches(pieces(text, RUN)).alias("__runs"))

    def inside(kind: str, pattern: str) -> Column:
        some = F.filter("__runs", lambda run: run["part"].rlike(pattern))
        each = lambda run: F.transform(matches(pieces(run["part"], pattern)), lambda m: _span(kind, run["start"] + m["start"], m["part"]))
        return F.flatten(F.transform(some, each))

    def free(piece: Column) -> Column:
        """Random runs between assignments; one that reaches the next assignment goes on there."""
        good = lambda r: (piece["part"].isNull() | (r["start"] + F.length(r["part"]) < F.length(piece["before"]))) & ~r["part"].rlike(f"{ACCESS}|{HEX}")
        runs = F.filter(matches(pieces(piece["before"], RUN)), lambda r: F.when(good(r), _random(r["part"])).otherwise(False))
        return F.transform(runs, lambda r: _span("entropy", piece["at"] + r["start"], r["part"]))

    long_enough = F.filter(matches(F.col("__pieces")), lambda m: F.length(F.regexp_extract(m["part"], ASSIGN, 1)) >= 6)
    assigned = F.transform(long_enough, lambda m: _span("assign", m["start"], m["part"]))
    more = F.when(F.size("__runs") > 0, F.flatten(F.transform("__pieces", free)))
    spans = F.concat(assigned, inside("access", ACCESS), inside("hex", HEX))
    return found.select(*rest, F.array_sort(F.concat(spans, F.coalesce(more, F.slice(spans, 1, 0)))).alias("secrets"))
