"""Personal data in texts: fixed patterns, and further spans that weak labelers agree on.

E-mail and IP addresses, payment cards and international phone numbers are
found by pattern and always reported.  Looser patterns propose candidates:
national phone numbers, social security numbers, bank accounts, names with a
title and spelled-out e-mail addresses.  For every candidate five labelers vote
yes, no or not at all: the strict pattern, a checksum or number rule, the words
before it, a gazetteer, and what touches it.

No labels are needed.  All candidates of all documents are counted by votes
and shape, a table of bounded size.  Expectation-maximisation estimates from it
how reliable each labeler is and how likely each row of votes is personal
data.  A logistic span classifier is trained on these likelihoods, and decides
on the candidates.

Positions count code points; ends are exclusive.  Null and empty texts have no
spans.  Each row is judged by its text alone, so repeated ids need no care.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("national", "ssn", "iban", "person", "spelled")
KINDS = BASE_KINDS + MORE_KINDS
LABELERS = 5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Stretches that can hold anything made of digits: the patterns for those run only there.
_NUMERIC = re.compile(r"[0-9(+][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "national": re.compile(r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "ssn": re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Z0-9])"),
    "person": re.compile(r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señora?)\.? [^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?"),
    "spelled": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{1,63})+", re.I),
}
_FOR = re.compile(r"(?:phone|tel|call|fax|mobile|mail|contact|write|ssn|social security|iban|account|card|address|name|signed)\W*(?:\w+\W+)?$", re.I)
_AGAINST = re.compile(r"(?:isbn|issn|order|invoice|version|item|serial|model|part|ref|figure|table|build)\W*(?:no\W*|number\W*|id\W*)?$", re.I)
#: Common given names, country codes of bank accounts, and endings of mail domains.
_NAMES = set(
    """Anna Maria Michael Thomas Peter Daniel David John James Mary Robert Linda Susan Sarah Karen Laura Paul Mark Jean Pierre Marie Claire
    Sophie Hans Klaus Petra Sabine Jürgen Carlos José Juan Carmen Luis Pablo Elena Emma Lucas Leon Julia""".split()
)
_COUNTRIES = set("AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE SK".split())
_ENDINGS = set("com org net edu gov de fr es uk eu io".split())


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @ outwards in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def numeric_parts(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _NUMERIC.finditer(text)]


def base_spans(text: str, numeric: list[tuple[int, int]] | None = None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the four fixed kinds, sorted."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for part in numeric_parts(text) if numeric is None else numeric:
        for m in _IP.finditer(text, *part):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, *part):
            if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, *part):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _rule(kind: str, span: str) -> int:
    """Vote of the checksum or number rule."""
    digits = "".join(c for c in span if c.isdigit())
    if kind == "card":
        return 1
    if kind == "iban":
        packed = span.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1 else -1
    if kind == "ssn":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    if kind == "national":
        return 1 if digits[0] > "1" and digits[3] > "1" else -1
    if kind in ("phone", "ip"):
        return 1 if len(set(digits)) > 2 else -1
    return 0


def _listed(kind: str, span: str) -> int:
    """Vote of the gazetteer."""
    if kind == "person":
        return 1 if _NAMES & set(span.split()) else 0
    if kind == "iban":
        return 1 if span[:2] in _COUNTRIES else -1
    if kind in ("email", "spelled"):
        return 1 if re.split(r"\W+", span.strip(")]"))[-1].lower() in _ENDINGS else 0
    return 0


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """Base spans, and every candidate as (start, kind number, end, code of its votes and shape)."""
    numeric = numeric_parts(text)
    base = base_spans(text, numeric)
    proposed = list(base)
    for number, kind in enumerate(MORE_KINDS, len(BASE_KINDS)):
        if kind == "spelled" and not ("at)" in text or "at]" in text or "AT)" in text or "AT]" in text):
            continue
        for part in numeric if kind in ("national", "ssn") else [(0, len(text))]:
            proposed += [(m.start(), number, m.end()) for m in _LOOSE[kind].finditer(text, *part) if not (m[0][0].isalpha() and text[m.start() - 1 : m.start()].isalnum())]
    out = []
    for start, number, end in proposed:
        if number >= len(BASE_KINDS) and any(s < end and start < e for s, _, e in _near(base, start, end)):
            continue
        kind, span, before = KINDS[number], text[start:end], text[max(0, start - 30) : start]
        touching = (before[-1:].isalnum() or before[-1:] in ("-", "/", "_")) or text[end : end + 1].isalnum()
        votes = (
            1 if number < len(BASE_KINDS) else 0,
            _rule(kind, span),
            1 if _FOR.search(before) else -1 if _AGAINST.search(before) else 0,
            _listed(kind, span),
            -1 if touching else 0,
        )
        code = number
        for v in votes:
            code = code * 3 + v + 1
        out.append((start, number, end, code * 4 + min(3, (end - start) // 12)))
    return base, out


def _near(base: list[tuple[int, int, int]], start: int, end: int) -> list[tuple[int, int, int]]:
    """The base spans that can overlap a candidate; ``base`` is sorted by start."""
    lo, hi = 0, len(base)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (mid + 1, hi) if base[mid][0] < end else (lo, mid)
    return base[max(0, lo - 4) : lo]  # each kind overlaps itself nowhere, so four spans reach back far enough


def _unpack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind numbers, votes (0 no, 1 none, 2 yes) and length classes of candidate codes."""
    rest, size = np.divmod(codes, 4)
    votes = np.zeros((len(codes), LABELERS), int)
    for i in reversed(range(LABELERS)):
        rest, votes[:, i] = np.divmod(rest, 3)
    return rest, votes, size


def _features(codes: np.ndarray) -> np.ndarray:
    kinds, votes, size = _unpack(codes)
    return np.hstack([np.ones((len(codes), 1)), np.eye(len(KINDS))[kinds], np.eye(3)[votes].reshape(len(codes), 3 * LABELERS), np.eye(4)[size]])


#: What is assumed of a labeler before any text is seen: votes no, none, yes on other text and on personal data.
_ASSUMED = 5 * np.array([[0.5, 0.4, 0.1], [0.1, 0.4, 0.5]])[:, None, :]


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over rows of votes.

    Matches of the strict patterns, the first labeler's yes, are personal data
    by definition and anchor the estimate.  Returns the probability of each row to be personal data, and of each vote
    given the truth (2 x labelers x votes).
    """
    strict = votes[:, 0] == 2
    belief = np.where(strict, 1.0, 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1))))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - belief), counts * belief])
        chance = np.stack([(weights[:, :, None] * (votes == v)).sum(axis=1) for v in range(3)], axis=2) + _ASSUMED
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.log(prior)[:, None] + np.log(chance[:, np.arange(1, LABELERS), votes[:, 1:]]).sum(axis=2)
        belief = np.where(strict, 1.0, 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50))))
    return belief, chance


@dataclass
class SpanClassifier:
    """Weights of the logistic span classifier, and the reliabilities it was trained with."""

    weights: np.ndarray
    votes: np.ndarray

    def accepts(self, codes: list[int]) -> np.ndarray:
        return _features(np.array(codes, int)) @ self.weights > 0

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All spans of a text as (start, kind number, end), sorted."""
        base, proposed = candidates(text)
        more = [c for c in proposed if c[1] >= len(BASE_KINDS)]
        if more:
            base = sorted([*base, *(c[:3] for c, good in zip(more, self.accepts([c[3] for c in more])) if good)])
        return base


def learn_spans(docs: DataFrame) -> SpanClassifier:
    """Labeler reliabilities and span classifier from all candidates of all texts."""

    def count(batches):
        for batch in batches:
            codes = np.array([c[3] for t in batch.column(0).to_pylist() if t for c in candidates(t)[1]], np.int64)
            values, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["code", "n"])

    # At most kinds x votes x lengths rows: 9 * 3**5 * 4.
    table = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toPandas()
    codes, counts = table.code.to_numpy(int), table.n.to_numpy(float)
    belief, chance = reliabilities(_unpack(codes)[1], counts)
    x, weights = _features(codes), np.zeros(_features(np.zeros(1, int)).shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(30):  # Newton steps of a ridge-penalised fit to the likelihoods
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - belief)) + 1e-3 * weights
        curve = (x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return SpanClassifier(weights, chance)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` without its text, with ``spans``: kind, start and end_at of each span in order of start and kind."""
    rest = [f for f in docs.schema if f.name not in ("text", "spans")]

    def find(batches):
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": s, "end_at": e} for s, k, e in classifier.spans(t)] if t else []
                for t in batch.column(0).to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end_at", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(rows, kind)], [*batch.schema.names[1:], "spans"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    schema = ", ".join([*fields, "spans array<struct<kind: string, start: bigint, end_at: bigint>>"])
    return docs.select("text", *[F.col(f"`{f.name}`") for f in rest]).mapInArrow(find, schema)


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, overlapping ones by the first's."""

    def clean(text: str) -> str:
        parts, done = [], 0
        for start, kind, end in classifier.spans(text):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def rewrite(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(t) if t else t for t in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(rewrite, docs.schema)
