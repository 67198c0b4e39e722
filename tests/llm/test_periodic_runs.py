"""Periodic runs against a plain search, over texts made up for the test."""

import random

import pytest

from logmill.llm.periodic_runs import collapse_runs
from logmill.llm.queries import run_digests


def plain_runs(words, shortest=24, periods=3):
    found = {}
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(shortest, periods * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(4)
    out = [None, "", " \n ", "one", "a " * 23, "a " * 24, "A a " * 30, "ü é " * 50, "x y z " * 4000]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = [rng.choice("abcdefghijklmnopqrstuvwxyzABC") for _ in range(rng.randint(1, 40))]
            words += (part * rng.randint(1, 8))[: rng.randint(1, 250)]
        out.append("\t".join(words) + rng.choice(["", " ", "\n\n"]))
    return out


def test_runs_and_collapsed_texts(spark):
    rows = [(i, t, 9, "mine") for i, t in enumerate(texts())] + [(None, "b " * 30, None, None)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words long, start string").repartition(3)
    found = collapse_runs(df).collect()
    assert len(found) == len(rows) and set(df.columns) - {"text"} <= set(found[0].asDict())
    for r in found:
        words = (rows[r.doc_id][1] or "").replace("\n", " ").replace("\t", " ").split(" ") if r.doc_id is not None else ["b"] * 30
        words = [w for w in words if w]
        runs = plain_runs(words)
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digests_name_the_run_of_most_periods(spark):
    text = "a b c " * 9 + "q r " * 20 + "end " + "s t " * 20
    row = run_digests(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 27, 40, 2, 20000) and row[1][:6] == (2, 0, None, None, None, None)
    assert all(len(x) == 64 for r in row for x in r[6:])


def test_empty_table_and_short_limits(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(empty).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(empty, shortest=5)
