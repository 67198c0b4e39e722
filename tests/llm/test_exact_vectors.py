"""Exact vector searches against brute force, over small tables with odd rows made up for the test."""

import random

import numpy as np
import pytest

from logmill.llm import hard_negatives, metric_tree
from logmill.llm.hard_negatives import hilbert_keys, in_reach, mine_hard_negatives
from logmill.llm.metric_tree import build_page, nearest_whole_vectors, search_page
from logmill.llm.vector_blocks import entries

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block long"


def vectors(n=260, width=5, seed=3):
    """Clustered vectors with many copies, ties, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [round(x + rng.gauss(0, 0.1), 2) for x in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)]
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * width, 1), (2030, [float("inf")] * width, 1)]
    rows += [(2040, [0.0] * width, 1), (2050, [0.5] * width, None), (None, [0.5] * width, 1), (2060, [0.5], 1), (2070, [], 1), rows[7], rows[7]]
    return [(*r, "mine", 5) for r in rows]


def usable(rows):
    good = {r[0]: r for r in rows if r[0] is not None and r[1] and len(r[1]) == 5 and all(x is not None and np.isfinite(x) for x in r[1])}
    whole = np.array([np.floor(256 * np.array(r[1], np.float32).astype(float)) for r in good.values()]).astype(np.int64)
    return np.array(list(good)), whole, [r[2] for r in good.values()]


def test_nearest_whole_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 40)
    rows = vectors()
    ids, whole, _ = usable(rows)
    want = set()
    for i in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:4]
        want |= {(ids[i], k + 1, ids[j], scores[j]) for k, j in enumerate(order)}
    found = nearest_whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", k=4).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 30)
    monkeypatch.setattr(hard_negatives, "PER_TASK", 90)
    rows = vectors()
    ids, whole, labels = usable([r for r in rows if r[2] is not None])
    want = set()
    for i in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:3]:
            window = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:2]
            want |= {(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(window)}
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", positives=3, negatives=2).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) and want


@pytest.mark.parametrize("rows", [[], vectors()[:1]])
def test_tables_without_pairs_give_no_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_whole_vectors(df, "true").count() == 0
    assert mine_hard_negatives(df, "true").count() == 0


def test_pages_pass_over_far_nodes():
    rng = np.random.default_rng(5)
    data = np.floor(np.concatenate([rng.normal(c, 1, (50, 4)) for c in (0, 400, -400)]))
    order, page = build_page(data, data[0])
    page |= {"pivot": data[0]}
    far = data[order] @ np.array([1.0, 1, 1, 1]) < 0
    page["vectors"] = np.where(far[:, None], 1e5, page["vectors"])  # an inner product with one of these would come first
    query, place, score = search_page(page, order, np.array([[1.0, 1, 1, 1]]), np.array([-np.inf]), 3)
    assert score.tolist() == sorted((data @ np.ones(4)).tolist(), reverse=True)[:3] and not far[place].any()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(16)] * 3), -1).reshape(-1, 3)
    order = np.lexsort(hilbert_keys(cells).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_windows_give_their_largest_scores():
    rng = np.random.default_rng(7)
    scores = rng.integers(-50, 50, (20, 64)).astype(float)
    scores[:, ::9] = -np.inf  # of the anchor's own label
    row, best_score = np.repeat(np.arange(20), 3), rng.integers(-50, 60, (60, 1)).astype(float)
    for least in (0, 80):
        window, place = in_reach(scores, row, least * best_score, 100 * best_score, 4)
        for i in range(60):
            inside = [x for x in scores[row[i]] if least * best_score[i, 0] <= 100 * x <= 100 * best_score[i, 0]]
            assert sorted(scores[row[i], place[window == i]])[-4:] == sorted(inside)[-4:]


def test_windows_with_few_scores_are_not_partitioned(monkeypatch):
    monkeypatch.setattr(np, "partition", None)
    scores = np.arange(4096.0)[None]
    window, place = in_reach(scores, np.array([0, 0]), np.array([[10000.0], [409600.0]]), np.array([[12000.0], [500000.0]]), 5)
    assert window.tolist() == [0] * 21 and place.tolist() == [*range(100, 121)]


def test_entries_keep_their_smallest_ids_in_one_sort(spark):
    rows = [(9 - i, [1, 2], 0) for i in range(9)] + [(20, [1, 2], 1), (30, [1, 3], 0)]
    found = entries(spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>, label BIGINT"), 3, "vector", "label")
    assert sorted(map(tuple, found.collect())) == [([1, 2], 0, [1, 2, 3]), ([1, 2], 1, [20]), ([1, 3], 0, [30])]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
