"""Near-duplicate groups and repeated passages against brute force; texts are made up for the tests."""

import random
import re
from collections import defaultdict

from logmill.llm.near_duplicates import near_duplicate_groups
from logmill.llm.repeated_passages import repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def edited(rng, base, n, vocabulary):
    out = list(base)
    for _ in range(n):
        out[rng.randrange(len(out))] = rng.choice(vocabulary)
    return " ".join(out)


def corpus(rng):
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=300)
    texts = [edited(rng, base, rng.choice([5, 14, 17, 20, 25]), vocabulary) for _ in range(250)]  # around the threshold
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(100)]
    return texts + texts[:20] + ["one", "ONE", "one two", "One\ttwo", None, None, "", " \n "]


def components(sets, ids):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [least[root(i)] for i in range(len(sets))]


def test_groups_are_those_of_all_pairs(spark):
    texts = corpus(random.Random(1))
    sets = [frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset(map(tuple, [w] if w else [])) for w in map(words, texts)]
    want = components(sets, range(len(texts)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = near_duplicate_groups(docs, words=2).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_passages_are_those_of_all_windows(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    shared = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 80, 200)]
    texts = []
    for i in range(120):
        own = lambda: rng.choices(vocabulary, k=rng.randint(0, 90))
        texts.append(" ".join(own() + shared[i % 5] + own()))
    texts += [" ".join(rng.choices(vocabulary, k=60) * 2), None, "", "short"]  # repeats itself only
    check_passages(spark, texts)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_of_edited_copies(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    bases = [rng.choices(vocabulary, k=240) for _ in range(10)]
    check_passages(spark, [edited(rng, bases[i % 10], rng.randint(3, 6), vocabulary) for i in range(200)])


def check_passages(spark, texts):
    windows = defaultdict(set)
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 49):
            windows[tuple(w[k : k + 50])].add(i)
    want = defaultdict(set)
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 49):
            if len(windows[tuple(w[k : k + 50])]) > 1:
                want[i].update(range(k, k + 50))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        assert r.other_doc_id != r.doc_id and r.n_words == r.end_word - r.first_word
        got[r.doc_id].update(range(r.first_word, r.end_word))
    assert got == want
