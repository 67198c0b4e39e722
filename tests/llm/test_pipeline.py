"""The corpus pipeline over a small table with odd rows, made up for the test."""

import random

from corpus_pipeline import STAGES, keep_known_languages, run


def test_documents_without_any_language_stay(spark, scratch):
    rows = [(1, "some words", None), (2, "ünï", None), (3, "12 !?", None), (4, None, None), (5, "語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, scratch).collect()} == {1, 2, 5}


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    question, copied = prose(30), prose(80)
    texts = [prose(80) for _ in range(20)] + [copied, copied, copied + " end", prose(20) + " " + question + " " + prose(20), "123", None, "mail a@b.example.com"]
    rows = [(i, t, "aa" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(50), None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert set(found) == {*range(21), 26, None} and found[26] == "mail [EMAIL]" and found[0] == texts[0]
    assert kept.count() == 23
    # Columns named like those the stages work with come back as they were.
    more = docs.selectExpr("*", "doc_id AS n", "'x' AS score", "doc_id + 1 AS row_key", "'c' AS class_id", "array(1) AS rest", "1 AS `a b`")
    kept = more
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, scratch)
    for r in kept.collect():
        after = None if r.doc_id is None else r.doc_id + 1
        assert (r.n, r.score, r.row_key, r.class_id, r.rest, r["a b"]) == (r.doc_id, "x", after, "c", [1], 1)
    assert {r.doc_id for r in run(spark, scratch).select("doc_id").distinct().collect()} == set(found)
