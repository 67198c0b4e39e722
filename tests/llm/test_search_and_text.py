"""Corpus operators against brute force on small rows made up for the tests."""

import os
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from logmill.llm import benchmark_leaks, conversations, language, packing, personal_data, url_rules, vector_search
from logmill.llm.secrets import find_secrets


def text_rows(spark, texts, ids=None):
    return spark.createDataFrame(list(zip(ids or range(len(texts)), texts)), "doc_id long, text string")


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:140] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    wide, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for q, got in found.items():
        score = wide @ wide[q]
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        hits += len({i for i, _ in got} & set(best))
        assert len(got) == 10 and np.allclose([s for _, s in got], score[[i for i, _ in got]])
    assert hits / (10 * len(found)) >= 0.9


def test_vector_search_with_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(few, "vec_id = 0", k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.0)]
    assert vector_search.nearest_vectors(few.limit(0), "vec_id = 0").count() == 0


def test_reply_tree_ranks_branches_and_reads_back(spark):
    odd = r"<|end|> \ <\| <|turn|>"
    rows = [
        ("a", None, 1.0, "user", odd), ("b", "a", 5.0, "assistant", "good" + odd), ("c", "a", 1.0, "assistant", "bad"),
        ("d", "b", None, "user", None), ("x", "y", 1.0, "user", "circle"), ("y", "x", 1.0, "user", "circle"), ("z", "gone", 1.0, None, "\\"),
    ]
    tree = spark.createDataFrame(rows, "message_id string, parent_id string, score double, role string, text string")
    made = conversations.format_conversations(tree, branches=1).withColumn("turns", conversations.read_turns(F.col("formatted")))
    got = {r.branch_id: r for r in made.collect()}
    assert set(got) == {"d", "z"}
    assert [tuple(t) for t in got["d"].turns] == [("user", odd), ("assistant", "good" + odd), ("user", "")]
    assert "".join(s.text for s in got["d"].segments) == got["d"].formatted
    assert sum(s.learn for s in got["d"].segments) == 1
    assert {r.branch_id for r in conversations.format_conversations(tree).collect()} == {"c", "d", "z"}


def test_long_reply_chain(spark):
    chain = spark.range(300).selectExpr("id AS message_id", "CASE WHEN id > 0 THEN id - 1 END AS parent_id", "1D AS score", "'user' AS role", "string(id) AS text")
    (row,) = conversations.format_conversations(chain).select(conversations.read_turns(F.col("formatted"))["text"]).collect()
    assert row[0] == [str(i) for i in range(300)]


def test_url_rules(spark):
    urls = ["http://A.example.com/en/1", "http://b.org/x?y", "no url", None, "x://example.com", "http://a1.cheap.org/pills/9#f"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [(f"http://a{i % 7}.{'cheap' if i % 3 == 0 else 'good'}.org/{'pills' if i % 2 else 'news'}/{i}", i % 6 == 3) for i in range(1200)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    assert [r.choices for r in mined.collect()] == [[["host:cheap"], ["path:pills"]]]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block")]
    got = [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, mined).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("b.org", "/x", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("example.com", "", None, "allow"), ("a1.cheap.org", "/pills/9", None, "block"),
    ]


def test_url_rules_from_late_words(spark):
    slug = "a-long-title-of-many-words-that-all-pages-here-share-before-it-says"
    labelled = [(f"http://www.site.org/{slug}-{'cheap-pills' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(600)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    assert [r.choices for r in mined.collect()] == [[["path:cheap", "path:pills"]]]
    pages = spark.createDataFrame([(0, "http://x.org/pills"), (1, "http://x.org/cheap/1"), (2, "http://x.org/news")], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, [], mined).orderBy("page_id").collect()] == ["block", "block", "allow"]


def test_url_rules_of_many_interchangeable_words(spark):
    """Three groups of 40 words that always come together stay one rule, not one for each of 64,000 choices."""
    groups = ["/".join(f"{g}{i}" for i in range(40)) for g in "abc"]
    labelled = [("http://s.org/" + "/".join(g for k, g in enumerate(groups) if (i >> k) & 1) + f"/{i}", i % 8 == 7) for i in range(1600)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    assert [[len(c) for c in r.choices] for r in mined.collect()] == [[40, 40, 40]]


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeé", "bb": "acdefß", "cc": "mnopqr"}
    rows = [(i, prose(rng, 60, letters[k]), k, None) for i, k in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = language.learn(docs.where("doc_id < 60"))
    got = language.identify(docs.where("doc_id >= 60"), profiles).collect()
    assert len(got) == 60 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = language.identify(text_rows(spark, [None, "", "12 !?", "𠀀"]), profiles).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert language.identify(text_rows(spark, ["abc"]), language.learn(docs.limit(0))).first().lang_pred == "und"


def test_packing_keeps_every_id_and_pads_little(spark):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    texts = [prose(rng, rng.randint(0, 900)) for _ in range(60)] + [None, "", "a  b \n c", "é <|endoftext|> x ", "x" * 5000]
    packed = packing.pack_documents(text_rows(spark, texts).coalesce(2), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pieces = packed.toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        mine = pieces[pieces.doc_id == i].sort_values("start")
        assert b"".join(mine.ids) == np.array(ids, "<u4").tobytes() and set(mine.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= sequence.context.iloc[0] <= 1024
    assert packing.padding_share(packed) < 0.05
    assert packing.pack_documents(text_rows(spark, []), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_leaked_questions(spark):
    question = "If Tom buys 5 apples for 3 dollars and gives 5 apples to Ann, how many apples does Tom have left?"
    other = question.replace("Tom", "Bob").replace("5", "7").replace("3", "2.50")
    mixed = question.replace("5", "7", 1)  # one slot with two values, but 15 words in a row are unchanged
    docs = text_rows(spark, ["so " + question, "Well. " + other, mixed, "clean text of its own with more than eight words", None, "", question])
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in benchmark_leaks.leaked_questions(docs, items).collect()}
    assert got == {(0, 1, True), (1, 1, False), (2, 1, False), (6, 1, True)}
    assert benchmark_leaks.leaked_questions(docs, items.limit(0)).count() == 0


def test_leaked_questions_with_uneven_changes(spark):
    question = "If Tom buys 3 apples and 4 pears, then eats 3 apples and 4 pears today."
    long = question + " Then Ann comes and takes 3 of them home."
    equal = question.replace("3", "5").replace("4", "5")
    uneven = "If Bob buys 5 apples and 6 pears, then eats 7 apples and 8 pears today."
    partly = long.replace("3", "5", 2).replace("4", "6")
    docs = text_rows(spark, [equal, uneven, partly])
    items = spark.createDataFrame([(1, question), (2, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_questions(docs, items).collect()}
    assert got == {(0, 1), (0, 2), (2, 1), (2, 2)}


def test_leaked_questions_of_numbers_and_names(spark):
    questions = [
        "What is 12 + 7 - 3 * 4 + 9 / 3",
        "Wie viele Birnen hat Tom, wenn Anna Schmidt 5 Birnen und Bernd Maier 3 Kirschen kauft?",
        "What is the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 23?",
        "1 1 2 3 5 8 13 21 34 55 89 144 233 377",
        "WHO WROTE THE BOOK ABOUT THE WHALE AND THE CAPTAIN OF THE SHIP",
    ]
    changed = [
        "What is 5 + 6 - 2 * 8 + 1 / 2",
        "Wie viele Birnen hat Jim, wenn Clara Schulz 6 Birnen und Dieter Krause 4 Kirschen kauft?",
        "What is the mean of 4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24?",
        "2 4 6 8 10 12 14 16 18 20 22 24 26 28",  # no word tells that this is the same question
        "WHO CAN SAY WHAT THIS MEANS TO ALL PEOPLE THAT LIVE HERE TODAY",
    ]
    docs = text_rows(spark, ["so, " + q for q in questions] + ["so, " + q for q in changed])
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in benchmark_leaks.leaked_questions(docs, items).collect()}
    assert got == {(i, i, True) for i in range(5)} | {(5 + i, i, False) for i in range(3)}


def test_leaked_questions_in_any_case(spark):
    question = "Yesterday Tom met Ann and Bob in Paris, where Émile sold 5 Äpfel for 3 dollars; what did each of them pay?"
    docs = text_rows(spark, ["SO " + question.upper(), question.lower(), question.upper().replace("5", "8"), question])
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {(r.doc_id, r.exact) for r in benchmark_leaks.leaked_questions(docs, items).collect()} == {(0, True), (1, True), (2, False), (3, True)}


def test_secrets_match_plain_patterns(spark):
    patterns = [
        ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    rng = random.Random(5)
    parts = ["token", "=", ": ", "secret", "passWord", "api_key", '"', " ", "abc", "AKIA", "ABCDEF0123456789", "deadbeef01", "é", "-", "\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(500)] + [None]  # made-up credentials
    for row in find_secrets(text_rows(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        want = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(patterns) for m in p.finditer(text) if len(m[g]) >= least]
        assert [(s.start, s["rank"], s.end_at) for s in row.secrets if s.kind != "entropy"] == sorted(want)


def test_secrets_by_entropy(spark):
    texts = ["key q7Zr+9Lm2XvB4kTn8Wc1Yd6H end", "id 123e4567-e89b-12d3-a456-426614174000", "zzzzzzzzzzzzzzzz1111zzzzzzzzzz", "averyveryverylongordinaryword"]  # made up
    got = find_secrets(text_rows(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end_at) for s in r.secrets] for r in got] == [[("entropy", 4, 28)], [], [], []]


def test_personal_data_matches_plain_patterns():
    patterns = [
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    holds = [
        lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and personal_data._luhn(digits(m)), lambda m: 10 <= len(digits(m)) <= 15,
    ]
    rng = random.Random(6)
    parts = ["a", "b1", "@", ".", "1", "25", "255", " ", "-", "+", "(", "é", "_", "4111111111111111", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 24)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in p.finditer(text) if holds[k](m))
        assert personal_data.base_spans(text) == want, text


def test_personal_data_learns_more_kinds(spark):
    rng = random.Random(7)
    known = [f"{prose(rng, 5)} phone +49 30 {rng.randint(10**6, 10**7 - 1)} mail u{i}@mail.example.com" for i in range(200)]  # made up
    texts = known + ["call (415) 555-2671 now", "order no 415-555-2671x", None, ""]
    docs = text_rows(spark, texts)
    classifier = personal_data.learn_spans(docs)
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, classifier).collect()}
    assert got[0] == ["phone", "email"] and got[200] == ["national"] and got[201] == got[202] == got[203] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, classifier).collect()}
    assert clean[200] == "call [NATIONAL] now" and clean[202] is None and clean[0].endswith("[PHONE] mail [EMAIL]")
    assert personal_data.find_personal_data(docs.limit(0), personal_data.learn_spans(docs.limit(0))).count() == 0


def test_secrets_in_very_long_runs(spark):
    rng = random.Random(2)
    hashes = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(3000)]
    blob = "".join(rng.choices("ABCDEFGHIJabcdefghij0123456789+", k=300_000))
    texts = ["a/" * 100_000 + "a1", " ".join(hashes), "token=abcdefgh " * 3000, blob, "key " + blob[:40] + "password=" + blob[:9]]
    found = [r.secrets for r in find_secrets(text_rows(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == [] and [(s.start, s.end_at) for s in found[1]] == [(33 * i, 33 * i + 32) for i in range(3000)]
    assert {s.kind for s in found[2]} == {"assign"} and [s.start for s in found[2]] == [15 * i for i in range(3000)]
    assert [(s.kind, s.start, s.end_at) for s in found[3]] == [("entropy", 0, 300_000)]
    assert [(s.kind, s.start, s.end_at) for s in found[4]] == [("assign", 44, 62)]
