"""Corpus operators on random rows, made up for the tests, against plain Python that tries everything."""

import hashlib
import random

from logmill.llm import benchmark_leaks, url_rules
from logmill.llm.queries import SITE_RULES, conversation_digests


def test_best_branch_of_random_reply_trees(spark):
    rng, rows, want = random.Random(11), [], {}
    pieces = ["<|end|>", "<|turn|>", "\\", "<\\|", "ok ", "é\n", ""]
    for conv in range(25):
        first = conv * 100
        tree = {}
        for i in range(first, first + rng.randint(1, 14)):
            parent = rng.randrange(first, i) if i > first else None
            role, text = rng.choice(["user", "assistant", None]), rng.choice([None, "".join(rng.choices(pieces, k=4))])
            tree[i] = (parent, rng.randint(0, 5), role, text)
            rows.append((conv, i, parent, float(tree[i][1]), role, text))
        paths = []
        for end in tree.keys() - {parent for parent, *_ in tree.values()}:
            path, at = [], end
            while at is not None:
                path, at = [tree[at], *path], tree[at][0]
            paths.append((-sum(m[1] for m in path) / len(path), -len(path), end, path))
        turns = [(role or "", text or "") for _, _, role, text in min(paths)[3]]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned))
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double, role string, text string")
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(messages).collect()} == want


def test_copied_runs_of_words(spark):
    """Only copies of 13 and more words in a row are leaks, and each is found at its place."""
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=9)) for _ in range(n)]
    items = [words(rng.randint(20, 40)) for _ in range(12)]
    docs, want = [], set()
    for doc in range(150):
        item, n, before = rng.randrange(12), rng.randint(8, 18), words(rng.randint(0, 30))
        at = rng.randint(0, len(items[item]) - n)
        docs.append((doc, " ".join(before + items[item][at : at + n] + words(5))))
        if n >= 13:
            want.add((doc, item, len(before) - at, n - 7, True))
    questions = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks.leaked_questions(spark.createDataFrame(docs, "doc_id long, text string"), questions)
    assert {(r.doc_id, r.item_id, r.first_word, r.windows, r.exact) for r in found.collect()} == want


def test_given_rules_on_random_urls(spark):
    rng = random.Random(13)
    parts = ["www.", "example", ".com", ".net", "/en/", "/es/", "/fr/", "/", "?", "#", "COM", "x", "://", "."]
    urls = ["http://" * rng.randint(0, 1) + "".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(1500)]
    urls += [f"http://{h}{p}" for h in ("www.example.com", "a.example.com", "example.com", "badexample.com", "a.net", "net") for p in ("/en/1", "/es/", "/en", "")]

    def judged(url):
        rest = url.partition("://")[2]
        cut = lambda text, marks: min([text.index(m) for m in marks if m in text], default=len(text))
        host, after = rest[: cut(rest, "/?#")], rest[cut(rest, "/?#") :]
        path = after[: cut(after, "?#")]
        host = host.lower()
        fit = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "choices array<array<string>>, confidence double")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, SITE_RULES, none).collect()}
    assert got == {i: judged(url) for i, url in enumerate(urls)}
