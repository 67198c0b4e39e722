"""Allow or block pages by their URL: given rules, and rules mined from labels.

A given rule names a host and the beginning of a path.  It fits the host and all
its subdomains; of several that fit, the longest decides.

Where none fits, mined rules do.  Frequent-pattern growth finds combinations of
URL tokens that labelled pages share, and how often such pages are bad.  A
combination blocks with enough support and confidence, unless a part of it
blocks as surely.  Tokens on too few bad pages can be in no rule and are left
out first; tokens that always occur together are mined as one, and each of them
can stand for it in a rule.  Rules are looked up in an inverted index by the tokens of
their narrowest choice, so a URL meets only rules that share one with it.  All other pages are
allowed.

The host of a URL is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
the end, with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end.  Both
are empty for a null URL or one without ``://``.  Rows are judged by their URL
alone; repeated and null ids are returned as they come.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.store import stored

#: Share of the labelled pages, number of pages, and share of bad ones among them that a rule needs.
SUPPORT, PAGES, CONFIDENCE = 0.001, 20, 0.8
BAD = "bad page"  # no URL token holds a space

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path."""
    words = lambda text, mark: F.transform(F.regexp_extract_all(text, F.lit(r"[^./\s_-]+"), F.lit(0)), lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(words(host, "host:"), words(F.lower(path), "path:")))


def _token_classes(pages: DataFrame, least: float) -> DataFrame:
    """Tokens on at least ``least`` bad pages; those that occur on the same pages are the ``members`` of one ``item``."""
    both = [F.bit_xor(F.xxhash64("tokens", "bad", F.lit(seed))).alias(f"pages{seed}") for seed in (1, 2)]
    tokens = pages.withColumn("token", F.explode("tokens")).groupBy("token").agg(F.sum(F.when(F.col("bad"), F.col("n"))).alias("n_bad"), *both)
    frequent = tokens.where(F.col("n_bad") >= least * (1 - 1e-9))
    return frequent.groupBy("pages1", "pages2").agg(F.min("token").alias("item"), F.collect_list("token").alias("members")).select("item", "members")


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules (choices, confidence) that mark bad pages, from rows of url and bad (boolean).

    A rule fits a URL that holds a token of each of its ``choices``.
    """
    pages = labelled.where("bad IS NOT NULL").select(url_tokens(*url_parts(F.coalesce("url", F.lit("")))).alias("tokens"), "bad")
    pages = stored(labelled.sparkSession, pages.groupBy("tokens", "bad").agg(F.count("*").alias("n")), "labelled_urls")
    total = pages.agg(F.sum("n")).first()[0] or 0
    least = min(1.0, max(support, PAGES / max(total, 1)))
    classes = stored(labelled.sparkSession, _token_classes(pages, least * total), "url_token_classes")
    item = classes.select("item", F.explode("members").alias("token"))
    kept = pages.select("tokens", F.explode("tokens").alias("token")).distinct().join(item, "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    items = F.when(F.col("bad"), F.concat(items, F.array(F.lit(BAD)))).otherwise(items)
    baskets = pages.join(kept, "tokens", "left").select(items.alias("items"), F.explode(F.sequence(F.lit(1), F.col("n")))).select("items")
    model = FPGrowth(minSupport=least, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    parts = found.select("tokens", "confidence", F.explode("tokens").alias("left_out")).select(
        "tokens", "confidence", F.array_remove("tokens", F.col("left_out")).alias("part")
    )
    shorter = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("as_sure"))
    needless = parts.join(shorter, "part").where("as_sure >= confidence").select("tokens").distinct()
    rules = found.join(needless, "tokens", "left_anti").select("tokens", "confidence", F.explode("tokens").alias("item"))
    choices = rules.join(classes, "item").groupBy("tokens", "confidence").agg(F.array_sort(F.collect_list(F.array_sort("members"))).alias("choices"))
    return choices.select("choices", "confidence")


def _given(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """host, path, rule and verdict of the URLs that a given rule fits."""
    table = urls.sparkSession.createDataFrame(rules, "rule_host string, rule_path string, given string")
    labels = F.split("host", r"\.", -1)
    most = max(host.count(".") + 1 for host, _, _ in rules)
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = urls.withColumn("rule_host", F.explode(ends)).join(table, "rule_host").where(F.startswith("path", F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule), rule.alias("rule"), "given"))
    return fitting.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.given")


def _mined(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """host and path of the URLs that a mined rule blocks."""
    narrowest = F.array_min(F.transform("choices", lambda c: F.struct(F.size(c), c.alias("tokens"))))["tokens"]
    index = rules.select(F.explode(narrowest).alias("token"), "choices")
    own = urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    met = own.withColumn("token", F.explode("tokens")).join(index, "token")
    return met.where(F.forall("choices", lambda c: F.arrays_overlap(c, "tokens"))).select("host", "path").distinct()


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict of each row of ``pages`` (page_id, url).

    ``rules`` are (host, beginning of the path, verdict); ``mined`` comes from
    :func:`mine_rules`.
    """
    host, path = url_parts(F.coalesce("url", F.lit("")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = parts.select("host", "path").distinct()
    judged = parts.join(_mined(urls, mined).withColumn("blocked", F.lit(True)), ["host", "path"], "left")
    if rules:
        judged = judged.join(_given(urls, rules), ["host", "path"], "left")
    else:
        judged = judged.withColumns({"rule": F.lit(None).cast("string"), "given": F.lit(None).cast("string")})
    own = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("given", own).alias("verdict"))
