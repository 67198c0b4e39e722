"""The corpus operators over a folder of Parquet tables.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``conversations``, ``pages``, ``labels`` and ``embeddings``, and
reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import benchmark_leaks, conversations, language, metric_tree, near_duplicates, packing, periodic_runs, personal_data, repeated_passages, url_rules, vector_search
from logmill.llm.secrets import find_secrets
from logmill.session import prepare
from logmill.sources.files import read_table


def _digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end_at"])), ",")


def _span_digests(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per fixed kind, the hash of their spans, and all spans as text."""
    of_kind = lambda k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(of_kind, kinds), F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col(spans)).alias("spans"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format the best branch of each conversation, read it back, and digest what was read."""
    found = conversations.format_conversations(messages, branches=1, keep=("conv_id",))
    turns = conversations.read_turns(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: conversations.unescaped(s["text"])), "")
    read = found.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    prepare(spark)
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def nearest_whole_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the largest whole-number inner product with every fiftieth one, exactly."""
    prepare(spark)
    return metric_tree.nearest_whole_vectors(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each of ``docs`` (doc_id, text): their number, the one with most periods, and digests."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Ratios of word numbers below 2^26 are told apart in double precision.
    order = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Host, beginning of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; the label of a page is the one of the document with its number."""
    prepare(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("toxic") == 1).alias("bad"))
    return url_rules.judge_urls(pages, SITE_RULES, url_rules.mine_rules(pages.join(labels, "page_id")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    prepare(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    profiles = language.learn(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 1024 tokens, with a checksum of its ids."""
    prepare(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack_documents(read_table(spark, folder, "documents"), ranks)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents, word for word or with other numbers and names."""
    prepare(spark)
    return benchmark_leaks.leaked_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: assigned values, access key ids, hexadecimal strings and other random strings."""
    prepare(spark)
    return _span_digests(find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")), "secrets", ("assign", "access", "hex"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles and a similarity of 0.8."""
    prepare(spark)
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=2, similarity=0.8)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that several documents hold."""
    prepare(spark)
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: addresses, cards and phone numbers, and what weak labelers agree on."""
    prepare(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    return _span_digests(found, "spans", personal_data.BASE_KINDS)
