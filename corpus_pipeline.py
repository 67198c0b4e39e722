"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder
of tables, and returns a DataFrame that is written as Parquet and read again for
the next one.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm import benchmark_leaks, language, near_duplicates, packing, personal_data
from logmill.llm.store import stored
from logmill.session import prepare
from logmill.sources.files import read_table


def _set_apart(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` of ``docs``, and all others as ``rest``, so that a stage's own columns clash with none."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, F.struct(*rest, F.lit(0).alias("_")).alias("rest"))


def _restored(kept: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """The original ``columns`` of documents that :func:`_set_apart` took apart."""
    return kept.select(*[F.col(c) if c in own else F.col("rest").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told; fill in ``lang`` where it is null.

    Where no document has a language, none can be learned, and ``lang`` stays null.
    """
    profiles = language.learn(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(_set_apart(docs, "text", "lang"), profiles).where(F.col("lang_pred") != language.UNKNOWN)
    return _restored(judged.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns, "text", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all texts without words."""
    groups = near_duplicates.NearDuplicates(docs, words=5, similarity=0.8)
    keepers = groups.kept_classes().withColumnRenamed("class_id", "keeper_class")
    classed = near_duplicates.with_class(_set_apart(docs, "doc_id", "text"), words=5)
    kept = classed.join(keepers, (F.col("class_id") == F.col("keeper_class")) & F.col("doc_id").eqNullSafe(F.col("keeper")))
    first = Window.partitionBy("class_id", "doc_id").orderBy("text")  # more than one row only where a document is repeated
    one = kept.withColumn("n", F.row_number().over(first)).where("n = 1").select(*classed.columns)
    return _restored(one.union(classed.where("class_id IS NULL")), docs.columns, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers and names."""
    keyed = _set_apart(docs, "doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    leaks = benchmark_leaks.leaked_questions(keyed, read_table(spark, folder, "benchmark"), key="row_key")
    return _restored(keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti"), docs.columns, "doc_id", "text")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` is the length of the new text."""
    clean = personal_data.redact(docs, personal_data.learn_spans(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result of the last."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"corpus-{name}")
    return docs
