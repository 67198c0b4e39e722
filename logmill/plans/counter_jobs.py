"""Merging new launch counts into a stored counter table, exactly once.

The counter table is kept as numbered versions, each in a folder of its own
under ``<target>/versions``, and an append-only ledger ``<target>/ledger``
records, per version, its folder and the highest message ``record_id`` merged
so far (record ids rise in arrival order).  A
merge reads the latest version and the ledger, counts only messages past the
recorded position, writes the next version in full and then appends its
ledger row.  The ledger row is the commit: a merge that fails before it
leaves the previous version current (its half-written folder is never
referenced), and a rerun over the same messages finds nothing new and adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators import events as ev
from logmill.session import path_exists, prepare, work_path
from logmill.sources.files import read_source, read_table

LEDGER_SCHEMA = "version BIGINT, path STRING, last_record_id BIGINT, merged_launches BIGINT"
COUNTER_SCHEMA = "row_key STRING, user_num BIGINT"


def _latest(spark: SparkSession, target: str):
    ledger = f"{target}/ledger"
    if not path_exists(spark, ledger):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).orderBy(F.desc("version")).first()


def read_counters(spark: SparkSession, target: str) -> DataFrame | None:
    """The current version of the counter table at ``target`` (None before the first merge)."""
    latest = _latest(spark, target)
    if latest is None:
        return None
    return spark.read.schema(COUNTER_SCHEMA).parquet(latest["path"])


def merge_launch_counts(spark: SparkSession, stored: DataFrame, messages: DataFrame,
                        target: str) -> DataFrame:
    """Merge the launches of ``messages`` into the counters at ``target``.

    ``stored`` seeds the table on the first merge.  Returns the new current
    version (read back).
    """
    latest = _latest(spark, target)
    version = 0 if latest is None else latest["version"]
    last_id = None if latest is None else latest["last_record_id"]
    base = stored if latest is None else read_counters(spark, target)
    fresh = messages if last_id is None else messages.filter(F.col("record_id") > last_id)
    bounds = fresh.agg(F.max("record_id").alias("hi")).first()
    if bounds["hi"] is None:
        return base if latest is not None else stored.select("row_key", "user_num")
    new_counts = ev.launch_counts(ev.launches(fresh.filter(F.col("record_id") <= bounds["hi"]), keep=()))
    merged = ev.merge_counters(base, new_counts)
    path = f"{target}/versions/v{version + 1}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("error").parquet(path)
    added = new_counts.agg(F.sum("user_num")).first()[0] or 0
    spark.createDataFrame([(version + 1, path, bounds["hi"], added)], LEDGER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{target}/ledger")
    return read_counters(spark, target)


def merge_launch_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the message table's launches into the stored counters, recorded in a ledger."""
    prepare(spark)
    target = work_path(spark, "launch_counters")
    return merge_launch_counts(spark, read_table(spark, folder, "launch_counters"),
                               read_source(spark, folder, "app_messages"), target)
