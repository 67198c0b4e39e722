"""Profiles of app users, kept up to date over the event stream.

Two queries run one after the other, or side by side:

1. :func:`store_new_events` adds every event to a table once; a replayed message is
   known by the digest of its text.
2. :func:`stream_profiles` reads that table as a stream and keeps totals per user and
   city.  After each micro-batch the changed totals are published as
   :mod:`logmill.streaming.counters` does, so other jobs can read while it runs.

A user who sends a large part of all events is added up within each task first.
Known digests and totals are streaming state; with
:func:`logmill.session.keep_state_on_disk` they may outgrow the memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators.typed_events import typed_events
from logmill.streaming.counters import read_totals, write_totals

SEEN_SCHEMA = (
    "record_id BIGINT, type INT, user_id STRING, app_version STRING, city STRING, active_time_in_ms BIGINT, "
    "start_time_in_ms BIGINT, create_time_in_ms BIGINT"
)
TOTALS_SCHEMA = (
    "user_id STRING, city STRING, first_ms BIGINT, last_ms BIGINT, launches BIGINT, page_visits BIGINT, errors BIGINT, "
    "active_ms BIGINT, latest STRUCT<start_time_in_ms: BIGINT, record_id: BIGINT, app_version: STRING>"
)


def store_new_events(stream: DataFrame, events: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding the events of users in ``stream`` (record_id, value) to the table ``events``, each once."""
    once = stream.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"]).withColumn("copies", F.lit(1))
    known = typed_events(once).filter(F.col("reason").isNull() & F.col("user_id").isNotNull())
    columns = [field.split()[0] for field in SEEN_SCHEMA.split(", ")]
    writer = known.select(*columns).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start(events)


def stream_profiles(spark: SparkSession, events: str, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the totals of each user and city of the table ``events`` in ``target``."""
    startup = F.col("type") == 0
    time = F.when(startup, F.col("start_time_in_ms")).otherwise(F.col("create_time_in_ms"))
    rows = spark.readStream.schema(SEEN_SCHEMA).parquet(events).withColumn("time", F.when(time != 0, time))
    latest = F.when(startup & F.col("start_time_in_ms").isNotNull(), F.struct("start_time_in_ms", "record_id", "app_version"))
    totals = rows.groupBy("user_id", F.when(startup, F.col("city")).alias("city")).agg(
        F.min("time").alias("first_ms"), F.max("time").alias("last_ms"),
        F.count_if(startup).alias("launches"), F.count_if(F.col("type") == 1).alias("page_visits"), F.count_if(F.col("type") == 2).alias("errors"),
        F.sum(F.coalesce("active_time_in_ms", F.lit(0))).alias("active_ms"), F.max(latest).alias("latest"),
    )
    return write_totals(totals, target, checkpoint, trigger)


def read_profiles(spark: SparkSession, target: str) -> DataFrame:
    """The latest profile of every user."""
    totals = read_totals(spark, target, ["user_id", "city"], TOTALS_SCHEMA)
    # Most startups first, then the smaller name; the smallest of these is the first.
    order = F.when(F.col("city").isNotNull() & (F.col("launches") > 0), F.struct((-F.col("launches")).alias("n"), "city"))
    return totals.groupBy("user_id").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("launches").alias("launches"),
        F.sum("page_visits").alias("page_visits"), F.sum("errors").alias("errors"), F.sum("active_ms").alias("active_ms"),
        F.max("latest")["app_version"].alias("app_version"), F.min(order)["city"].alias("city"),
    )
