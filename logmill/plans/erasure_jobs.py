"""Erasing app users who ask for it, from the messages as received and from the typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.events import is_object, parse_event
from logmill.operators.typed_events import EVENT_SCHEMA
from logmill.session import prepare
from logmill.sources.erasable import ErasableTable
from logmill.sources.files import from_line
from logmill.streaming.archive import archive_rows
from logmill.streaming.packed_archive import DAY, PACKED_SCHEMA


def message_archive(spark: SparkSession, base: str) -> ErasableTable:
    """The archive of messages under ``base``, by kind and arrival day."""
    return ErasableTable(spark, f"{base}/archive", PACKED_SCHEMA, tuple(DAY))


def event_table(spark: SparkSession, base: str) -> ErasableTable:
    """The typed events under ``base``, by event date."""
    return ErasableTable(spark, f"{base}/facts", EVENT_SCHEMA, ("date",))


def store_users(messages: DataFrame, events: DataFrame, base: str) -> None:
    """Store ``messages`` (value, ingest_ts) and typed ``events`` under ``base`` so that users can be erased from both."""
    spark = messages.sparkSession
    message_archive(spark, base).load(archive_rows(messages).withColumn("value", from_line(F.col("value"))))
    event_table(spark, base).load(events)


def message_users(value: Column) -> Column:
    """Users that a message may belong to: the ``userId`` of a JSON object; for other text, all that stands between two double quotes."""
    parts = F.split(value, '"', -1)
    quoted = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0)))
    named = lambda event: F.when(is_object(event), F.array(event["userId"])).otherwise(quoted)
    return F.get(F.transform(F.array(parse_event(value, ["userId"])), named), F.lit(0))


def erase_users(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Erase the users in ``requests``, a table of one column of ids, from both stores under ``base``.

    The receipt has one row per store and day: rows held ``before``, ``erased`` and ``kept``.
    """
    prepare(spark)
    archive = message_archive(spark, base).erase(requests, message_users(F.col("value")))
    events = event_table(spark, base).erase(requests, F.array("user_id"))
    arrival = F.concat_ws("-", F.substring("ym", 1, 4), F.substring("ym", 5, 2), "day")
    counts = ["before", "erased", "kept"]
    both = archive.select(F.lit("archive").alias("store"), F.when(F.col("day").isNotNull(), arrival).alias("day"), *counts).unionByName(
        events.select(F.lit("facts").alias("store"), F.col("date").alias("day"), *counts))
    return both.groupBy("store", "day").agg(*[F.sum(c).alias(c) for c in counts])
