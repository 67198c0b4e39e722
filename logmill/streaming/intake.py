"""Capped intake of the event topic, recorded per micro-batch.

The stream is read from the earliest position with a per-trigger cap (see
:mod:`logmill.streaming.source`).  Each micro-batch records, per topic
partition, how many messages it took in and the offset span they cover, as
its own ``batch_id`` partition: a replayed batch rewrites its record.  The
record shows the cap at work and lets an operator check that consecutive
batches leave no offset gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

INTAKE_SCHEMA = ("kafka_partition INT, messages BIGINT, first_offset BIGINT, last_offset BIGINT, "
                 "batch_id BIGINT")


def _record(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("kafka_partition")
         .agg(F.count(F.lit(1)).alias("messages"),
              F.min("kafka_offset").alias("first_offset"),
              F.max("kafka_offset").alias("last_offset"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def intake_batches(stream: DataFrame, target: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start recording the intake of ``stream`` into ``target``."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_record(target))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_intake(spark: SparkSession, target: str) -> DataFrame:
    """The intake record: messages and offset span per batch and topic partition."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(target).select(
        "batch_id", "kafka_partition", "messages", "first_offset", "last_offset")
