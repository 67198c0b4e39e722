"""Landing of normalized uploads by arrival day.

Each micro-batch binds the bodies posted to the collection endpoints to their
event kind, writes them back as canonical JSON lines and stores them under
``dt=<yyyy-MM-dd>/batch_id=<n>`` with a dynamic overwrite, so a replayed batch
replaces exactly its own files and never duplicates them.  Readers see the
``keep_days`` days up to the newest one.

:func:`expire_days` removes older days from storage.  A ledger beside the landing names
them first, and from then on they are neither read nor landed again.  Files are removed
where this process wrote them; those of earlier processes are left to the storage's
lifecycle rules, and :func:`expired_days` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators.uploads import canonical_events
from logmill.session import path_exists, remove_made
from logmill.sources.files import stored

LANDING_SCHEMA = "request_id BIGINT, kind STRING, value STRING, dt STRING, batch_id BIGINT"


def landed_rows(requests: DataFrame) -> DataFrame:
    """``request_id, kind, value, dt`` of every request whose body binds."""
    with_dt = requests.withColumn("dt", F.date_format("received_ts", "yyyy-MM-dd"))
    return canonical_events(with_dt, keep=("request_id", "dt")).select(
        "request_id", "kind", "value", "dt")


LEDGER_SCHEMA = "dt STRING, requests BIGINT, expired BOOLEAN, as_of STRING"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every expiry of the landing at ``path``: its days at the time, their requests, and which of them expired."""
    ledger = f"{path}.ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER_SCHEMA)


def _live(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` without those of expired days."""
    gone = read_ledger(rows.sparkSession, path).where("expired").select("dt").distinct()  # a row per day
    return rows.join(F.broadcast(gone), "dt", "left_anti")


def expire_days(spark: SparkSession, path: str, as_of: str, keep_days: int = 365) -> DataFrame:
    """Remove the days more than ``keep_days`` before ``as_of``; returns every day held before, its requests, and whether it was removed."""
    rows = _live(spark.read.schema(LANDING_SCHEMA).parquet(path), path)
    limit = F.date_format(F.date_sub(F.to_date(F.lit(as_of)), keep_days), "yyyy-MM-dd")
    days = stored(rows.groupBy("dt").agg(F.count(F.lit(1)).alias("requests")).withColumn("expired", F.col("dt") < limit), "landed_days")
    days.withColumn("as_of", F.lit(as_of)).coalesce(1).write.mode("append").parquet(f"{path}.ledger")
    gone = [r.dt for r in days.where("expired").collect() if remove_made(spark, f"{path}/dt={r.dt}")]
    return days.select("dt", "requests", F.col("dt").isin(gone).alias("removed"))


def _land(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (_live(landed_rows(batch), path).select("request_id", "kind", "value", "dt").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "batch_id").parquet(path))
    return write


def land_events(stream: DataFrame, path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Start landing the upload requests of ``stream`` into ``path``."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_land(path))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _cutoff(rows: DataFrame, keep_days: int) -> str | None:
    """First retained ``dt``: ``keep_days`` before the newest (one value, from the dt column)."""
    newest = rows.agg(F.max("dt")).first()[0]
    if newest is None:
        return None
    return rows.sparkSession.range(1).select(
        F.date_format(F.date_sub(F.to_date(F.lit(newest)), keep_days), "yyyy-MM-dd")).first()[0]


def read_landing(spark: SparkSession, path: str, keep_days: int = 365) -> DataFrame:
    """Landed rows of the retained days: ``keep_days`` before the newest ``dt`` and later."""
    rows = _live(spark.read.schema(LANDING_SCHEMA).parquet(path), path)
    cutoff = _cutoff(rows, keep_days)
    kept = rows if cutoff is None else rows.filter(F.col("dt") >= cutoff)
    return kept.select("request_id", "kind", "value", "dt")


def expired_days(spark: SparkSession, path: str, keep_days: int = 365) -> DataFrame:
    """``dt`` partitions older than the retention window."""
    rows = spark.read.schema(LANDING_SCHEMA).parquet(path)
    cutoff = _cutoff(rows, keep_days)
    days = rows.select("dt").distinct()
    return days.limit(0) if cutoff is None else days.filter(F.col("dt") < cutoff)
