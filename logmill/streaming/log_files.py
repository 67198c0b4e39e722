"""Web server log files loaded into the access fact as they arrive, each file once.

The checkpoint remembers the files that were loaded, and the file sink's log makes
a batch visible as a whole or not at all, so a run after a stop neither repeats nor
loses a file.  Files should be moved into the folder complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill import SITE_PREFIX
from logmill.operators import access as acc
from logmill.plans.access_jobs import FACT_STATUS, by_status
from logmill.sources.files import ACCESS_SCHEMA

LOADED_SCHEMA = T.StructType(
    [T.StructField("log_file", T.StringType()), *ACCESS_SCHEMA]
    + [T.StructField(name, T.StringType()) for name in ("value", "reason", "status")]
)


def load_new_files(spark: SparkSession, folder: str, ranges: DataFrame, target: str, checkpoint: str,
                   prefix: str = SITE_PREFIX) -> None:
    """Load every log file under ``folder`` that no earlier run with this ``checkpoint`` has loaded.

    Access rows and rejected lines are added to ``target``, partitioned by
    status and day, each with the path of its file in ``log_file``.
    """
    lines = (
        spark.readStream.schema("value STRING")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")  # old log files may arrive late
        .text(folder)
        .select("value", F.col("_metadata.file_path").alias("log_file"))
    )
    rows = by_status(acc.judge_raw(lines, prefix, keep=("log_file",)), ranges, keep=("log_file",))
    query = (
        rows.writeStream.format("parquet").partitionBy("status", "day")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)
    )
    query.awaitTermination()


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """All loaded lines: access rows (``status`` fact) and rejected lines with their reason."""
    return spark.read.schema(LOADED_SCHEMA).parquet(target)


def file_ledger(spark: SparkSession, target: str) -> DataFrame:
    """What each loaded file gave: lines, access rows, rejected lines, traffic, and first and last day."""
    loaded = F.col("status") == FACT_STATUS
    day = F.when(loaded, F.col("day"))
    return read_loaded(spark, target).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(~loaded).alias("rejected"),
        F.coalesce(F.sum(F.when(loaded, F.col("traffic"))), F.lit(0)).alias("traffic"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
