"""File sources and sinks: text logs, Parquet tables and TSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.session import work_path

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("cms_type", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("traffic", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Unique id column of each large source table, used to spread its rows.
SOURCE_KEYS = {"access_lines": "line_id", "app_messages": "record_id", "upload_requests": "request_id"}


def balanced(df: DataFrame, key: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cluster's cores).

    A scan is as parallel as its input splits.  Many files or row groups give
    many tasks and nothing changes here; an input of a few large, unsplittable
    chunks (one row group, a gzip log) would leave one task to parse
    everything, so such a scan is redistributed first: by the hash of a
    unique ``key`` when there is one, else round-robin (which Spark sorts
    first).  Either way a task retried after a lost executor gets the same
    rows, and no single value can pile up in one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A large source table of ``folder``, spread over the cluster (see :func:`balanced`)."""
    return balanced(read_table(spark, folder, name), SOURCE_KEYS.get(name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back.

    Several readers then do not compute it again, and a lost executor costs
    only the stages since.
    """
    path, schema = work_path(df.sparkSession, name), df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines (``value``) from a file, a folder or a glob."""
    return spark.read.text(path)


def read_access(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned access fact with ``day`` kept as text.

    Without an explicit schema, partition discovery would turn ``20240311``
    into an INT.  A filter on ``day`` prunes whole partitions.
    """
    return spark.read.schema(ACCESS_SCHEMA).parquet(path)


TSV_COLUMNS = ("time", "url", "traffic", "ip")


def write_tsv(df: DataFrame, path: str, columns=TSV_COLUMNS) -> None:
    """Headerless, unquoted tab-separated text; fails if ``path`` exists.

    A field that holds a tab or a line end is written as :func:`one_line` does, so
    that :func:`read_tsv` gives the same rows.  NULLs become ''.
    """
    line = F.concat_ws("\t", *[F.coalesce(one_line(F.col(c).cast("string"), "[\\t\\n\\r]"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("error").text(path)


def read_tsv(spark: SparkSession, path: str, columns=TSV_COLUMNS) -> DataFrame:
    """The text ``columns`` that :func:`write_tsv` wrote to ``path``."""
    fields = F.split("value", "\t", -1)
    return spark.read.text(path, lineSep="\n").select(*[from_line(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(columns)])


#: Begins a text that is held in base64.
ENCODED = "base64:"


def one_line(text: Column, breaks: str = "\n") -> Column:
    """``text``, or its base64 behind a mark where it matches ``breaks`` or begins with that mark itself."""
    broken = text.rlike(breaks) | text.startswith(ENCODED)
    return F.when(broken, F.concat(F.lit(ENCODED), F.base64(F.encode(text, "UTF-8")))).otherwise(text)


def from_line(text: Column) -> Column:
    """The text that :func:`one_line` wrote."""
    encoded = F.decode(F.unbase64(F.substr(text, F.lit(len(ENCODED) + 1))), "UTF-8")
    return F.when(text.startswith(ENCODED), encoded).otherwise(text)


def write_access(df: DataFrame, path: str, codec: str | None = None, compact: bool = False,
                 dynamic: bool = False, max_records_per_file: int | None = None) -> None:
    """Write the access fact as Parquet partitioned by ``day``.

    ``dynamic`` replaces only the days present in ``df``; otherwise the whole
    target is replaced.  ``compact`` rebalances rows by day first: adaptive
    execution gives a small day one task (one file) and splits a large day
    into tasks of the advisory partition size, so no day is written by a
    single task however big it is.
    """
    out = df.select(*ACCESS_SCHEMA.fieldNames())
    if compact:
        out = out.hint("rebalance", "day")
    w = out.write.mode("overwrite").partitionBy("day")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if codec:
        w = w.option("compression", codec)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def write_compact(df: DataFrame, path: str, files: int | None = None, codec: str | None = None) -> None:
    """Replace an unpartitioned Parquet table, written as ``files`` files.

    Without ``files``, rows are rebalanced into files of the advisory
    partition size, so a small table is one file and a large one many.
    """
    w = (df.repartition(files) if files else df.hint("rebalance")).write.mode("overwrite")
    if codec:
        w = w.option("compression", codec)
    w.parquet(path)
