"""Access-log jobs: format, clean, enrich and store the access fact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logmill import SITE_PREFIX
from logmill.operators import access as acc
from logmill.operators.geo import range_problems, with_city, with_place
from logmill.session import ensure_folder, prepare, work_path
from logmill.sources.files import (
    ACCESS_SCHEMA,
    balanced,
    read_access,
    read_lines,
    read_source,
    read_table,
    read_tsv,
    write_compact,
    write_tsv,
)

log = logging.getLogger(__name__)


def raw_lines(spark: SparkSession, folder: str, logs: str | None = None) -> DataFrame:
    """Raw log lines: of the text files that ``logs`` names (a file, folder or glob), else of the table in ``folder``."""
    return balanced(read_lines(spark, logs)) if logs else read_source(spark, folder, "access_lines")


def access_facts(lines: DataFrame, ranges: DataFrame, prefix: str = SITE_PREFIX,
                 places=("city",)) -> DataFrame:
    """The access fact of raw log lines: usable lines, enriched with their place."""
    kept = acc.kept(acc.judge_raw(lines.select("value"), prefix, with_value=False))
    return with_place(kept, ranges, columns=places)


def access_rows(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX, place: bool = True) -> DataFrame:
    """Access fact of the ``access_lines`` and ``ip_ranges`` tables in ``folder`` (lazy).

    Without ``place`` there is no join with the address ranges, and no city.
    """
    prepare(spark)
    if not place:
        judged = acc.judge_raw(read_source(spark, folder, "access_lines").select("value"), prefix, with_value=False)
        return acc.kept(judged).withColumn("city", F.lit(None).cast("string")).select(*ACCESS_SCHEMA.fieldNames())
    fact = access_facts(read_source(spark, folder, "access_lines"),
                        read_table(spark, folder, "ip_ranges"), prefix)
    return fact.select(*ACCESS_SCHEMA.fieldNames())


FACT_STATUS = "fact"
REJECT_STATUS = "rejects"


def fact_path(base: str) -> str:
    """The day-partitioned access fact written by :func:`store_facts` under ``base``."""
    return f"{base.rstrip('/')}/status={FACT_STATUS}"


def reject_path(base: str) -> str:
    """The quarantined lines written by :func:`store_facts` under ``base``."""
    return f"{base.rstrip('/')}/status={REJECT_STATUS}"


def read_rejects(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """The quarantined lines with their reason, as written under ``base``."""
    return spark.read.parquet(reject_path(base)).select(*keep, "value", "reason")


def by_status(judged: DataFrame, ranges: DataFrame, keep=(), validate: bool = True) -> DataFrame:
    """Judged lines with their city and ``status``: the fact, or rejects with line and reason; ``keep`` names columns to carry."""
    usable = F.col("reason").isNull()
    return with_city(judged, ranges, validate=validate).select(
        *keep,
        *[F.when(usable, F.col(c)).alias(c) if c == "city" else F.col(c) for c in ACCESS_SCHEMA.fieldNames()],
        F.when(~usable, F.col("value")).alias("value"),
        "reason",
        F.when(usable, F.lit(FACT_STATUS)).otherwise(F.lit(REJECT_STATUS)).alias("status"),
    )


def store_facts(judged: DataFrame, ranges: DataFrame, base: str, keep_reject=(),
                codec: str | None = None, compact: bool = False) -> dict:
    """Write the fact and the rejected lines of a judged frame in one pass.

    Rows land under ``base`` partitioned by ``status`` and ``day``: usable
    rows, enriched with their city, form the day-partitioned fact at
    :func:`fact_path`; rejected lines with their reason sit beside it at
    :func:`reject_path`.  One scan, one parse and one write, with nothing
    cached: the counts come from the footers of the written files.  Both tables
    exist afterwards, also without rows.
    """
    spark, rows = judged.sparkSession, by_status(judged, ranges, keep_reject)
    if compact:
        rows = rows.hint("rebalance", "status", "day")
    w = rows.write.mode("overwrite").partitionBy("status", "day")
    if codec:
        w = w.option("compression", codec)
    w.parquet(base)
    written = lambda path: spark.read.schema("url STRING").parquet(ensure_folder(spark, path)).count()
    return {"kept": written(fact_path(base)), "rejected": written(reject_path(base))}


def build_access_fact_job(lines: DataFrame, ranges: DataFrame, base: str,
                          prefix: str = SITE_PREFIX, codec: str | None = None,
                          compact: bool = False, days: list[str] | None = None) -> dict:
    """Raw log lines to the day-partitioned access fact plus quarantined lines.

    With ``days`` only their usable lines are enriched and written.
    """
    keep = tuple(c for c in ("line_id", "log_file") if c in lines.columns)
    judged = acc.judge_raw(lines, prefix, keep=keep)
    if days is not None:
        judged = judged.filter(F.col("reason").isNull() & F.col("day").isin(days))
    return store_facts(judged, ranges, base, keep, codec, compact)


def build_access_fact(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX,
                      logs: str | None = None, day: str | None = None) -> DataFrame:
    """Build and store the access fact from raw lines (see :func:`raw_lines`), of all days or one; return it read back."""
    prepare(spark)
    base = work_path(spark, "access_fact")
    build_access_fact_job(raw_lines(spark, folder, logs), read_table(spark, folder, "ip_ranges"), base, prefix,
                          compact=True, days=None if day is None else [day])
    return read_access(spark, fact_path(base))


def stored_access(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX, day: str | None = None) -> DataFrame:
    """The access fact, of all days or one, as a stored, day-partitioned table (built first)."""
    return build_access_fact(spark, folder, prefix, day=day)


def format_job(lines: DataFrame, target: str, url_token: int = 11) -> int:
    """Write formatted rows of raw lines as TSV; return the lines left out (too few tokens).

    The count is the difference of the rows observed going into and out of
    the same write, so no line is split twice.
    """
    if lines.isEmpty():  # nothing would be observed
        write_tsv(acc.format_raw(lines, url_token), target)
        return 0
    seen, written = Observation("lines"), Observation("formatted")
    observed = lines.observe(seen, F.count(F.lit(1)).alias("n"))
    formatted = acc.format_raw(observed, url_token).observe(written, F.count(F.lit(1)).alias("n"))
    write_tsv(formatted, target)
    return seen.get["n"] - written.get["n"]


def format_access_logs(spark: SparkSession, folder: str, logs: str | None = None) -> DataFrame:
    """Formatted rows (time, url, traffic, ip) of raw lines (see :func:`raw_lines`), written as TSV and read back.

    The number of lines left out is logged.
    """
    prepare(spark)
    target = work_path(spark, "formatted")
    left_out = format_job(raw_lines(spark, folder, logs), target)
    log.info("%d lines with too few tokens left out", left_out)
    return read_tsv(spark, target)


def clean_access_job(lines: DataFrame, ranges: DataFrame, base: str,
                     prefix: str = SITE_PREFIX, sep: str = "\t") -> dict:
    """Formatted lines to the day-partitioned fact plus rejected lines with reasons."""
    keep = tuple(c for c in ("log_file",) if c in lines.columns)
    return store_facts(acc.judge_formatted(lines, prefix, sep, keep=keep), ranges, base, keep)


def clean_access_logs(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """Clean formatted TSV lines into the stored access fact; return it read back."""
    prepare(spark)
    base = work_path(spark, "clean_access")
    clean_access_job(read_source(spark, folder, "access_tsv"),
                     read_table(spark, folder, "ip_ranges"), base, prefix)
    return read_access(spark, fact_path(base))


def access_rejects(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """Formatted lines that cannot become access rows, with the first failing reason."""
    prepare(spark)
    return acc.rejected(acc.judge_formatted(read_source(spark, folder, "access_tsv"), prefix))


def parse_access_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines as four typed columns."""
    prepare(spark)
    return acc.parse_formatted(read_source(spark, folder, "access_tsv"))


def redate_access_logs(spark: SparkSession, folder: str, new_date: str = "2024-03-10",
                       files: int | None = None) -> DataFrame:
    """Formatted lines moved to ``new_date``, stored as one compact table and read back."""
    prepare(spark)
    target = work_path(spark, "redated")
    write_compact(acc.redate(read_source(spark, folder, "access_tsv"), new_date), target, files)
    return spark.read.parquet(target)


def access_city_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """City of the client address of every raw line (``unknown`` when none)."""
    prepare(spark)
    lines = read_source(spark, folder, "access_lines")
    ips = lines.select("line_id", F.substring_index("value", " ", 1).alias("ip"))
    return with_city(ips, read_table(spark, folder, "ip_ranges")).select("line_id", "ip", "city")


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of the IP table that are inverted or overlap another range."""
    prepare(spark)
    return range_problems(read_table(spark, folder, "ip_ranges"))
