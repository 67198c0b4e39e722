"""Content reports over the access fact, and their publication.

Report jobs read the raw tables and build the access fact lazily, so
Catalyst prunes everything a report does not use; publishing jobs store the
fact first and read it back by day, so a one-day report scans one partition.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill import SITE_PREFIX
from logmill.operators import access as acc
from logmill.operators import reports as rep
from logmill.operators.geo import with_place
from logmill.plans.access_jobs import access_rows, stored_access
from logmill.session import prepare, work_path
from logmill.sources.day_table import read_days, replace_days
from logmill.sources.files import read_source, read_table, stored
from logmill.sources.jdbc import read_jdbc, replace_days_jdbc

# The report day used when a caller gives none, and the content type reported.
REPORT_DAY = "20240311"
VIDEO = "video"

# Published report tables and their columns.
VIEWS_TABLE = "day_video_access_topn_stat"
CITY_TABLE = "day_video_city_access_topn_stat"
TRAFFIC_TABLE = "day_video_traffics_topn_stat"
CITY_COLUMNS = ["day", "cms_id", "city", "times", "times_rank"]
# Column types for databases whose default text type cannot be compared.
JDBC_COLUMN_TYPES = "day VARCHAR(8)"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("cms_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("times_rank", T.IntegerType()),
    ]
)


def _videos(spark: SparkSession, folder: str, day: str | None = None, place: bool = True) -> DataFrame:
    return rep.select_content(access_rows(spark, folder, place=place), VIDEO, day)


def video_access_rows(spark: SparkSession, folder: str, cms_type: str = VIDEO,
                      day: str | None = REPORT_DAY) -> DataFrame:
    """Stored access rows of one content type, of one day or all; only the days asked for are stored."""
    return rep.select_content(stored_access(spark, folder, day=day), cms_type, day)


def content_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per day and video."""
    return rep.views(_videos(spark, folder, place=False))


def content_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic served per day and video."""
    return rep.traffic(_videos(spark, folder, place=False))


def city_content_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per day, city and video."""
    return rep.city_views(_videos(spark, folder))


def city_top_content(spark: SparkSession, folder: str, day: str = REPORT_DAY, n: int = 3) -> DataFrame:
    """The ``n`` most-viewed videos per city on ``day``."""
    return rep.city_top(_videos(spark, folder, day), n)


def city_top_content_all_days(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most-viewed (day, video) pairs per city, days competing."""
    return rep.city_top(_videos(spark, folder), n, per_day=False)


def city_top_content_every_day(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The daily city top ``n`` for every day at once."""
    return rep.city_top(_videos(spark, folder), n, per_day=True)


def top_content_by_views(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                         n: int | None = None) -> DataFrame:
    """Videos of ``day`` by hits, most first."""
    return rep.top_by_views(_videos(spark, folder, day, place=False), n)


def top_content_by_traffic(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                           n: int | None = None) -> DataFrame:
    """Videos of ``day`` by traffic served, largest first."""
    return rep.top_by_traffic(_videos(spark, folder, day, place=False), n)


def city_top_traffic(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` videos serving most traffic per day and city."""
    return rep.city_top_traffic(_videos(spark, folder), n)


def city_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and traffic per day and city over all content types."""
    return rep.city_daily_hits(access_rows(spark, folder))


def content_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How hits and traffic split between content types per day, with distinct items."""
    return rep.content_type_mix(access_rows(spark, folder, place=False))


def hourly_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, traffic and distinct client addresses per hour of access time."""
    return rep.hourly_hits(access_rows(spark, folder, place=False))


def weekly_content_views(spark: SparkSession, folder: str) -> DataFrame:
    """Video hits per calendar week starting on Sunday."""
    return rep.weekly_views(_videos(spark, folder, place=False))


def monthly_city_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and hits per calendar month and city."""
    return rep.monthly_city_traffic(access_rows(spark, folder))


def unknown_city_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of access rows whose address maps to no city."""
    return rep.unknown_city_share(access_rows(spark, folder))


def approx_content_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hits and estimated distinct client addresses per day and video."""
    return rep.approx_visitors(_videos(spark, folder, place=False))


def top_client_addresses(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest client addresses per day, to spot crawlers and abuse."""
    return rep.top_client_addresses(access_rows(spark, folder), n)


def province_daily_traffic(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """Hits and traffic per day, province and network provider of the client."""
    prepare(spark)
    lines = read_source(spark, folder, "access_lines").select("value")
    kept = acc.kept(acc.judge_raw(lines, prefix, with_value=False))
    placed = with_place(kept, read_table(spark, folder, "ip_ranges"),
                        columns=("city", "province", "isp"))
    return rep.province_daily_traffic(placed)


def duplicate_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that occur more than once."""
    prepare(spark)
    return rep.duplicate_lines(read_source(spark, folder, "access_lines"))


def reject_reasons_daily(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """Rejected raw lines per log-file day and reason."""
    prepare(spark)
    judged = acc.judge_raw(read_source(spark, folder, "access_lines"), prefix, keep=("log_file",))
    return rep.reject_reasons_daily(acc.rejected(judged, keep=("log_file",)))


# ---------------------------------------------------------------- publishing

def _report_rows(views: DataFrame, traffic: DataFrame, city: DataFrame) -> DataFrame:
    """The three reports as one frame: ``report, day, city, cms_id, amount, times_rank``."""
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    return (
        views.select(F.lit("views").alias("report"), "day", none_s.alias("city"), "cms_id",
                     F.col("times").alias("amount"), none_i.alias("times_rank"))
        .unionByName(traffic.select(F.lit("traffic").alias("report"), "day", none_s.alias("city"),
                                    "cms_id", F.col("traffics").alias("amount"),
                                    none_i.alias("times_rank")))
        .unionByName(city.select(F.lit("city_top").alias("report"), "day", "city", "cms_id",
                                 F.col("times").alias("amount"), "times_rank"))
    )


def run_reports(access: DataFrame, target: str | None, day: str | list[str] | None = None, cms_type: str = VIDEO,
                n: int = 3, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> list[str]:
    """Compute the views, traffic and city top-``n`` reports and publish them.

    With ``day`` (one or a list) the city ranking is per day and exactly these days are replaced
    in each report table (an empty result still clears it); without it,
    (day, item) pairs compete within a city and every day of the input is
    replaced in all three tables.  The input is aggregated once (see
    :func:`count_content`), and all reports derive from that.  Tables
    lie under ``target`` (see :func:`read_reports`), and with ``jdbc_url`` also
    in SQL tables of the same names; each table is replaced atomically.
    """
    days = [day] if isinstance(day, str) else day
    content = rep.select_content(access, cms_type)
    if days is not None:
        content = content.filter(F.col("day").isin(days))
    return publish_counts(count_content(content), target, days, n, jdbc_url, jdbc_properties)


def count_content(content: DataFrame, *more: Column) -> DataFrame:
    """Hits, traffic and the aggregates ``more`` of access rows per day, city and item, stored for all reports to read."""
    counts = content.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics"), *more)
    return stored(counts, "content_counts")


def publish_counts(counts: DataFrame, target: str | None, days: list[str] | None = None, n: int = 3,
                   jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> list[str]:
    """Publish the reports of :func:`run_reports` from the hits that :func:`count_content` counted."""
    views = counts.groupBy("day", "cms_id").agg(F.sum("times").alias("times"))
    traffic = counts.groupBy("day", "cms_id").agg(F.sum("traffics").alias("traffics"))
    city = rep.rank_city_views(counts, n, per_day=days is not None).select(*CITY_COLUMNS)
    # Every day the run covers is replaced in all three tables, also where
    # a table has no rows left for it: an all-days ranking can move a
    # city's top pair to another day, and the old day must not keep it.
    covered = counts.select("day").distinct() if days is None else days
    tables = ((VIEWS_TABLE, views), (TRAFFIC_TABLE, traffic), (CITY_TABLE, city))
    if target is not None:
        # Each replacement is a few short jobs in turn, so the tables are replaced side by side.
        with ThreadPoolExecutor(len(tables)) as pool:
            runs = [pool.submit(inheritable_thread_target(counts.sparkSession)(replace_days), df, f"{target}/{name}", covered) for name, df in tables]
        for run in runs:
            run.result()
    if jdbc_url is not None:
        days = days if days is not None else sorted(r["day"] for r in covered.collect())
        for name, df in tables:
            replace_days_jdbc(df, jdbc_url, name, days, jdbc_properties, column_types=JDBC_COLUMN_TYPES)
    return [name for name, _ in tables]


def read_reports(spark: SparkSession, target: str, day: str | None = None) -> DataFrame:
    """The published report tables under ``target`` as one frame (``day`` prunes partitions)."""
    def load(name, schema):
        df = read_days(spark, f"{target}/{name}", schema)
        return df.filter(F.col("day") == day) if day is not None else df

    return _report_rows(load(VIEWS_TABLE, "cms_id BIGINT, times BIGINT, day STRING"),
                        load(TRAFFIC_TABLE, "cms_id BIGINT, traffics BIGINT, day STRING"),
                        load(CITY_TABLE, "cms_id BIGINT, city STRING, times BIGINT, times_rank INT, day STRING"))


def publish_daily_reports(spark: SparkSession, folder: str, day: str = REPORT_DAY) -> DataFrame:
    """Publish the three video reports of ``day``; return that day's published rows."""
    access = stored_access(spark, folder, day=day)
    target = work_path(spark, "reports")
    run_reports(access, target, day)
    return read_reports(spark, target, day)


def publish_all_days_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish views and traffic of every day and the all-days city top three."""
    access = stored_access(spark, folder)
    target = work_path(spark, "reports")
    run_reports(access, target, None)
    return read_reports(spark, target)


def replace_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the daily views report for the days of a new result.

    The published table is loaded into a table of replaceable days first;
    the new views then replace exactly their own days, in one atomic change.
    """
    prepare(spark)
    target = work_path(spark, "published_views")
    replace_days(read_table(spark, folder, "published_views").select("cms_id", "times", "day"), target)
    replace_days(rep.views(_videos(spark, folder, place=False)).select("cms_id", "times", "day"), target)
    return read_days(spark, target, "cms_id BIGINT, times BIGINT, day STRING").select("day", "cms_id", "times")


def export_city_top(spark: SparkSession, access: DataFrame, url: str, day: str,
                    properties: dict | None = None, table: str = CITY_TABLE, n: int = 3) -> None:
    """Replace ``day`` of the city top-``n`` report in a SQL database table."""
    rows = rep.city_top(rep.select_content(access, VIDEO, day), n).select(*CITY_COLUMNS)
    replace_days_jdbc(rows, url, table, [day], properties,
                      column_types=JDBC_COLUMN_TYPES + ", city VARCHAR(512)")


def export_city_top_to_database(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                                url: str = "jdbc:derby:memory:logmill_reports;create=true",
                                properties: dict | None = None) -> DataFrame:
    """Publish the day's city top three to a SQL table; return the table's content.

    The default database is an embedded in-memory Derby that only this
    Spark process sees; pass a real connection URL and properties to publish.
    """
    props = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    export_city_top(spark, access_rows(spark, folder), url, day, props)
    return read_jdbc(spark, url, CITY_TABLE, props, column="cms_id").select(*CITY_COLUMNS)
