"""Jobs over the traffic of the whole site: all data centres, visits, and an audit of published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill import SITE_PREFIX
from logmill.functions.logtime import FORMATTED_TIME_PATTERN, day_key, utc_time
from logmill.operators import access as acc
from logmill.operators import reports as rep
from logmill.operators.geo import with_city
from logmill.plans.access_jobs import access_rows, fact_path, store_facts
from logmill.plans.report_jobs import VIDEO
from logmill.session import prepare, work_path
from logmill.sources.files import ACCESS_SCHEMA, read_source, read_table, stored

#: Zone of the wall-clock times in formatted logs.
FORMATTED_LOG_ZONE = "+08:00"
#: Seconds without a hit that end a visit.
VISIT_GAP = 1800
UNREADABLE_TIME = "1970-01-01 00:00:00"


def build_site_fact(spark: SparkSession, folder: str, prefix: str = SITE_PREFIX,
                    zone: str = FORMATTED_LOG_ZONE) -> DataFrame:
    """One access fact, by UTC day, of the raw logs and of formatted logs whose times are those of ``zone``.

    Rejected lines of both lie beside it with their source, file and reason.
    """
    prepare(spark)
    raw = acc.judge_raw(read_source(spark, folder, "access_lines"), prefix, keep=("log_file",))
    local = acc.judge_formatted(read_source(spark, folder, "access_tsv"), prefix, keep=("log_file",))
    formatted = local.withColumn("time", utc_time("time", zone)).withColumn("day", day_key("time"))
    both = raw.withColumn("source", F.lit("access_lines")).unionByName(formatted.withColumn("source", F.lit("access_tsv")))
    base = work_path(spark, "site_fact")
    store_facts(both, read_table(spark, folder, "ip_ranges"), base, ("source", "log_file"), compact=True)
    schema = T.StructType([T.StructField("source", T.StringType()), *ACCESS_SCHEMA])
    return spark.read.schema(schema).parquet(fact_path(base))


def visits(hits: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits per ``ip``: hits that follow each other within ``gap`` seconds.

    Hits in the same stretch of ``gap`` seconds always share a visit, so only
    stretches are numbered.  What is then ordered per address is one row per
    stretch, however busy the address.  The hits are stored as they are read and
    move to other tasks once, to meet the number of their visit.
    """
    second = F.unix_seconds(F.col("time").cast("timestamp"))
    timed = stored(hits.select("ip", "cms_type", "cms_id", "traffic", second.alias("second")), "visit_hits")
    timed = timed.withColumn("stretch", F.floor(F.col("second") / gap))
    in_time = Window.partitionBy("ip").orderBy("stretch")
    follows = F.col("first") - F.lag("last").over(in_time) <= gap
    numbered = (
        timed.groupBy("ip", "stretch").agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn("_starts", F.when(follows, 0).otherwise(1))
        .select("ip", "stretch", F.sum("_starts").over(in_time).alias("visit"))
    )
    items = timed.join(numbered, ["ip", "stretch"]).groupBy("ip", "visit", "cms_type", "cms_id").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic"))
    written = lambda at: F.date_format(F.timestamp_seconds(at), FORMATTED_TIME_PATTERN)
    return items.groupBy("ip", "visit").agg(
        written(F.min("first")).alias("start_time"), written(F.max("last")).alias("end_time"), F.sum("hits").alias("hits"),
        F.sum("traffic").alias("traffic"), F.count_if(F.col("cms_type") != "").alias("items"),
    )


def site_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every client address, with its city; hits whose time is unreadable are left out."""
    hits = access_rows(spark, folder, place=False).filter(F.col("time") != UNREADABLE_TIME)
    return with_city(visits(hits), read_table(spark, folder, "ip_ranges")).select(
        "ip", "city", "start_time", "end_time", "hits", "traffic", "items")


def audit_views(published: DataFrame, current: DataFrame) -> DataFrame:
    """Where ``published`` and ``current`` views (day, cms_id, times) differ, on days that both have."""
    none = F.lit(None).cast("bigint")
    pairs = (
        published.select("day", "cms_id", F.col("times").alias("p"), none.alias("c"))
        .unionByName(current.select("day", "cms_id", none.alias("p"), F.col("times").alias("c")))
        .groupBy("day", "cms_id").agg(F.max("p").alias("p"), F.max("c").alias("c"))
    )
    days = pairs.groupBy("day").agg(F.max("p").alias("_p"), F.max("c").alias("_c")).where("_p IS NOT NULL AND _c IS NOT NULL")
    of_both = pairs.join(F.broadcast(days.select("day")), "day", "left_semi")  # one row per calendar day
    return of_both.select(
        "day", "cms_id", F.coalesce("p", F.lit(0)).alias("published_times"), F.coalesce("c", F.lit(0)).alias("current_times")
    ).withColumn("difference", F.col("current_times") - F.col("published_times")).filter("difference <> 0")


def audit_published_views(spark: SparkSession, folder: str) -> DataFrame:
    """Days and videos whose published views no longer match the access logs."""
    current = rep.views(rep.select_content(access_rows(spark, folder, place=False), VIDEO))
    return audit_views(read_table(spark, folder, "published_views"), current)


def trending(views: DataFrame, n: int = 10, days: int = 7) -> DataFrame:
    """The ``n`` items of ``views`` (day, cms_id, times) that gained most against the ``days`` days before, for every day.

    Every daily count enters the sums of the days after it, so no item's history is
    ordered.  Days come from the second pair of periods on.
    """
    dated = views.withColumn("date", F.unix_date(F.try_to_timestamp("day", F.lit("yyyyMMdd")).cast("date")))
    known = dated.select("day", "date").distinct()  # a row per day
    first = known.agg(F.min("date").alias("first"))
    reported = known.join(F.broadcast(first), F.col("date") >= F.col("first") + 2 * days - 1).select("day", F.col("date").alias("on"))
    later = dated.select("cms_id", "times", F.posexplode(F.sequence("date", F.col("date") + 2 * days - 1)).alias("age", "on"))
    amount = lambda which: F.sum(F.when(which, F.col("times")).otherwise(0))
    rises = later.join(F.broadcast(reported), "on").groupBy("day", "cms_id").agg(
        amount(F.col("age") < days).alias("recent"), amount(F.col("age") >= days).alias("previous"))
    ranked = Window.partitionBy("day").orderBy(F.desc("rise"), "cms_id")
    rises = rises.withColumn("rise", F.col("recent") - F.col("previous")).filter(F.col("rise") > 0)
    return rises.withColumn("rise_rank", F.row_number().over(ranked)).filter(F.col("rise_rank") <= n)


def trending_content(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` videos whose weekly views rose most, for every day."""
    hits = access_rows(spark, folder, place=False).filter(F.col("time") != UNREADABLE_TIME)
    return trending(rep.views(rep.select_content(hits, VIDEO)), n)
