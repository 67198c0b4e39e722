"""Reports over the access fact.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
item -- one video can carry a tenth of all hits -- is combined inside each
task before the shuffle and never lands whole in one task.  Top-k reports use
``row_number`` with a literal rank filter right above the window, which
Spark plans as a ``WindowGroupLimit`` that also trims each group before the
shuffle.  Ties are broken by the listed columns, so results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.calendar import month_begin, week_begin


def select_content(access: DataFrame, cms_type: str = "video", day: str | None = None) -> DataFrame:
    """Access rows of one content type, for one ``day`` (a partition filter) or all days."""
    cond = F.col("cms_type") == cms_type
    if day is not None:
        cond = (F.col("day") == day) & cond
    return access.filter(cond)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                  rank_col: str) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def views(content: DataFrame, by=("day", "cms_id")) -> DataFrame:
    """Hits per ``by``: ``times`` is the number of access rows."""
    return content.groupBy(*by).agg(F.count(F.lit(1)).alias("times"))


def traffic(content: DataFrame, by=("day", "cms_id")) -> DataFrame:
    """Traffic served per ``by``: ``traffics`` is the sum of traffic."""
    return content.groupBy(*by).agg(F.sum("traffic").alias("traffics"))


def city_views(content: DataFrame) -> DataFrame:
    """Hits per day, city and item."""
    return views(content, by=("day", "city", "cms_id"))


def city_top(content: DataFrame, n: int = 3, per_day: bool = True) -> DataFrame:
    """The ``n`` most-viewed items per city.

    With ``per_day`` the ranking is per (day, city); without it, (day, item)
    pairs of all days compete within a city.  Ties go to the earlier day,
    then the smaller id; tied counts never share a rank.
    """
    return rank_city_views(city_views(content), n, per_day)


def rank_city_views(counts: DataFrame, n: int = 3, per_day: bool = True) -> DataFrame:
    """:func:`city_top` of hits already counted per day, city and item."""
    if per_day:
        ranked = top_per_group(counts, ["day", "city"], [F.desc("times"), F.asc("cms_id")], n,
                               "times_rank")
    else:
        ranked = top_per_group(counts, ["city"],
                               [F.desc("times"), F.asc("day"), F.asc("cms_id")], n, "times_rank")
    return ranked.select("day", "city", "cms_id", "times", "times_rank")


def city_top_traffic(content: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` items serving the most traffic per (day, city)."""
    sums = traffic(content, by=("day", "city", "cms_id"))
    return top_per_group(sums, ["day", "city"], [F.desc("traffics"), F.asc("cms_id")], n,
                         "traffic_rank").select("day", "city", "cms_id", "traffics", "traffic_rank")


def top_by_views(content: DataFrame, n: int | None = None) -> DataFrame:
    """Items by hits, most first (then smaller id); ``n`` keeps the first n."""
    out = views(content).orderBy(F.desc("times"), F.asc("day"), F.asc("cms_id"))
    return out.limit(n) if n is not None else out


def top_by_traffic(content: DataFrame, n: int | None = None) -> DataFrame:
    """Items by traffic served, largest first (then smaller id); ``n`` keeps the first n."""
    out = traffic(content).orderBy(F.desc("traffics"), F.asc("day"), F.asc("cms_id"))
    return out.limit(n) if n is not None else out


def city_daily_hits(access: DataFrame) -> DataFrame:
    """Hits and traffic per day and city, all content types."""
    return access.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic")
    )


def content_type_mix(access: DataFrame) -> DataFrame:
    """Hits, traffic and distinct items per day and content type ('' = no content)."""
    return access.groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").alias("traffic"),
        F.count_distinct("cms_id").alias("items"),
    )


def hourly_hits(access: DataFrame) -> DataFrame:
    """Hits, traffic and distinct client addresses per hour (``yyyy-MM-dd HH``)."""
    return access.groupBy(F.substring("time", 1, 13).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").alias("traffic"),
        F.count_distinct("ip").alias("ips"),
    )


def _day_date(day: str = "day") -> Column:
    return F.to_date(F.col(day), "yyyyMMdd")


def weekly_views(content: DataFrame) -> DataFrame:
    """Hits per item and calendar week; weeks start on Sunday."""
    return content.groupBy(week_begin(_day_date()).alias("week_begin"), "cms_id").agg(
        F.count(F.lit(1)).alias("times")
    )


def monthly_city_traffic(access: DataFrame) -> DataFrame:
    """Traffic and hits per calendar month and city."""
    return access.groupBy(month_begin(_day_date()).alias("month_begin"), "city").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic")
    )


def unknown_city_share(access: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Per day, the share of access rows whose address maps to no city."""
    return (
        access.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("city") == unknown).alias("unknown_rows"),
        )
        .withColumn("share", F.col("unknown_rows") / F.col("rows"))
    )


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Estimated distinct non-null values of ``col`` from a DataSketches HLL sketch.

    The sketch holds exact hashes while a group is small and switches to 2^lg_k
    registers only when it grows (relative standard error about
    1.04 / sqrt(2^lg_k), 0.8 % at the default), so millions of small groups
    stay cheap to shuffle and large ones stay bounded.
    """
    marked = F.concat(F.lit("="), F.col(col).cast("string"))  # a sketch skips empty text
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k))


def approx_visitors(content: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact hits and estimated distinct client addresses per day and item.

    Sketches merge map-side, so a hot item costs no more than any other.
    """
    return content.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("hits"),
        approx_distinct("ip", lg_k).alias("visitors"),
    )


def province_daily_traffic(placed: DataFrame) -> DataFrame:
    """Hits and traffic per day, province and network provider."""
    return placed.groupBy("day", "province", "isp").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic")
    )


def top_client_addresses(access: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` client addresses with most hits per day (ties: smaller address)."""
    per_ip = access.groupBy("day", "ip", "city").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").alias("traffic"),
        F.count_distinct("cms_type", "cms_id").alias("items"),
    )
    return top_per_group(per_ip, ["day"], [F.desc("hits"), F.asc("ip")], n, "ip_rank").select(
        "day", "ip", "city", "hits", "traffic", "items", "ip_rank"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw lines occurring more than once, with copies, first line id and files."""
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("log_file").alias("files"),
        )
        .filter(F.col("copies") >= 2)
    )


def reject_reasons_daily(rejects: DataFrame) -> DataFrame:
    """Rejected raw lines per log-file day and reason."""
    file_day = F.regexp_extract("log_file", r"access-([0-9]{8})", 1)
    return rejects.groupBy(file_day.alias("file_day"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )
