"""Reports written as SQL text over registered views.

Parameters are bound with named markers (``:day``, ``:n``) and the view name
with ``IDENTIFIER(:view)``, so no value is ever pasted into the text.  The
plans are the same as those of the DataFrame reports: the rank filter sits
right above the window and becomes a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.functions.calendar import register_calendar_functions
from logmill.operators import events as ev
from logmill.plans.access_jobs import access_rows
from logmill.plans.report_jobs import REPORT_DAY
from logmill.session import prepare
from logmill.sources.files import read_source

# Hits per day and video, most viewed first.
DAILY_VIEWS_SQL = """
SELECT day, cms_id, count(1) AS times
FROM IDENTIFIER(:view)
WHERE day = :day AND cms_type = :cms_type
GROUP BY day, cms_id
ORDER BY times DESC, cms_id
"""

# Traffic served per day and video, largest first.
DAILY_TRAFFIC_SQL = """
SELECT day, cms_id, sum(traffic) AS traffics
FROM IDENTIFIER(:view)
WHERE day = :day AND cms_type = :cms_type
GROUP BY day, cms_id
ORDER BY traffics DESC, cms_id
"""

# The n most-viewed videos per city on one day; ties go to the smaller id.
CITY_TOP_SQL = """
SELECT day, city, cms_id, times, times_rank
FROM (
  SELECT day, city, cms_id, times,
         row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS times_rank
  FROM (
    SELECT day, city, cms_id, count(1) AS times
    FROM IDENTIFIER(:view)
    WHERE day = :day AND cms_type = :cms_type
    GROUP BY day, city, cms_id
  )
)
WHERE times_rank <= :n
"""

# Launches per week (starting Sunday) and city, through the calendar functions.
WEEKLY_CITY_LAUNCHES_SQL = """
SELECT week_begin(timestamp_millis(start_time_in_ms)) AS week_begin,
       city,
       count(1) AS launches
FROM IDENTIFIER(:view)
GROUP BY week_begin(timestamp_millis(start_time_in_ms)), city
"""

REPORTS = {"views": DAILY_VIEWS_SQL, "traffic": DAILY_TRAFFIC_SQL, "city_top": CITY_TOP_SQL}


def report_sql(access: DataFrame, report: str, view: str = "access_fact", **params) -> DataFrame:
    """Run report ``report`` (views, traffic, city_top) as SQL over ``access``.

    ``params`` are bound: ``day``, ``cms_type`` (default video) and, for
    city_top, ``n`` (default 3).
    """
    access.createOrReplaceTempView(view)
    args = {"view": view, "cms_type": "video", **params}
    if report == "city_top":
        args.setdefault("n", 3)
    return access.sparkSession.sql(REPORTS[report], args=args)


def sql_content_reports(spark: SparkSession, folder: str, day: str = REPORT_DAY, n: int = 3) -> DataFrame:
    """The daily city top-``n`` report, run as SQL with bound parameters."""
    return report_sql(access_rows(spark, folder), "city_top", day=day, n=n)


def sql_views_report(spark: SparkSession, folder: str, day: str = REPORT_DAY) -> DataFrame:
    """Hits per video on ``day``, run as SQL with bound parameters, most viewed first."""
    return report_sql(access_rows(spark, folder), "views", day=day)


def sql_traffic_report(spark: SparkSession, folder: str, day: str = REPORT_DAY) -> DataFrame:
    """Traffic per video on ``day``, run as SQL with bound parameters, largest first."""
    return report_sql(access_rows(spark, folder), "traffic", day=day)


def sql_calendar_rollup(spark: SparkSession, folder: str, view: str = "launches") -> DataFrame:
    """Launches per week and city, grouped in SQL with the registered calendar functions."""
    prepare(spark)
    register_calendar_functions(spark)
    ev.launches(read_source(spark, folder, "app_messages"), keep=()).createOrReplaceTempView(view)
    return spark.sql(WEEKLY_CITY_LAUNCHES_SQL, args={"view": view})
