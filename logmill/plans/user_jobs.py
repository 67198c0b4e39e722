"""App users over time: the typed event table, sessions, retention, and errors by release.

One user can send a large part of all events, so nothing here orders a user's
whole history in one task: events are first reduced within an hour, or to one row
per day or week, and only these few rows are ordered per user.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.calendar import week_begin
from logmill.functions.events import timestamp_of
from logmill.operators import events as ev
from logmill.operators.typed_events import EVENT_SCHEMA, distinct_messages, typed_events
from logmill.session import ensure_folder, prepare, work_path
from logmill.sources.files import read_source, stored

HOUR_MS = 3_600_000
WEEK_MS = 7 * 24 * HOUR_MS


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_source(spark, folder, "app_messages").select("record_id", "value")


# ---------------------------------------------------------------- event table

def store_events(messages: DataFrame, base: str) -> None:
    """Write the typed events of ``messages`` and the unusable ones under ``base``, replacing both, in one pass."""
    rows = typed_events(distinct_messages(messages))
    status = F.when(F.col("reason").isNull(), "events").otherwise("unusable").alias("status")
    rows.select("*", status).hint("rebalance", "status", "date").write.mode("overwrite").partitionBy("status", "date").parquet(base)
    for name in ("events", "unusable"):  # both tables exist, also without rows
        ensure_folder(messages.sparkSession, f"{base}/status={name}")


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """The event table under ``base``, partitioned by ``date``."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/status=events")


def read_unusable(spark: SparkSession, base: str) -> DataFrame:
    """Messages under ``base`` that are no event: the first ``record_id``, how many ``copies``, and why."""
    return spark.read.schema("record_id BIGINT, copies BIGINT, value STRING, reason STRING").parquet(f"{base}/status=unusable")


def build_event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every app event once, typed, in a table partitioned by event date; unusable messages are set apart."""
    base = work_path(spark, "event_fact")
    store_events(_messages(spark, folder), base)
    return read_events(spark, base)


# ---------------------------------------------------------------- sessions

def sessions(visits: DataFrame) -> DataFrame:
    """Sessions of typed page visits: a visit whose index does not exceed the one before starts a new session.

    Visits are cut into runs of rising indexes within each hour; runs are then
    joined across hours, so ordering a user takes one row per run.
    """
    hourly = Window.partitionBy("user_id", "hour").orderBy("create_time_in_ms", "record_id")
    before = F.lag("page_visit_index").over(hourly)
    runs = (
        visits.withColumn("hour", F.floor(F.col("create_time_in_ms") / HOUR_MS))
        .withColumn("_starts", F.when(F.col("page_visit_index") > before, 0).otherwise(1))
        .withColumn("run", F.sum("_starts").over(hourly))
        .groupBy("user_id", "hour", "run")
        .agg(
            F.min("create_time_in_ms").alias("start_time_in_ms"),
            F.min("page_visit_index").alias("_first"),  # indexes rise within a run
            F.max("page_visit_index").alias("_last"),
            F.count(F.lit(1)).alias("pages"),
            F.sum("stay_duration_in_secs").alias("stay_secs"),
        )
    )
    in_time = Window.partitionBy("user_id").orderBy("hour", "run")
    goes_on = (F.col("run") == 1) & (F.col("_first") > F.lag("_last").over(in_time))
    return (
        runs.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("session_no", F.sum("_starts").over(in_time))
        .groupBy("user_id", "session_no")
        .agg(F.min("start_time_in_ms").alias("start_time_in_ms"), F.sum("pages").alias("pages"), F.sum("stay_secs").alias("stay_secs"))
    )


def page_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every app user, with their pages and seconds."""
    events = typed_events(distinct_messages(_messages(spark, folder)))
    return sessions(events.filter((F.col("type") == 1) & F.col("user_id").isNotNull()))


# ---------------------------------------------------------------- users by day and week

def launch_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the users first seen on a day who launch the app again a number of days later."""
    launches = ev.launches(_messages(spark, folder), keep=()).filter(F.col("user_id").isNotNull())
    day_no = F.unix_date(timestamp_of("start_time_in_ms").cast("date"))
    days = launches.select("user_id", F.struct(day_no.alias("no"), "date").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        days.withColumn("first", first)
        .groupBy(F.col("first.date").alias("first_date"), (F.col("day.no") - F.col("first.no")).alias("day_number"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    new_users = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("new_users", new_users).withColumn("share", F.col("users") / F.col("new_users"))


def weekly_user_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returning and lost users per week, weeks starting on Sunday."""
    launches = ev.launches(_messages(spark, folder), keep=()).filter(F.col("user_id").isNotNull())
    weeks = launches.select("user_id", week_begin(timestamp_of("start_time_in_ms")).alias("week_begin")).distinct()
    before = F.lag("week_begin").over(Window.partitionBy("user_id").orderBy("week_begin"))
    directly = F.col("_before") == F.col("week_begin") - WEEK_MS
    counts = weeks.withColumn("_before", before).groupBy("week_begin").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("_before").isNull()).alias("new_users"),
        F.count_if(directly).alias("retained_users"),
        F.count_if(~directly).alias("returning_users"),
    )
    # One row per calendar week is left, so a window over all of them is small.
    last_week = F.sum("active_users").over(Window.orderBy("week_begin").rangeBetween(-WEEK_MS, -WEEK_MS))
    return counts.withColumn("lost_users", F.coalesce(last_week, F.lit(0)) - F.col("retained_users"))


# ---------------------------------------------------------------- errors by release

def trace_errors(events: DataFrame) -> DataFrame:
    """``events`` with the ``app_version`` of errors taken from the user's latest launch of the app before them.

    Rows are launches and errors (``is_error``) with ``record_id``, ``app_id``,
    ``user_id``, ``app_version`` and ``time``.  The latest launch is looked up
    within the hour of the error first, then among the last launches of earlier hours.
    """
    key = ["user_id", "app_id", "hour"]
    known = F.col("user_id").isNotNull() & F.col("app_id").isNotNull()
    keyed = events.filter(known).withColumn("hour", F.floor(F.col("time") / HOUR_MS)).withColumn(
        "launch", F.when(~F.col("is_error"), F.struct("time", "record_id", "app_version")))
    so_far = Window.partitionBy(*key).orderBy("time", "is_error", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    errors = keyed.withColumn("_in_hour", F.last("launch", ignorenulls=True).over(so_far)).filter("is_error")
    earlier = Window.partitionBy("user_id", "app_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = keyed.groupBy(*key).agg(F.max("launch").alias("_latest")).select(
        *key, F.last("_latest", ignorenulls=True).over(earlier).alias("_earlier"))
    traced = errors.join(hours, key).withColumn("app_version", F.coalesce("_in_hour", "_earlier")["app_version"])
    return traced.select(*events.columns).unionByName(events.filter(~F.col("is_error") | ~known))


def errors_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    """Launches, errors and affected users per app version; an error belongs to the launch it happened in."""
    messages = _messages(spark, folder)
    columns = ["record_id", "app_id", "user_id", "app_version"]
    launches = ev.launches(messages, keep=("record_id",)).select(
        *columns, F.col("start_time_in_ms").alias("time"), F.lit(False).alias("is_error"))
    errors = ev.errors(messages, keep=("record_id",)).withColumn("app_version", F.lit(None).cast("string")).select(
        *columns, F.col("create_time_in_ms").alias("time"), F.lit(True).alias("is_error"))
    traced = trace_errors(stored(launches.unionByName(errors), "launches_and_errors"))
    return traced.groupBy("app_id", "app_version").agg(
        F.count_if(~F.col("is_error")).alias("launches"),
        F.count_if("is_error").alias("errors"),
        F.count_distinct(F.when(F.col("is_error"), F.col("user_id"))).alias("users"),
    ).withColumn("errors_per_launch", F.try_divide("errors", "launches"))


# ---------------------------------------------------------------- users about to be lost

FEATURES = ["idle_days", "days_7", "days_14", "days_28", "launches", "known_days"]


def _habits(days: DataFrame, cut: int) -> DataFrame:
    """Per user how often and how lately they launched the app before day ``cut``."""
    since = lambda n: F.count_if(F.col("day") >= cut - n).cast("double")
    return days.filter(F.col("day") < cut).groupBy("user_id").agg(
        F.log1p(F.lit(cut) - F.max("day")).alias("idle_days"), since(7).alias("days_7"), since(14).alias("days_14"), since(28).alias("days_28"),
        F.log1p(F.sum("launches")).alias("launches"), F.log1p(F.lit(cut) - F.min("day")).alias("known_days"),
    )


def _returns(days: DataFrame, cut: int) -> DataFrame:
    """Users with a launch in the week from day ``cut`` on."""
    return days.filter(F.col("day").between(cut, cut + 6)).select("user_id").distinct().withColumn("returned", F.lit(True))


def score_returning(days: DataFrame, cut: int, weeks: int = 2) -> DataFrame:
    """``user_id, score, returned`` of every user of ``days`` (user_id, day, launches) seen before day ``cut``.

    A logistic regression learns from the ``weeks`` weeks before ``cut``: what
    users had done before each week, and whether they launched the app in it.
    Where these weeks hold no two outcomes, all scores are 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    judged = lambda at: _habits(days, at).join(_returns(days, at), "user_id", "left").fillna(False, ["returned"])
    now = judged(cut)
    known = reduce(DataFrame.unionByName, [judged(cut - 7 * (i + 1)) for i in range(weeks)])
    known = stored(known.withColumn("label", F.col("returned").cast("double")), "known_returns")
    if known.select("label").distinct().count() < 2:
        return now.select("user_id", F.lit(0.5).alias("score"), "returned")
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=15, regParam=0.001).fit(features.transform(known))
    return model.transform(features.transform(now)).select("user_id", vector_to_array("probability")[1].alias("score"), "returned")


def predict_returning_users(spark: SparkSession, folder: str, cut: str = "2024-03-24") -> DataFrame:
    """How likely each app user seen before ``cut`` is to launch the app in the week from then on, and whether they did."""
    launches = ev.launches(_messages(spark, folder), keep=()).filter(F.col("user_id").isNotNull())
    day = F.unix_date(timestamp_of("start_time_in_ms").cast("date"))
    days = stored(launches.groupBy("user_id", day.alias("day")).agg(F.count(F.lit(1)).alias("launches")), "launch_days")
    return score_returning(days, (date.fromisoformat(cut) - date(1970, 1, 1)).days)
