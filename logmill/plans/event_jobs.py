"""App telemetry jobs over the ``app_messages``, ``upload_requests`` and counter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.calendar import day_begin, format_time, format_week, month_begin, week_begin
from logmill.functions.events import archive_parts, is_object, parse_event
from logmill.functions.text import signed_bigint
from logmill.operators import events as ev
from logmill.operators import uploads as up
from logmill.operators.reports import approx_distinct
from logmill.operators.stages import evaluate_once
from logmill.session import prepare
from logmill.sources.files import read_source, read_table

# Datetime patterns of the labelling jobs when the caller gives none.
LABEL_FORMAT = "yyyy-MM-dd HH:mm"
WEEK_LABEL_FORMAT = "yyyy-MM-dd"
ACCESS_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_source(spark, folder, "app_messages")


def _launches(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return ev.launches(_messages(spark, folder), keep=keep)


def city_launch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per event date and city, with the counter key."""
    return ev.launch_counts(_launches(spark, folder))


def lookup_launch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counter of each requested key; a missing key reads 0."""
    prepare(spark)
    return ev.lookup_counts(read_table(spark, folder, "counter_keys"),
                            read_table(spark, folder, "launch_counters")).select(
        "lookup_id", "row_key", "user_num")


def route_app_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archive kind of every non-empty message."""
    return ev.route(_messages(spark, folder).select("record_id", "value")).select("record_id", "log_kind")


def startup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose text contains ``appVersion``."""
    return ev.startup_lines(_messages(spark, folder).select("record_id", "value"))


def filter_valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Known events, without startups that lack their user or app."""
    return ev.valid_events(_messages(spark, folder).select("record_id", "value"))


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_source(spark, folder, "upload_requests")


def parse_startup_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies posted to the startup endpoint, bound to the startup schema."""
    return up.parse_uploads(_uploads(spark, folder), "startup")


def parse_page_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies posted to the page endpoint, bound to the page-visit schema (numbers default to 0)."""
    return up.parse_uploads(_uploads(spark, folder), "page")


def parse_error_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies posted to the error endpoint, bound to the error schema."""
    return up.parse_uploads(_uploads(spark, folder), "error")


def canonical_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every bound upload written back as one canonical JSON line."""
    return up.canonical_events(_uploads(spark, folder))


def upload_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, unusable bodies and retried bodies per arrival day and endpoint.

    A retry repeats the endpoint and body of an earlier request.  One scan and
    one aggregation per (endpoint, body, day) -- partial, so a body repeated
    millions of times costs one row per task -- then a window over each
    body's few day rows finds the day of its first request, which alone gives
    one request back; everything else is a small final sum.
    """
    req = _uploads(spark, folder)
    day = F.date_format("received_ts", "yyyy-MM-dd")
    per_body = req.groupBy("endpoint", "body", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("request_id").alias("first_id")
    )
    first_day = Window.partitionBy("endpoint", "body").orderBy("first_id")
    bad = ~is_object(parse_event(F.col("body"), ["type"]))
    return (
        per_body.withColumn("_first", F.row_number().over(first_day) == 1)
        .groupBy("day", "endpoint")
        .agg(
            F.sum("n").alias("requests"),
            F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad_bodies"),
            F.sum(F.col("n") - F.when(F.col("_first"), 1).otherwise(0)).alias("repeats"),
        )
    )


def message_period_starts(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    """Day, week (Sunday) and month start of each message's arrival, shifted by ``n``."""
    m = _messages(spark, folder)
    return m.select(
        "record_id",
        day_begin(F.col("ingest_ts"), n).alias("day_begin"),
        week_begin(F.col("ingest_ts"), n).alias("week_begin"),
        month_begin(F.col("ingest_ts"), n).alias("month_begin"),
    )


def access_period_starts(spark: SparkSession, folder: str, pattern: str = ACCESS_TIME_PATTERN,
                         n: int = 1) -> DataFrame:
    """Period starts of the text time of formatted log lines, read with ``pattern``."""
    prepare(spark)
    lines = read_source(spark, folder, "access_tsv")
    time = F.substring_index("value", "\t", 1)
    return lines.select(time.alias("time")).select(
        "time",
        day_begin(F.col("time"), n, fmt=pattern).alias("day_begin"),
        week_begin(F.col("time"), n, fmt=pattern).alias("week_begin"),
        month_begin(F.col("time"), n, fmt=pattern).alias("month_begin"),
    )


def _event_ms(spark: SparkSession, folder: str) -> DataFrame:
    m = evaluate_once(_messages(spark, folder).select("record_id", parse_event(F.col("value"), [
        "startTimeInMs", "createTimeInMs"]).alias("_e")))
    ms = F.coalesce(signed_bigint(F.col("_e.startTimeInMs")), signed_bigint(F.col("_e.createTimeInMs")))
    return m.filter(is_object("_e")).select("record_id", ms.alias("event_ms")).filter(
        F.col("event_ms").isNotNull())


def event_time_labels(spark: SparkSession, folder: str, fmt: str = LABEL_FORMAT) -> DataFrame:
    """Each event labelled with its event time formatted by ``fmt``."""
    return _event_ms(spark, folder).withColumn("label", format_time(F.col("event_ms"), fmt))


def event_week_labels(spark: SparkSession, folder: str, fmt: str = WEEK_LABEL_FORMAT) -> DataFrame:
    """Each event labelled with the Sunday that starts its week."""
    return _event_ms(spark, folder).withColumn("week_label", format_week(F.col("event_ms"), fmt))


def page_flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page-to-page transitions per day."""
    visits = ev.page_visits(_messages(spark, folder), keep=())
    return visits.groupBy("date", "current_page", "next_page").agg(F.count(F.lit(1)).alias("visits"))


def page_stay_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and time spent per page over the whole period."""
    visits = ev.page_visits(_messages(spark, folder), keep=())
    return visits.groupBy("current_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("stay_duration_in_secs").alias("total_stay_secs"),
    ).withColumn("avg_stay_secs", F.col("total_stay_secs") / F.col("visits"))


def error_counts_by_major(spark: SparkSession, folder: str) -> DataFrame:
    """Errors and affected users per day, app and main error line."""
    errs = ev.errors(_messages(spark, folder), keep=())
    return errs.groupBy("date", "app_id", "error_major").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("user_id").alias("users")
    )


def launches_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per day, app, platform and app version."""
    return _launches(spark, folder).groupBy("date", "app_id", "app_platform", "app_version").agg(
        F.count(F.lit(1)).alias("launches"))


def active_time_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Launches and total active time per day and city."""
    return _launches(spark, folder).groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("launches"), F.sum("active_time_in_ms").alias("active_ms"))


def approx_daily_users(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Exact launches and estimated distinct users per day and city (HLL sketches)."""
    return _launches(spark, folder).groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("launches"), approx_distinct("user_id", lg_k).alias("users"))


def user_daily_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per user and day, with the distinct cities launched from."""
    return (
        _launches(spark, folder)
        .filter(F.col("user_id").isNotNull())
        .groupBy("date", "user_id")
        .agg(F.count(F.lit(1)).alias("launches"), F.array_sort(F.collect_set("city")).alias("cities"))
    )


def late_launch_events(spark: SparkSession, folder: str) -> DataFrame:
    """Launches that arrived on a later day than they happened, per event and arrival day."""
    launches = _launches(spark, folder, keep=("ingest_ts",))
    arrival = F.date_format("ingest_ts", "yyyy-MM-dd")
    return (
        launches.withColumn("arrival_date", arrival)
        .filter(F.col("arrival_date") > F.col("date"))
        .groupBy("date", "arrival_date")
        .agg(F.count(F.lit(1)).alias("launches"),
             F.max(F.unix_millis("ingest_ts") - F.col("start_time_in_ms")).alias("max_delay_ms"))
    )


def launch_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per day and city beside the same city's launches the day before.

    The previous day is a one-day ``RANGE`` frame over the day starts of each
    city's daily counts: exactly one day back, NULL (read as 0) when that day
    had none.  The counts are one row per (day, city), so the window is small
    whatever the number of launches.
    """
    counts = _launches(spark, folder).groupBy(day_begin(F.col("date")).alias("day_begin"), "city").agg(
        F.count(F.lit(1)).alias("launches"))
    day_ms = 86_400_000
    previous = Window.partitionBy("city").orderBy("day_begin").rangeBetween(-day_ms, -day_ms)
    return counts.select("day_begin", "city", "launches",
                         F.coalesce(F.sum("launches").over(previous), F.lit(0)).cast("bigint")
                         .alias("prev_launches"))


def archive_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per archive kind and arrival minute: the manifest of the archive."""
    routed = ev.route(_messages(spark, folder).select("value", "ingest_ts"))
    return routed.groupBy("log_kind", *archive_parts(F.col("ingest_ts"))).agg(
        F.count(F.lit(1)).alias("messages"))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Launches and exact distinct launching users per day.

    The exact companion of the sketch-based daily users; the distinct count
    runs as a two-level aggregation, so a very active user is no hot key.
    """
    return _launches(spark, folder).groupBy("date").agg(
        F.count(F.lit(1)).alias("launches"), F.count_distinct("user_id").alias("users"))


def archive_bytes_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes the archive receives per kind and arrival day, to size its storage."""
    routed = ev.route(_messages(spark, folder).select("value", "ingest_ts"))
    return routed.groupBy("log_kind", F.date_format("ingest_ts", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).alias("bytes"))


def hourly_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per UTC hour of the day (0-23) and platform, to see when the app is used."""
    hour = F.hour(F.timestamp_millis("start_time_in_ms"))
    return _launches(spark, folder).groupBy(hour.alias("hour"), "app_platform").agg(
        F.count(F.lit(1)).alias("launches"))


def crash_groups(spark: SparkSession, folder: str, frames: int = 5) -> DataFrame:
    """App errors by app and place in the code: how many, whom they hit, since when, and the latest one."""
    prepare(spark)
    errors = ev.errors(read_source(spark, folder, "app_messages"), keep=("record_id",))
    by_place = errors.select("record_id", "app_id", "user_id", "create_time_in_ms", ev.stack_trace(F.col("error_in_detail"), frames).alias("trace"))
    return by_place.groupBy("app_id", "trace").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("user_id").alias("users"),
        F.min("create_time_in_ms").alias("first_ms"),
        F.max("create_time_in_ms").alias("last_ms"),
        F.max(F.struct("create_time_in_ms", "record_id"))["record_id"].alias("last_record_id"),
    )
