"""App telemetry: startup, page-visit and error events from the message topic.

Each message is parsed once into text fields (see ``logmill.functions.events``)
and the kinds are projections of that parse:

* a **launch** is a message whose text contains ``appVersion`` -- the test
  the counting job has always used -- and that is a JSON object whose
  ``startTimeInMs`` is a number (``1.71e12`` too, a fraction is cut off) or a
  string of digits; error traces that merely mention ``appVersion`` have no
  start time and are skipped;
* a **page visit** is an object with ``type`` 1, its numbers defaulting to 0;
* an **error** is an object with ``type`` 2 and a numeric ``createTimeInMs``.

Counts are launches, not distinct users, and late messages count toward the
day they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.events import (
    is_object,
    launch_row_key,
    log_kind,
    parse_event,
    timestamp_of,
    utc_day,
)
from logmill.functions.text import signed_bigint, whole_part
from logmill.operators.stages import evaluate_once

STARTUP_MARK = "appVersion"
#: A start time that is written without quotes.
BARE_START = r'"startTimeInMs"\s*:\s*-?[0-9]'


def _field(name: str):
    return F.col(f"_e.{name}")


def with_event(messages: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """``keep`` columns plus ``_e``, the parsed event (text fields); each value is parsed once.

    Only the kept columns pass the parse, so the scan still reads just them
    and the value.
    """
    keep = [c for c in messages.columns if c != "_e"] if keep is None else list(keep)
    return evaluate_once(messages.select(*keep, parse_event(F.col(value_col)).alias("_e")))


def launches(messages: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """Launch events with ``date`` (UTC day of the start) and typed startup fields.

    ``keep`` lists message columns to carry along (default: all of them).
    """
    keep = list(messages.columns) if keep is None else list(keep)
    startups = messages.filter(F.col(value_col).contains(STARTUP_MARK)).withColumn("_bare", F.col(value_col).rlike(BARE_START))
    parsed = with_event(startups, value_col, [*keep, "_bare"])
    text = F.col("_e.startTimeInMs")
    start = F.coalesce(signed_bigint(text), F.when(F.col("_bare"), whole_part(text)))
    return (
        parsed.filter(is_object("_e"))
        .select(*keep, "_e", start.alias("start_time_in_ms"))
        .filter(timestamp_of("start_time_in_ms").isNotNull())
        .select(
            *keep,
            utc_day(F.col("start_time_in_ms")).alias("date"),
            F.col("_e.city").alias("city"),
            F.col("_e.userId").alias("user_id"),
            F.col("_e.appId").alias("app_id"),
            F.col("_e.appPlatform").alias("app_platform"),
            F.col("_e.appVersion").alias("app_version"),
            "start_time_in_ms",
            signed_bigint(F.col("_e.activeTimeInMs")).alias("active_time_in_ms"),
        )
    )


def launch_counts(launch_rows: DataFrame) -> DataFrame:
    """Launches per event date and city, keyed ``yyyy-MM-dd_<city>``."""
    return (
        launch_rows.groupBy("date", "city")
        .agg(F.count(F.lit(1)).alias("user_num"))
        .select("date", "city", launch_row_key(F.col("date"), F.col("city")).alias("row_key"),
                "user_num")
    )


def page_visits(messages: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """Page-visit events (``type`` 1); missing numbers are 0."""
    keep = list(messages.columns) if keep is None else list(keep)
    parsed = with_event(messages, value_col, keep)
    created = F.coalesce(signed_bigint(_field("createTimeInMs")), F.lit(0).cast("bigint"))
    return parsed.filter(is_object("_e") & (_field("type") == "1")).select(
        *keep,
        utc_day(created).alias("date"),
        _field("userId").alias("user_id"),
        _field("appId").alias("app_id"),
        _field("currentPage").alias("current_page"),
        _field("nextPage").alias("next_page"),
        F.coalesce(signed_bigint(_field("stayDurationInSecs")), F.lit(0).cast("bigint"))
        .alias("stay_duration_in_secs"),
        created.alias("create_time_in_ms"),
    )


def errors(messages: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """Error events (``type`` 2) with a numeric ``createTimeInMs``."""
    keep = list(messages.columns) if keep is None else list(keep)
    parsed = with_event(messages, value_col, keep)
    created = signed_bigint(_field("createTimeInMs"))
    return (
        parsed.filter(is_object("_e") & (_field("type") == "2"))
        .select(*keep, "_e", created.alias("create_time_in_ms"))
        .filter(F.col("create_time_in_ms").isNotNull())
        .select(
            *keep,
            utc_day(F.col("create_time_in_ms")).alias("date"),
            F.col("_e.userId").alias("user_id"),
            F.col("_e.appId").alias("app_id"),
            F.col("_e.errorMajor").alias("error_major"),
            F.col("_e.errorInDetail").alias("error_in_detail"),
            "create_time_in_ms",
        )
    )


def stack_trace(detail, frames: int = 5):
    """Names of the first ``frames`` frames of an error's text, one per line; '' without any.

    A frame is a line ``at <name>(<place>)``, indented or not.
    """
    lines = F.filter(F.split(detail, "\n", -1), lambda line: line.rlike(r"\A[ \t]*at "))
    names = F.transform(F.slice(lines, 1, frames), lambda line: F.regexp_extract(line, r"\A[ \t]*at ([^(]*)", 1))
    return F.coalesce(F.array_join(names, "\n"), F.lit(""))


def route(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages with their archive kind in ``log_kind``; NULL and empty ones are skipped.

    Kind follows the JSON ``type`` (0, 1, 2, as a number or a digit string);
    any other non-empty message -- other type, no type, broken JSON -- is
    ``unknown``, so every message lands somewhere.
    """
    v = F.col(value_col)
    return (
        messages.filter(v.isNotNull() & (v != ""))
        .withColumn("_t", parse_event(v, ["type"]))
        .withColumn("log_kind", log_kind(F.when(is_object("_t"), F.col("_t.type"))))
        .drop("_t")
    )


def startup_lines(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose text contains ``appVersion`` (case-sensitive)."""
    return messages.filter(F.col(value_col).contains(STARTUP_MARK))


def valid_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop messages that are no known event and startups without user or app."""
    v = F.col(value_col)
    known = v.contains("appVersion") | v.contains("currentPage") | v.contains("errorMajor")
    parsed = evaluate_once(messages.filter(known).select("*", parse_event(v, ["userId", "appId"]).alias("_e")))
    startup_ok = is_object("_e") & F.col("_e.userId").isNotNull() & F.col("_e.appId").isNotNull()
    return parsed.filter(~v.contains("appVersion") | F.coalesce(startup_ok, F.lit(False))).drop("_e")


def lookup_counts(keys: DataFrame, counters: DataFrame) -> DataFrame:
    """Counter of each requested key, matched exactly; a missing key reads 0.

    One row per key row (repeated keys each get one).  Counters hold one row
    per key, so the left join keeps the row count.
    """
    stored = counters.select("row_key", F.col("user_num").alias("_stored"))
    return keys.join(stored, "row_key", "left").select(
        *keys.columns, F.coalesce(F.col("_stored"), F.lit(0).cast("bigint")).alias("user_num")
    )


def merge_counters(counters: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new launch counts to stored counters, per ``row_key``.

    A union and one aggregation: partial sums per task, then a single shuffle
    on the key, whatever the skew.
    """
    return (
        counters.select("row_key", "user_num")
        .unionByName(new_counts.select("row_key", "user_num"))
        .groupBy("row_key")
        .agg(F.sum("user_num").alias("user_num"))
    )

