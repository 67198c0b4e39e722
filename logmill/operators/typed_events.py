"""App messages of all kinds as rows of one typed table.

A message is an event when it is a JSON object whose ``type`` is 0 (startup), 1
(page visit) or 2 (error); its fields are bound like an upload of that kind, and
the columns of other kinds are NULL.  Any other message gets the reason why it is
none: ``empty``, ``no_json_object`` or ``unknown_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.events import is_object, parse_event, timestamp_of, utc_day
from logmill.operators.stages import evaluate_once
from logmill.operators.uploads import KINDS, typed

EVENT_SCHEMA = (
    "record_id BIGINT, type INT, user_id STRING, app_id STRING, app_platform STRING, app_version STRING, "
    "start_time_in_ms BIGINT, active_time_in_ms BIGINT, city STRING, current_page STRING, next_page STRING, "
    "page_view_cnt_in_session INT, page_visit_index INT, stay_duration_in_secs BIGINT, error_major STRING, "
    "error_in_detail STRING, create_time_in_ms BIGINT, date STRING"
)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each ``value`` once, with the smallest ``record_id`` and the number of ``copies``: replays are one message."""
    return messages.groupBy("value").agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copies"))


def _bound(column: str) -> Column:
    """``column`` as the kind of the event binds it; NULL for kinds without it."""
    cases = [
        F.when(F.col("_e.type") == str(kind.type_code), typed(F.col(f"_e.{field.wire}"), field))
        for kind in KINDS.values() for field in kind.fields if field.column == column
    ]
    return F.coalesce(*cases).alias(column)


def typed_events(messages: DataFrame) -> DataFrame:
    """Rows of :data:`EVENT_SCHEMA` with ``copies``, ``value`` and ``reason``; events have no reason and no value."""
    parsed = evaluate_once(messages.select("record_id", "copies", "value", parse_event(F.col("value")).alias("_e")))
    kind = F.col("_e.type")
    reason = (
        F.when(F.coalesce(F.col("value"), F.lit("")) == "", "empty")
        .when(~is_object("_e"), "no_json_object")
        .when(~F.coalesce(kind.isin(*[str(k.type_code) for k in KINDS.values()]), F.lit(False)), "unknown_type")
    )
    columns = dict.fromkeys(field.column for k in KINDS.values() for field in k.fields)
    bound = parsed.select("record_id", "copies", "value", reason.alias("reason"), kind.alias("type"), *map(_bound, columns))
    time = F.when(F.col("type") == "0", F.col("start_time_in_ms")).otherwise(F.col("create_time_in_ms"))
    in_calendar = F.year(timestamp_of(time)).between(1, 9999)
    usable = F.col("reason").isNull()
    return evaluate_once(bound.select(
        "record_id", "copies", "reason",
        F.when(~usable, F.col("value")).alias("value"),
        F.when(usable, F.col("type")).cast("int").alias("type"),
        *columns,
        F.when(usable & in_calendar, utc_day(time)).alias("date"),
    ))
