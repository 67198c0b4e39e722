"""Calendar buckets: day, week and month starts as epoch milliseconds.

Each period function takes a timestamp or date column, an offset in whole
periods, and optionally a pattern, in which case the column is text parsed
with that pattern.  Passing no column buckets the current time.  Weeks start
on **Sunday** (``date_trunc('week')`` would give Monday).  Midnight is that of
the session time zone; the jobs pin it to UTC.  Text that does not match the
pattern, or names an impossible date, gives NULL rather than rolling over.

The same rules are registered for SQL by :func:`register_calendar_functions`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logmill.functions.events import MAX_MILLIS, timestamp_of
from logmill.functions.text import _col

# Default pattern for text times; single letters also accept unpadded fields.
DEFAULT_TEXT_PATTERN = "yyyy/M/d H:m:s"


def parse_time(text, fmt: str = DEFAULT_TEXT_PATTERN) -> Column:
    """Timestamp of text in ``fmt``; NULL when it does not match or names no real time."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def _date_of(t, fmt: str | None) -> Column:
    if t is None:
        return F.current_date()
    if fmt is not None:
        return F.to_date(parse_time(t, fmt))
    return F.to_date(_col(t))


def _offset(n) -> Column:
    return n if isinstance(n, Column) else F.lit(int(n))


def _millis(date: Column) -> Column:
    return F.unix_millis(F.to_timestamp(date))


def day_begin(t=None, offset=0, fmt: str | None = None) -> Column:
    """Midnight of the day of ``t``, plus ``offset`` days."""
    return _millis(F.date_add(_date_of(t, fmt), _offset(offset)))


def week_begin(t=None, offset=0, fmt: str | None = None) -> Column:
    """Midnight of the Sunday on or before ``t``, plus ``offset`` weeks."""
    d = _date_of(t, fmt)
    return _millis(F.date_add(d, _offset(offset) * 7 + 1 - F.dayofweek(d)))


def month_begin(t=None, offset=0, fmt: str | None = None) -> Column:
    """Midnight of the first day of the month of ``t``, plus ``offset`` months."""
    return _millis(F.add_months(F.trunc(_date_of(t, fmt), "month"), _offset(offset)))


def _ms_timestamp(ms) -> Column:
    return timestamp_of(_col(ms).cast("bigint"))


def format_time(ms, fmt: str, offset=0) -> Column:
    """Format epoch milliseconds (a number or numeric text), plus ``offset`` days, with a datetime pattern."""
    return F.date_format(_ms_timestamp(ms) + F.make_dt_interval(days=_offset(offset)), fmt)


def format_week(ms, fmt: str, offset=0) -> Column:
    """Format the Sunday that starts the week of epoch milliseconds ``ms``, plus ``offset`` weeks."""
    start = week_begin(_ms_timestamp(ms), offset)
    return F.date_format(F.timestamp_millis(start), fmt)


# SQL bodies of the registered functions.  Spark SQL functions cannot be
# overloaded, so each period has a timestamp form, a text form with a
# pattern, and a form for the current time; the offset is always ``n``.
_DAY = "date_add({d}, n)"
_WEEK = "date_add({d}, 7 * n + 1 - dayofweek({d}))"
_MONTH = "add_months(trunc({d}, 'MM'), n)"
_TIME = f"timestamp_millis(IF(ms BETWEEN -{MAX_MILLIS} AND {MAX_MILLIS}, ms, NULL))"

CALENDAR_FUNCTIONS_SQL = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP, n INT DEFAULT 0)
        RETURNS BIGINT RETURN unix_millis(CAST({body.format(d='to_date(ts)')} AS TIMESTAMP))"""
    for name, body in (("day_begin", _DAY), ("week_begin", _WEEK), ("month_begin", _MONTH))
] + [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_str(
            text STRING, fmt STRING DEFAULT '{DEFAULT_TEXT_PATTERN}', n INT DEFAULT 0)
        RETURNS BIGINT
        RETURN unix_millis(CAST({body.format(d='to_date(try_to_timestamp(text, fmt))')} AS TIMESTAMP))"""
    for name, body in (("day_begin", _DAY), ("week_begin", _WEEK), ("month_begin", _MONTH))
] + [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_now(n INT DEFAULT 0)
        RETURNS BIGINT RETURN unix_millis(CAST({body.format(d='current_date()')} AS TIMESTAMP))"""
    for name, body in (("day_begin", _DAY), ("week_begin", _WEEK), ("month_begin", _MONTH))
] + [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION format_time(ms BIGINT, fmt STRING, n INT DEFAULT 0)
        RETURNS STRING RETURN date_format({_TIME} + make_dt_interval(n), fmt)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION format_week(ms BIGINT, fmt STRING, n INT DEFAULT 0)
        RETURNS STRING RETURN date_format(CAST({_WEEK.format(d=f'to_date({_TIME})')} AS TIMESTAMP), fmt)""",
]


def register_calendar_functions(spark: SparkSession) -> list[str]:
    """Register the calendar functions for SQL in this session; returns their names.

    ``day_begin(ts, n)``, ``day_begin_str(text, fmt, n)``, ``day_begin_now(n)`` and
    the same for ``week_begin`` and ``month_begin``; ``format_time(ms, fmt, n)`` (n days on)
    and ``format_week(ms, fmt, n)`` (n weeks on).  They expand to built-in expressions, so they are
    inlined into the plan, usable in ``GROUP BY`` and code generated.
    """
    for stmt in CALENDAR_FUNCTIONS_SQL:
        spark.sql(stmt)
    return [
        f"{p}{s}" for p in ("day_begin", "week_begin", "month_begin") for s in ("", "_str", "_now")
    ] + ["format_time", "format_week"]
