"""Column expressions.  All are built-in Spark expressions, so they stay in
whole-stage code generation and never leave the JVM."""

from logmill.functions.text import signed_bigint, signed_int
from logmill.functions.logtime import log_time, log_time_ms, day_key
from logmill.functions.content import content_of
from logmill.functions.ipaddr import ipv4_number
from logmill.functions.calendar import (
    day_begin,
    week_begin,
    month_begin,
    parse_time,
    format_time,
    format_week,
    register_calendar_functions,
)

__all__ = [
    "signed_bigint",
    "signed_int",
    "log_time",
    "log_time_ms",
    "day_key",
    "content_of",
    "ipv4_number",
    "day_begin",
    "week_begin",
    "month_begin",
    "parse_time",
    "format_time",
    "format_week",
    "register_calendar_functions",
]
