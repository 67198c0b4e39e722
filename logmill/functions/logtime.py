"""Web server log times.

A raw line carries its time as two tokens, ``[10/Nov/2016:00:01:02`` and
``+0800]``.  Formatted logs hold it as ``yyyy-MM-dd HH:mm:ss`` in the session
time zone; a time that cannot be read becomes the epoch (1970-01-01 00:00:00
in UTC), so such rows stay countable instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.text import _col

# Pattern of the bracketed time in access logs; month names are English.
RAW_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
FORMATTED_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _raw_timestamp(raw) -> Column:
    text = F.regexp_replace(_col(raw), r"[\[\]]", "")
    return F.try_to_timestamp(text, F.lit(RAW_TIME_PATTERN))


def log_time(raw) -> Column:
    """``[dd/MMM/yyyy:HH:mm:ss Z]`` to ``yyyy-MM-dd HH:mm:ss``; bad times give the epoch.

    Impossible dates such as 31 February do not roll over: the parser is strict.
    """
    ts = F.coalesce(_raw_timestamp(raw), F.timestamp_seconds(F.lit(0)))
    return F.date_format(ts, FORMATTED_TIME_PATTERN)


def log_time_ms(raw) -> Column:
    """Epoch milliseconds of a bracketed log time; 0 when it cannot be read."""
    return F.coalesce(F.unix_millis(_raw_timestamp(raw)), F.lit(0).cast("bigint"))


def utc_time(time, zone: str) -> Column:
    """A formatted time of ``zone`` (like ``+08:00``) in UTC; text of another form or without a real time gives the epoch."""
    time = _col(time)
    exact = F.when(time.rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.concat(time, F.lit(zone)))
    ts = F.try_to_timestamp(exact, F.lit(FORMATTED_TIME_PATTERN + "XXX"))
    return F.date_format(F.coalesce(ts, F.timestamp_seconds(F.lit(0))), FORMATTED_TIME_PATTERN)


def day_key(time) -> Column:
    """``yyyyMMdd`` day key: the first ten characters of a formatted time, dashes removed."""
    return F.replace(F.substring(_col(time), 1, 10), F.lit("-"), F.lit(""))
