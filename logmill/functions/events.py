"""App event JSON.

Every event is a flat JSON object.  Fields are read as text in one parse and
then typed, because a sender may quote its numbers: a number field counts when
it is a JSON integer or a string of an optionally signed integer, and is
missing otherwise.  Field names are matched exactly (``CurrentPage`` is not
``currentPage``); unknown fields are ignored.  A value that is not a JSON
object (truncated, empty, an array) is flagged rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.functions.text import _col

# Wire names of all event fields, by kind, and the kind codes of ``type``.
BASE_FIELDS = ["userId", "appId", "appPlatform"]
STARTUP_FIELDS = BASE_FIELDS + ["appVersion", "startTimeInMs", "activeTimeInMs", "city", "type"]
PAGE_FIELDS = BASE_FIELDS + [
    "pageViewCntInSession",
    "currentPage",
    "pageVisitIndex",
    "nextPage",
    "stayDurationInSecs",
    "createTimeInMs",
    "type",
]
ERROR_FIELDS = BASE_FIELDS + ["errorMajor", "errorInDetail", "createTimeInMs", "type"]
ALL_FIELDS = sorted(set(STARTUP_FIELDS + PAGE_FIELDS + ERROR_FIELDS))

# type 0, 1 and 2 and the archive folder of each kind.
LOG_KINDS = {"0": "start_up_log", "1": "page_visit_log", "2": "error_log"}

CORRUPT = "_corrupt"


def text_schema(fields) -> T.StructType:
    """All ``fields`` as STRING, plus a column that catches malformed input."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())]
    )


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "_end"


def parse_event(value, fields=ALL_FIELDS) -> Column:
    """Parse JSON text into a struct of text fields (numbers keep their digits).

    NULL unless the text is one JSON object and nothing else.  Spark's parser
    stops at the end of the first value, so the text is read as the first of
    two array elements: anything behind the object keeps the second, a mark,
    from being found in its place.
    """
    schema = T.ArrayType(text_schema([*fields, END_MARK]))
    pair = F.from_json(F.concat(F.lit("["), _col(value), F.lit(f',{{"{END_MARK}":1}}]')), schema, STRICT)
    alone = lambda p: F.when((F.size(p) == 2) & F.get(p, F.lit(1))[END_MARK].isNotNull(), F.get(p, F.lit(0)))
    return F.get(F.transform(F.array(pair), alone), F.lit(0))


def is_object(parsed) -> Column:
    """True when the parsed value was a JSON object."""
    parsed = _col(parsed)
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


#: Largest epoch milliseconds that a timestamp, counted in microseconds, can hold.
MAX_MILLIS = (2**63 - 1) // 1000


def timestamp_of(ms) -> Column:
    """Timestamp of epoch milliseconds; NULL when no timestamp can hold them."""
    ms = _col(ms)
    return F.timestamp_millis(F.when(ms.between(-MAX_MILLIS, MAX_MILLIS), ms))


def utc_day(ms) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds, in the session time zone."""
    return F.date_format(timestamp_of(ms), "yyyy-MM-dd")


def launch_row_key(date, city) -> Column:
    """Counter key ``yyyy-MM-dd_<city>``; a missing city is written ``null``."""
    return F.concat(_col(date), F.lit("_"), F.coalesce(_col(city), F.lit("null")))


def log_kind(type_text) -> Column:
    """Archive kind of an event ``type``; anything else is ``unknown``."""
    t = _col(type_text)
    kind = F.lit("unknown")
    for code, name in LOG_KINDS.items():
        kind = F.when(t == code, F.lit(name)).otherwise(kind)
    return F.coalesce(kind, F.lit("unknown"))


def archive_parts(ts) -> list[Column]:
    """``ym`` (yyyyMM), ``day`` (dd) and ``hm`` (HHmm) of an arrival time."""
    ts = _col(ts)
    return [
        F.date_format(ts, "yyyyMM").alias("ym"),
        F.date_format(ts, "dd").alias("day"),
        F.date_format(ts, "HHmm").alias("hm"),
    ]
