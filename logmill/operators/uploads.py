"""Bodies posted to the collection endpoints, bound to the event schemas.

Each endpoint has one event kind.  A body must be a JSON object; fields are
matched by exact name, unknown fields are ignored, and numbers may arrive as
JSON integers or quoted integers.  Page-visit numbers default to 0, a missing
``type`` takes the code of the endpoint's kind, and other fields stay NULL
when missing.  :func:`to_event_json` writes a parsed record back as canonical
JSON: wire names in ascending order, NULLs left out, numbers unquoted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.events import is_object, parse_event
from logmill.functions.text import signed_bigint, signed_int
from logmill.operators.stages import evaluate_once


@dataclass(frozen=True)
class Field:
    wire: str
    column: str
    kind: str = "text"  # text, int or bigint
    default: int | None = None


@dataclass(frozen=True)
class EventKind:
    name: str
    endpoint: str
    type_code: int
    fields: tuple[Field, ...]


_BASE = (
    Field("userId", "user_id"),
    Field("appId", "app_id"),
    Field("appPlatform", "app_platform"),
)

STARTUP = EventKind("startup", "/logs/startupLogs", 0, _BASE + (
    Field("appVersion", "app_version"),
    Field("startTimeInMs", "start_time_in_ms", "bigint"),
    Field("activeTimeInMs", "active_time_in_ms", "bigint"),
    Field("city", "city"),
))

PAGE = EventKind("page", "/logs/pageLogs", 1, _BASE + (
    Field("currentPage", "current_page"),
    Field("nextPage", "next_page"),
    Field("pageViewCntInSession", "page_view_cnt_in_session", "int", 0),
    Field("pageVisitIndex", "page_visit_index", "int", 0),
    Field("stayDurationInSecs", "stay_duration_in_secs", "bigint", 0),
    Field("createTimeInMs", "create_time_in_ms", "bigint", 0),
))

ERROR = EventKind("error", "/logs/errorLogs", 2, _BASE + (
    Field("errorMajor", "error_major"),
    Field("errorInDetail", "error_in_detail"),
    Field("createTimeInMs", "create_time_in_ms", "bigint"),
))

KINDS = {k.name: k for k in (STARTUP, PAGE, ERROR)}


def typed(c: Column, field: Field) -> Column:
    """Text ``c`` as the type of ``field``, with its default when missing."""
    if field.kind == "int":
        out = signed_int(c)
    elif field.kind == "bigint":
        out = signed_bigint(c)
    else:
        out = c
    if field.default is not None:
        out = F.coalesce(out, F.lit(field.default).cast(field.kind))
    return out


def bind(bodies: DataFrame, kind: EventKind, body_col: str = "body", keep=("request_id",)) -> DataFrame:
    """Bind JSON bodies to the columns of ``kind``; non-object bodies give no row."""
    wires = [f.wire for f in kind.fields] + ["type"]
    parsed = evaluate_once(bodies.select(*keep, parse_event(F.col(body_col), wires).alias("_e")))
    return parsed.filter(is_object("_e")).select(
        *keep,
        *[typed(F.col(f"_e.{f.wire}"), f).alias(f.column) for f in kind.fields],
        F.coalesce(signed_int(F.col("_e.type")), F.lit(kind.type_code)).alias("type"),
    )


def parse_uploads(requests: DataFrame, kind: str, keep=("request_id",)) -> DataFrame:
    """Requests posted to the endpoint of ``kind`` (startup, page, error), bound."""
    k = KINDS[kind]
    return bind(requests.filter(F.col("endpoint") == k.endpoint), k, keep=keep)


def to_event_json(kind: str) -> Column:
    """Canonical JSON text of a bound record of ``kind`` (a column over its columns)."""
    k = KINDS[kind]
    fields = sorted([(f.wire, F.col(f.column)) for f in k.fields] + [("type", F.col("type"))],
                    key=lambda pair: pair[0])
    return F.to_json(F.struct(*[c.alias(w) for w, c in fields]))


def canonical_events(requests: DataFrame, body_col: str = "body",
                     keep=("request_id",)) -> DataFrame:
    """``kind`` and canonical ``value`` of every request that binds to its endpoint's kind.

    One scan and one JSON parse for all three endpoints.
    """
    wires = sorted({f.wire for k in KINDS.values() for f in k.fields} | {"type"})
    parsed = evaluate_once(requests.filter(F.col("endpoint").isin([k.endpoint for k in KINDS.values()])).select(
        *keep, "endpoint", parse_event(F.col(body_col), wires).alias("_e")
    )).filter(is_object("_e"))
    kind = value = None
    for k in KINDS.values():
        fields = [(f.wire, typed(F.col(f"_e.{f.wire}"), f)) for f in k.fields]
        fields.append(("type", F.coalesce(signed_int(F.col("_e.type")), F.lit(k.type_code))))
        fields.sort(key=lambda pair: pair[0])
        json = F.to_json(F.struct(*[c.alias(w) for w, c in fields]))
        hit = F.col("endpoint") == k.endpoint
        kind = F.when(hit, F.lit(k.name)) if kind is None else kind.when(hit, F.lit(k.name))
        value = F.when(hit, json) if value is None else value.when(hit, json)
    return parsed.select(*keep, kind.alias("kind"), value.alias("value"))
