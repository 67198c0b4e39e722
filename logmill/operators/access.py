"""Web access logs: raw lines to formatted rows to the access fact.

Raw lines are split on single spaces.  Token 0 is the client address, tokens 3
and 4 the bracketed time, token 9 the bytes sent and token 11 the quoted
content URL; a user agent may hold spaces, so a line has 12 tokens or more.
Formatted lines are ``time<TAB>url<TAB>traffic<TAB>ip``.

Every line is judged once.  A line that cannot become an access row gets the
first reason that applies -- ``too_few_fields``, ``bad_time``, ``bad_traffic``,
``foreign_url``, ``bad_cms_id`` -- so kept rows plus rejected rows always equal
the input.  Everything is a native expression: Catalyst prunes the columns a
report does not need, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill import SITE_PREFIX
from logmill.functions.content import content_of
from logmill.functions.logtime import day_key, log_time
from logmill.functions.text import signed_bigint
from logmill.operators.stages import evaluate_once

FACT_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
RAW_MIN_TOKENS = 12
TSV_FIELDS = 4


def raw_tokens(value="value") -> Column:
    """A raw line split on single spaces; consecutive spaces give empty tokens."""
    return F.split(F.col(value) if isinstance(value, str) else value, " ", -1)


def format_raw(lines: DataFrame, url_token: int = 11, min_tokens: int = RAW_MIN_TOKENS,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Formatted rows ``time, url, traffic, ip`` (all text) of raw log lines.

    Lines with fewer than ``min_tokens`` tokens give no row.  The time is
    normalized (unreadable times become the epoch); the other fields are taken
    as they are, the URL without its double quotes.  ``keep`` names input
    columns to carry along.
    """
    tok = raw_tokens()
    rows = evaluate_once(
        lines.select(*keep, tok.alias("_tok")).select(
            *keep,
            (F.size("_tok") >= min_tokens).alias("_enough"),
            log_time(F.concat_ws(" ", F.get("_tok", 3), F.get("_tok", 4))).alias("time"),
            F.replace(F.get("_tok", url_token), F.lit('"'), F.lit("")).alias("url"),
            F.get("_tok", 9).alias("traffic"),
            F.get("_tok", 0).alias("ip"),
        )
    )
    return rows.filter("_enough").drop("_enough")


def _judge(url: Column, traffic_text: Column, too_few: Column, bad_time: Column,
           prefix: str) -> tuple[Column, Column, Column]:
    traffic = signed_bigint(traffic_text)
    content = content_of(url, prefix)
    reason = (
        F.when(too_few, F.lit("too_few_fields"))
        .when(bad_time, F.lit("bad_time"))
        .when(traffic.isNull(), F.lit("bad_traffic"))
        .when(~F.coalesce(url.startswith(prefix), F.lit(False)), F.lit("foreign_url"))
        .when(content["cms_id"].isNull(), F.lit("bad_cms_id"))
    )
    return reason, traffic, content


def judge_raw(lines: DataFrame, prefix: str = SITE_PREFIX, url_token: int = 11,
              keep: tuple[str, ...] = (), with_value: bool = True) -> DataFrame:
    """Raw lines with their reason (NULL when usable) and the fact columns but ``city``.

    ``with_value=False`` leaves the line itself out, for callers that only
    keep the usable rows.
    """
    value = ("value",) if with_value else ()
    tok = raw_tokens()
    tokens = lines.select(*keep, "value", tok.alias("_tok"))
    time = log_time(F.concat_ws(" ", F.get("_tok", 3), F.get("_tok", 4)))
    url = F.replace(F.get("_tok", url_token), F.lit('"'), F.lit(""))
    too_few = F.size("_tok") < RAW_MIN_TOKENS
    reason, traffic, content = _judge(F.col("url"), F.col("_traffic_text"), F.col("_too_few"),
                                      F.lit(False), prefix)
    return evaluate_once(
        tokens.select(
            *keep,
            *value,
            too_few.alias("_too_few"),
            F.when(~too_few, time).alias("time"),
            url.alias("url"),
            F.get("_tok", 9).alias("_traffic_text"),
            F.get("_tok", 0).alias("ip"),
        )
        .select(
            *keep, *value, reason.alias("reason"), "url",
            content["cms_type"].alias("cms_type"), content["cms_id"].alias("cms_id"),
            traffic.alias("traffic"), "ip", "time", day_key(F.col("time")).alias("day"),
        )
    )


def parse_formatted(lines: DataFrame, sep: str = "\t", keep: tuple[str, ...] = ()) -> DataFrame:
    """``time, url, traffic BIGINT, ip`` of formatted lines; missing fields give NULL.

    Fields past the fourth are ignored; a traffic that is not an integer
    (``-``, ``12.5``, space-padded) gives NULL.
    """
    f = F.split(F.col("value"), sep, -1)
    return lines.select(
        *keep,
        F.get(f, 0).alias("time"),
        F.get(f, 1).alias("url"),
        signed_bigint(F.get(f, 2)).alias("traffic"),
        F.get(f, 3).alias("ip"),
    )


def judge_formatted(lines: DataFrame, prefix: str = SITE_PREFIX, sep: str = "\t",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Formatted lines with their reason (NULL when usable) and the fact columns but ``city``.

    The time is kept as given; the day is its first ten characters without dashes.
    """
    f = F.split(F.col("value"), sep, -1)
    fields = lines.select(
        *keep,
        "value",
        (F.size(f) < TSV_FIELDS).alias("_too_few"),
        F.get(f, 0).alias("time"),
        F.get(f, 1).alias("url"),
        F.get(f, 2).alias("_traffic_text"),
        F.get(f, 3).alias("ip"),
    )
    bad_time = F.coalesce(F.length("time") < 10, F.lit(True))
    reason, traffic, content = _judge(F.col("url"), F.col("_traffic_text"), F.col("_too_few"),
                                      bad_time, prefix)
    return evaluate_once(fields.select(
        *keep, "value", reason.alias("reason"), "url",
        content["cms_type"].alias("cms_type"), content["cms_id"].alias("cms_id"),
        traffic.alias("traffic"), "ip", "time", day_key(F.col("time")).alias("day"),
    ))


def kept(judged: DataFrame) -> DataFrame:
    """Usable rows of a judged frame, without the line and reason."""
    return judged.filter(F.col("reason").isNull()).drop("value", "reason")


def rejected(judged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value, reason`` of the lines a judged frame cannot use."""
    return judged.filter(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def redate(lines: DataFrame, new_date: str, sep: str = "\t") -> DataFrame:
    """Move formatted lines to ``new_date``, keeping each line's time of day.

    ``date`` is ``new_date``, a space and the part of the time after its first
    space (up to any second one); a time without a space gives NULL.  Lines
    with fewer than four fields give no row.
    """
    f = F.split(F.col("value"), sep, -1)
    time_parts = F.split(F.get("_f", 0), " ", -1)
    rows = evaluate_once(
        lines.select(f.alias("_f")).select(
            (F.size("_f") >= TSV_FIELDS).alias("_enough"),
            F.when(F.size(time_parts) >= 2, F.concat(F.lit(new_date + " "), F.get(time_parts, 1)))
            .alias("date"),
            F.get("_f", 1).alias("url"),
            signed_bigint(F.get("_f", 2)).alias("traffic"),
            F.get("_f", 3).alias("ip"),
        )
    )
    return rows.filter("_enough").drop("_enough")
