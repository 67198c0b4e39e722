"""Every overload of the old period functions has an equivalent here.

Overloads: (), (n), (date), (date, n), (text), (text, n), (text, fmt),
(text, fmt, n) for day, week and month starts, plus format_time(ms, fmt) and
the week label form of format_time.  "Now" forms are checked against the
same expression over current_timestamp().
"""

import pytest
from pyspark.sql import functions as F

from logmill.functions.calendar import (
    DEFAULT_TEXT_PATTERN,
    day_begin,
    format_time,
    format_week,
    month_begin,
    register_calendar_functions,
    week_begin,
)

PERIODS = {"day": day_begin, "week": week_begin, "month": month_begin}
# Wed 2024-01-31 12:00:00 UTC and its starts for offsets 0 and 1.
WANT = {
    ("day", 0): 1706659200000, ("day", 1): 1706745600000,
    ("week", 0): 1706400000000, ("week", 1): 1707004800000,
    ("month", 0): 1704067200000, ("month", 1): 1706745600000,
}


@pytest.fixture(scope="module")
def row(spark):
    register_calendar_functions(spark)
    return spark.createDataFrame([("2024-01-31 12:00:00", "2024/1/31 12:0:0", "31.01.2024 12:00")],
                                 "iso string, text string, custom string").select(
        "*", F.to_timestamp("iso").alias("ts"), F.to_date("iso").alias("d"))


@pytest.mark.parametrize("period", PERIODS)
def test_dataframe_overloads(spark, row, period):
    fn = PERIODS[period]
    got = row.select(
        fn("d").alias("date"), fn("d", 1).alias("date_n"),
        fn("ts").alias("ts"), fn("ts", 1).alias("ts_n"),
        fn("text", fmt=DEFAULT_TEXT_PATTERN).alias("text"), fn("text", 1, fmt=DEFAULT_TEXT_PATTERN).alias("text_n"),
        fn("custom", fmt="dd.MM.yyyy HH:mm").alias("fmt"), fn("custom", 1, fmt="dd.MM.yyyy HH:mm").alias("fmt_n"),
        (fn() == fn(F.current_timestamp())).alias("now"), (fn(None, 1) == fn(F.current_timestamp(), 1)).alias("now_n"),
    ).first()
    for name in ("date", "ts", "text", "fmt"):
        assert got[name] == WANT[(period, 0)], name
        assert got[name + "_n"] == WANT[(period, 1)], name
    assert got["now"] and got["now_n"]


@pytest.mark.parametrize("period", PERIODS)
def test_sql_overloads(spark, row, period):
    row.createOrReplaceTempView("cal")
    got = spark.sql(f"""
        SELECT {period}_begin(d) a, {period}_begin(d, 1) b, {period}_begin(ts) c, {period}_begin(ts, n => 1) e,
               {period}_begin_str(text) f, {period}_begin_str(text, n => 1) g,
               {period}_begin_str(custom, 'dd.MM.yyyy HH:mm') h, {period}_begin_str(custom, 'dd.MM.yyyy HH:mm', 1) i,
               {period}_begin_now() = {period}_begin(current_timestamp()) j,
               {period}_begin_now(1) = {period}_begin(current_timestamp(), 1) k
        FROM cal""").first()
    assert [got[c] for c in "acfh"] == [WANT[(period, 0)]] * 4
    assert [got[c] for c in "begi"] == [WANT[(period, 1)]] * 4
    assert got["j"] and got["k"]


def test_time_labels(spark):
    df = spark.createDataFrame([(1706702400000, "1706702400000")], "ms bigint, text string")
    got = df.select(format_time("ms", "yyyy-MM-dd HH:mm:ss").alias("a"), format_time("text", "yyyyMMdd").alias("b"),
                    format_week("ms", "yyyy-MM-dd").alias("c")).first()
    assert tuple(got) == ("2024-01-31 12:00:00", "20240131", "2024-01-28")
