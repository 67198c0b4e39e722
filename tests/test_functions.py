"""Literal cases for the column functions."""

from pyspark.sql import functions as F

from logmill.functions import (
    content_of,
    day_begin,
    day_key,
    format_time,
    format_week,
    ipv4_number,
    log_time,
    month_begin,
    register_calendar_functions,
    signed_bigint,
    week_begin,
)

P = "http://www.learnhub.example/"


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


def test_log_time_reads_the_bracketed_time_in_utc(spark):
    assert one(spark, log_time(F.col("v")), "[10/Nov/2016:00:01:02 +0800]") == "2016-11-09 16:01:02"
    assert one(spark, log_time(F.col("v")), "[03/Mar/2024:08:54:12 +0000]") == "2024-03-03 08:54:12"


def test_unreadable_log_times_become_the_epoch(spark):
    for bad in ["10/Nov/2016 00:01:02", "[31/Feb/2024:10:00:00 +0800]", "[12/Mrz/2024:10:00:00 +0800]", "", None]:
        assert one(spark, log_time(F.col("v")), bad) == "1970-01-01 00:00:00", bad


def test_day_key(spark):
    assert one(spark, day_key(F.col("v")), "2024-03-11 10:00:00") == "20240311"


def test_signed_bigint_is_strict(spark):
    cases = {"12": 12, "+7": 7, "-3": -3, "007": 7, "-": None, "12.5": None, " 12": None, "12 ": None,
             "12\n": None, "": None, "99999999999999999999": None}
    for text, want in cases.items():
        assert one(spark, signed_bigint(F.col("v")), text) == want, text


def test_content_of(spark):
    cases = {
        "video/4500": ("video", 4500), "video/4500/": ("video", 4500), "video/4500/0": ("video", 4500),
        "": ("", 0), "video": ("", 0), "video/": ("", 0), "video///": ("", 0),
        "learn/12": ("learn", 12), "course/list": ("course", None), "video/4500?x=1": ("video", None),
        "video//12": ("video", None),
    }
    for rest, (kind, cid) in cases.items():
        got = one(spark, content_of(F.col("v"), P), P + rest)
        assert (got["cms_type"], got["cms_id"]) == (kind, cid), rest


def test_ipv4_number(spark):
    assert one(spark, ipv4_number(F.col("v")), "10.0.0.1") == 167772161
    assert one(spark, ipv4_number(F.col("v")), "255.255.255.255") == 4294967295
    assert one(spark, ipv4_number(F.col("v")), "010.0.0.1") == 167772161
    for bad in ["1.2.3", "300.1.1.1", "::1", "2001:db8::1", "unknown", "", None, "1.2.3.4.5", "1.2.3.4\n"]:
        assert one(spark, ipv4_number(F.col("v")), bad) is None, bad


# Period starts from the calendar table of the test fixtures (UTC).
CALENDAR = [
    ("2024-01-06 23:59:59", 0, 1704499200000, 1703980800000, 1704067200000),
    ("2024-01-07 00:00:00", 0, 1704585600000, 1704585600000, 1704067200000),
    ("2024-01-31 12:00:00", 1, 1706745600000, 1707004800000, 1706745600000),
    ("2024-03-01 08:00:00", -1, 1709164800000, 1708214400000, 1706745600000),
]


def test_period_starts(spark):
    for ts, n, day, week, month in CALENDAR:
        df = spark.createDataFrame([(ts,)], "v string").select(F.to_timestamp("v").alias("t"))
        row = df.select(day_begin("t", n).alias("d"), week_begin("t", n).alias("w"),
                        month_begin("t", n).alias("m")).first()
        assert (row["d"], row["w"], row["m"]) == (day, week, month), ts


def test_period_starts_from_text_with_a_pattern(spark):
    df = spark.createDataFrame([("2024/1/31 12:0:0",), ("2024/2/30 00:00:00",), ("junk",)], "v string")
    rows = df.select(day_begin("v", 1, fmt="yyyy/M/d H:m:s").alias("d")).collect()
    assert [r["d"] for r in rows] == [1706745600000, None, None]


def test_sql_calendar_functions_match_the_dataframe_ones(spark):
    register_calendar_functions(spark)
    for ts, n, day, week, month in CALENDAR:
        row = spark.sql(
            "SELECT day_begin(to_timestamp(:ts), :n) d, week_begin(to_timestamp(:ts), n => :n) w, "
            "month_begin(to_timestamp(:ts), :n) m, week_begin_str(:ts, 'yyyy-MM-dd HH:mm:ss', :n) ws",
            args={"ts": ts, "n": n}).first()
        assert (row["d"], row["w"], row["m"], row["ws"]) == (day, week, month, week)
    row = spark.sql("SELECT format_time(1704585600000, 'yyyy-MM-dd HH:mm') f, "
                    "format_week(1704844800000, 'yyyy-MM-dd') w").first()
    assert (row["f"], row["w"]) == ("2024-01-07 00:00", "2024-01-07")


def test_format_time_and_week(spark):
    df = spark.createDataFrame([(1704844800000,), (None,)], "v bigint")
    rows = df.select(format_time("v", "yyyy-MM-dd HH:mm").alias("t"),
                     format_week("v", "yyyy-MM-dd").alias("w")).collect()
    assert (rows[0]["t"], rows[0]["w"]) == ("2024-01-10 00:00", "2024-01-07")
    assert (rows[1]["t"], rows[1]["w"]) == (None, None)
