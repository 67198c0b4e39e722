"""Period starts equal Python's zoneinfo arithmetic, across daylight-saving changes."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logmill.functions.calendar import day_begin, month_begin, week_begin

ZONE = "America/New_York"


def expected(ts_utc: dt.datetime, n: int, zone: ZoneInfo):
    local = ts_utc.astimezone(zone).date()
    day = local + dt.timedelta(days=n)
    sunday = local - dt.timedelta(days=(local.weekday() + 1) % 7) + dt.timedelta(weeks=n)
    month_index = local.year * 12 + local.month - 1 + n
    month = dt.date(month_index // 12, month_index % 12 + 1, 1)

    def ms(d):
        return int(dt.datetime(d.year, d.month, d.day, tzinfo=zone).timestamp() * 1000)

    return ms(day), ms(sunday), ms(month)


# Instants within a few days of the 2024 transitions, and anywhere in 2023-2025.
near_dst = st.sampled_from([dt.datetime(2024, 3, 10, 7, tzinfo=dt.timezone.utc),
                            dt.datetime(2024, 11, 3, 6, tzinfo=dt.timezone.utc)]).flatmap(
    lambda base: st.integers(-4 * 86400, 4 * 86400).map(lambda s: base + dt.timedelta(seconds=s)))
anywhere = st.integers(1672531200, 1767225600).map(
    lambda s: dt.datetime.fromtimestamp(s, tz=dt.timezone.utc))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(near_dst, anywhere), min_size=1, max_size=20), st.integers(-3, 3))
def test_period_starts_follow_the_session_zone(spark, instants, n):
    zone = ZoneInfo(ZONE)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", ZONE)
    try:
        df = spark.createDataFrame([(int(i.timestamp()),) for i in instants], "s bigint").select(
            F.timestamp_seconds("s").alias("t"))
        got = [tuple(r) for r in df.select(day_begin("t", n), week_begin("t", n), month_begin("t", n)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [expected(i, n, zone) for i in instants]
