"""Streams equal their batch counterparts across restarts and replays.

All messages and requests below are made up for the tests.
"""

import datetime as dt
import os
from logmill.streaming import  landing

SCHEMA = "record_id bigint, kafka_partition int, kafka_offset bigint, ingest_ts timestamp, value string"
DAY = 86_400_000
T0 = 1709459383431  # 2024-03-03


def launch(i, city, ms=T0):
    city_part = "" if city is None else f'"city":"{city}",'
    return f'{{"appId":"a","appVersion":"1",{city_part}"startTimeInMs":{ms},"type":0,"userId":"u{i}"}}'


def messages(spark, start, values):
    base = dt.datetime(2024, 3, 3, 12, 0, 0)
    rows = [(start + i, i % 2, start + i, base + dt.timedelta(minutes=start + i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def publish(spark, folder, df):
    df.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def writers(folder):
    """Tasks that wrote the text files under ``folder``, and the number of these files."""
    names = [f for _, _, files in os.walk(folder) for f in files if f.startswith("part-")]
    return {name.split("-")[1] for name in names}, len(names)


def test_landing_replaces_a_replayed_batch(spark, scratch):
    reqs = spark.createDataFrame(
        [(1, "/logs/startupLogs", dt.datetime(2024, 3, 3, 1), '{"userId":"u","city":"A"}'),
         (2, "/logs/pageLogs", dt.datetime(2024, 3, 4, 1), '{"currentPage":"p"}'),
         (3, "/logs/errorLogs", dt.datetime(2024, 3, 4, 2), "{broken")],
        "request_id bigint, endpoint string, received_ts timestamp, body string")
    write = landing._land(f"{scratch}/landing")
    write(reqs, 0)
    write(reqs, 0)
    got = sorted(map(tuple, landing.read_landing(spark, f"{scratch}/landing").collect()))
    assert got == [(1, "startup", '{"city":"A","type":0,"userId":"u"}', "2024-03-03"),
                   (2, "page", '{"createTimeInMs":0,"currentPage":"p","pageViewCntInSession":0,'
                               '"pageVisitIndex":0,"stayDurationInSecs":0,"type":1}', "2024-03-04")]
    assert landing.expired_days(spark, f"{scratch}/landing", keep_days=0).collect()[0]["dt"] == "2024-03-03"
