"""Jobs that keep tables from run to run: the nightly fact, the packed archive and the landing."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from logmill.session import remove_made, work_path
from logmill.sources.files import read_table, read_tsv, write_tsv
from logmill.streaming import landing


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def few_lines(spark, data_dir, scratch):
    """The smallest log table, of three nights only."""
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, "access_lines")
    nights = F.regexp_extract("log_file", "[0-9]{8}", 0)
    some = [r[0] for r in lines.select(nights).distinct().orderBy(nights).limit(3).collect()]
    lines.filter(nights.isin(some)).write.parquet(f"{scratch}/access_lines.parquet")
    read_table(spark, folder, "ip_ranges").write.parquet(f"{scratch}/ip_ranges.parquet")
    return scratch


def messages(spark, texts, minute):
    at = datetime(2024, 3, 4, 5, minute)
    return spark.createDataFrame([(t, at) for t in texts], "value string, ingest_ts timestamp")


def test_expired_days_are_gone_and_stay_gone(spark):
    base = work_path(spark, "landing_test")
    topic, path = f"{base}/topic", f"{base}/landing"
    body = '{"userId":"user1","appId":"app00001"}'  # made up
    days = [(i, "/logs/errorLogs", datetime(2024, 3, d), body) for i, d in enumerate((14, 15, 16, 17, 17))]
    schema = "request_id long, endpoint string, received_ts timestamp, body string"
    spark.createDataFrame(days, schema).write.parquet(topic)

    def land():
        stream = spark.readStream.schema(schema).parquet(topic)
        landing.land_events(stream, path, f"{base}/checkpoint").awaitTermination()

    land()
    stay = rows(landing.read_landing(spark, path).filter("dt >= '2024-03-16'"))
    found = rows(landing.expire_days(spark, path, "2025-03-16"))
    assert found == [("2024-03-14", 1, True), ("2024-03-15", 1, True), ("2024-03-16", 1, False), ("2024-03-17", 2, False)]
    assert sorted(n for n in os.listdir(path.removeprefix("file:")) if n.startswith("dt=")) == ["dt=2024-03-16", "dt=2024-03-17"]
    assert rows(landing.expire_days(spark, path, "2025-03-16")) == found[2:]
    spark.createDataFrame(days[:1], schema).write.mode("append").parquet(topic)  # an old request arrives again
    land()
    assert rows(landing.read_landing(spark, path)) == stay


def test_only_own_folders_are_removed(spark, scratch):
    os.mkdir(f"{scratch}/kept")
    assert not remove_made(spark, f"{scratch}/kept") and os.path.isdir(f"{scratch}/kept")
    assert not remove_made(spark, f"{work_path(spark, 'x')}/../../other")


def test_written_fields_come_back(spark, scratch):
    made_up = [("t", "a\tb", "1", "x"), ("", "base64:", "\\t", "é\n")]
    df = spark.createDataFrame(made_up, "time string, url string, traffic string, ip string")
    write_tsv(df, f"{scratch}/tsv")
    assert rows(read_tsv(spark, f"{scratch}/tsv")) == rows(df)
