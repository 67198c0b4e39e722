"""Erasing users from stored messages and events."""

import json
import os
from datetime import datetime

import pytest

from logmill.operators.typed_events import distinct_messages, typed_events
from logmill.plans import erasure_jobs
from logmill.session import work_path

# Messages made up for the test: users a to d, cut and odd texts.
MESSAGES = [
    (4, '{"type":0,"userId":"a","startTimeInMs":1709600000000}'), (4, '{"type":0,"userId":"a","startTimeInMs":1709600000000}'),
    (4, '{"type":2,"userId":"b","errorMajor":"\\"a\\" is missing","createTimeInMs":1709600000000}'),
    (4, '{"type":9,"userId":"a"}'), (4, '{"userId":"a","type":'), (4, '{"userId":"ab","type":'), (4, '["x"a"]'), (4, 'a'), (4, None), (4, ""),
    (5, '{"type":1,"userId":"b","createTimeInMs":1709700000000}'), (5, '{"type":1,"userId":"A"}'), (5, '{"type":1}'),
    (5, '{"type":2,"userId":"a","createTimeInMs":9000000000000000000}'), (5, '{"type":2,"userId":"b","createTimeInMs":9000000000000000000}'),
    (6, '{"type":1,"userId":"a"}'), (6, 'two\nlines "c"'),
]


def is_of(text, users):
    try:
        value = json.loads(text)
    except ValueError:
        value = None
    return value.get("userId") in users if isinstance(value, dict) else any(f'"{u}"' in text for u in users)


@pytest.fixture()
def base(spark):
    rows = [(i, text, datetime(2024, 3, day, 7, i)) for i, (day, text) in enumerate(MESSAGES)]
    messages = spark.createDataFrame(rows, "record_id long, value string, ingest_ts timestamp")
    events = typed_events(distinct_messages(messages)).where("reason IS NULL").drop("copies", "value", "reason")
    path = work_path(spark, "erasure_test")
    erasure_jobs.store_users(messages, events, path)
    return path


def test_users_are_gone_from_storage(spark, base):
    archive, events = erasure_jobs.message_archive(spark, base), erasure_jobs.event_table(spark, base)
    others = sorted(map(str, events.read().where("user_id IS NULL OR user_id <> 'a'").collect()))
    asked = spark.createDataFrame([("a",), ("c",), ("a",), (None,)], "id string")
    got = {(r.store, r.day): (r.before, r.erased, r.kept) for r in erasure_jobs.erase_users(spark, base, asked).collect()}
    texts = [(day, text) for day, text in MESSAGES if text]
    for day in (4, 5, 6):
        mine = [is_of(text, {"a", "c"}) for d, text in texts if d == day]
        assert got["archive", f"2024-03-0{day}"] == (len(mine), sum(mine), len(mine) - sum(mine))
    assert got["facts", "2024-03-05"] == (2, 1, 1) and got["facts", "2024-03-06"] == (1, 0, 1) and got["facts", None] == (2, 1, 1) and got["facts", "1970-01-01"] == (3, 1, 2)
    assert sorted(r.value for r in archive.read().collect()) == sorted(text for _, text in texts if not is_of(text, {"a", "c"}))
    assert sorted(map(str, events.read().collect())) == others
    for table in (archive, events):
        everything = spark.read.parquet(f"{table.path}/rows")  # all that is stored, current or not
        assert everything.count() == table.read().count() and table.left_behind() == []
    again = erasure_jobs.erase_users(spark, base, asked).collect()
    assert sum(r.erased for r in again) == 0 and sum(r.kept for r in again) == sum(kept for _, _, kept in got.values())


def test_a_stop_midway_loses_and_repeats_nothing(spark, base):
    table = erasure_jobs.event_table(spark, base)
    before = sorted(map(str, table.read().collect()))
    table.read().where("user_id = 'b'").write.partitionBy("date").parquet(f"{table.path}/rows/version=1")  # written, but not yet listed
    assert sorted(map(str, table.read().collect())) == before
    untouched = f"{table.path}/rows/version=0/date=2024-03-06".removeprefix("file:")
    files = os.listdir(untouched)
    table.erase(spark.createDataFrame([("a",)], "id string"), erasure_jobs.F.array("user_id"))
    assert len(table.read().collect()) == len(before) - 3 and os.listdir(untouched) == files


def test_nothing_stored_or_asked(spark, base):
    none = spark.createDataFrame([], "id string")
    assert {r.erased for r in erasure_jobs.erase_users(spark, base, none).collect()} == {0}
    empty = work_path(spark, "erasure_empty")
    archive, events = erasure_jobs.message_archive(spark, base).read(), erasure_jobs.event_table(spark, base).read()
    for table, rows in ((erasure_jobs.message_archive(spark, empty), archive), (erasure_jobs.event_table(spark, empty), events)):
        table.load(rows.limit(0))
    assert erasure_jobs.erase_users(spark, empty, spark.createDataFrame([("a",)], "id string")).count() == 0
