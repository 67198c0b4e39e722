"""App events: launches, routing, validity, counter lookup and merge.

The messages below are made up for the tests.
"""

from logmill.operators import events as ev

START = '{"appId":"app00001","appVersion":"1.0.1","city":"Varn","startTimeInMs":1709459383431,"type":0,"userId":"u1"}'


def msgs(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id bigint, value string")


def test_launches_count_launches_not_users(spark):
    values = [START, START, START.replace('"city":"Varn",', ""), START.replace('1709459383431', '"1709459383431"'),
              '{"type":2,"errorMajor":"x","errorInDetail":"appVersion mentioned","createTimeInMs":1}',
              START[:40], None, ""]
    counts = {(r["date"], r["city"]): (r["row_key"], r["user_num"])
              for r in ev.launch_counts(ev.launches(msgs(spark, values))).collect()}
    assert counts == {("2024-03-03", "Varn"): ("2024-03-03_Varn", 3),
                      ("2024-03-03", None): ("2024-03-03_null", 1)}


def test_city_is_taken_exactly(spark):
    values = [START.replace('"Varn"', '"VARN"'), START.replace('"Varn"', '" Varn "')]
    cities = sorted(r["city"] for r in ev.launches(msgs(spark, values)).collect())
    assert cities == [" Varn ", "VARN"]


def test_route(spark):
    values = ['{"type":0}', '{"type":"1"}', '{"type":2}', '{"type":9}', '{"a":1}', '{"type":', None, ""]
    got = {r["record_id"]: r["log_kind"] for r in ev.route(msgs(spark, values)).collect()}
    assert got == {0: "start_up_log", 1: "page_visit_log", 2: "error_log", 3: "unknown", 4: "unknown",
                   5: "unknown"}


def test_valid_events(spark):
    values = [START, START.replace('"userId":"u1"', '"userId":null'), START.replace('"appId":"app00001",', ""),
              '{"currentPage":"p"}', '{"errorMajor":"e"}', '{"other":1}', 'appVersion broken', None]
    kept = sorted(r["record_id"] for r in ev.valid_events(msgs(spark, values)).collect())
    assert kept == [0, 3, 4]


def test_page_visits_default_numbers_to_zero(spark):
    values = ['{"type":1,"currentPage":"a"}', '{"type":"1","stayDurationInSecs":"50","createTimeInMs":86400000}']
    rows = sorted((r["date"], r["current_page"], r["stay_duration_in_secs"]) for r in
                  ev.page_visits(msgs(spark, values)).collect())
    assert rows == [("1970-01-01", "a", 0), ("1970-01-02", None, 50)]


def test_lookup_counts_missing_keys_read_zero(spark):
    counters = spark.createDataFrame([("2024-03-03_Varn", 256)], "row_key string, user_num bigint")
    keys = spark.createDataFrame([(1, "2024-03-03_Varn"), (2, "Varn"), (3, "2024-03-03_varn "),
                                  (4, "2024-03-03_Varn")], "lookup_id bigint, row_key string")
    got = {r["lookup_id"]: r["user_num"] for r in ev.lookup_counts(keys, counters).collect()}
    assert got == {1: 256, 2: 0, 3: 0, 4: 256}


def test_merge_counters_adds(spark):
    stored = spark.createDataFrame([("a", 5), ("b", 1)], "row_key string, user_num bigint")
    new = spark.createDataFrame([("a", 2), ("c", 3)], "row_key string, user_num bigint")
    assert {tuple(r) for r in ev.merge_counters(stored, new).collect()} == {("a", 7), ("b", 1), ("c", 3)}
