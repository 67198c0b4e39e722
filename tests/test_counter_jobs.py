"""Merging launch counts is applied once per message.

The messages below are made up for the tests.
"""

from logmill.plans.counter_jobs import merge_launch_counts, read_counters

START = '{{"appId":"a","appVersion":"1","city":"{city}","startTimeInMs":1709459383431,"type":0,"userId":"u"}}'


def test_rerun_adds_nothing_and_new_messages_add(spark, scratch):
    stored = spark.createDataFrame([("2024-03-03_A", 10), ("old", 1)], "row_key string, user_num bigint")
    msgs = spark.createDataFrame([(1, START.format(city="A")), (2, START.format(city="B"))],
                                 "record_id bigint, value string")
    target = f"{scratch}/counters"
    first = {tuple(r) for r in merge_launch_counts(spark, stored, msgs, target).collect()}
    assert first == {("2024-03-03_A", 11), ("2024-03-03_B", 1), ("old", 1)}
    again = {tuple(r) for r in merge_launch_counts(spark, stored, msgs, target).collect()}
    assert again == first
    more = msgs.unionByName(spark.createDataFrame([(3, START.format(city="A"))], "record_id bigint, value string"))
    merge_launch_counts(spark, stored, more, target)
    assert {tuple(r) for r in read_counters(spark, target).collect()} == {
        ("2024-03-03_A", 12), ("2024-03-03_B", 1), ("old", 1)}
