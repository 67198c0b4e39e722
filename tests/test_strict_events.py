import datetime

import pytest
from pyspark.sql import functions as F

from logmill.functions.calendar import format_time
from logmill.functions.events import is_object, parse_event, utc_day
from logmill.operators.reports import approx_distinct
from logmill.session import is_local

# Made-up messages, some deliberately malformed.
BAD = ['{"type":0} trailing', "{'type':0}", '{"type":0,"x":NaN}', '{"type":0}{"type":1}', '{"type":0},{"type":1}',
       '{"type":0}] x', '{"type":0', "[1]", "5", "", "null"]
GOOD = ['{"type":0}', ' {"type":"0","x":{"y":[1]}} ', '{"type":0}\n']


def test_only_one_whole_json_object_is_an_event(spark):
    rows = spark.createDataFrame([(v,) for v in BAD + GOOD], "value string")
    got = {r[0]: (r[1], r[2]) for r in rows.select("value", is_object(parse_event("value")), parse_event("value")["type"]).collect()}
    assert {v: got[v][0] for v in BAD} == dict.fromkeys(BAD, False)
    assert {v: got[v] for v in GOOD} == dict.fromkeys(GOOD, (True, "0"))


def test_a_time_beyond_timestamps_is_missing(spark):
    row = spark.range(1).select(
        utc_day(F.lit(1710000000000000000)).alias("a"), format_time(F.lit(1710000000000000000), "yyyy").alias("b"),
        format_time(F.lit(0), "yyyy-MM-dd", 2).alias("c")).first()
    assert (row.a, row.b, row.c) == (None, None, "1970-01-03")


def test_sketches_count_empty_text(spark):
    rows = spark.createDataFrame([("",), ("",), (None,)], "ip string")
    assert rows.agg(approx_distinct("ip")).first()[0] == 1


@pytest.mark.parametrize("master, local", [("local", True), ("local[4]", True), ("local-cluster[2,1,1024]", False), ("yarn", False)])
def test_only_a_local_master_may_use_a_local_folder(master, local):
    assert is_local(master) is local
