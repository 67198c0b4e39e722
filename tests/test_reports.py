"""Reports: rankings, tie breaks and the shape of their plans."""

from pyspark.sql import functions as F

from logmill.operators import reports as rep
from logmill.plans.access_jobs import access_rows
from logmill.plans.report_jobs import city_top_content, city_top_content_all_days, city_top_content_every_day
from logmill.sources.files import read_access, write_access


def fact(spark, rows):
    return spark.createDataFrame(
        [(f"u{cid}", kind, cid, traffic, ip, city, "2024-03-11 10:00:00", day)
         for day, city, kind, cid, traffic, ip in rows],
        "url string, cms_type string, cms_id bigint, traffic bigint, ip string, city string, time string, day string")


def test_ties_go_to_the_smaller_id(spark):
    rows = [("20240311", "X", "video", cid, 1, "1.1.1.1") for cid in (40, 30, 20, 10)]
    top = rep.city_top(fact(spark, rows), 3).orderBy("times_rank").collect()
    assert [(r["cms_id"], r["times_rank"]) for r in top] == [(10, 1), (20, 2), (30, 3)]


def test_all_days_ranking_lets_days_compete(spark):
    rows = ([("20240310", "X", "video", 1, 1, "a")] * 3 + [("20240311", "X", "video", 2, 1, "a")] * 2
            + [("20240311", "X", "video", 3, 1, "a")] * 2 + [("20240312", "X", "video", 4, 1, "a")] * 2)
    top = rep.city_top(fact(spark, rows), 3, per_day=False).orderBy("times_rank").collect()
    assert [(r["day"], r["cms_id"]) for r in top] == [("20240310", 1), ("20240311", 2), ("20240311", 3)]


def test_top_by_views_orders_and_limits(spark):
    rows = [("20240311", "X", "video", 5, 10, "a")] * 2 + [("20240311", "X", "video", 6, 99, "a")]
    assert [r["cms_id"] for r in rep.top_by_views(fact(spark, rows)).collect()] == [5, 6]
    assert [r["cms_id"] for r in rep.top_by_traffic(fact(spark, rows), 1).collect()] == [6]


def test_daily_and_every_day_and_all_days_agree_on_one_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    daily = {tuple(r) for r in city_top_content(spark, folder, "20240311").collect()}
    every = {tuple(r) for r in city_top_content_every_day(spark, folder).filter(F.col("day") == "20240311").collect()}
    assert daily == every and daily
    one_day = rep.select_content(access_rows(spark, folder), "video", "20240311")
    assert {tuple(r) for r in rep.city_top(one_day, 3, per_day=False).collect()} == daily
    assert city_top_content_all_days(spark, folder).count() > 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topk_plans_a_window_group_limit(spark, data_dir):
    plan = _plan(city_top_content(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_range_join_is_a_broadcast_hash_join_without_python(spark, data_dir):
    df = access_rows(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_prunes_partitions_and_prunes_columns(spark, data_dir, scratch):
    write_access(access_rows(spark, f"{data_dir}/sf0.001"), f"{scratch}/fact", compact=True)
    df = rep.select_content(read_access(spark, f"{scratch}/fact"), "video", "20240311").select("cms_id")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "20240311" in plan
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint>" in plan
    assert read_access(spark, f"{scratch}/fact").schema["day"].dataType.simpleString() == "string"


def test_lines_and_messages_are_parsed_once(spark, data_dir):
    from logmill.plans.event_jobs import city_launch_counts

    for df in (access_rows(spark, f"{data_dir}/sf0.001"), city_launch_counts(spark, f"{data_dir}/sf0.001")):
        filters = [line for line in _plan(df).split("\n") if "Filter" in line]
        assert filters
        assert not any("split(value" in f or "from_json" in f for f in filters), filters
