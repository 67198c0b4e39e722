"""Approximate distinct counts stay within 5 % of the exact count for every group."""

import os

import pytest
from pyspark.sql import functions as F

from logmill.operators import reports as rep
from logmill.plans.access_jobs import access_rows
from logmill.plans.event_jobs import _launches, approx_daily_users
from logmill.plans.report_jobs import approx_content_visitors


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _worst(approx, exact, keys, est, true):
    joined = approx.join(exact, keys, "full")
    assert joined.filter(F.col(est).isNull() | F.col(true).isNull()).count() == 0
    return joined.select(F.max(F.abs(F.col(est) - F.col(true)) / F.greatest(F.col(true), F.lit(1)))).first()[0]


def test_content_visitors(spark, folder):
    approx = approx_content_visitors(spark, folder)
    videos = rep.select_content(access_rows(spark, folder), "video")
    exact = videos.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ip").alias("ips"))
    assert _worst(approx, exact, ["day", "cms_id"], "visitors", "ips") <= 0.05
    assert approx.join(exact, ["day", "cms_id"]).filter(F.col("hits") != F.col("n")).count() == 0


def test_daily_users(spark, folder):
    approx = approx_daily_users(spark, folder)
    exact = _launches(spark, folder).groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("distinct_users"))
    keys = ["date", "city"]
    a = approx.withColumn("city", F.coalesce("city", F.lit("\u0000none")))
    e = exact.withColumn("city", F.coalesce("city", F.lit("\u0000none")))
    assert _worst(a, e, keys, "users", "distinct_users") <= 0.05
    assert a.join(e, keys).filter(F.col("launches") != F.col("n")).count() == 0


def test_skewed_group_is_estimated_closely(spark):
    # Made-up addresses: one group with 200,000 distinct values, others tiny.
    big = spark.range(200_000).select(F.lit("d").alias("day"), F.lit(1).cast("bigint").alias("cms_id"),
                                      F.concat(F.lit("10."), F.col("id").cast("string")).alias("ip"))
    small = spark.range(50).select(F.lit("d").alias("day"), (F.col("id") + 2).alias("cms_id"),
                                   F.lit("1.1.1.1").alias("ip"))
    got = {r["cms_id"]: r["visitors"] for r in rep.approx_visitors(big.unionByName(small)).collect()}
    assert abs(got[1] - 200_000) / 200_000 <= 0.05
    assert all(got[i] == 1 for i in range(2, 52))
