"""Publishing: day replacement is idempotent and an empty result clears its day."""

import pytest
from pyspark.sql import functions as F

from logmill.plans.report_jobs import read_reports, run_reports
from logmill.plans.access_jobs import access_rows

SCHEMA = "cms_id bigint, times bigint, day string"


def test_publishing_twice_equals_once(spark, data_dir, scratch):
    access = access_rows(spark, f"{data_dir}/sf0.001")
    run_reports(access, f"{scratch}/r", "20240311")
    once = sorted(map(tuple, read_reports(spark, f"{scratch}/r").collect()), key=str)
    run_reports(access, f"{scratch}/r", "20240311")
    twice = sorted(map(tuple, read_reports(spark, f"{scratch}/r").collect()), key=str)
    assert once == twice and once
    assert {r[0] for r in once} == {"views", "traffic", "city_top"}


def test_all_days_rerun_drops_a_city_top_pair_that_moved(spark, scratch):
    cols = "url string, cms_type string, cms_id bigint, traffic bigint, ip string, city string, time string, day string"

    def rows(spec):
        return spark.createDataFrame([("u", "video", cid, 1, "ip", "X", "t", d) for d, cid, n in spec for _ in range(n)],
                                     cols)

    first = rows([("20240310", 1, 5), ("20240311", 2, 1), ("20240311", 3, 1), ("20240311", 4, 1)])
    run_reports(first, f"{scratch}/r", None)
    second = rows([("20240310", 1, 1), ("20240311", 2, 6), ("20240311", 3, 6), ("20240311", 4, 6)])
    run_reports(second, f"{scratch}/r", None)
    top = read_reports(spark, f"{scratch}/r").filter(F.col("report") == "city_top").collect()
    assert sorted((r["day"], r["cms_id"], r["times_rank"]) for r in top) == [
        ("20240311", 2, 1), ("20240311", 3, 2), ("20240311", 4, 3)]
