"""The command line runs a job and stores its result."""

from logmill.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"city_top_content", "build_access_fact", "city_launch_counts", "sql_calendar_rollup",
            "merge_launch_counters_job"} <= names


def test_runs_a_job_with_parameters(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["top_content_by_views", f"{data_dir}/sf0.001", out, "--param", "day=20240311",
                 "--param", "n=2"]) == 0
    assert spark.read.parquet(out).count() == 2
