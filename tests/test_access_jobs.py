"""Storing the access fact: one pass, nothing lost."""

import os

from pyspark.sql import functions as F

from logmill.plans.access_jobs import (
    build_access_fact_job,
    clean_access_job,
    fact_path,
    format_access_logs,
    read_rejects,
)
from logmill.sources.files import read_access


def test_raw_lines_split_into_fact_and_rejects(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet")
    ranges = spark.read.parquet(f"{folder}/ip_ranges.parquet")
    counts = build_access_fact_job(lines, ranges, scratch)
    fact = read_access(spark, fact_path(scratch))
    rejects = read_rejects(spark, scratch, keep=("line_id",))
    assert counts["kept"] == fact.count() and counts["rejected"] == rejects.count()
    assert counts["kept"] + counts["rejected"] == lines.count()
    assert fact.filter(F.col("city").isNull() | F.col("traffic").isNull()).count() == 0
    assert rejects.filter(F.col("value").isNull() | F.col("reason").isNull()).count() == 0
    assert dict(fact.dtypes)["day"] == "string"


def test_formatted_lines_split_into_fact_and_rejects(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    tsv = spark.read.parquet(f"{folder}/access_tsv.parquet")
    counts = clean_access_job(tsv, spark.read.parquet(f"{folder}/ip_ranges.parquet"), scratch)
    assert counts["kept"] + counts["rejected"] == tsv.count()
    assert read_access(spark, fact_path(scratch)).count() == counts["kept"]


def test_format_job_reports_short_lines(spark, scratch):
    from logmill.plans.access_jobs import format_job

    # A made-up log line and three short ones.
    line = ('10.0.0.1 - - [11/Mar/2024:10:00:00 +0800] "GET /x HTTP/1.1" 200 5 h '
            '"http://www.learnhub.example/video/1" "agent"')
    df = spark.createDataFrame([(line,), ("a b",), ("",), (line,), ("x " * 5,)], "value string")
    assert format_job(df, f"{scratch}/tsv") == 3
    assert spark.read.text(f"{scratch}/tsv").count() == 2


def test_log_lines_from_a_file_a_folder_or_a_glob(spark, scratch):
    from logmill.operators.access import format_raw
    from logmill.sources.files import read_lines

    # Made-up log lines written as two text files.
    line = ('10.0.0.{i} - - [11/Mar/2024:10:00:0{i} +0000] "GET /x HTTP/1.1" 200 5 h '
            '"http://www.learnhub.example/video/{i}" "agent"')
    os.makedirs(f"{scratch}/logs")
    for day, ids in (("20240311", (1, 2)), ("20240312", (3,))):
        with open(f"{scratch}/logs/access-{day}.log", "w") as out:
            out.write("\n".join(line.format(i=i) for i in ids) + "\n")
    assert read_lines(spark, f"{scratch}/logs").count() == 3
    assert read_lines(spark, f"{scratch}/logs/access-20240311.log").count() == 2
    rows = format_raw(read_lines(spark, f"{scratch}/logs/access-202403*.log")).collect()
    assert sorted(r["ip"] for r in rows) == ["10.0.0.1", "10.0.0.2", "10.0.0.3"]


def test_compacted_fact_with_a_codec(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet")
    counts = build_access_fact_job(lines, spark.read.parquet(f"{folder}/ip_ranges.parquet"), scratch,
                                   codec="gzip", compact=True)
    fact_dir = fact_path(scratch)
    files = [f for _, _, names in os.walk(fact_dir) for f in names if f.endswith(".parquet")]
    days = [d for d in os.listdir(fact_dir) if d.startswith("day=")]
    assert files and all(".gz." in f for f in files)
    assert len(files) == len(days)
    assert read_access(spark, fact_dir).count() == counts["kept"]


def test_text_logs_give_the_same_rows_as_the_table(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").select("value").filter("value IS NOT NULL")
    lines.write.text(f"{scratch}/logs")
    table = sorted(map(tuple, format_access_logs(spark, folder).collect()), key=str)
    assert table and sorted(map(tuple, format_access_logs(spark, folder, logs=f"{scratch}/logs").collect()), key=str) == table
