"""IP range enrichment against a brute-force lookup, and range validation."""

import random

import pytest
from pyspark.sql import functions as F

from logmill.functions.ipaddr import ipv4_number
from logmill.operators.geo import range_problems, with_city, with_place

RANGES = [(167772160, 167837695, "Alda"), (167837696, 167837696, "One"), (3232235520, 3232301055, "Bel")]


def ranges_df(spark, rows=RANGES):
    return spark.createDataFrame([(a, b, c, c + "-prov", "isp") for a, b, c in rows],
                                 "ip_start bigint, ip_end bigint, city string, province string, isp string")


def test_ends_of_ranges_gaps_and_bad_addresses(spark):
    ips = ["10.0.0.0", "10.0.255.255", "10.1.0.0", "10.1.0.1", "192.168.3.4", "1.2.3", "300.1.1.1",
           "::1", None, "unknown", "10.0.255.255"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip string")
    out = {r["id"]: r["city"] for r in with_city(df, ranges_df(spark)).collect()}
    assert [out[i] for i in range(len(ips))] == [
        "Alda", "Alda", "One", "unknown", "Bel", "unknown", "unknown", "unknown", "unknown", "unknown",
        "Alda",
    ]


def test_matches_brute_force_on_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/access_lines.parquet")
    ranges = spark.read.parquet(f"{folder}/ip_ranges.parquet").collect()
    ips = lines.select("line_id", F.substring_index("value", " ", 1).alias("ip"))
    got = {r["line_id"]: r["city"] for r in with_city(ips, spark.read.parquet(
        f"{folder}/ip_ranges.parquet")).collect()}
    nums = {r["line_id"]: r["n"] for r in ips.select("line_id", ipv4_number("ip").alias("n")).collect()}
    assert len(got) == lines.count()
    for line_id, n in nums.items():
        want = "unknown"
        if n is not None:
            hits = [r["city"] for r in ranges if r["ip_start"] <= n <= r["ip_end"]]
            want = hits[0] if hits else "unknown"
        assert got[line_id] == want, line_id


def test_with_place_adds_province_and_isp(spark):
    df = spark.createDataFrame([("192.168.0.1",), ("8.8.8.8",)], "ip string")
    rows = with_place(df, ranges_df(spark), columns=("city", "province", "isp")).collect()
    got = sorted((r["city"], r["province"], r["isp"]) for r in rows)
    assert got == [("Bel", "Bel-prov", "isp"), ("unknown", "unknown", "unknown")]


def test_overlaps_and_inversions_are_found(spark):
    rows = [(10, 20, "a"), (15, 30, "b"), (40, 35, "inv"), (50, 60, "c"), (60, 70, "d"), (100, 200, "e"),
            (300, 400, "f")]
    got = sorted(tuple(r) for r in range_problems(ranges_df(spark, rows)).collect())
    assert got == [(10, 20, "a", "overlap", 15), (15, 30, "b", "overlap", 10), (40, 35, "inv", "inverted", None),
                   (50, 60, "c", "overlap", 60), (60, 70, "d", "overlap", 50)]


def test_enrichment_refuses_overlapping_ranges(spark):
    df = spark.createDataFrame([("0.0.0.15",)], "ip string")
    with pytest.raises(ValueError):
        with_city(df, ranges_df(spark, [(10, 20, "a"), (15, 30, "b")])).collect()


def test_clean_table_has_no_problems(spark, data_dir):
    assert range_problems(spark.read.parquet(f"{data_dir}/sf0.01/ip_ranges.parquet")).count() == 0


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    starts = rng.sample(range(200_000), 60)
    rows = [(s, s + rng.choice([0, 5, 900, 70_000]), str(s)) for s in starts]
    want = {}
    for lo, hi, _ in rows:
        others = [a for a, b, _ in rows if a != lo and a <= hi and b >= lo]
        if others:
            want[lo] = min(others)
    assert {r["ip_start"]: r["other_start"] for r in range_problems(ranges_df(spark, rows)).collect()} == want


def test_block_full_of_single_addresses_is_clean(spark):
    full = spark.range(1 << 16).select(F.col("id").alias("ip_start"), F.col("id").alias("ip_end"), F.lit("c").alias("city"))
    assert range_problems(full).count() == 0


def test_shuffle_join_gives_the_same_places(spark):
    df = spark.createDataFrame([(1, "10.0.0.1"), (2, None), (3, "::1"), (4, "8.8.8.8")], "id int, ip string")
    got = sorted(tuple(r) for r in with_place(df, ranges_df(spark), broadcast_rows=0).collect())
    assert got == [(1, "10.0.0.1", "Alda"), (2, None, "unknown"), (3, "::1", "unknown"), (4, "8.8.8.8", "unknown")]
