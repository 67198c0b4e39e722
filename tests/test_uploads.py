"""Upload bodies bound to event schemas, and the canonical JSON round trip.

The request bodies below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from logmill.operators import uploads as up


def requests(spark, rows):
    return spark.createDataFrame(
        [(i, ep, body) for i, (ep, body) in enumerate(rows)],
        "request_id bigint, endpoint string, body string",
    ).withColumn("received_ts", F.to_timestamp(F.lit("2024-03-03 10:00:00")))


def test_page_numbers_default_to_zero_and_names_are_exact(spark):
    df = requests(spark, [("/logs/pageLogs", '{"CurrentPage":"x","pageVisitIndex":"3","extra":1}'),
                          ("/logs/pageLogs", '{"currentPage":"y","type":null,"stayDurationInSecs":1.5}'),
                          ("/logs/pageLogs", '{"currentPage":'), ("/logs/pageLogs", "")])
    rows = {r["request_id"]: r for r in up.parse_uploads(df, "page").collect()}
    assert set(rows) == {0, 1}
    assert rows[0]["current_page"] is None and rows[0]["page_visit_index"] == 3 and rows[0]["type"] == 1
    assert rows[1]["current_page"] == "y" and rows[1]["stay_duration_in_secs"] == 0


def test_startup_and_error_defaults(spark):
    df = requests(spark, [("/logs/startupLogs", '{"userId":"u","startTimeInMs":"-5"}'),
                          ("/logs/errorLogs", '{"errorInDetail":"a\\nb","type":7}')])
    s = up.parse_uploads(df, "startup").first()
    e = up.parse_uploads(df, "error").first()
    assert (s["start_time_in_ms"], s["active_time_in_ms"], s["type"]) == (-5, None, 0)
    assert (e["error_in_detail"], e["create_time_in_ms"], e["type"]) == ("a\nb", None, 7)


def test_canonical_json_round_trips(spark, data_dir):
    reqs = spark.read.parquet(f"{data_dir}/sf0.001/upload_requests.parquet")
    canon = up.canonical_events(reqs).collect()
    assert canon
    for kind in ("startup", "page", "error"):
        parsed = {r["request_id"]: r.asDict() for r in up.parse_uploads(reqs, kind).collect()}
        fields = {f.column: f.wire for f in up.KINDS[kind].fields}
        for row in (c for c in canon if c["kind"] == kind):
            obj = json.loads(row["value"])
            assert list(obj) == sorted(obj), row["value"]
            assert row["value"] == json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
            record = parsed[row["request_id"]]
            expect = {fields.get(k, k): v for k, v in record.items() if k != "request_id" and v is not None}
            assert obj == expect
