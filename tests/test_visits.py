"""Visits of client addresses, on made-up hits."""

from logmill.plans import site_jobs
from logmill.plans.site_jobs import visits

HIT = "ip STRING, cms_type STRING, cms_id BIGINT, traffic BIGINT, time STRING"


def hit(ip, time, cms_type="video", cms_id=1, traffic=10):
    return ip, cms_type, cms_id, traffic, f"2024-03-{time}"


def test_visits_end_after_a_longer_pause(spark):
    hits = [
        hit("a", "10 23:50:00"), hit("a", "10 23:50:00"), hit("a", "11 00:20:00"), hit("a", "11 00:20:01", cms_id=2),
        hit("a", "11 00:50:02", "", 0), hit("a", "11 09:00:00", None, None, None), hit("unknown", "11 00:20:00"), hit(None, "11 00:20:00"),
    ]
    found = visits(spark.createDataFrame(hits, HIT))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "2024-03-10 23:50:00", "2024-03-11 00:20:01", 4, 40, 2),
        ("a", 2, "2024-03-11 00:50:02", "2024-03-11 00:50:02", 1, 10, 0),
        ("a", 3, "2024-03-11 09:00:00", "2024-03-11 09:00:00", 1, None, 0),
        ("unknown", 1, "2024-03-11 00:20:00", "2024-03-11 00:20:00", 1, 10, 1),
    ]
    assert visits(spark.createDataFrame([], HIT)).count() == 0


def test_hits_are_stored_where_they_are_read(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(site_jobs, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    visits(spark.createDataFrame([hit("a", "10 08:00:00")], HIT))
    assert len(plans) == 1 and "Exchange" not in plans[0]
