"""Access-log parsing: formatting, judging and re-dating lines."""


from logmill.operators import access as acc

P = "http://www.learnhub.example/"


def raw(ip="10.0.0.1", when="[11/Mar/2024:10:00:00 +0800]", url=P + "video/7", traffic="512",
        agent='"Mozilla/5.0 (X11; Linux)"'):
    day, zone = when.split(" ")
    return f'{ip} - - {day} {zone} "GET /x HTTP/1.1" 200 {traffic} www.learnhub.example "{url}" {agent}'


def lines(spark, values):
    return spark.createDataFrame([(i, "web01/access-20240311.log", v) for i, v in enumerate(values)],
                                 "line_id bigint, log_file string, value string")


def test_format_raw_takes_tokens_and_normalizes_time(spark):
    df = lines(spark, [raw(), "too short line", "", raw(traffic="-")])
    rows = acc.format_raw(df).collect()
    assert len(rows) == 2
    assert rows[0].asDict() == {"time": "2024-03-11 02:00:00", "url": P + "video/7", "traffic": "512",
                                "ip": "10.0.0.1"}
    assert rows[1]["traffic"] == "-"


def test_judge_raw_gives_the_first_failing_reason(spark):
    values = [
        raw(),
        "a b c",
        raw(traffic="-"),
        raw(traffic="1.5", url="-"),
        raw(url="http://other.example/video/1"),
        raw(url=P + "course/list"),
        raw(url=P + "video/4500?x=1"),
        raw(url=P),
        raw(when="[31/Feb/2024:10:00:00 +0800]"),
    ]
    out = {r["line_id"]: r for r in acc.judge_raw(lines(spark, values), P, keep=("line_id",)).collect()}
    assert [out[i]["reason"] for i in range(len(values))] == [
        None, "too_few_fields", "bad_traffic", "bad_traffic", "foreign_url", "bad_cms_id",
        "bad_cms_id", None, None,
    ]
    assert (out[7]["cms_type"], out[7]["cms_id"]) == ("", 0)
    assert out[8]["time"] == "1970-01-01 00:00:00" and out[8]["day"] == "19700101"


def test_kept_plus_rejected_equals_input(spark, data_dir):
    tsv = spark.read.parquet(f"{data_dir}/sf0.001/access_tsv.parquet")
    judged = acc.judge_formatted(tsv, P)
    assert acc.kept(judged).count() + acc.rejected(judged).count() == tsv.count()


def test_judge_formatted_reasons(spark):
    rows = [
        ("2024-03-11 10:00:00\t" + P + "video/7\t100\t10.0.0.1",),
        ("2024-03-11 10:00:00\t" + P + "video/7",),
        ("2024-03-1\t" + P + "video/7\t100\t10.0.0.1",),
        ("2024-03-11 10:00:00\t" + P + "video/7\t 100\t10.0.0.1",),
        ("2024-03-11 10:00:00\t-\t100\t10.0.0.1",),
        ("2024-03-11 10:00:00\t" + P + "learn/x\t100\t10.0.0.1\tagent",),
    ]
    df = spark.createDataFrame(rows, "value string")
    got = [r["reason"] for r in acc.judge_formatted(df, P).collect()]
    assert got == [None, "too_few_fields", "bad_time", "bad_traffic", "foreign_url", "bad_cms_id"]


def test_parse_formatted_types_traffic(spark):
    df = spark.createDataFrame([("t\tu\t12\tip",), ("t\tu\t12.5",), ("only",)], "value string")
    rows = [r.asDict() for r in acc.parse_formatted(df).collect()]
    assert rows == [
        {"time": "t", "url": "u", "traffic": 12, "ip": "ip"},
        {"time": "t", "url": "u", "traffic": None, "ip": None},
        {"time": "only", "url": None, "traffic": None, "ip": None},
    ]


def test_redate_keeps_the_time_of_day(spark):
    df = spark.createDataFrame([("2017-05-11 14:09:14\tu\t3\tip",), ("nospace\tu\t3\tip",), ("a\tb",)],
                               "value string")
    rows = acc.redate(df, "2017-05-10").collect()
    assert [r["date"] for r in rows] == ["2017-05-10 14:09:14", None]
