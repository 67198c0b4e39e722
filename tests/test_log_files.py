"""Log files are loaded once each, across runs, whatever their line endings."""

from logmill.streaming.log_files import file_ledger, load_new_files, read_loaded

LINE = '1.2.3.4 - - [10/Mar/2024:08:00:00 +0000] "GET / HTTP/1.1" 200 10 "-" "http://www.learnhub.example/video/{}" "agent"'


def test_each_file_counts_once_and_days_are_added_to(spark, tmp_path):
    logs, target, checkpoint = tmp_path / "logs", str(tmp_path / "fact"), str(tmp_path / "checkpoint")
    logs.mkdir()
    ranges = spark.createDataFrame([(16909056, 16909311, "Hangzhou")], "ip_start BIGINT, ip_end BIGINT, city STRING")
    load = lambda: load_new_files(spark, str(logs), ranges, target, checkpoint)
    (logs / "a.log").write_bytes(f"{LINE.format(1)}\r\n\nnot a log line\r{LINE.format(1)}\n".encode())
    load()
    load()
    (logs / "b.log").write_text(LINE.format(2) + "\n")
    load()
    found = {r["log_file"].rsplit("/", 1)[1]: tuple(r)[1:] for r in file_ledger(spark, target).collect()}
    assert found == {"a.log": (4, 2, 2, 20, "20240310", "20240310"), "b.log": (1, 1, 0, 10, "20240310", "20240310")}
    rejected = read_loaded(spark, target).where("status = 'rejects'")
    assert sorted((r["value"], r["reason"]) for r in rejected.collect()) == [("", "too_few_fields"), ("not a log line", "too_few_fields")]
