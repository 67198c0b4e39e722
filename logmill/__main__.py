"""Run one job over a folder of tables and store its result as Parquet.

    python -m logmill --list
    spark-submit --py-files logmill.zip logmill/__main__.py city_top_content /data/tables \\
        /out/city_top --param day=20240311 --param n=3

``--list`` prints the jobs.  Parameters are passed as ``name=value`` and
converted to the type of the job's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logmill.plans import access_jobs, counter_jobs, event_jobs, nightly_jobs, report_jobs, site_jobs, sql_reports, stream_jobs, user_jobs

MODULES = (access_jobs, report_jobs, event_jobs, sql_reports, counter_jobs, site_jobs, user_jobs, nightly_jobs, stream_jobs)


def jobs() -> dict:
    """Every ``(spark, folder, ...)`` job of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _convert(fn, name: str, text: str):
    param = inspect.signature(fn).parameters[name]
    default, hint = param.default, str(param.annotation)
    if isinstance(default, bool) or hint.startswith("bool"):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int) or hint.startswith("int"):
        return int(text)
    if isinstance(default, float) or hint.startswith("float"):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logmill", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in table or not args.folder or not args.output:
        parser.error("give a known job, a table folder and an output path (see --list)")
    fn = table[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _convert(fn, key, value)
    spark = SparkSession.builder.appName(f"logmill-{args.job}").getOrCreate()
    fn(spark, args.folder, **params).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
