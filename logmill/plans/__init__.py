"""End-to-end jobs over a folder of Parquet tables (``<folder>/<name>.parquet``).

Each job takes ``(spark, folder)`` plus its parameters and returns a
DataFrame; jobs that publish tables write them under the session's
checkpoint folder and return what they wrote, read back.
"""
