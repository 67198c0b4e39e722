"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logmill.session import work_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage: a lost executor costs the stages since this table, and
    several readers do not compute ``df`` again.
    """
    path = work_path(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def schema_with(df: DataFrame, more: str, without: tuple[str, ...] = ()) -> T.StructType:
    """The schema of ``df`` but for the columns ``without``, and after it the columns of the DDL text ``more``."""
    return T.StructType([f for f in df.schema if f.name not in without] + T.StructType.fromDDL(more).fields)
