"""Stage boundaries inside a plan.

Catalyst pushes a filter below the projections it reads from by substituting
their expressions into the condition.  For cheap columns that is right; for a
column that splits a whole log line or parses a JSON document it means the
work is repeated inside the filter, once per reference.  :func:`evaluate_once`
passes the columns through a one-row generator: expressions below it are
evaluated once per row, filters above it stay above it, and the plan is still
one whole-stage-codegen pipeline with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its column expressions evaluated exactly once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
