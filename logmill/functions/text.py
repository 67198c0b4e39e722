"""Strict number parsing for text fields.

``try_cast`` alone trims whitespace and accepts some padding, so a field is
a number only when it is an optional sign followed by digits and fits the
target type.  ``\\z`` anchors at the true end of the text (``$`` would also
match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_bigint(c) -> Column:
    """BIGINT of an optionally signed run of digits; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def signed_int(c) -> Column:
    """INT of an optionally signed run of digits; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def whole_part(c) -> Column:
    """BIGINT of a number that may have a fraction, which is cut off, or an exponent; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("decimal(38,6)").try_cast("bigint"))
