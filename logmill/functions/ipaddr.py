"""IPv4 addresses as numbers, for range lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.text import _col

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(ip) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted quad of parts 0-255, else NULL.

    IPv6, three-part, out-of-range and non-numeric addresses give NULL.
    """
    ip = _col(ip)
    parts = F.split(ip, r"\.", -1)
    a, b, c, d = (F.get(parts, i).try_cast("bigint") for i in range(4))
    in_range = (a <= 255) & (b <= 255) & (c <= 255) & (d <= 255)
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, a * 16777216 + b * 65536 + c * 256 + d)
