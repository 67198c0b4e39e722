"""Content type and id of a site URL.

``<prefix>video/4500`` names content type ``video`` and id 4500.  Trailing
slashes are ignored and segments after the id play no part, so
``video/4500/`` and ``video/4500/0`` are the same item.  A URL with fewer than
two segments after the prefix (the home page, ``video``, ``video/``) names no
content: type ``''`` and id 0.  A second segment that is not an integer gives
a NULL id, which callers report as ``bad_cms_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.text import _col, signed_bigint


def content_segments(url, prefix: str) -> Column:
    """The path after ``prefix`` without trailing slashes, split on ``/``."""
    rest = _col(url).substr(len(prefix) + 1, 2**31 - 1)
    return F.split(F.regexp_replace(rest, "/+$", ""), "/", -1)


def content_of(url, prefix: str) -> Column:
    """STRUCT<cms_type STRING, cms_id BIGINT> of a URL known to start with ``prefix``."""
    segs = content_segments(url, prefix)
    short = F.size(segs) < 2
    cms_type = F.when(short, F.lit("")).otherwise(F.get(segs, 0))
    cms_id = F.when(short, F.lit(0).cast("bigint")).otherwise(signed_bigint(F.get(segs, 1)))
    return F.struct(cms_type.alias("cms_type"), cms_id.alias("cms_id"))
