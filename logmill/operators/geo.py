"""Place of a client address from a table of IPv4 ranges.

Spark has no range join, and a bare ``BETWEEN`` join plans as a nested loop.
Each range is therefore exploded into the /16 blocks it touches (``ip >> 16``),
and an address joins on its own block plus the inclusive bounds.  Valid,
non-overlapping ranges give at most 65,536 + (number of ranges) block rows,
whatever the size of the fact data, so the block table is broadcast after its
row count is checked; above the limit the join is a shuffle join on the block,
which adaptive execution splits if one block is hot.

Overlapping ranges would duplicate access rows, so enrichment first checks
the table (:func:`range_problems`) and refuses to run on a bad one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.ipaddr import ipv4_number

BLOCK_BITS = 16
# Broadcast the block table up to this many rows (a few tens of MB).
BROADCAST_BLOCK_ROWS = 2_000_000
PLACE_COLUMNS = ("city", "province", "isp")


def range_blocks(ranges: DataFrame, columns=PLACE_COLUMNS) -> DataFrame:
    """One row per (range, /16 block it touches); inverted ranges hold no address."""
    return ranges.filter(F.col("ip_start") <= F.col("ip_end")).select(
        F.explode(
            F.sequence(F.shiftright("ip_start", BLOCK_BITS), F.shiftright("ip_end", BLOCK_BITS))
        ).alias("_blk"),
        F.col("ip_start").alias("_lo"),
        F.col("ip_end").alias("_hi"),
        *[F.col(c).alias(f"_r_{c}") for c in columns],
    )


def _block_starts(ranges: DataFrame) -> DataFrame:
    """Per /16 block and range start: the furthest end, that of all earlier starts, and the next start.

    One sort within each block, which has at most 65,536 different starts
    and a row for the ranges that reach into it.
    """
    in_order = Window.partitionBy("_blk").orderBy("_lo")
    return (
        range_blocks(ranges, columns=())
        .groupBy("_blk", "_lo").agg(F.max("_hi").alias("_hi"))
        .withColumn("_reached", F.max("_hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next", F.lead("_lo").over(in_order))
    )


def range_problems(ranges: DataFrame) -> DataFrame:
    """Ranges that are inverted or share an address with another range.

    ``problem`` is ``inverted`` or ``overlap`` (inverted wins); ``other_start``
    is the smallest start of another range that overlaps, NULL when inverted.
    Overlapping ranges share a /16 block.  Within a block, the smallest start
    that reaches an address is always one that reaches further than all before
    it, so only ranges with an overlap are joined, and only with those.
    """
    starts = _block_starts(ranges)
    later = starts.filter(F.col("_next") <= F.col("_hi")).select(
        F.col("_lo").alias("ip_start"), F.col("_next").alias("o_start"))
    furthest = starts.filter(F.col("_reached").isNull() | (F.col("_hi") > F.col("_reached"))).select(
        "_blk", F.col("_lo").alias("o_start"), F.col("_hi").alias("o_end"))
    earlier = (
        starts.filter(F.col("_reached") >= F.col("_lo"))
        .join(furthest, "_blk")
        .filter((F.col("o_start") < F.col("_lo")) & (F.col("o_end") >= F.col("_lo")))
        .select(F.col("_lo").alias("ip_start"), "o_start")
    )
    overlaps = later.unionByName(earlier).groupBy("ip_start").agg(F.min("o_start").alias("other_start"))
    inverted = ranges.filter(F.col("ip_start") > F.col("ip_end")).select(
        "ip_start", "ip_end", "city", F.lit("inverted").alias("problem"),
        F.lit(None).cast("bigint").alias("other_start"),
    )
    overlapping = ranges.filter(F.col("ip_start") <= F.col("ip_end")).join(overlaps, "ip_start").select(
        "ip_start", "ip_end", "city", F.lit("overlap").alias("problem"), "other_start"
    )
    return inverted.unionByName(overlapping)


def require_clean_ranges(ranges: DataFrame) -> None:
    """Raise ``ValueError`` when the range table has inverted or overlapping rows.

    :func:`range_problems` lists them all.
    """
    overlap = _block_starts(ranges).filter(F.col("_reached") >= F.col("_lo")).select(F.col("_lo").alias("ip_start"))
    inverted = ranges.filter(F.col("ip_start") > F.col("ip_end")).select("ip_start")
    bad = overlap.unionByName(inverted).limit(5).collect()
    if bad:
        raise ValueError(
            f"IP range table has inverted or overlapping ranges, e.g. starts {[r[0] for r in bad]}")


def with_place(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", default: str = "unknown",
               columns=("city",), validate: bool = True,
               broadcast_rows: int = BROADCAST_BLOCK_ROWS) -> DataFrame:
    """Add ``columns`` (of ``city``, ``province``, ``isp``) for the address in ``ip_col``.

    Malformed addresses and addresses in no range get ``default``; the row
    count never changes.
    """
    if validate:
        require_clean_ranges(ranges)
    blocks = range_blocks(ranges, columns)
    block = F.shiftright("_ipn", BLOCK_BITS)
    if blocks.count() <= broadcast_rows:
        blocks = F.broadcast(blocks)
    else:  # addresses without a number have no block: spread them over keys that match nothing
        block = F.coalesce(block, -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << BLOCK_BITS)))
    keyed = df.withColumn("_ipn", ipv4_number(F.col(ip_col))).withColumn("_ipb", block)
    joined = keyed.join(
        blocks,
        (F.col("_ipb") == F.col("_blk")) & F.col("_ipn").between(F.col("_lo"), F.col("_hi")),
        "left",
    )
    out = joined
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_r_{c}"), F.lit(default)))
    return out.drop("_ipn", "_ipb", "_blk", "_lo", "_hi", *[f"_r_{c}" for c in columns])


def with_city(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", default: str = "unknown",
              validate: bool = True) -> DataFrame:
    """Add ``city`` for the address in ``ip_col``; see :func:`with_place`."""
    return with_place(df, ranges, ip_col, default, ("city",), validate)
