"""A partitioned table from which single rows can be erased for good.

Rows lie under ``rows/version=<n>``, in one folder per partition.  An erasure writes
the rows that stay, of just the partitions it touches, as the next version; then it
lists these partitions under ``replaced/version=<n>``.  That list switches readers
over: of each partition they take the versions since it was last replaced.  Last, the
replaced folders are removed.  So a stop at any point loses no row that should stay, and
the next erasure also removes what an interrupted one left behind.

Only folders written by the same process are removed.  Those of earlier processes are
hidden from readers at once, and :meth:`ErasableTable.left_behind` names them for
removal by whoever runs the storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.session import complete_numbers, remove_made
from logmill.sources.files import stored


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Whether two rows belong to one partition; a null key is a partition of its own."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


@dataclass(frozen=True)
class ErasableTable:
    """The table under ``path`` with the columns of the DDL text ``schema``, partitioned by the text columns ``keys``."""

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]

    def load(self, rows: DataFrame) -> None:
        """Store ``rows`` as the table's first version; fails if there is one."""
        rows.hint("rebalance", *self.keys).write.partitionBy(*self.keys).parquet(f"{self.path}/rows/version=0")

    def _files(self) -> tuple[DataFrame, int]:
        """Rows of all complete versions with their place (file, row) and whether they are ``current``; the last version."""
        last = max(complete_numbers(self.spark, f"{self.path}/replaced", "version"), default=0)
        place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
        rows = self.spark.read.schema(f"{self.schema}, version INT").parquet(f"{self.path}/rows").select("*", *place).where(F.col("version") <= last)
        if not last:
            return rows.withColumn("current", F.lit(True)), last
        listed = self.spark.read.schema(", ".join(f"{k} STRING" for k in self.keys) + ", version INT").parquet(f"{self.path}/replaced")
        since = listed.where(F.col("version") <= last).groupBy(*self.keys).agg(F.max("version").alias("since"))
        marked = rows.join(since, _same(rows, since, self.keys), "left")
        return marked.select(*[rows[c] for c in rows.columns], (rows["version"] >= F.coalesce("since", F.lit(0))).alias("current")), last

    def read(self) -> DataFrame:
        """The rows of the table."""
        return self._files()[0].where("current").drop("version", "file", "row", "current")

    def left_behind(self) -> list[str]:
        """Folders that hold replaced rows: at most one for each partition and version."""
        folder = F.regexp_extract("file", "/(version=[0-9]+/.*)/[^/]*$", 1)
        found = self._files()[0].where("NOT current").select(folder.alias("folder")).distinct().collect()
        return sorted(f"{self.path}/rows/{unquote(r.folder)}" for r in found)

    def erase(self, requests: DataFrame, owners: Column) -> DataFrame:
        """Erase all rows that belong to someone in ``requests``, a table of one column.

        ``owners`` is the array of those a row belongs to.  Returns, per partition held
        before: the keys, and how many rows were there ``before``, ``erased`` and ``kept``.
        """
        files, last = self._files()
        rows = files.where("current")
        before = stored(rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("before")), "rows_before")
        owned = rows.select(*self.keys, "file", "row", F.explode(owners).alias("owner"))
        asked = requests.select(F.col(requests.columns[0]).alias("owner")).distinct()
        erased = stored(owned.join(asked, "owner", "left_semi").drop("owner").distinct(), "rows_to_erase")
        touched = erased.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("erased"))
        if not erased.isEmpty():
            staying = rows.join(touched, _same(rows, touched, self.keys), "left_semi").join(erased.select("file", "row"), ["file", "row"], "left_anti")
            staying = staying.drop("file", "row", "version", "current").hint("rebalance", *self.keys)
            staying.write.mode("overwrite").partitionBy(*self.keys).parquet(f"{self.path}/rows/version={last + 1}")
            touched.select(*self.keys).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/replaced/version={last + 1}")
        for folder in self.left_behind():
            remove_made(self.spark, folder)
        after = self.read().groupBy(*self.keys).agg(F.count(F.lit(1)).alias("kept"))
        counted = before.join(touched, _same(before, touched, self.keys), "left").select(*[before[k] for k in self.keys], "before", "erased")
        counted = counted.join(after, _same(counted, after, self.keys), "left")
        return counted.select(*[before[k] for k in self.keys], "before", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("erased", "kept")])
