"""Session settings shared by the jobs.

Jobs compute calendar values in UTC and keep their intermediate and output
tables under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage on a cluster, where leaving it unset is an
error; only a session of local master falls back to a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which all day keys are defined."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune(spark: SparkSession) -> None:
    """Turn on adaptive execution: coalesced shuffles and skew-join splitting."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC day keys and adaptive execution."""
    use_utc(spark)
    tune(spark)
    return spark


def is_local(master: str) -> bool:
    """Whether all tasks run in the driver's own process, which alone can use a machine-local folder."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set here only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="logmill-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: Folders that jobs of this process made for themselves; nothing outside them is ever removed.
_made: set[str] = set()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark).rstrip('/')}/logmill/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove the folder ``path`` if this process made it, within a :func:`work_path`; tell whether it is gone."""
    if ".." in path or not any(path.startswith(f"{made}/") for made in _made):
        return False
    fs, hpath = _file_system(spark, path)
    return not fs.exists(hpath) or fs.delete(hpath, True)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """``path``, created if it is missing, so that a table without rows can be read."""
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath)
    return path


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def complete_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers n of the folders ``<name>=<n>`` in ``folder`` whose writing has ended, in order."""
    fs, at = _file_system(spark, folder)
    names = [x.getPath().getName() for x in fs.listStatus(at)] if fs.exists(at) else []
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{name}=") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streaming state in RocksDB, with only the changes of a batch written to the checkpoint.

    Counted keys can then outgrow the executors' memory.  A query keeps the kind
    of state that its checkpoint was begun with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
