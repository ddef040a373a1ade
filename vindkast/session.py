"""Session helpers: a configured SparkSession, the shared work folder, and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins and partition
# counts from run-time sizes (broadcasting only sides measured below the threshold,
# splitting skewed shuffle partitions), time arithmetic is done in UTC, and streaming
# state (record keys held for de-duplication, open buckets) lives in RocksDB on the
# executors' disks rather than in their heap.
SESSION_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str | None = None, app_name: str = "vindkast", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is taken and
    registered; on a cluster the setting is required, since a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="vindkast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str):
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared checkpoint
    folder and reading it back. The data is computed once (an eager RDD checkpoint would
    compute it twice), and a lost executor never forces a recomputation of everything
    upstream. Shuffle files that only the write needed are removed once it is done, so a
    job of many steps holds the disk of its largest step and not of all."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    with _setting(spark, SHUFFLE_CLEANUP, "true", "false"):
        df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, folder_col: str) -> DataFrame:
    """As ``materialize``, with a folder for each value of ``folder_col``, so that a reader who
    filters on it reads its own rows only. For columns of a handful of values: a task writes
    their files side by side, without sorting its rows."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    with _setting(spark, SHUFFLE_CLEANUP, "true", "false"), _setting(spark, OPEN_FILES, "8", "0"):
        df.write.mode("error").partitionBy(folder_col).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_in_folders(df: DataFrame, path: str, folder_cols: list[str], mode: str = "error") -> None:
    """Write ``df`` partitioned by ``folder_cols``, computing its rows once.

    The rows of a folder are brought together by a shuffle that adaptive execution evens out
    from measured sizes: small folders share a task and get one file each, and a folder that
    holds a large share of the rows is written by several tasks. Nothing is sampled, so the
    rows need no copy first. Where the files of a folder must follow each other in time, use
    ``spread_for_folders``.
    """
    with _setting(df.sparkSession, SHUFFLE_CLEANUP, "true", "false"):
        df.hint("rebalance", *map(F.col, folder_cols)).write.mode(mode).partitionBy(*folder_cols).parquet(path)


class SteppedTable:
    """A table in the shared checkpoint folder that a job rewrites step by step. Each step
    reads the one before, which is removed once the new one is written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.step = spark, run_folder(spark, name), 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next step and read it back."""
        self.step += 1
        df.write.mode("error").parquet(os.path.join(self.folder, f"step-{self.step}"))
        files = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        before = self.spark._jvm.org.apache.hadoop.fs.Path(files, f"step-{self.step - 1}")
        files.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(before, True)
        return self.spark.read.parquet(os.path.join(self.folder, f"step-{self.step}"))


def spread_for_folders(df: DataFrame, folder_cols: list[str], ts_col: str = "ts") -> DataFrame:
    """Arrange ``df`` for a write partitioned by ``folder_cols``.

    Rows are range-partitioned on the folder columns and then ``ts_col``: small folders
    share a task and get one file each, while a folder holding a large share of the rows
    is cut into consecutive time ranges written by several tasks. The output has about
    as many files as folders plus tasks, whatever the number of days, and each folder's
    files follow each other in time.
    """
    keys = list(folder_cols) + ([ts_col] if ts_col in df.columns else [])
    return df.repartitionByRange(*keys)
