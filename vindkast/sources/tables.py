"""Loading the input tables and raw text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INPUT_TABLES = (
    "sites",
    "sensors",
    "offsets",
    "mast_log",
    "mast_wind",
    "station_obs",
    "station_wind",
    "model_grid",
)


# Raw text feeds: parsing them is CPU work per line, so they must reach every core.
LINE_TABLES = ("mast_log", "mast_wind", "station_obs", "station_wind")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``; with
    ``spark.vindkast.spreadLines`` set to true, line tables are spread over the cluster
    before they are parsed."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if name == "model_grid":
        from vindkast.sources.grid import scan_model_grid

        return scan_model_grid(spark, path)
    df = spark.read.parquet(path)
    wanted = spark.conf.get("spark.vindkast.spreadLines", "false") == "true"
    return spread(df) if wanted and name in LINE_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if its scan has fewer partitions.

    For tables of a few large files with one row group each, which would leave all parsing
    to a few tasks. It shuffles every line, so it has to be asked for.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).mast_log``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Raw text files as ``file_name, line_no, line`` (``line_no`` is 1-based per file).

    Large files are split across tasks. Each task numbers the lines of its block; a small
    per-block count table then gives every block its offset within the file, so no task
    ever needs a whole file. Partition columns in the path (``site=.../``) are kept.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path)
    part_cols = [c for c in raw.columns if c != "value"]
    rows = raw.select(
        *part_cols,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("_path", "_block").agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        rows.join(blocks, ["_path", "_block"])
        .select(
            *part_cols,
            "file_name",
            (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
            "line",
        )
    )
