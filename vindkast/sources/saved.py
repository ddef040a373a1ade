"""Saved tables that are kept by day and changed a few days at a time."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vindkast.session import write_in_folders


class DayTables:
    """Tables under one folder, each with a ``day`` column, that change together.

    A change writes the new rows of the days it touches into a fresh version folder of every
    table and then, last of all, the list of these days. A day's rows are those of the newest
    listed version, so readers see a change whole or not at all, other days are never
    rewritten, and a change that was stopped leaves no trace in the tables: it is simply made
    again. Older versions stay on disk until the owner of the folder removes them. Changes
    are made one at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path, schemas

    @staticmethod
    def days_of(rows: DataFrame) -> list[date]:
        """The days that ``rows`` belong to, one value each."""
        return [r["day"] for r in rows.where(F.col("day").isNotNull()).select("day").distinct().collect()]

    def _table(self, name: str, schema: str) -> DataFrame:
        full = StructType.fromDDL(f"{schema}, version string")
        try:
            return self.spark.read.schema(full).parquet(os.path.join(self.path, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def read(self, name: str, days: list[date] | None = None) -> DataFrame:
        """The table as of the last finished change. With ``days`` only their folders are read:
        the versions that hold them, one a day, become a filter on the folders' names."""
        newest = self._table("days", "day date").groupBy("day").agg(F.max("version").alias("version"))
        rows = self._table(name, f"{self.schemas[name]}, day date")
        if days is None:
            return rows.join(newest, ["version", "day"]).drop("version")
        folder = F.concat_ws("/", "version", F.col("day").cast("string"))
        folders = [f"{r['version']}/{r['day']}" for r in newest.where(F.col("day").isin(days)).collect()]
        return rows.where(folder.isin(folders)).drop("version")

    def start(self) -> str:
        """The name of the next version."""
        last = self._table("days", "day date").agg(F.max("version")).first()[0]
        return f"v{int(last[1:9]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"

    def write(self, version: str, name: str, rows: DataFrame) -> DataFrame:
        """Write a table's rows for the days of a version; returns them read back."""
        folder = os.path.join(self.path, name, f"version={version}")
        write_in_folders(rows, folder, ["day"])
        return self.spark.read.schema(StructType.fromDDL(f"{self.schemas[name]}, day date")).parquet(folder)

    def finish(self, version: str, days: list[date]) -> None:
        """Make a version count for ``days``; days without rows in it become empty."""
        self.spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.parquet(os.path.join(self.path, "days", f"version={version}"))
