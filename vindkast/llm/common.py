"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
NOT_SPACE = r"[^\x20\x09-\x0D]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` does exactly that for text without multi-byte characters and is much faster
    than ``translate``, which serves the rest.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_one(columns: list[str]) -> Column:
    """The columns as one, where their names cannot meet others."""
    return F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])


def out_of(row: str, columns: list[str]) -> list[Column]:
    """The columns that ``in_one`` has put into the column ``row``."""
    return [F.col(row).getField(f"c{i}").alias(c) for i, c in enumerate(columns)]


def rank_within(rows: DataFrame, keys: list[str], order: str, largest: int, name: str, group_rows: int = 500_000) -> DataFrame:
    """``rows`` with a gapless 0-based number ``name`` inside each combination of ``keys``.

    Rows should be narrow: they are sorted in groups of about ``group_rows``, whose number
    follows from ``largest``, the rows of the commonest keys. A group starts where the smaller
    ones of its keys end. ``order`` is a column that tells rows apart; ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(order), F.lit(1 + largest // group_rows)))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy(*keys, "_salt").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    )
    inside = Window.partitionBy(*keys, "_salt").orderBy(F.xxhash64(order), order)
    numbered = salted.withColumn("_n", F.row_number().over(inside) - 1)
    return numbered.join(starts, [*keys, "_salt"]).withColumn(name, F.col("_start") + F.col("_n")).drop("_salt", "_start", "_n")


def running_total(sizes: DataFrame, order: str, size: str, name: str, at_once: int = 10_000) -> DataFrame:
    """``sizes`` with the sum ``name`` of ``size`` over all rows before, by the whole number
    ``order``. Sums are taken within ranges of ``at_once`` numbers and then over the ranges."""
    ranged = sizes.withColumn("_range", F.floor(F.col(order) / at_once))
    first_rows = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum(size).alias("_sum"))
    starts = ranges.select("_range", F.coalesce(F.sum("_sum").over(first_rows(Window.orderBy("_range"))), F.lit(0)).alias("_start"))
    inside = F.coalesce(F.sum(size).over(first_rows(Window.partitionBy("_range").orderBy(order))), F.lit(0))
    return ranged.withColumn("_inside", inside).join(starts, "_range").withColumn(name, F.col("_start") + F.col("_inside")).drop(
        "_range", "_start", "_inside"
    )
