"""Wind-rose counts: direction sector by speed class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.wind import sector, speed_class


def wind_rose(df: DataFrame, keys: list[str], speed: str = "speed_ms", direction: str = "dir_deg") -> DataFrame:
    """Counts per key, sector and speed class; only non-empty cells appear.

    Rows need a direction within [0, 360] and a speed of at least the lowest class edge;
    any calm filter or speed cap is the caller's choice. The counts are partial
    aggregates per task, so only one row per non-empty cell and task is shuffled.
    """
    binned = df.where(F.col(direction).between(0.0, 360.0)).select(
        *keys,
        sector(F.col(direction)).alias("sector"),
        speed_class(F.col(speed)).alias("speed_class"),
    )
    return (
        binned.where(F.col("speed_class").isNotNull())
        .groupBy(*keys, "sector", "speed_class")
        .agg(F.count("*").alias("n"))
    )
