"""Operations on consecutive readings that stay safe when one sensor holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps_between_readings(times: DataFrame, keys: list[str], min_minutes: float = 30.0) -> DataFrame:
    """Every interval longer than ``min_minutes`` between consecutive distinct times per key.

    A window over a whole sensor would put all of a busy sensor's readings in one task.
    Instead times are split by calendar day: consecutive times inside a day come from a
    window over (key, day), and the step from one day's last reading to the next
    non-empty day's first comes from a window over the per-day summary, which has one
    row per key and day. Output: ``*keys, gap_start, gap_end, minutes``.
    """
    t = times.select(*keys, "ts").distinct().withColumn("_day", F.to_date("ts"))
    w_in = Window.partitionBy(*keys, "_day").orderBy("ts")
    inner = t.select(*keys, F.lag("ts").over(w_in).alias("gap_start"), F.col("ts").alias("gap_end"))
    days = t.groupBy(*keys, "_day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    w_day = Window.partitionBy(*keys).orderBy("_day")
    across = days.select(*keys, F.lag("last").over(w_day).alias("gap_start"), F.col("first").alias("gap_end"))
    steps = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    minutes = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(60e6)
    return steps.select(*keys, "gap_start", "gap_end", minutes.alias("minutes")).where(
        F.col("minutes") > F.lit(float(min_minutes))
    )
