"""Data-quality reports over the raw feeds and the accepted readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.operators.quality import speed_below_cap, temp_in_range
from vindkast.operators.sequences import gaps_between_readings
from vindkast.operators.timeseries import bucket_start
from vindkast.sources.mast_log import TEMP_RECORD, WIND_RECORD

BUCKETS_PER_DAY = 144


def _known_sensor_readings(temps: DataFrame, winds: DataFrame, sensors: DataFrame) -> DataFrame:
    """``site, sensor_id, ts`` of readings from sensors listed with the matching kind."""
    t = temps.select("site", "sensor_id", "ts", F.lit("temp").alias("kind"))
    w = winds.select("site", "sensor_id", "ts", F.lit("wind").alias("kind"))
    known = sensors.select("site", "sensor_id", "kind").distinct()
    return t.unionByName(w).join(known, ["site", "sensor_id", "kind"]).select("site", "sensor_id", "ts")


def qc_summary(temps: DataFrame, winds: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings per site, sensor and first matching outcome: 'repeated', 'unknown_sensor',
    'temp_range', 'speed_cap' or 'kept'.

    Identical records are grouped once: the first copy gets a rule outcome and the other
    copies are 'repeated', so no ordering of lines is needed and counts add up to the rows.
    """
    known = sensors.select("site", "sensor_id", "kind").distinct().withColumn("_known", F.lit(True))

    def outcomes(df: DataFrame, record: list[str], kind: str, rule) -> DataFrame:
        g = df.groupBy(*record).agg(F.count("*").alias("_c")).withColumn("kind", F.lit(kind))
        g = g.join(known, ["site", "sensor_id", "kind"], "left")
        first = (
            F.when(F.col("_known").isNull(), F.lit("unknown_sensor"))
            .when(~rule, F.lit(f"{kind}_range" if kind == "temp" else "speed_cap"))
            .otherwise(F.lit("kept"))
        )
        return g.select(
            "site",
            "sensor_id",
            F.explode(
                F.array(
                    F.struct(first.alias("outcome"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("repeated").alias("outcome"), (F.col("_c") - 1).alias("n")),
                )
            ).alias("o"),
        ).select("site", "sensor_id", F.col("o.outcome").alias("outcome"), F.col("o.n").alias("n"))

    rows = outcomes(temps, TEMP_RECORD, "temp", temp_in_range(F.col("temp_c"))).unionByName(
        outcomes(winds, WIND_RECORD, "wind", F.coalesce(speed_below_cap(F.col("speed_ms")), F.lit(False)))
    )
    return rows.groupBy("site", "sensor_id", "outcome").agg(F.sum("n").alias("n")).where(F.col("n") >= 1)


def sensor_completeness(temps: DataFrame, winds: DataFrame, sensors: DataFrame) -> DataFrame:
    """Share of a day's 144 ten-minute buckets holding a reading, per known sensor and day,
    for every day from the site's first to its last day with readings (zeros included)."""
    r = _known_sensor_readings(temps, winds, sensors)
    filled = r.groupBy("site", "sensor_id", F.to_date("ts").alias("day")).agg(
        F.count_distinct(bucket_start(F.col("ts"), 10)).alias("n_buckets")
    )
    span = r.groupBy("site").agg(F.to_date(F.min("ts")).alias("d0"), F.to_date(F.max("ts")).alias("d1"))
    days = span.select("site", F.explode(F.sequence("d0", "d1")).alias("day"))
    sens = sensors.where(F.col("kind").isin("temp", "wind")).select("site", "sensor_id").distinct()
    grid = days.join(sens, "site")
    out = grid.join(filled, ["site", "sensor_id", "day"], "left").select(
        "site", "sensor_id", "day", F.coalesce(F.col("n_buckets"), F.lit(0)).cast("long").alias("n_buckets")
    )
    return out.withColumn("share", F.col("n_buckets") / F.lit(float(BUCKETS_PER_DAY)))


def sensor_gaps(temps: DataFrame, winds: DataFrame, sensors: DataFrame, min_minutes: float = 30.0) -> DataFrame:
    """Intervals longer than ``min_minutes`` between consecutive readings of a known sensor."""
    r = _known_sensor_readings(temps, winds, sensors)
    return gaps_between_readings(r, ["site", "sensor_id"], min_minutes)


def duplicate_report(feeds: dict[str, tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """Per feed: accepted rows, distinct records, distinct keys and keys with conflicting records.

    ``feeds`` maps a feed name to (typed rows, record fields, key fields).
    """
    parts = []
    for name, (df, record, keys) in feeds.items():
        recs = df.groupBy(*record).agg(F.count("*").alias("_c"))
        per_key = recs.groupBy(*keys).agg(F.count("*").alias("_r"), F.sum("_c").alias("_c"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_records"),
                F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("n_distinct"),
                F.count("*").alias("n_keys"),
                F.count(F.when(F.col("_r") > 1, 1)).alias("n_conflicting"),
            ).select(F.lit(name).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
