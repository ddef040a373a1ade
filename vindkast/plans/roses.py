"""Wind-rose tables for the model, the masts and the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vindkast.functions.wind import CALM_MS, SECTORS
from vindkast.operators.quality import drop_calm
from vindkast.operators.rose import wind_rose
from vindkast.plans.observations import feed_circular_means, sensor_heights


def model_rose(model_wind: DataFrame) -> DataFrame:
    """Rose per site, grid box and height from the model extract; calms excluded."""
    return wind_rose(drop_calm(model_wind, calm=CALM_MS), ["site", "gridbox", "height_m"])


def mast_rose(feed_readings: DataFrame, top_of_hour_only: bool) -> DataFrame:
    """Rose per mast height from 10-minute mean speeds and mean directions.

    There is no calm filter: a mean of exactly 0.5 m/s counts, lower ones fall below the
    first class. Buckets whose directions cancel have no direction and are not counted.
    Mean speeds are rounded to nine decimals before binning, like the directions, so a
    mean sitting on a class edge does not depend on the order values were summed in.
    """
    means = feed_circular_means(feed_readings, top_of_hour_only).where(F.col("dir_deg").isNotNull())
    return wind_rose(means.withColumn("speed_ms", F.round("speed_ms", 9)), ["site", "height_m"])


def station_rose_hourly(hourly: DataFrame) -> DataFrame:
    """Rose per station site from the hourly exports; calms excluded."""
    return wind_rose(drop_calm(hourly, calm=CALM_MS), ["site"])


def station_rose_10min(records: DataFrame) -> DataFrame:
    """Rose per station site from the 10-minute exports; calms excluded."""
    return wind_rose(drop_calm(records, calm=CALM_MS), ["site"])


def domain_rose_10m(surface_wind: DataFrame) -> DataFrame:
    """10 m rose of every grid cell."""
    return wind_rose(drop_calm(surface_wind, calm=CALM_MS), ["j", "i"])


def sector_shares(rose: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Share of each sector over all speed classes, per key."""
    per = rose.groupBy(*keys, "sector").agg(F.sum("n").alias("_n"))
    tot = F.sum("_n").over(Window.partitionBy(*keys))
    return per.select(*keys, "sector", (F.col("_n") / tot).alias(name))


def rose_model_vs_obs(mast_hourly: DataFrame, station_hourly_rose: DataFrame, model: DataFrame, sensors: DataFrame) -> DataFrame:
    """Observed against centre-box model sector frequencies, all 16 sectors per site and height."""
    station = station_hourly_rose.join(sensor_heights(sensors, "wind"), "site").select(
        "site", "height_m", "sector", "speed_class", "n"
    )
    obs = mast_hourly.select("site", "height_m", "sector", "speed_class", "n").unionByName(station)
    mod = model.where(F.col("gridbox") == F.col("site")).select("site", "height_m", "sector", "speed_class", "n")
    keys = ["site", "height_m"]
    o = sector_shares(obs, keys, "obs_share")
    m = sector_shares(mod, keys, "model_share")
    groups = o.select(*keys).distinct().join(m.select(*keys).distinct(), keys)
    all_sectors = groups.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(SECTORS - 1))).alias("sector"))
    out = all_sectors.join(o, keys + ["sector"], "left").join(m, keys + ["sector"], "left")
    os_, ms_ = F.coalesce(F.col("obs_share"), F.lit(0.0)), F.coalesce(F.col("model_share"), F.lit(0.0))
    return out.select(*keys, "sector", os_.alias("obs_share"), ms_.alias("model_share"), (ms_ - os_).alias("diff"))
