"""Pairing observations with the model at the same site, height and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.plans.observations import (
    mast_speed_10min,
    mast_temperature_10min,
    sensor_heights,
    station_hourly,
)

PAIR_KEYS = ["site", "gridbox", "height_m", "ts"]


def pair_model_obs(obs: DataFrame, model: DataFrame, obs_col: str, model_col: str) -> DataFrame:
    """Exact-time pairs: every grid box of the model matches the one observation at the
    same site, height and time; pairs missing either value drop."""
    o = obs.select("site", "height_m", "ts", F.col(obs_col)).where(F.col(obs_col).isNotNull())
    m = model.select("site", "gridbox", "height_m", "ts", F.col(model_col)).where(F.col(model_col).isNotNull())
    return m.join(o, ["site", "height_m", "ts"]).select(*PAIR_KEYS, obs_col, model_col)


def verify_mast_temperature(temp_readings: DataFrame, model_temp: DataFrame) -> DataFrame:
    """Calibrated mast temperature, averaged over each hour's first ten minutes, against
    the model at all five boxes: ``site, gridbox, height_m, ts, obs_temp_c, model_temp_c``."""
    obs = mast_temperature_10min(temp_readings, top_of_hour_only=True).withColumnRenamed("temp_c", "obs_temp_c")
    return pair_model_obs(obs, model_temp.withColumnRenamed("temp_c", "model_temp_c"), "obs_temp_c", "model_temp_c")


def verify_mast_wind(wind_readings: DataFrame, model_wind: DataFrame) -> DataFrame:
    """Mast wind speed over each hour's first ten minutes against the model's speed."""
    obs = mast_speed_10min(wind_readings, top_of_hour_only=True).select(
        "site", "height_m", "ts", F.col("speed_ms").alias("obs_speed_ms")
    )
    return pair_model_obs(obs, model_wind.withColumnRenamed("speed_ms", "model_speed_ms"), "obs_speed_ms", "model_speed_ms")


def station_temperature_rows(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Station 2 m and 10 m temperatures as a long table ``site, height_m, ts, temp_c``,
    kept only at heights where the site has a thermometer."""
    long = records.select(
        "site",
        "ts",
        F.explode(
            F.array(
                F.struct(F.lit(2.0).alias("height_m"), F.col("temp_2m_c").alias("temp_c")),
                F.struct(F.lit(10.0).alias("height_m"), F.col("temp_10m_c").alias("temp_c")),
            )
        ).alias("v"),
    ).select("site", F.col("v.height_m").alias("height_m"), "ts", F.col("v.temp_c").alias("temp_c"))
    return long.where(F.col("temp_c").isNotNull()).join(sensor_heights(sensors, "temp"), ["site", "height_m"], "left_semi")


def verify_station_temperature(obs: DataFrame, sites: DataFrame, sensors: DataFrame, model_temp: DataFrame) -> DataFrame:
    """Hourly station temperatures at 2 m and 10 m against the model's five boxes."""
    rows = station_temperature_rows(station_hourly(obs, sites), sensors).withColumnRenamed("temp_c", "obs_temp_c")
    return pair_model_obs(rows, model_temp.withColumnRenamed("temp_c", "model_temp_c"), "obs_temp_c", "model_temp_c")


def verify_station_wind(obs: DataFrame, sites: DataFrame, sensors: DataFrame, model_wind: DataFrame) -> DataFrame:
    """Hourly station wind speed at the anemometer height against the model; calms stay."""
    rec = station_hourly(obs, sites).join(sensor_heights(sensors, "wind"), "site")
    rows = rec.select("site", "height_m", "ts", F.col("speed_ms").alias("obs_speed_ms"))
    return pair_model_obs(rows, model_wind.withColumnRenamed("speed_ms", "model_speed_ms"), "obs_speed_ms", "model_speed_ms")


def as_product(pairs: DataFrame, product: str) -> DataFrame:
    """A pair set in the common layout ``site, product, gridbox, height_m, ts, obs_value, model_value``."""
    obs_col = next(c for c in pairs.columns if c.startswith("obs_"))
    model_col = next(c for c in pairs.columns if c.startswith("model_"))
    return pairs.select(
        "site",
        F.lit(product).alias("product"),
        "gridbox",
        "height_m",
        "ts",
        F.col(obs_col).alias("obs_value"),
        F.col(model_col).alias("model_value"),
    )


def union_pairs(temp_sets: list[DataFrame], wind_sets: list[DataFrame], temp_label="temp", wind_label="wind_speed") -> DataFrame:
    """All pair sets stacked with their product label."""
    parts = [as_product(p, temp_label) for p in temp_sets] + [as_product(p, wind_label) for p in wind_sets]
    return reduce(DataFrame.unionByName, parts)


def centre_box(pairs: DataFrame) -> DataFrame:
    """Pairs of the site's own (centre) grid box."""
    return pairs.where(F.col("gridbox") == F.col("site"))


def observed_values(temp_readings: DataFrame, wind_readings: DataFrame, obs: DataFrame, sites: DataFrame, sensors: DataFrame) -> DataFrame:
    """What the four pair sets compare the model with, in one table:
    ``site, product, height_m, ts, obs_value``."""
    records = station_hourly(obs, sites)
    temps = mast_temperature_10min(temp_readings, top_of_hour_only=True).select("site", "height_m", "ts", "temp_c")
    temps = temps.unionByName(station_temperature_rows(records, sensors))
    winds = mast_speed_10min(wind_readings, top_of_hour_only=True).select("site", "height_m", "ts", "speed_ms")
    station_winds = records.join(sensor_heights(sensors, "wind"), "site").select("site", "height_m", "ts", "speed_ms")
    return _stack(temps, winds.unionByName(station_winds), "obs_value")


def modelled_values(model_temp: DataFrame, model_wind: DataFrame) -> DataFrame:
    """The model at each site's centre box: ``site, product, height_m, ts, model_value``."""
    return _stack(centre_box(model_temp), centre_box(model_wind), "model_value")


def _stack(temps: DataFrame, winds: DataFrame, name: str) -> DataFrame:
    parts = [(temps, "temp", "temp_c"), (winds, "wind_speed", "speed_ms")]
    return reduce(
        DataFrame.unionByName,
        [
            df.select("site", F.lit(product).alias("product"), "height_m", "ts", F.col(col).alias(name)).where(
                F.col(name).isNotNull()
            )
            for df, product, col in parts
        ],
    )
