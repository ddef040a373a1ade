"""Observation series: typed records joined to their sensors, cleaned and averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.thermo import calibrate
from vindkast.functions.wind import circular_mean_aggs, finish_circular_mean
from vindkast.operators.quality import (
    drop_repeats,
    in_first_ten_minutes,
    latest_record,
    qc_speed,
    qc_temperature,
    time_slice,
)
from vindkast.operators.timeseries import bucket_start, mean_by_bucket
from vindkast.sources.mast_log import TEMP_RECORD, WIND_RECORD

MAST_FEED_RECORD = ["site", "ts", "level", "speed_ms", "dir_deg"]
STATION_WIND_RECORD = ["station_id", "ts", "dir_deg", "speed_ms"]
STATION_MEASURES = ["dir_deg", "speed_ms", "temp_2m_c", "temp_10m_c"]


def sensors_of_kind(sensors: DataFrame, kind: str) -> DataFrame:
    """The sensors of one kind: ``site, sensor_id, height_m, cal_slope, cal_offset``
    (one row per site and sensor id)."""
    return sensors.where(F.col("kind") == kind).select("site", "sensor_id", "height_m", "cal_slope", "cal_offset")


def sensor_heights(sensors: DataFrame, kind: str) -> DataFrame:
    """Distinct ``site, height_m`` of a sensor kind."""
    return sensors.where(F.col("kind") == kind).select("site", "height_m").distinct()


def mast_temperature_readings(
    temps: DataFrame, sensors: DataFrame, calibrated: bool = True, range_check: bool = True
) -> DataFrame:
    """Thermometer readings ``site, sensor_id, height_m, ts, temp_c``.

    Identical records count once; raw values outside (-17, 40) drop before calibration;
    readings of sensors that are not the site's thermometers drop.
    """
    recs = drop_repeats(temps, TEMP_RECORD)
    if range_check:
        recs = qc_temperature(recs)
    j = recs.join(sensors_of_kind(sensors, "temp"), ["site", "sensor_id"])
    t = calibrate(F.col("temp_c"), F.col("cal_slope"), F.col("cal_offset")) if calibrated else F.col("temp_c")
    return j.select("site", "sensor_id", "height_m", "ts", t.alias("temp_c"))


def mast_wind_readings(winds: DataFrame, sensors: DataFrame, unsigned: bool = False, start=None, end=None) -> DataFrame:
    """Anemometer readings ``site, sensor_id, height_m, ts, speed_ms, dir_deg, u_ms, v_ms``.

    Identical records count once; speeds of 15 m/s and more drop (there is no lower
    bound); anemometers without a wind sensor row (such as the 75 m one) drop. With
    ``unsigned`` each u and v loses its sign before any averaging.
    """
    recs = qc_speed(drop_repeats(winds, WIND_RECORD))
    recs = time_slice(recs, start, end)
    j = recs.join(sensors_of_kind(sensors, "wind").drop("cal_slope", "cal_offset"), ["site", "sensor_id"])
    u, v = F.col("u_ms"), F.col("v_ms")
    if unsigned:
        u, v = F.abs(u), F.abs(v)
    return j.select("site", "sensor_id", "height_m", "ts", "speed_ms", "dir_deg", u.alias("u_ms"), v.alias("v_ms"))


def mast_temperature_10min(readings: DataFrame, top_of_hour_only: bool = False) -> DataFrame:
    """Mean temperature per site, height and 10-minute bucket: ``site, height_m, ts, temp_c, n``."""
    if top_of_hour_only:
        readings = readings.where(in_first_ten_minutes(F.col("ts")))
    return mean_by_bucket(readings, ["site", "height_m"], 10, ["temp_c"], count_as="n")


def mast_speed_10min(readings: DataFrame, top_of_hour_only: bool = False) -> DataFrame:
    """Mean speed and unit-vector mean direction per site, height and 10-minute bucket."""
    if top_of_hour_only:
        readings = readings.where(in_first_ten_minutes(F.col("ts")))
    agg = readings.groupBy("site", "height_m", bucket_start(F.col("ts"), 10).alias("ts")).agg(
        F.avg("speed_ms").alias("speed_ms"), *circular_mean_aggs(), F.count("*").alias("n")
    )
    return finish_circular_mean(agg)


def mast_feed_readings(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Cleaned-feed readings ``site, height_m, ts, speed_ms, dir_deg``: identical records
    once, level codes mapped to heights (unknown levels drop), speed below 15 m/s."""
    recs = qc_speed(drop_repeats(feed, MAST_FEED_RECORD))
    levels = sensors_of_kind(sensors, "level").select("site", F.col("sensor_id").alias("_level"), "height_m")
    return recs.join(levels, (recs.site == levels.site) & (recs.level.cast("string") == levels._level)).select(
        recs.site, "height_m", "ts", "speed_ms", "dir_deg"
    )


def feed_circular_means(readings: DataFrame, top_of_hour_only: bool = False) -> DataFrame:
    """Per site, height and 10-minute bucket: mean speed, mean direction and reading count."""
    return mast_speed_10min(readings, top_of_hour_only)


def latest_station_obs(obs: DataFrame) -> DataFrame:
    """One record per (station_id, ts): the line of the file that sorts last wins (the
    newest weekly export revises the overlap), then the last line within that file."""
    return latest_record(obs, ["station_id", "ts"], ["file_name", "line_no"])


def station_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("station_id").isNotNull()).select("site", "station_id")


def station_hourly(obs: DataFrame, sites: DataFrame, complete: bool = True) -> DataFrame:
    """Station records on their site, newest export winning; with ``complete`` only
    records holding direction, speed and both temperatures stay."""
    rec = latest_station_obs(obs)
    if complete:
        rec = rec.dropna(subset=STATION_MEASURES)
    return rec.join(station_sites(sites), "station_id")


def station_wind_records(wind: DataFrame, sites: DataFrame) -> DataFrame:
    """10-minute station wind on its site; identical records once, direction and speed required."""
    rec = drop_repeats(wind, STATION_WIND_RECORD).dropna(subset=["dir_deg", "speed_ms"])
    return rec.join(station_sites(sites), "station_id")
