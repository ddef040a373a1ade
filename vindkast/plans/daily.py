"""Observations kept as saved tables, and model scores by day that follow each delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vindkast.operators.quality import time_slice
from vindkast.operators.stats import error_aggs
from vindkast.plans import observations, verify
from vindkast.session import materialize
from vindkast.sources.feeds import parse_station_obs
from vindkast.sources.mast_log import classify_mast_log, mast_temperatures, mast_winds
from vindkast.sources.saved import DayTables
from vindkast.sources.tables import read_text_lines

STATION_OBS = (
    "file_name string, line_no bigint, station_id string, ts timestamp_ntz, dir_deg double, speed_ms double, "
    "temp_2m_c double, temp_10m_c double"
)
MAST_RECORDS = (
    "site string, file_name string, line_no bigint, kind string, ts timestamp_ntz, sensor_id string, temp_c double, "
    "speed_ms double, dir_deg double, u_ms double, v_ms double, aux string"
)
SCORES = "site string, product string, gridbox string, height_m double, n bigint, bias double, mae double, rmse double"


def _columns(schema: str) -> list[str]:
    return [field.strip().split(" ")[0] for field in schema.split(",")]


def _by_day(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(*_columns(schema), F.to_date("ts").alias("day"))


def _merged_station_obs(tables: DayTables, new: DataFrame, days: list[date]) -> DataFrame:
    """The station records of ``days`` with new ones merged in: per station and hour, the last
    line of the file that sorts last holds, whatever order files come in."""
    return observations.latest_station_obs(tables.read("station_obs", days).unionByName(new))


def station_obs_table(spark: SparkSession, path: str) -> DayTables:
    return DayTables(spark, path, {"station_obs": STATION_OBS})


def merge_station_obs(tables: DayTables, obs: DataFrame) -> None:
    """Merge typed station records into the saved table, which is keyed by station and hour.
    Only the days that the records belong to are rewritten; merging a file again changes nothing."""
    new = materialize(_by_day(obs, STATION_OBS))
    days = tables.days_of(new)
    version = tables.start()
    tables.write(version, "station_obs", _merged_station_obs(tables, new, days))
    tables.finish(version, days)


class DailyVerification:
    """Model scores by day, kept up to date as files of raw observations arrive.

    ``path`` holds the saved tables ``mast_records``, ``station_obs`` and ``scores``, from which
    later deliveries and other jobs start. ``model_temp`` and ``model_wind`` are the model's values
    at the sites with a ``day`` column; kept as tables partitioned by it, they are read for a
    delivery's days only, as the saved tables are. ``start`` and ``end`` are inclusive bounds on the hours that are scored.
    """

    def __init__(self, spark, path: str, sites, sensors, model_temp, model_wind, start=None, end=None):
        self.tables = DayTables(
            spark, path, {"mast_records": MAST_RECORDS, "station_obs": STATION_OBS, "scores": SCORES}
        )
        self.spark, self.sites, self.sensors = spark, sites, sensors
        self.model_temp, self.model_wind = model_temp, model_wind
        self.start, self.end = start, end

    def deliver_folders(self, mast_log: str, station_obs: str) -> None:
        """Take in two folders of raw text files: logger files in ``site=<name>/`` folders, and
        station exports."""
        log = read_text_lines(self.spark, mast_log).withColumn("site", F.col("site").cast("string"))
        self.deliver(log, read_text_lines(self.spark, station_obs))

    def deliver(self, mast_log: DataFrame, station_obs: DataFrame) -> None:
        """Take in lines of raw files, in any order and possibly again, and score the days that
        they belong to anew. A delivery that was stopped can be made again as a whole."""
        typed = classify_mast_log(mast_log).where(F.col("kind").isNotNull())
        new_mast = materialize(_by_day(typed, MAST_RECORDS))
        new_obs = materialize(_by_day(parse_station_obs(station_obs), STATION_OBS))
        days = self.tables.days_of(new_mast.select("day").union(new_obs.select("day")))

        version = self.tables.start()
        known = self.tables.read("mast_records", days)
        mast = self.tables.write(version, "mast_records", known.unionByName(new_mast).distinct())
        obs = self.tables.write(version, "station_obs", _merged_station_obs(self.tables, new_obs, days))
        self.tables.write(version, "scores", self._scores(mast, obs, days))
        self.tables.finish(version, days)

    def _scores(self, mast: DataFrame, obs: DataFrame, days: list[date]) -> DataFrame:
        temp, wind = (m.where(F.col("day").isin(days)) for m in (self.model_temp, self.model_wind))
        temps = observations.mast_temperature_readings(mast_temperatures(mast), self.sensors)
        winds = observations.mast_wind_readings(mast_winds(mast), self.sensors)
        pairs = verify.union_pairs(
            [verify.verify_mast_temperature(temps, temp), verify.verify_station_temperature(obs, self.sites, self.sensors, temp)],
            [verify.verify_mast_wind(winds, wind), verify.verify_station_wind(obs, self.sites, self.sensors, wind)],
        )
        keys = ["site", "product", "gridbox", "height_m", F.to_date("ts").alias("day")]
        return time_slice(pairs, self.start, self.end).groupBy(*keys).agg(*error_aggs("model_value", "obs_value"))

    def scores(self) -> DataFrame:
        """``site, product, gridbox, height_m, day, n, bias, mae, rmse`` of all days with pairs."""
        return self.tables.read("scores").select("site", "product", "gridbox", "height_m", "day", "n", "bias", "mae", "rmse")
