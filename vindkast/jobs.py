"""Ready-made jobs over a folder of input tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the parquet tables it needs from ``data_dir`` (``sites``, ``sensors``,
``offsets``, ``mast_log``, ``mast_wind``, ``station_obs``, ``station_wind``,
``model_grid``), runs one analysis over all sites at once and returns its result
without collecting it. Jobs that also write files put them in a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vindkast.operators.quality import time_slice
from vindkast.operators.timeseries import mean_by_bucket
from vindkast.plans import (
    air,
    analysis,
    compare,
    daily,
    forecast,
    model,
    nearby,
    observations,
    reports,
    roses,
    stability,
    verify,
)
from vindkast.session import materialize, run_folder, spread_for_folders, write_in_folders
from vindkast.sources import extracts, netcdf
from vindkast.sources.feeds import (
    MAST_WIND_FEED_COLUMNS,
    STATION_OBS_COLUMNS,
    STATION_WIND_COLUMNS,
    accepted,
    classify_mast_wind_feed,
    classify_station_obs,
    classify_station_wind,
    rejected,
)
from vindkast.sources.mast_log import (
    TEMP_RECORD,
    WIND_RECORD,
    classify_mast_log,
    mast_log_rejects as rejects_of,
    mast_temperatures,
    mast_winds,
)
from vindkast.sources.tables import Tables


class Workspace:
    """The inputs of one data folder and the intermediates built from them, each built
    once per job. Model extracts are written because both the temperature and the wind tables
    derive from them, and these because interpolating profiles costs more than anything that
    reads the values: pairs, text extracts, roses and scores share one pass."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)

    # dimensions: keyed tables without repeated rows (site; site and sensor; site and
    # grid box), used as they are so filters on any column reach the Parquet scan
    @cached_property
    def sites(self) -> DataFrame:
        return self.tables.sites

    @cached_property
    def sensors(self) -> DataFrame:
        return self.tables.sensors

    @cached_property
    def offsets(self) -> DataFrame:
        return self.tables.offsets

    @cached_property
    def grid(self) -> DataFrame:
        return self.tables.model_grid

    # raw feeds
    @cached_property
    def mast_classified(self) -> DataFrame:
        return classify_mast_log(self.tables.mast_log)

    @cached_property
    def mast_temps(self) -> DataFrame:
        return mast_temperatures(self.mast_classified)

    @cached_property
    def mast_winds(self) -> DataFrame:
        return mast_winds(self.mast_classified)

    def parse_mast_log_once(self) -> "Workspace":
        """For jobs that use both record kinds: parse the logger lines a single time,
        write the typed records of both kinds to the shared folder and cut the
        temperature and wind tables from that columnar copy. Without this each kind
        would scan and parse every raw line again."""
        if "mast_temps" not in self.__dict__:
            typed = materialize(self.mast_classified.where(F.col("kind").isNotNull()).drop("line", "reason"))
            self.__dict__.update(mast_temps=mast_temperatures(typed), mast_winds=mast_winds(typed))
        return self

    @cached_property
    def feed_classified(self) -> DataFrame:
        return classify_mast_wind_feed(self.tables.mast_wind)

    @cached_property
    def feed(self) -> DataFrame:
        return accepted(self.feed_classified, MAST_WIND_FEED_COLUMNS)

    @cached_property
    def station_obs_classified(self) -> DataFrame:
        return classify_station_obs(self.tables.station_obs)

    @cached_property
    def station_obs(self) -> DataFrame:
        return accepted(self.station_obs_classified, STATION_OBS_COLUMNS)

    @cached_property
    def station_wind_classified(self) -> DataFrame:
        return classify_station_wind(self.tables.station_wind)

    @cached_property
    def station_wind(self) -> DataFrame:
        return accepted(self.station_wind_classified, STATION_WIND_COLUMNS)

    # observation series
    @cached_property
    def temp_readings(self) -> DataFrame:
        return observations.mast_temperature_readings(self.mast_temps, self.sensors)

    @cached_property
    def wind_readings(self) -> DataFrame:
        return observations.mast_wind_readings(self.mast_winds, self.sensors)

    @cached_property
    def feed_readings(self) -> DataFrame:
        return observations.mast_feed_readings(self.feed, self.sensors)

    @cached_property
    def hourly_means(self) -> DataFrame:
        return stability.hourly_means(self.temp_readings, self.wind_readings)

    # model side
    @cached_property
    def stencil(self) -> DataFrame:
        return model.site_stencil(self.grid, self.sites, self.offsets)

    @cached_property
    def extract(self) -> DataFrame:
        return materialize(model.site_extract(self.grid, self.stencil))

    @cached_property
    def model_temp(self) -> DataFrame:
        return materialize(model.site_temperature(self.extract, self.sensors))

    @cached_property
    def model_wind(self) -> DataFrame:
        return materialize(model.site_wind(self.extract, self.sensors))

    # pairs
    @cached_property
    def mast_temp_pairs(self) -> DataFrame:
        return verify.verify_mast_temperature(self.temp_readings, self.model_temp)

    @cached_property
    def mast_wind_pairs(self) -> DataFrame:
        return verify.verify_mast_wind(self.wind_readings, self.model_wind)

    @cached_property
    def station_temp_pairs(self) -> DataFrame:
        return verify.verify_station_temperature(self.station_obs, self.sites, self.sensors, self.model_temp)

    @cached_property
    def station_wind_pairs(self) -> DataFrame:
        return verify.verify_station_wind(self.station_obs, self.sites, self.sensors, self.model_wind)

    def pairs(self, temp_label: str = "temp", wind_label: str = "wind_speed") -> DataFrame:
        return verify.union_pairs(
            [self.mast_temp_pairs, self.station_temp_pairs],
            [self.mast_wind_pairs, self.station_wind_pairs],
            temp_label,
            wind_label,
        )

    @cached_property
    def temp_pairs(self) -> DataFrame:
        return verify.union_pairs([self.mast_temp_pairs, self.station_temp_pairs], [])

    @cached_property
    def wind_pairs(self) -> DataFrame:
        return verify.union_pairs([], [self.mast_wind_pairs, self.station_wind_pairs])

    @cached_property
    def observed(self) -> DataFrame:
        return verify.observed_values(self.temp_readings, self.wind_readings, self.station_obs, self.sites, self.sensors)

    @cached_property
    def modelled(self) -> DataFrame:
        return verify.modelled_values(self.model_temp, self.model_wind)

    @cached_property
    def model_richardson(self) -> DataFrame:
        return stability.richardson_series(stability.model_profile(self.model_temp, self.model_wind))

    def daily_verification(self, path: str, start=None, end=None) -> daily.DailyVerification:
        """Daily scores kept under ``path``; the model's values at the sites are written there first."""
        saved = []
        for name, values in (("temperature", self.model_temp), ("wind", self.model_wind)):
            folder = os.path.join(path, "model", name)
            write_in_folders(values.withColumn("day", F.to_date("ts")), folder, ["day"])
            saved.append(self.spark.read.parquet(folder))
        return daily.DailyVerification(self.spark, path, self.sites, self.sensors, *saved, start=start, end=end)

    def richardson_profile(self, unsigned: bool = False, start=None, end=None, calibrated: bool = False) -> DataFrame:
        return stability.stability_profile(
            self.mast_temps, self.mast_winds, self.sensors, start=start, end=end, unsigned=unsigned, calibrated=calibrated
        )


# ---------------------------------------------------------------- ingest


def _ingest(spark: SparkSession, name: str, classified: DataFrame, **tables) -> dict[str, DataFrame]:
    """Parse a feed once, write each of ``tables`` (functions of the parsed lines) to a
    folder of this run, and return them read back."""
    parsed = materialize(classified)
    path = run_folder(spark, name)
    for table, cut in tables.items():
        cut(parsed).write.parquet(f"{path}/{table}")
    return {table: spark.read.parquet(f"{path}/{table}") for table in tables}


def _ingest_mast_log(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The logger lines as written tables: ``temperatures``, ``winds`` and ``rejects``."""
    classified = Workspace(spark, data_dir).mast_classified
    return _ingest(spark, "mast_log", classified, temperatures=mast_temperatures, winds=mast_winds, rejects=rejects_of)


def _ingest_feed(spark: SparkSession, name: str, classified: DataFrame, columns: list[str]) -> DataFrame:
    return _ingest(spark, name, classified, typed=lambda p: accepted(p, columns), rejects=rejected)["typed"]


def ingest_mast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed thermometer records from the logger lines, one per accepted line; written
    next to the table of rejected lines."""
    return _ingest_mast_log(spark, data_dir)["temperatures"]


def ingest_mast_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed anemometer records from the sign-joined wind payloads; written next to the
    table of rejected lines."""
    return _ingest_mast_log(spark, data_dir)["winds"]


def mast_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger lines that yield no record, with the reason; written next to the typed tables."""
    return _ingest_mast_log(spark, data_dir)["rejects"]


def ingest_mast_wind_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the cleaned mast wind feed; written next to the rejected lines."""
    return _ingest_feed(spark, "mast_wind", Workspace(spark, data_dir).feed_classified, MAST_WIND_FEED_COLUMNS)


def ingest_station_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly station records; written next to the rejected lines."""
    return _ingest_feed(spark, "station_obs", Workspace(spark, data_dir).station_obs_classified, STATION_OBS_COLUMNS)


def mast_wind_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the cleaned mast wind feed that yield no row, unchanged, with the reason:
    'field_count' (not four fields) or 'bad_time' (no yyyy-MM-ddTHH:mm:ss time)."""
    return rejected(Workspace(spark, data_dir).feed_classified)


def station_obs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the hourly station exports that yield no record (headers, disclaimers,
    broken lines), unchanged, with the reason: 'field_count', 'bad_station' or 'bad_time'."""
    return rejected(Workspace(spark, data_dir).station_obs_classified)


def station_wind_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the 10-minute station wind exports that yield no record, unchanged, with
    the reason: 'field_count', 'bad_station' or 'bad_time'."""
    return rejected(Workspace(spark, data_dir).station_wind_classified)


def ingest_station_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 10-minute station wind records with normalised station ids; written next to
    the rejected lines."""
    return _ingest_feed(spark, "station_wind", Workspace(spark, data_dir).station_wind_classified, STATION_WIND_COLUMNS)


def station_obs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station records merged across overlapping exports into a saved table keyed by
    station and hour; later exports win."""
    tables = daily.station_obs_table(spark, run_folder(spark, "station_obs"))
    daily.merge_station_obs(tables, Workspace(spark, data_dir).station_obs)
    return tables.read("station_obs").select(
        "station_id", "ts", "dir_deg", "speed_ms", "temp_2m_c", "temp_10m_c", "file_name"
    )


# ---------------------------------------------------------------- model grid


def nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's nearest grid cell and its distance."""
    ws = Workspace(spark, data_dir)
    return model.site_cells(ws.grid, ws.sites)


def site_stencil_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five labelled grid boxes of each site."""
    return Workspace(spark, data_dir).stencil


def site_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model temperature at each site's thermometer heights for its five boxes, written as
    per-site text extracts; returns the extracts as read back."""
    ws = Workspace(spark, data_dir)
    path = run_folder(spark, "site_temperature")
    extracts.write_model_temp(ws.model_temp, path)
    return extracts.read_model_temp(spark, path)


def site_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth-relative model wind at each site's anemometer heights, written as per-site
    text extracts; returns the extracts as read back."""
    ws = Workspace(spark, data_dir)
    path = run_folder(spark, "site_wind")
    extracts.write_model_wind(ws.model_wind, path)
    return extracts.read_model_wind(spark, path)


def model_temp_extract_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the temperature extracts as text (twice, the second replacing the first) and
    read them back strictly."""
    ws = Workspace(spark, data_dir)
    path = run_folder(spark, "model_temp_extract")
    extracts.write_model_temp(ws.model_temp, path)
    extracts.write_model_temp(ws.model_temp, path)
    return extracts.read_model_temp(spark, path)


def model_wind_extract_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wind extracts as text (twice, the second replacing the first) and read them back strictly."""
    ws = Workspace(spark, data_dir)
    path = run_folder(spark, "model_wind_extract")
    extracts.write_model_wind(ws.model_wind, path)
    extracts.write_model_wind(ws.model_wind, path)
    return extracts.read_model_wind(spark, path)


def _decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = spark.read.parquet(os.path.join(data_dir, "model_files.parquet"))
    path = run_folder(spark, "scan_model_grid")
    netcdf.decode_model_files(files).write.parquet(f"{path}/grid")
    decoded = spark.read.parquet(f"{path}/grid")
    decoded.where(F.col("reason").isNotNull()).select("file_name", "reason").write.parquet(f"{path}/unreadable")
    return decoded.where(F.col("reason").isNull()).drop("reason")


def scan_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary model output files decoded into the per-cell, per-time grid table, which is
    written next to the list of files that could not be read."""
    return _decoded_files(spark, data_dir)


def grid_surface_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth-relative 10 m wind at every cell and time."""
    return model.grid_surface_wind(Workspace(spark, data_dir).grid)


def grid_level_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and height of every model level at every cell and time."""
    return model.grid_level_temperature(Workspace(spark, data_dir).grid)


def grid_fields_at_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-domain temperature and wind at 10, 30, 50 and 100 m."""
    return model.grid_fields_at_heights(Workspace(spark, data_dir).grid)


def model_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the model run, how many copies of the grid exist."""
    return model.model_time_coverage(Workspace(spark, data_dir).grid)


def domain_rose_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 m wind rose of every grid cell."""
    return roses.domain_rose_10m(model.grid_surface_wind(Workspace(spark, data_dir).grid))


def neighbour_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of model temperature over each site's five boxes."""
    return analysis.neighbour_spread(Workspace(spark, data_dir).model_temp)


# ---------------------------------------------------------------- verification


def verify_mast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast temperature pairs at all thermometer heights and five boxes."""
    return Workspace(spark, data_dir).mast_temp_pairs


def verify_mast_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast wind speed pairs at the anemometer heights and five boxes."""
    return Workspace(spark, data_dir).mast_wind_pairs


def verify_station_temperature(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Station temperature pairs at 2 m and 10 m, from ``start`` to ``end`` (both inclusive)."""
    return time_slice(Workspace(spark, data_dir).station_temp_pairs, start, end)


def verify_station_wind(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Station wind speed pairs at the anemometer height, from ``start`` to ``end`` (both inclusive)."""
    return time_slice(Workspace(spark, data_dir).station_wind_pairs, start, end)


def agreement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per site, product, grid box and height over all four pair sets."""
    return analysis.agreement_stats(Workspace(spark, data_dir).parse_mast_log_once().pairs())


def results_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every pair series to its own folder and summarise each series."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    pairs = materialize(ws.pairs("temp", "wind"))
    path = run_folder(spark, "results_by_group")
    groups = ["site", "product", "gridbox", "height_m"]
    spread_for_folders(pairs, groups).write.mode("overwrite").partitionBy(*groups).parquet(path)
    label = F.concat(
        F.upper(F.substring("site", 1, 1)),
        F.expr("substring(site, 2)"),
        F.lit("_"),
        F.col("product"),
        F.lit("_"),
        F.col("gridbox"),
        F.col("height_m").cast("string"),
    )
    return pairs.groupBy("site", "product", "gridbox", "height_m").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).select("site", "product", "gridbox", "height_m", label.alias("label"), "n", "first_ts", "last_ts")


def diurnal_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre-box error by hour of day."""
    return analysis.diurnal_bias(Workspace(spark, data_dir).parse_mast_log_once().pairs())


def best_gridbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fitting grid box per site, product and height, against the centre box."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return analysis.best_gridbox(analysis.agreement_stats(ws.pairs()), ws.offsets)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate error percentiles of the centre box."""
    return analysis.approx_error_quantiles(Workspace(spark, data_dir).parse_mast_log_once().pairs())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of 10-minute mean mast wind speed."""
    means = observations.mast_speed_10min(Workspace(spark, data_dir).wind_readings)
    return analysis.approx_percentiles(means, ["site", "height_m"], "speed_ms", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2 m temperature extremes and means, observed against modelled."""
    return analysis.daily_summary(Workspace(spark, data_dir).temp_pairs)


def calm_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calm hours, observed against modelled."""
    return analysis.calm_frequency(Workspace(spark, data_dir).wind_pairs)


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull fits of observed and modelled hourly wind speed."""
    return analysis.weibull_wind_fit(Workspace(spark, data_dir).wind_pairs)


def mos_temperature_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear temperature correction learnt on early pairs, scored on later ones."""
    return analysis.mos_correction(Workspace(spark, data_dir).temp_pairs)


def mos_wind_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear wind-speed correction (never negative) learnt on early pairs, scored on later ones."""
    return analysis.mos_correction(Workspace(spark, data_dir).wind_pairs, non_negative=True)


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of each mast thermometer's residual against the model."""
    ws = Workspace(spark, data_dir)
    return analysis.sensor_drift_trend(verify.as_product(ws.mast_temp_pairs, "temp"))


def direction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model against observed wind direction at the top of each hour."""
    ws = Workspace(spark, data_dir)
    obs = observations.mast_speed_10min(ws.wind_readings, top_of_hour_only=True)
    return analysis.direction_error(obs, ws.model_wind)


def bias_by_wind_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast temperature error by observed 10 m wind sector."""
    ws = Workspace(spark, data_dir)
    lower = observations.mast_speed_10min(
        ws.wind_readings.where(F.col("height_m") == stability.LOWER_M), top_of_hour_only=True
    )
    return analysis.bias_by_wind_sector(verify.as_product(ws.mast_temp_pairs, "temp"), lower)


def error_by_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast temperature and wind error by stability class."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    pairs = verify.union_pairs([ws.mast_temp_pairs], [ws.mast_wind_pairs])
    ri = stability.richardson_series(ws.richardson_profile())
    return analysis.error_by_stability(pairs, ri)


def inversion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a 2 m to 30 m inversion per mast and day, observed and modelled."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return analysis.inversion_frequency(ws.hourly_means, ws.model_temp)


def lapse_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against modelled temperature gradient per mast layer."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    layers = analysis.adjacent_layers(ws.sensors, ws.sites)
    return analysis.lapse_rate_comparison(ws.hourly_means, ws.model_temp, layers)


def daily_verification_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day model scores after a delivery of all raw observation files."""
    ws = Workspace(spark, data_dir)
    scored = ws.daily_verification(run_folder(spark, "daily_verification"))
    scored.deliver(ws.tables.mast_log, ws.tables.station_obs)
    return scored.scores()


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run in ``model_grid`` against the run in the binary model files, on the
    observations that both have a value for."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    other = Workspace(spark, data_dir)
    other.grid = _decoded_files(spark, data_dir).drop("file_name", "time_no")
    return compare.compare_model_runs(ws.observed, ws.modelled, other.modelled)


def model_timing_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model runs early or late: the best-fitting time shift per series."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return compare.model_timing_error(ws.observed, ws.modelled)


def corrected_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's 2 m temperature map, corrected by the errors at nearby sites."""
    ws = Workspace(spark, data_dir)
    pairs = verify.centre_box(ws.temp_pairs).where(F.col("height_m") == model.SURFACE_TEMP_HEIGHT_M)
    errors = pairs.select("site", "ts", (F.col("model_value") - F.col("obs_value")).alias("error"))
    return nearby.corrected_temperature_grid(ws.grid, errors, ws.sites)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature observations checked against those of neighbouring sites."""
    ws = Workspace(spark, data_dir)
    return nearby.neighbour_check(verify.centre_box(ws.temp_pairs), ws.sites)


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model value at a site with a correction and a likely range from similar earlier hours."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return forecast.forecast_range(ws.observed, ws.modelled)


def stability_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against modelled stability classes per mast."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return stability.stability_verification(stability.richardson_series(ws.richardson_profile()), ws.model_richardson)


def stable_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of stable air at each mast, and how much of it the model had."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return stability.stable_episodes(ws.richardson_profile(), ws.model_richardson)


def stable_air_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connected area of stable air in the model, followed over time."""
    ws = Workspace(spark, data_dir)
    return air.stable_air_areas(air.grid_richardson(ws.grid), model.site_cells(ws.grid, ws.sites))


def air_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the air arriving at each site was up to six hours earlier."""
    ws = Workspace(spark, data_dir)
    return air.air_origin(ws.grid, ws.sites)


# ---------------------------------------------------------------- roses


def model_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model wind rose per site, box and height."""
    return roses.model_rose(Workspace(spark, data_dir).model_wind)


def mast_rose_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast rose from each hour's first 10-minute mean."""
    return roses.mast_rose(Workspace(spark, data_dir).feed_readings, top_of_hour_only=True)


def mast_rose_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast rose from every 10-minute mean."""
    return roses.mast_rose(Workspace(spark, data_dir).feed_readings, top_of_hour_only=False)


def station_rose_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rose from the hourly exports."""
    ws = Workspace(spark, data_dir)
    return roses.station_rose_hourly(observations.station_hourly(ws.station_obs, ws.sites))


def station_rose_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rose from the 10-minute exports."""
    ws = Workspace(spark, data_dir)
    return roses.station_rose_10min(observations.station_wind_records(ws.station_wind, ws.sites))


def rose_model_vs_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against modelled sector frequencies, centre box."""
    ws = Workspace(spark, data_dir)
    return roses.rose_model_vs_obs(
        roses.mast_rose(ws.feed_readings, top_of_hour_only=True),
        roses.station_rose_hourly(observations.station_hourly(ws.station_obs, ws.sites)),
        roses.model_rose(ws.model_wind),
        ws.sensors,
    )


def circular_mean_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute mean speed and direction per mast level."""
    return observations.feed_circular_means(Workspace(spark, data_dir).feed_readings).select(
        "site", "height_m", "ts", "speed_ms", "dir_deg", "n"
    )


# ---------------------------------------------------------------- series and stability


def mast_temperature_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute means of calibrated mast temperature, every bucket."""
    return observations.mast_temperature_10min(Workspace(spark, data_dir).temp_readings)


def mast_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-hour means of temperature, speed, u and v per mast height."""
    return Workspace(spark, data_dir).parse_mast_log_once().hourly_means.select(
        "site", "height_m", "ts", "temp_c", "speed_ms", "u_ms", "v_ms"
    )


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-revealing hourly temperature series per mast height."""
    return stability.dense_hourly_temperature(Workspace(spark, data_dir).parse_mast_log_once().hourly_means)


def wind_profile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly 10 m and 30 m values side by side per mast."""
    return stability.wind_profile_pivot(Workspace(spark, data_dir).parse_mast_log_once().hourly_means)


def wind_shear_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power-law shear exponent between 10 m and 30 m."""
    return stability.shear_exponent(stability.wind_profile_pivot(Workspace(spark, data_dir).parse_mast_log_once().hourly_means))


def richardson_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Hourly bulk Richardson numbers from speed and vector shear; ``start`` and ``end``
    (both inclusive) bound the wind readings and with them the series."""
    return stability.richardson_series(Workspace(spark, data_dir).parse_mast_log_once().richardson_profile(start=start, end=end))


def richardson_series_unsigned(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Richardson numbers with wind components stripped of their sign before averaging."""
    return stability.richardson_series(Workspace(spark, data_dir).parse_mast_log_once().richardson_profile(True, start, end))


def calibrated_stability(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Richardson numbers with and without calibrated temperatures, to show which stability
    results hinge on calibration."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    plain, calibrated = (
        stability.richardson_series(ws.richardson_profile(start=start, end=end, calibrated=c)) for c in (False, True)
    )
    return stability.calibrated_stability(plain, calibrated)


def theta_wind_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Hourly potential temperature at 10 m and 30 m and the 10 m wind components."""
    return stability.theta_wind_series(Workspace(spark, data_dir).parse_mast_log_once().richardson_profile(start=start, end=end))


def station_temperature_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station 2 m and 10 m temperatures as one long table (newest export wins)."""
    ws = Workspace(spark, data_dir)
    return verify.station_temperature_rows(
        observations.station_hourly(ws.station_obs, ws.sites, complete=False), ws.sensors
    )


def gap_filled_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly 2 m temperature of every site, missing hours filled from the nearby site that
    follows it best."""
    ws = Workspace(spark, data_dir)
    masts = mean_by_bucket(ws.temp_readings, ["site", "height_m"], 60, ["temp_c"])
    stations = verify.station_temperature_rows(
        observations.station_hourly(ws.station_obs, ws.sites, complete=False), ws.sensors
    )
    columns = ["site", "height_m", "ts", "temp_c"]
    values = masts.select(*columns).unionByName(stations.select(*columns))
    return nearby.gap_filled_temperature(values.where(F.col("height_m") == model.SURFACE_TEMP_HEIGHT_M), ws.sites)


def verification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job set for all sites, writing ingest tables, extracts, pairs, roses and
    stability series to a fresh run folder; returns the agreement summary."""
    from vindkast.plans.run import run_verification

    return run_verification(spark, Workspace(spark, data_dir), run_folder(spark, "verification_run"))


# ---------------------------------------------------------------- data quality


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mast readings removed by each quality rule, and kept."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return reports.qc_summary(ws.mast_temps, ws.mast_winds, ws.sensors)


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of 10-minute buckets with a reading per mast sensor."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return reports.sensor_completeness(ws.mast_temps, ws.mast_winds, ws.sensors)


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages longer than 30 minutes per mast sensor."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return reports.sensor_gaps(ws.mast_temps, ws.mast_winds, ws.sensors)


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and conflicting keys per raw feed."""
    ws = Workspace(spark, data_dir).parse_mast_log_once()
    return reports.duplicate_report(
        {
            "mast_temperature": (ws.mast_temps, TEMP_RECORD, ["site", "ts", "sensor_id"]),
            "mast_wind": (ws.mast_winds, WIND_RECORD, ["site", "ts", "sensor_id"]),
            "mast_wind_feed": (ws.feed, ["site", "ts", "speed_ms", "dir_deg", "level"], ["site", "ts", "level"]),
            "station_obs": (
                ws.station_obs,
                ["station_id", "ts", "dir_deg", "speed_ms", "temp_2m_c", "temp_10m_c"],
                ["station_id", "ts"],
            ),
            "station_wind": (ws.station_wind, ["station_id", "ts", "dir_deg", "speed_ms"], ["station_id", "ts"]),
        }
    )
