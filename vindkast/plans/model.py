"""Model-side tables: site extracts and whole-domain diagnostics from the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.thermo import KELVIN
from vindkast.functions.wind import wind_direction, wind_speed
from vindkast.operators.profile import (
    earth_relative_profiles,
    interp_to_height,
    level_heights,
    level_temperatures,
    surface_wind,
    temperature_at,
)
from vindkast.operators.spatial import (
    expand_stencil,
    extract_points,
    grid_cells,
    nearest_cell,
    single_steps,
)
from vindkast.operators.timeseries import dense_buckets
from vindkast.plans.observations import sensor_heights
from vindkast.session import materialize
from vindkast.sources.grid import GRID_FIELDS

# Heights that take the model's surface fields instead of interpolated levels.
SURFACE_TEMP_HEIGHT_M = 2.0
SURFACE_WIND_HEIGHT_M = 10.0
DOMAIN_HEIGHTS_M = (10.0, 30.0, 50.0, 100.0)

def site_cells(grid: DataFrame, sites: DataFrame) -> DataFrame:
    return nearest_cell(sites.select("site", "lat", "lon"), grid_cells(grid))


def site_stencil(grid: DataFrame, sites: DataFrame, offsets: DataFrame) -> DataFrame:
    """``site, gridbox, box_order, j, i`` for every box that lies on the grid.

    The grid's distinct cells (one row per cell, small next to the grid) are written
    once and read by both the site search and the check that boxes lie on the grid, so
    the grid's cell columns are scanned a single time. The stencil is written too: its
    real size is then known when it is joined, and it is broadcast to the grid scan
    instead of the grid being shuffled to it.
    """
    cells = materialize(grid_cells(grid))
    near = nearest_cell(sites.select("site", "lat", "lon"), cells)
    offs = offsets.select("site", "gridbox", "box_order", "di", "dj")
    return materialize(expand_stencil(near, offs, cells))


def site_extract(grid: DataFrame, stencil: DataFrame) -> DataFrame:
    """Grid fields at every stencil box and time step (one copy per step)."""
    return extract_points(grid, stencil, GRID_FIELDS)


def _temperature_profiles(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(
        *keys,
        "t2_k",
        level_heights(F.col("ph_pert"), F.col("ph_base"), F.col("terrain_m")).alias("z"),
        level_temperatures(F.col("theta_pert_k"), F.col("p_pert_pa"), F.col("p_base_pa")).alias("t"),
    )


def _wind_profiles(rows: DataFrame, keys: list[str]) -> DataFrame:
    ue, ve = earth_relative_profiles(
        F.col("u_west"), F.col("u_east"), F.col("v_south"), F.col("v_north"), F.col("alpha_rad")
    )
    su, sv = surface_wind(F.col("u10_ms"), F.col("v10_ms"), F.col("alpha_rad"))
    return rows.select(
        *keys,
        level_heights(F.col("ph_pert"), F.col("ph_base"), F.col("terrain_m")).alias("z"),
        ue.alias("ue"),
        ve.alias("ve"),
        su.alias("ue10"),
        sv.alias("ve10"),
    )


def temperature_at_heights(profiles: DataFrame, surface: bool) -> F.Column:
    h = F.col("height_m")
    aloft = temperature_at(F.col("z"), F.col("t"), h)
    if not surface:
        return aloft
    return F.when(h == F.lit(SURFACE_TEMP_HEIGHT_M), F.col("t2_k") - F.lit(KELVIN)).otherwise(aloft)


def _wind_components(surface: bool) -> tuple[F.Column, F.Column]:
    h = F.col("height_m")
    ue = interp_to_height(F.col("z"), F.col("ue"), h)
    ve = interp_to_height(F.col("z"), F.col("ve"), h)
    if surface:
        at10 = h == F.lit(SURFACE_WIND_HEIGHT_M)
        ue = F.when(at10, F.col("ue10")).otherwise(ue)
        ve = F.when(at10, F.col("ve10")).otherwise(ve)
    return ue, ve


def site_temperature(extract: DataFrame, sensors: DataFrame) -> DataFrame:
    """Model temperature at each site's thermometer heights for its five boxes:
    ``site, ts, gridbox, box_order, height_m, temp_c``."""
    keys = ["site", "gridbox", "box_order", "ts"]
    prof = _temperature_profiles(extract, keys).join(sensor_heights(sensors, "temp"), "site")
    return prof.select("site", "ts", "gridbox", "box_order", "height_m", temperature_at_heights(prof, True).alias("temp_c"))


def site_wind(extract: DataFrame, sensors: DataFrame) -> DataFrame:
    """Earth-relative model wind at each site's anemometer heights for its five boxes:
    ``site, ts, gridbox, box_order, height_m, speed_ms, dir_deg``."""
    keys = ["site", "gridbox", "box_order", "ts"]
    prof = _wind_profiles(extract, keys).join(sensor_heights(sensors, "wind"), "site")
    ue, ve = _wind_components(True)
    comp = prof.select("site", "ts", "gridbox", "box_order", "height_m", ue.alias("ue"), ve.alias("ve"))
    return comp.select(
        "site",
        "ts",
        "gridbox",
        "box_order",
        "height_m",
        wind_speed(F.col("ue"), F.col("ve")).alias("speed_ms"),
        wind_direction(F.col("ue"), F.col("ve")).alias("dir_deg"),
    )


def distinct_steps(grid: DataFrame, fields: list[str]) -> DataFrame:
    """The grid's ``ts, j, i`` rows with the listed fields, one copy per time step."""
    return single_steps(grid, GRID_FIELDS, fields)


def grid_surface_wind(grid: DataFrame) -> DataFrame:
    """Earth-relative 10 m speed and direction at every cell and time."""
    g = distinct_steps(grid, ["alpha_rad", "u10_ms", "v10_ms"])
    ue, ve = surface_wind(F.col("u10_ms"), F.col("v10_ms"), F.col("alpha_rad"))
    return g.select("ts", "j", "i", ue.alias("ue"), ve.alias("ve")).select(
        "ts",
        "j",
        "i",
        wind_speed(F.col("ue"), F.col("ve")).alias("speed_ms"),
        wind_direction(F.col("ue"), F.col("ve")).alias("dir_deg"),
    )


def grid_level_temperature(grid: DataFrame) -> DataFrame:
    """Air temperature and height above ground of every level (1 = lowest) at every cell and time."""
    g = distinct_steps(grid, ["terrain_m", "theta_pert_k", "p_pert_pa", "p_base_pa", "ph_pert", "ph_base"])
    prof = g.select(
        "ts",
        "j",
        "i",
        F.arrays_zip(
            level_heights(F.col("ph_pert"), F.col("ph_base"), F.col("terrain_m")).alias("height_m"),
            level_temperatures(F.col("theta_pert_k"), F.col("p_pert_pa"), F.col("p_base_pa")).alias("temp_c"),
        ).alias("lv"),
    )
    return prof.select("ts", "j", "i", F.posexplode("lv").alias("pos", "v")).select(
        "ts", "j", "i", (F.col("pos") + 1).alias("level"), F.col("v.height_m").alias("height_m"), F.col("v.temp_c").alias("temp_c")
    )


def grid_fields_at_heights(grid: DataFrame, heights=DOMAIN_HEIGHTS_M) -> DataFrame:
    """Temperature, speed and direction at fixed heights for every cell and time; every
    height is interpolated from model levels (no surface fields)."""
    g = distinct_steps(
        grid,
        ["terrain_m", "alpha_rad", "theta_pert_k", "p_pert_pa", "p_base_pa", "ph_pert", "ph_base"]
        + ["u_west", "u_east", "v_south", "v_north"],
    )
    keys = ["ts", "j", "i"]
    east, north = earth_relative_profiles(
        F.col("u_west"), F.col("u_east"), F.col("v_south"), F.col("v_north"), F.col("alpha_rad")
    )
    prof = g.select(
        *keys,
        level_heights(F.col("ph_pert"), F.col("ph_base"), F.col("terrain_m")).alias("z"),
        level_temperatures(F.col("theta_pert_k"), F.col("p_pert_pa"), F.col("p_base_pa")).alias("t"),
        east.alias("ue"),
        north.alias("ve"),
    ).select("*", F.explode(F.array(*[F.lit(float(h)) for h in heights])).alias("height_m"))
    ue, ve = _wind_components(False)
    out = prof.select(*keys, "height_m", temperature_at_heights(prof, False).alias("temp_c"), ue.alias("ue"), ve.alias("ve"))
    return out.select(
        *keys,
        "height_m",
        "temp_c",
        wind_speed(F.col("ue"), F.col("ve")).alias("speed_ms"),
        wind_direction(F.col("ue"), F.col("ve")).alias("dir_deg"),
    )


def model_time_coverage(grid: DataFrame) -> DataFrame:
    """Per hour from the first to the last output time: rows, distinct cells and a status
    ('missing', 'repeated' or 'ok')."""
    per_ts = grid.groupBy("ts").agg(
        F.count("*").alias("n_rows"), F.count_distinct("j", "i").alias("n_cells")
    )
    span = per_ts.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumn("_k", F.lit(0))
    hours = dense_buckets(span, ["_k"], 60).select("ts")
    out = hours.join(per_ts, "ts", "left").select(
        "ts",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
    )
    status = (
        F.when(F.col("n_rows") == 0, F.lit("missing"))
        .when(F.col("n_rows") > F.col("n_cells"), F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)
