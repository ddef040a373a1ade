"""Using nearby sites: filling gaps, correcting the model's map and checking observations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.thermo import KELVIN
from vindkast.operators.neighbours import Neighbourhood, distances_km, median_of_marked
from vindkast.operators.spatial import EARTH_RADIUS_KM, cube_keys, within_distance
from vindkast.operators.stats import least_squares, pearson
from vindkast.operators.timeseries import fill_between
from vindkast.plans.model import distinct_steps
from vindkast.session import materialize

DONOR_KM = 20.0
DONOR_MIN_HOURS = 12
CORRECTION_KM = 10.0
NEIGHBOUR_KM = 20.0
MAX_DEVIATION_K = 3.0


def gap_filled_temperature(
    values: DataFrame, sites: DataFrame, max_km: float = DONOR_KM, min_hours: int = DONOR_MIN_HOURS
) -> DataFrame:
    """Hourly series ``site, ts, temp_c`` without holes: ``site, ts, temp_c, donor``.

    A missing hour between a site's first and last value takes the value of the best correlated
    site within ``max_km`` that has one, through the least-squares line of their shared hours.
    Correlations are compared to nine decimals; ties go to the smaller name. Only sites with
    ``min_hours`` shared hours and a positive correlation help. Hours that nobody can fill stay
    NULL, and filled values never fill others.
    """
    values = materialize(values.where(F.col("temp_c").isNotNull()).select("site", "ts", "temp_c"))
    places = sites.select("site", "lat", "lon")
    near = within_distance(places, places.withColumnRenamed("site", "donor"), max_km)
    near = near.where("site <> donor").select("site", "donor")
    given = values.select(F.col("site").alias("donor"), "ts", F.col("temp_c").alias("given"))
    shared = values.join(near, "site").join(given, ["donor", "ts"])
    pair = ["site", "donor"]
    # The line needs its own pass over the shared hours' few columns; both group by the same keys.
    follows = shared.groupBy(*pair).agg(F.round(pearson("temp_c", "given"), 9).alias("corr"))
    line = least_squares(shared, pair, "given", "temp_c", min_n=min_hours).where(F.col("b").isNotNull())
    donors = materialize(line.join(follows.where("corr > 0"), pair).select(*pair, "a", "b", "corr"))

    series = fill_between(values, ["site"], "temp_c", 60)
    holes = series.where(F.col("temp_c").isNull()).select("site", "ts")
    offers = holes.join(donors, "site").join(given, ["donor", "ts"])
    best = offers.groupBy("site", "ts").agg(
        F.min(F.struct((-F.col("corr")).alias("order"), "donor", (F.col("a") + F.col("b") * F.col("given")).alias("value"))).alias("o")
    )
    return series.join(best, ["site", "ts"], "left").select(
        "site", "ts", F.coalesce("temp_c", "o.value").alias("temp_c"), F.col("o.donor").alias("donor")
    )


def _correct_tile(steps: pd.DataFrame, errors: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """``steps`` of one tile and day with the mean of the errors around each cell."""
    cell = steps.groupby(["lat", "lon"], sort=False).ngroup().to_numpy()
    site = errors.groupby(["lat", "lon"], sort=False).ngroup().to_numpy()
    hours = pd.Index(steps["ts"].unique())
    cells, sites = (df[["lat", "lon"]].drop_duplicates().to_numpy() for df in (steps, errors))
    r = distances_km(cells, sites)
    near = (r < radius_km).astype(float)
    weight = near * (radius_km**2 - r**2) / (radius_km**2 + r**2)

    hour = hours.get_indexer(errors["ts"])
    used, site = hour >= 0, site[hour >= 0]
    error, hour = errors["error"].to_numpy(float)[used], hour[used]
    known = np.isfinite(error)
    seen, total, broken = np.zeros((3, len(sites), len(hours)))
    np.add.at(seen, (site, hour), 1.0)
    np.add.at(total, (site, hour), np.where(known, error, 0.0))
    np.add.at(broken, (site, hour), ~known)

    n = near @ seen
    shift = np.divide(weight @ total, weight @ seen, out=np.zeros(n.shape), where=n > 0)
    shift[near @ broken > 0] = np.nan
    at = cell, hours.get_indexer(steps["ts"])
    return steps[["ts", "j", "i", "t2_k"]].assign(shift=shift[at], n_sites=n[at].round().astype("int64"))


def corrected_temperature_grid(grid: DataFrame, errors: DataFrame, sites: DataFrame, radius_km: float = CORRECTION_KM) -> DataFrame:
    """The model's 2 m temperature at every cell and time, less the mean of the errors seen at
    sites nearer than ``radius_km``: ``ts, j, i, model_c, corrected_c, n_sites``.

    ``errors`` holds ``site, ts, error`` (model minus observed). An error at distance r counts
    (R² - r²) / (R² + r²); cells without a site near keep the model's value and go straight from
    the scan to the result. The others meet the errors in tiles of about twice the radius, a day
    at a time, so an error is copied to a few tiles and not to each cell around it.
    """
    steps = distinct_steps(grid, ["lat", "lon", "t2_k"])
    cells = grid.select("j", "i", "lat", "lon", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")).distinct()
    near = within_distance(sites.select("site", "lat", "lon"), cells, radius_km).where(F.col("dist_km") < radius_km)
    place = ["j", "i", "lat", "lon"]
    tile = ["tile_x", "tile_y", "tile_z"]
    cubes = cube_keys(F.col("lat"), F.col("lon"), 2 * radius_km / EARTH_RADIUS_KM)
    near = near.select("site", "j", "i", F.col("c_lat").alias("lat"), F.col("c_lon").alias("lon"))
    near = materialize(near.select("*", *[cube.alias(name) for name, cube in zip(tile, cubes)]))
    near_site = materialize(near.select(*place, *tile).distinct())
    reach = materialize(near.select("site", *tile).distinct().join(sites.select("site", "lat", "lon"), "site"))

    day = F.to_date("ts").alias("day")
    around = errors.join(reach, "site").select(*tile, day, "lat", "lon", "ts", F.col("error").cast("double"))
    asked = steps.join(near_site, place).select(*tile, day, *place, "ts", "t2_k")
    shifted = (
        asked.groupBy(*tile, "day")
        .cogroup(around.groupBy(*tile, "day"))
        .applyInPandas(
            lambda some, seen: _correct_tile(some, seen, radius_km),
            "ts timestamp_ntz, j int, i int, t2_k double, shift double, n_sites bigint",
        )
    )
    far_steps = steps.join(near_site, place, "left_anti").select(
        "ts", "j", "i", "t2_k", F.lit(0.0).alias("shift"), F.lit(0).cast("long").alias("n_sites")
    )
    model = F.col("t2_k") - F.lit(KELVIN)
    return materialize(shifted).unionByName(far_steps).select(
        "ts", "j", "i", model.alias("model_c"), (model - F.col("shift")).alias("corrected_c"), "n_sites"
    )


def _reject_by_rounds(rows: pd.DataFrame, max_km: float, max_deviation: float) -> pd.DataFrame:
    """The neighbour check of one time and height."""
    places = Neighbourhood(rows["site"], rows["lat"], rows["lon"], max_km)
    d, size = rows["d"].to_numpy(float), len(rows)
    deviation, rejected_in = np.full(size, np.nan), np.zeros(size, "int32")
    accepted = changed = np.ones(size, bool)
    for number in range(1, size + 2):
        deviation[changed] = np.nan
        for some, around, near in places.blocks(changed, accepted):
            n, middle = median_of_marked(d[around], near)
            deviation[some] = np.where(n >= 2, np.abs(d[some] - middle).round(9), np.nan)
        suspect = accepted & (deviation > max_deviation)
        worst = np.zeros(size)
        for some, around, near in places.blocks(suspect, suspect):
            worst[some] = np.where(near, deviation[around], 0.0).max(axis=1)
        rejected = suspect & (deviation >= worst)
        if not rejected.any():
            break
        rejected_in[rejected] = number
        accepted = accepted & ~rejected
        # Only neighbours of a rejected observation get another median.
        changed = np.zeros(size, bool)
        for some, _, near in places.blocks(accepted, rejected):
            changed[some] = near.any(axis=1)
    status = np.where(rejected_in > 0, "rejected", np.where(np.isnan(deviation), "unchecked", "accepted"))
    number = pd.Series(rejected_in, rows.index, "Int32").where(rejected_in > 0)
    return rows[["site", "height_m", "ts"]].assign(status=status, deviation=deviation, round=number)


def neighbour_check(
    pairs: DataFrame, sites: DataFrame, max_km: float = NEIGHBOUR_KM, max_deviation: float = MAX_DEVIATION_K
) -> DataFrame:
    """Observations that disagree with those of neighbouring sites: ``site, height_m, ts, status,
    deviation, round``.

    ``pairs`` holds ``site, height_m, ts, obs_value, model_value``. An observation's deviation is
    how far its distance from the model is from the median of its accepted neighbours, of which
    it needs two. In each round those that deviate by more than ``max_deviation``, and no less
    than any neighbour, are 'rejected'; one faulty reading so does not condemn those around it.
    The rest is 'accepted' in the end, or 'unchecked' without a deviation.

    Times and heights do not depend on each other. A task checks one time and height, which is
    one narrow row per site, so pairs of neighbours are never rows of a table.
    """
    keys = ["site", "height_m", "ts"]
    observed = pairs.select(*keys, (F.col("obs_value") - F.col("model_value")).alias("d"))
    placed = observed.join(sites.select("site", "lat", "lon"), "site", "left")
    schema = "site string, height_m double, ts timestamp_ntz, status string, deviation double, round int"
    checked = placed.groupBy("height_m", "ts").applyInPandas(lambda rows: _reject_by_rounds(rows, max_km, max_deviation), schema)
    return materialize(checked)
