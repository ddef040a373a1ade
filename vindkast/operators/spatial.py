"""Locating sites on the model grid and pulling the grid cells around them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize

EARTH_RADIUS_KM = 6371.0
MAX_SITE_DISTANCE_KM = 50.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cube_keys(lat: Column, lon: Column, side: float, shift: tuple[float, float, float] = (0.0, 0.0, 0.0)) -> list[Column]:
    """The cube of the unit sphere that a point in degrees lies in once it is moved by ``shift``."""
    p, l = F.radians(lat), F.radians(lon)
    xyz = [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]
    return [F.floor((c + F.lit(by)) / F.lit(side)).cast("long") for c, by in zip(xyz, shift)]


def grid_cells(grid: DataFrame) -> DataFrame:
    """Distinct cells ``j, i, lat, lon`` of a grid table (four columns are read)."""
    return grid.select("j", "i", "lat", "lon").distinct()


def within_distance(points: DataFrame, others: DataFrame, max_km: float) -> DataFrame:
    """Every pair of a point and another at most ``max_km`` apart: the columns of both and
    ``dist_km``. Both sides have ``lat`` and ``lon``, which drop; other names must differ.

    Points go on the unit sphere and into cubes whose side is the chord of ``max_km``; any
    point within that distance lies in one of the 27 cubes around the first, so an
    equi-join on cube keys finds every pair without a cross join, at any latitude and
    across the date line.
    """
    side = 2.0 * math.sin(max_km / (2.0 * EARTH_RADIUS_KM))
    keys = cube_keys(F.col("lat"), F.col("lon"), side)
    right = others.select(
        *[c for c in others.columns if c not in ("lat", "lon")],
        F.col("lat").alias("_lat2"),
        F.col("lon").alias("_lon2"),
        *[k.alias(f"_k{n}") for n, k in enumerate(keys)],
    )
    left = points.select("*", *[k.alias(f"_s{n}") for n, k in enumerate(keys)])
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    for n in range(3):
        left = left.withColumn(f"_d{n}", F.explode(steps))
    left = left.select(*points.columns, *[(F.col(f"_s{n}") + F.col(f"_d{n}")).alias(f"_k{n}") for n in range(3)])
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("_lat2"), F.col("_lon2"))
    return (
        left.join(right, ["_k0", "_k1", "_k2"])
        .withColumn("dist_km", dist)
        .where(F.col("dist_km") <= F.lit(max_km))
        .drop("_k0", "_k1", "_k2", "lat", "lon", "_lat2", "_lon2")
    )


def nearest_cell(sites: DataFrame, cells: DataFrame, max_km: float = MAX_SITE_DISTANCE_KM) -> DataFrame:
    """Each site's nearest cell by great-circle distance: ``site, j, i, dist_km``.

    Ties go to the smaller j, then the smaller i; sites farther than ``max_km`` from
    every cell give no row. A tenth of the distance is searched first, and only sites that
    find no cell there are compared with all cells within ``max_km``.
    """

    def closest(some: DataFrame, km: float) -> DataFrame:
        best = within_distance(some.select("site", "lat", "lon"), cells, km).groupBy("site").agg(
            F.min(F.struct("dist_km", "j", "i")).alias("b")
        )
        return best.select("site", F.col("b.j").alias("j"), F.col("b.i").alias("i"), F.col("b.dist_km").alias("dist_km"))

    near = materialize(closest(sites, max_km / 10))
    return near.unionByName(closest(sites.join(near, "site", "left_anti"), max_km))


def expand_stencil(nearest: DataFrame, offsets: DataFrame, cells: DataFrame) -> DataFrame:
    """The labelled boxes of each located site: centre cell plus per-site offsets.
    Boxes that fall off the grid are dropped. ``site, gridbox, box_order, j, i``."""
    boxes = nearest.join(offsets, "site").select(
        "site",
        "gridbox",
        "box_order",
        (F.col("j") + F.col("dj")).alias("j"),
        (F.col("i") + F.col("di")).alias("i"),
    )
    return boxes.join(cells.select("j", "i").distinct(), ["j", "i"], "left_semi").select(
        "site", "gridbox", "box_order", "j", "i"
    )


def one_copy_per_step(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Keep one row per key where model restarts wrote a time step more than once.

    Copies may differ; the greatest one is kept, compared field by field in the order of
    ``fields``. Whoever compares the same fields keeps the same copy.
    """
    best = F.max(F.struct(*fields)).alias("_c")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_c.{c}").alias(c) for c in fields])


def repeated_times(grid: DataFrame) -> DataFrame:
    """The ``ts`` at which a cell ``j, i`` has more than one row.

    Cells are counted in squares of 8 by 8. A square's cells are the bits of one number, so
    rows and distinct cells are compared after a shuffle of one row per square and time at most.
    """
    bit = F.expr("shiftleft(1L, cast((j & 7) * 8 + (i & 7) as int))")
    squares = grid.groupBy("ts", F.expr("shiftright(j, 3)").alias("square_j"), F.expr("shiftright(i, 3)").alias("square_i")).agg(
        F.count("*").alias("n_rows"), F.bit_count(F.bit_or(bit)).alias("n_cells")
    )
    return squares.where("n_rows > n_cells and ts is not null").select("ts").distinct()


def single_steps(grid: DataFrame, fields: list[str], columns: list[str]) -> DataFrame:
    """``ts, j, i`` and ``columns`` of a whole grid, one copy per time and cell.

    Restarts repeat whole time steps. Only the rows of times that hold a repeated cell are
    shuffled and compared, on all ``fields``; the rows of all other times go straight from the
    scan to the result, reading only ``columns``. The repeated times are a written table of
    known size, which Spark broadcasts to the scan as long as it is small.
    """
    keys = ["ts", "j", "i"]
    times = materialize(repeated_times(grid))
    wanted = grid.select(*keys, *columns)
    if times.isEmpty():
        return wanted
    several = one_copy_per_step(grid.join(times, "ts", "left_semi"), keys, fields).select(*wanted.columns)
    return wanted.join(times, "ts", "left_anti").unionByName(materialize(several))


def extract_points(grid: DataFrame, stencil: DataFrame, fields: list[str]) -> DataFrame:
    """Grid rows at the stencil's cells, all times, one copy per time step.

    The stencil holds five rows per site, so the join is planned as a broadcast hash join
    against the grid scan (Spark checks the stencil's size at run time). Neither the grid nor
    the extracted rows with their profiles are shuffled, save those of repeated time steps.
    """
    keys = ["site", "gridbox", "box_order", "ts", "j", "i"]

    def picked(some: DataFrame) -> DataFrame:
        return some.select("ts", "j", "i", *fields).join(stencil, ["j", "i"]).select(*keys, *fields)

    times = materialize(repeated_times(grid))
    if times.isEmpty():
        return picked(grid)
    several = one_copy_per_step(picked(grid.join(times, "ts", "left_semi")), keys, fields)
    return picked(grid.join(times, "ts", "left_anti")).unionByName(several)
