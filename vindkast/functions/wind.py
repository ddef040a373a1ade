"""Wind vector maths and wind-rose binning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind-rose layout: 16 direction sectors of 22.5 degrees, sector 0 centred on north,
# and speed classes with edges 0.5, 2.5, 4.5, ..., 14.5 m/s; the last class is open.
SECTORS = 16
SECTOR_WIDTH_DEG = 360.0 / SECTORS
SPEED_EDGE_LOW_MS = 0.5
SPEED_CLASS_WIDTH_MS = 2.0
SPEED_CLASSES = 8
CALM_MS = 0.5


def wind_speed(u: Column, v: Column) -> Column:
    """Length of the wind vector."""
    return F.sqrt(u * u + v * v)


def wind_direction(u: Column, v: Column) -> Column:
    """Direction the wind blows from, in degrees: due north is 360, a zero vector 180."""
    return F.degrees(F.atan2(u, v)) + F.lit(180.0)


def rotate_to_earth(u: Column, v: Column, alpha: Column) -> tuple[Column, Column]:
    """Grid-relative components to earth-relative ones for a grid rotated by ``alpha`` radians."""
    ca, sa = F.cos(alpha), F.sin(alpha)
    return u * ca + v * sa, v * ca - u * sa


def sector(dir_deg: Column) -> Column:
    """Direction sector 0..15; sector 0 spans [348.75, 11.25) and 360 falls in it."""
    half = SECTOR_WIDTH_DEG / 2
    return F.pmod(F.floor((dir_deg + F.lit(half)) / F.lit(SECTOR_WIDTH_DEG)), F.lit(SECTORS)).cast("int")


def speed_class(speed_ms: Column) -> Column:
    """Speed class 0..7 from edges 0.5, 2.5, ..., 14.5 (left-closed, last class open);
    NULL below the lowest edge."""
    k = F.floor((speed_ms - F.lit(SPEED_EDGE_LOW_MS)) / F.lit(SPEED_CLASS_WIDTH_MS))
    return F.when(speed_ms >= F.lit(SPEED_EDGE_LOW_MS), F.least(k, F.lit(SPEED_CLASSES - 1)).cast("int"))


def wrap_signed_deg(d: Column) -> Column:
    """An angle difference wrapped into (-180, 180]."""
    w = F.pmod(d, F.lit(360.0))
    return F.when(w > 180.0, w - 360.0).otherwise(w)


def unit_vector_parts(dir_deg: Column) -> tuple[Column, Column]:
    """East and north parts of the unit vector pointing along ``dir_deg``."""
    r = F.radians(dir_deg)
    return F.sin(r), F.cos(r)


def mean_direction(mean_sin: Column, mean_cos: Column, min_length: float = 1e-9) -> Column:
    """Direction of a mean unit vector, rounded to nine decimals and wrapped to [0, 360);
    NULL when the mean vector is shorter than ``min_length`` (directions cancel)."""
    length = F.sqrt(mean_sin * mean_sin + mean_cos * mean_cos)
    angle = F.pmod(F.round(F.degrees(F.atan2(mean_sin, mean_cos)), 9), F.lit(360.0)) + F.lit(0.0)
    return F.when(length >= F.lit(min_length), angle)


def circular_mean_aggs(dir_col: str = "dir_deg", out: str = "dir_deg") -> list[Column]:
    """Aggregate expressions giving the unit-vector mean of a direction column.

    Splits into two plain averages so Spark combines them map-side before the shuffle.
    """
    s, c = unit_vector_parts(F.col(dir_col))
    return [F.avg(s).alias(f"_{out}_sin"), F.avg(c).alias(f"_{out}_cos")]


def finish_circular_mean(df, out: str = "dir_deg"):
    """Turn the two averages of :func:`circular_mean_aggs` into the mean direction column."""
    return df.withColumn(out, mean_direction(F.col(f"_{out}_sin"), F.col(f"_{out}_cos"))).drop(
        f"_{out}_sin", f"_{out}_cos"
    )
