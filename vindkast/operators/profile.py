"""Vertical profiles of model columns: level heights, destaggering and interpolation.

Profiles are arrays ordered bottom-up on each grid row, so every step is an array
expression evaluated inside the JVM; nothing leaves whole-stage code generation except
the higher-order lambdas, which run only on rows that survived the spatial filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vindkast.functions.thermo import GRAVITY, LAPSE_K_PER_M, model_air_temperature_c
from vindkast.functions.wind import rotate_to_earth


def level_heights(ph_pert: Column, ph_base: Column, terrain_m: Column) -> Column:
    """Height above ground of each mass level: mean of its two bounding geopotential
    heights (``(PH + PHB) / g``) less the terrain height."""
    geo = F.zip_with(ph_pert, ph_base, lambda a, b: a + b)
    n = F.size(geo) - 1
    lower = F.slice(geo, 1, n)
    upper = F.slice(geo, 2, n)
    return F.zip_with(lower, upper, lambda a, b: (a + b) / F.lit(2.0 * GRAVITY) - terrain_m)


def level_temperatures(theta_pert: Column, p_pert: Column, p_base: Column) -> Column:
    """Air temperature (Celsius) on each level."""
    return F.transform(
        theta_pert, lambda t, k: model_air_temperature_c(t, F.get(p_pert, k), F.get(p_base, k))
    )


def destagger(lo_face: Column, hi_face: Column) -> Column:
    """Cell-centre values from the two faces of the cell."""
    return F.zip_with(lo_face, hi_face, lambda a, b: (a + b) / F.lit(2.0))


def earth_relative_profiles(
    u_west: Column, u_east: Column, v_south: Column, v_north: Column, alpha: Column
) -> tuple[Column, Column]:
    """Earth-relative u and v on each level from grid-relative face winds."""
    u = destagger(u_west, u_east)
    v = destagger(v_south, v_north)
    ca, sa = F.cos(alpha), F.sin(alpha)
    ue = F.zip_with(u, v, lambda a, b: a * ca + b * sa)
    ve = F.zip_with(u, v, lambda a, b: b * ca - a * sa)
    return ue, ve


def interp_to_height(z: Column, values: Column, h: Column, lapse: float = 0.0) -> Column:
    """Value of a profile at height ``h``, linear in height between bracketing levels.

    On a level it is that level's value; below the lowest level it is the lowest value
    plus ``lapse`` per metre of depth (0.0065 K/m for temperature, 0 for wind); above the
    top level it is NULL.
    """
    k = F.size(F.filter(z, lambda x: x <= h))
    z_lo, z_hi = F.get(z, k - 1), F.get(z, k)
    v_lo, v_hi = F.get(values, k - 1), F.get(values, k)
    below = F.get(values, 0) + F.lit(lapse) * (F.get(z, 0) - h)
    between = v_lo + (v_hi - v_lo) * (h - z_lo) / (z_hi - z_lo)
    return (
        F.when(k == 0, below)
        .when(z_lo == h, v_lo)
        .when(k >= F.size(z), F.lit(None).cast("double"))
        .otherwise(between)
    )


def temperature_at(z: Column, temps: Column, h: Column) -> Column:
    return interp_to_height(z, temps, h, LAPSE_K_PER_M)


def surface_wind(u10: Column, v10: Column, alpha: Column) -> tuple[Column, Column]:
    """Earth-relative 10 m wind components."""
    return rotate_to_earth(u10, v10, alpha)
