"""Thermodynamic formulas as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN = 273.15
GRAVITY = 9.81
# Constants of the stability series: surface pressure (Pa), scale height (m) and the
# gas constant over specific heat of dry air, R / cp = 287 / 1004.
P0_PA = 101300.0
SCALE_HEIGHT_M = 8000.0
R_OVER_CP = 287.0 / 1004.0
# Model potential temperature is stored relative to 300 K with reference pressure 1000 hPa.
MODEL_THETA_BASE_K = 300.0
MODEL_P_REF_PA = 100000.0
MODEL_KAPPA = 2.0 / 7.0
# Temperature lapse rate used below the lowest model level (K per metre).
LAPSE_K_PER_M = 0.0065


def calibrate(t: Column, slope: Column, offset: Column) -> Column:
    """Sensor calibration: true value = t - (slope * t + offset)."""
    return t - (slope * t + offset)


def pressure_at_height(z_m: Column | float) -> Column:
    """Barometric pressure at height ``z_m`` for the standard exponential atmosphere."""
    return F.lit(P0_PA) * F.exp(-F.lit(z_m) / F.lit(SCALE_HEIGHT_M))


def potential_temperature(t_c: Column, p_pa: Column) -> Column:
    """Potential temperature in kelvin of air at ``t_c`` degrees Celsius and pressure ``p_pa``."""
    return (t_c + F.lit(KELVIN)) * F.pow(F.lit(P0_PA) / p_pa, F.lit(R_OVER_CP))


def theta_at_height(t_c: Column, z_m: float) -> Column:
    """Potential temperature of a reading at height ``z_m`` metres."""
    return potential_temperature(t_c, pressure_at_height(float(z_m)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or the denominator is zero."""
    return F.when(den != 0, num / den)


def bulk_richardson(theta_lo: Column, theta_hi: Column, shear_sq: Column, dz_m: float) -> Column:
    """Bulk Richardson number g * dtheta * dz / (theta_lo * shear^2); NULL for zero shear."""
    return safe_ratio(F.lit(GRAVITY) * (theta_hi - theta_lo) * F.lit(dz_m), theta_lo * shear_sq)


def model_air_temperature_c(theta_pert: Column, p_pert: Column, p_base: Column) -> Column:
    """Air temperature in Celsius on one model level from the level's fields."""
    p = p_pert + p_base
    return (theta_pert + F.lit(MODEL_THETA_BASE_K)) * F.pow(p / F.lit(MODEL_P_REF_PA), F.lit(MODEL_KAPPA)) - F.lit(
        KELVIN
    )
