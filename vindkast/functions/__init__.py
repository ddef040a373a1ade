"""Column-level functions: parsing, wind vectors, thermodynamics and labels."""

from vindkast.functions.text import (
    finite_double,
    leading_digits,
    parse_timestamp,
    parse_timestamp_any,
    split_signed,
    strip_leading,
)
from vindkast.functions.thermo import (
    bulk_richardson,
    calibrate,
    model_air_temperature_c,
    potential_temperature,
    pressure_at_height,
    safe_ratio,
    theta_at_height,
)
from vindkast.functions.wind import (
    mean_direction,
    rotate_to_earth,
    sector,
    speed_class,
    wind_direction,
    wind_speed,
    wrap_signed_deg,
)

__all__ = [
    "bulk_richardson",
    "calibrate",
    "finite_double",
    "leading_digits",
    "mean_direction",
    "model_air_temperature_c",
    "parse_timestamp",
    "parse_timestamp_any",
    "potential_temperature",
    "pressure_at_height",
    "rotate_to_earth",
    "safe_ratio",
    "sector",
    "speed_class",
    "split_signed",
    "strip_leading",
    "theta_at_height",
    "wind_direction",
    "wind_speed",
    "wrap_signed_deg",
]
