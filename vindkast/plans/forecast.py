"""A corrected value and a likely range for each forecast, from similar earlier hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.plans.compare import SERIES, values_around
from vindkast.session import materialize

ANALOGS = 10
LEAD_HOURS = 6
STATE = {-1: "before", 0: "now", 1: "after"}
DISTANCES_AT_ONCE = 2_000_000


def _ranges(hours: pd.DataFrame, analogs: int, lead_hours: int) -> pd.DataFrame:
    """Forecast ranges for the hours marked ``asked``, from all hours of one series."""
    asked = hours[hours["asked"]]
    known = hours.sort_values("ts", ascending=False, ignore_index=True)
    error = (known["obs_value"] - known["model_value"]).to_numpy()
    latest = asked["ts"].to_numpy() - np.timedelta64(lead_hours, "h")
    found = [asked.head(0).assign(corrected=0.0, low=0.0, high=0.0)]
    size = max(1, DISTANCES_AT_ONCE // len(known))
    for at in range(0, len(asked) if len(known) >= analogs else 0, size):
        some = asked.iloc[at : at + size]
        far = sum((some[c].to_numpy()[:, None] - known[c].to_numpy()) ** 2 for c in STATE.values()).round(9)
        far[known["ts"].to_numpy() > latest[at : at + size, None]] = np.inf
        limit = np.partition(far, analogs - 1, axis=1)[:, analogs - 1]
        some, far, limit = some[np.isfinite(limit)], far[np.isfinite(limit)], limit[np.isfinite(limit)]
        # Hours at the limit may be more than needed: nearest first, then the later one.
        row, hour = np.nonzero(far <= limit[:, None])
        order = np.lexsort((hour, far[row, hour], row))
        row, hour = row[order], hour[order]
        chosen = hour[np.arange(len(row)) - np.searchsorted(row, row) < analogs].reshape(-1, analogs)
        values = some["model_value"].to_numpy()[:, None] + error[chosen]
        wind = (some["product"] == "wind_speed").to_numpy()[:, None]
        values = np.where(wind, np.maximum(values, 0), values)
        found.append(some.assign(corrected=np.median(values, axis=1), low=values.min(axis=1), high=values.max(axis=1)))
    return pd.concat(found)[[*SERIES, "ts", "model_value", "obs_value", "corrected", "low", "high"]]


def forecast_range(observed: DataFrame, modelled: DataFrame, analogs: int = ANALOGS, lead_hours: int = LEAD_HOURS) -> DataFrame:
    """Each model value with a correction and a range: ``site, product, height_m, ts, model_value,
    obs_value, corrected, low, high``.

    The model's errors in the ``analogs`` hours most like this one, judged by its values an hour
    before, now and an hour later, are added to its value; the result is their median, least and
    greatest. Only hours at least ``lead_hours`` earlier are used, so the range could have
    been given as a forecast. Hours with fewer such hours give no row; ties go to the later hour.

    A series is cut by calendar year. A task ranges one year and holds the series up to then,
    one narrow row per hour.
    """
    hours = materialize(observed.join(values_around(modelled, STATE), [*SERIES, "ts"]).withColumn("model_value", F.col("now")))
    years = hours.groupBy(*SERIES).agg(F.max(F.year("ts")).alias("last"))
    held = hours.join(years, SERIES).withColumn("year", F.explode(F.sequence(F.year("ts"), F.col("last"))))
    held = held.withColumn("asked", F.year("ts") == F.col("year")).drop("last")
    schema = (
        "site string, product string, height_m double, ts timestamp_ntz, model_value double, obs_value double, "
        "corrected double, low double, high double"
    )
    return materialize(held.groupBy(*SERIES, "year").applyInPandas(lambda pdf: _ranges(pdf, analogs, lead_hours), schema))
