"""Hourly mast profiles, potential temperature and bulk Richardson numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vindkast.functions.thermo import bulk_richardson, theta_at_height
from vindkast.operators.timeseries import fill_between, hour_start, pivot_heights
from vindkast.plans.observations import mast_temperature_readings, mast_wind_readings

LOWER_M = 10.0
UPPER_M = 30.0
STABLE_FROM = 0.25
_MEASURES = ["temp_c", "speed_ms", "u_ms", "v_ms"]


def stability_class(ri: F.Column) -> F.Column:
    return (
        F.when(ri.isNull(), F.lit("unknown"))
        .when(ri < 0, F.lit("unstable"))
        .when(ri < STABLE_FROM, F.lit("neutral"))
        .otherwise(F.lit("stable"))
    )


def _long(temps: DataFrame, winds: DataFrame) -> DataFrame:
    t = temps.select("site", "height_m", "ts", "temp_c", *[F.lit(None).cast("double").alias(c) for c in _MEASURES[1:]])
    w = winds.select("site", "height_m", "ts", F.lit(None).cast("double").alias("temp_c"), *_MEASURES[1:])
    return t.unionByName(w)


def hourly_means(temp_readings: DataFrame, wind_readings: DataFrame) -> DataFrame:
    """Full-hour means of raw readings per site and height: ``site, height_m, ts,
    temp_c, speed_ms, u_ms, v_ms``; a measure without readings is NULL."""
    return (
        _long(temp_readings, wind_readings)
        .groupBy("site", "height_m", hour_start(F.col("ts")).alias("ts"))
        .agg(*[F.avg(c).alias(c) for c in _MEASURES])
    )


def wind_profile_pivot(means: DataFrame, lower: float = LOWER_M, upper: float = UPPER_M) -> DataFrame:
    """One row per site and hour with temperature, speed, u and v at two heights side by side."""
    wide = pivot_heights(
        means, ["site", "ts"], [lower, upper], {"temp_c": "t", "speed_ms": "s", "u_ms": "u", "v_ms": "v"}
    )
    lo, hi = _tag(lower), _tag(upper)
    cols = [f"{m}_{h}" for m in ("t", "s", "u", "v") for h in (lo, hi)]
    return wide.where(F.greatest(*[F.col(c).isNotNull() for c in cols])).select("site", "ts", *cols)


def _tag(h: float) -> str:
    return str(int(h)) if float(h).is_integer() else str(h).replace(".", "_")


def stability_profile(
    temps: DataFrame,
    winds: DataFrame,
    sensors: DataFrame,
    start=None,
    end=None,
    unsigned: bool = False,
    calibrated: bool = False,
) -> DataFrame:
    """Dense hourly wide profile per site from its first to its last hour with lower-level
    wind: ``site, ts, t_10, t_30, s_10, s_30, u_10, u_30, v_10, v_30``.

    Temperatures are uncalibrated by default; ``start`` and ``end`` bound wind readings only.
    """
    t = mast_temperature_readings(temps, sensors, calibrated=calibrated).where(F.col("height_m").isin(LOWER_M, UPPER_M))
    w = mast_wind_readings(winds, sensors, unsigned=unsigned, start=start, end=end).where(
        F.col("height_m").isin(LOWER_M, UPPER_M)
    )
    wide = wind_profile_pivot(hourly_means(t, w))
    return fill_between(wide, ["site"], f"s_{_tag(LOWER_M)}", 60)


def with_theta(profile: DataFrame) -> DataFrame:
    lo, hi = _tag(LOWER_M), _tag(UPPER_M)
    return profile.withColumn("theta_10_k", theta_at_height(F.col(f"t_{lo}"), LOWER_M)).withColumn(
        "theta_30_k", theta_at_height(F.col(f"t_{hi}"), UPPER_M)
    )


def with_richardson(profile: DataFrame) -> DataFrame:
    """The profile with ``ri_speed`` and ``ri_vector``."""
    p = with_theta(profile)
    dz = UPPER_M - LOWER_M
    ds = F.col("s_30") - F.col("s_10")
    du = F.col("u_30") - F.col("u_10")
    dv = F.col("v_30") - F.col("v_10")
    return p.select(
        "*",
        bulk_richardson(F.col("theta_10_k"), F.col("theta_30_k"), ds * ds, dz).alias("ri_speed"),
        bulk_richardson(F.col("theta_10_k"), F.col("theta_30_k"), du * du + dv * dv, dz).alias("ri_vector"),
    )


def richardson_series(profile: DataFrame) -> DataFrame:
    """Bulk Richardson numbers from speed shear and from vector shear: ``site, ts, ri_speed, ri_vector``."""
    return with_richardson(profile).select("site", "ts", "ri_speed", "ri_vector")


def calibrated_stability(plain: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Richardson numbers from uncalibrated and calibrated temperatures side by side, and
    whether calibration moves the hour into another stability class. Both inputs are
    Richardson series of the same hours."""
    both = plain.join(
        calibrated.select("site", "ts", F.col("ri_speed").alias("cal_ri_speed"), F.col("ri_vector").alias("cal_ri_vector")),
        ["site", "ts"],
    )
    known = F.col("ri_vector").isNotNull() & F.col("cal_ri_vector").isNotNull()
    differs = stability_class(F.col("ri_vector")) != stability_class(F.col("cal_ri_vector"))
    return both.withColumn("class_changed", F.when(known, differs))


def model_profile(model_temp: DataFrame, model_wind: DataFrame) -> DataFrame:
    """The model's wide profile at each site's centre box, in the layout of
    ``stability_profile``; wind components come from speed and direction."""
    t = model_temp.where(F.col("gridbox") == F.col("site"))
    w = model_wind.where(F.col("gridbox") == F.col("site"))
    towards = F.radians("dir_deg")
    w = w.withColumn("u_ms", -F.col("speed_ms") * F.sin(towards)).withColumn("v_ms", -F.col("speed_ms") * F.cos(towards))
    return wind_profile_pivot(_long(t, w))


def stability_verification(observed: DataFrame, modelled: DataFrame) -> DataFrame:
    """Hours per observed and modelled stability class of each mast, and their share of the
    hours of that observed class; both inputs are Richardson series."""
    ri = observed.select("site", "ts", F.col("ri_vector").alias("o")).join(
        modelled.select("site", "ts", F.col("ri_vector").alias("m")), ["site", "ts"]
    )
    n = (
        ri.dropna(subset=["o", "m"])
        .groupBy("site", stability_class(F.col("o")).alias("obs_class"), stability_class(F.col("m")).alias("model_class"))
        .agg(F.count("*").alias("n"))
    )
    return n.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("site", "obs_class")))


def stable_episodes(profile: DataFrame, modelled: DataFrame) -> DataFrame:
    """Runs of consecutive hours of stable air at each mast: first and last hour, length, mean
    wind speed at the lower height, and how many of the hours the model has stable too.

    ``profile`` is an observed hourly profile, ``modelled`` a Richardson series. Hours that
    follow each other have the same distance to their rank among the site's stable hours.
    """
    stable = with_richardson(profile).where(F.col("ri_vector") >= STABLE_FROM)
    hours = stable.select("site", "ts", F.col(f"s_{_tag(LOWER_M)}").alias("speed"))
    also = modelled.where(F.col("ri_vector") >= STABLE_FROM).select("site", "ts", F.lit(1).alias("model"))
    rank = F.row_number().over(Window.partitionBy("site").orderBy("ts"))
    runs = hours.join(also, ["site", "ts"], "left").withColumn("rank", rank)
    runs = runs.withColumn("run", F.col("ts") - F.expr("make_dt_interval(0, rank, 0, 0)"))
    return runs.groupBy("site", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("hours"),
        F.avg("speed").alias("mean_speed_ms"),
        F.count("model").alias("model_hours"),
    ).drop("run")


def theta_wind_series(profile: DataFrame) -> DataFrame:
    """Potential temperature at both heights and the lower wind components per site and hour."""
    return with_theta(profile).select(
        "site", "ts", "theta_10_k", "theta_30_k", F.col("u_10").alias("u_10_ms"), F.col("v_10").alias("v_10_ms")
    )


def dense_hourly_temperature(means: DataFrame) -> DataFrame:
    """Every hour between each series' first and last hourly temperature, NULL where empty."""
    t = means.where(F.col("temp_c").isNotNull()).select("site", "height_m", "ts", "temp_c")
    return fill_between(t, ["site", "height_m"], "temp_c", 60)


def shear_exponent(wide: DataFrame) -> DataFrame:
    """Power-law shear exponent between the two heights for hours with both speeds positive."""
    lo, hi = _tag(LOWER_M), _tag(UPPER_M)
    s1, s2 = F.col(f"s_{lo}"), F.col(f"s_{hi}")
    import math

    return wide.where((s1 > 0) & (s2 > 0)).select(
        "site", "ts", (F.log(s2 / s1) / F.lit(math.log(UPPER_M / LOWER_M))).alias("alpha")
    )
