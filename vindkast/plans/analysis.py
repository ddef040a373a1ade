"""Analyses over verification pairs: scores, breakdowns, corrections and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vindkast.functions.wind import sector
from vindkast.operators.stats import agreement, error_aggs, least_squares, weibull_fit
from vindkast.plans.stability import stability_class
from vindkast.plans.verify import centre_box

APPROX_ACCURACY = 10000


def agreement_stats(pairs: DataFrame) -> DataFrame:
    """n, bias, MAE, RMSE and correlation per site, product, grid box and height."""
    return agreement(pairs, ["site", "product", "gridbox", "height_m"])


def diurnal_bias(pairs: DataFrame) -> DataFrame:
    """Centre-box error by hour of day."""
    p = centre_box(pairs).withColumn("hour_of_day", F.hour("ts"))
    return p.groupBy("site", "product", "height_m", "hour_of_day").agg(
        *error_aggs("model_value", "obs_value", with_mae=False)
    )


def best_gridbox(stats: DataFrame, offsets: DataFrame) -> DataFrame:
    """The box with the least RMSE per site, product and height, against the centre box."""
    order = offsets.select("site", "gridbox", "box_order")
    s = stats.join(order, ["site", "gridbox"], "left")
    keys = ["site", "product", "height_m"]
    best = s.where(F.col("rmse").isNotNull()).groupBy(*keys).agg(
        F.min(F.struct("rmse", "box_order", "gridbox")).alias("b")
    )
    centre = s.where(F.col("gridbox") == F.col("site")).select(*keys, F.col("rmse").alias("centre_rmse"))
    out = best.join(centre, keys, "left").select(
        *keys,
        F.col("b.gridbox").alias("best_gridbox"),
        F.col("b.rmse").alias("best_rmse"),
        "centre_rmse",
    )
    gain = F.greatest(F.col("centre_rmse") - F.col("best_rmse"), F.lit(0.0))
    return out.withColumn("gain", F.when(F.col("centre_rmse").isNotNull(), gain))


def approx_error_quantiles(pairs: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of centre-box error (mergeable sketches)."""
    d = F.col("model_value") - F.col("obs_value")
    q = F.percentile_approx(d, [0.05, 0.5, 0.95], accuracy)
    agg = centre_box(pairs).groupBy("site", "product", "height_m").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("site", "product", "height_m", "n", *[F.col("q")[k].alias(n) for k, n in enumerate(("q05", "q50", "q95"))])


def approx_percentiles(values: DataFrame, keys: list[str], col: str, probs: dict[str, float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    names = list(probs)
    q = F.percentile_approx(F.col(col), [probs[n] for n in names], accuracy)
    agg = values.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(*keys, "n", *[F.col("q")[k].alias(n) for k, n in enumerate(names)])


def daily_summary(temp_pairs: DataFrame) -> DataFrame:
    """Daily min, max and mean of observed and modelled 2 m temperature, centre box."""
    p = centre_box(temp_pairs).where(F.col("height_m") == 2.0).withColumn("day", F.to_date("ts"))
    return p.groupBy("site", "day").agg(
        F.count("*").alias("n"),
        F.min("obs_value").alias("obs_min"),
        F.max("obs_value").alias("obs_max"),
        F.avg("obs_value").alias("obs_mean"),
        F.min("model_value").alias("model_min"),
        F.max("model_value").alias("model_max"),
        F.avg("model_value").alias("model_mean"),
    )


def calm_frequency(wind_pairs: DataFrame, calm: float = 0.5) -> DataFrame:
    """Share of calm hours observed and modelled, centre box."""
    p = centre_box(wind_pairs)
    return p.groupBy("site", "height_m").agg(
        F.count("*").alias("n"),
        F.avg((F.col("obs_value") <= calm).cast("double")).alias("obs_calm_share"),
        F.avg((F.col("model_value") <= calm).cast("double")).alias("model_calm_share"),
    )


def mos_correction(pairs: DataFrame, non_negative: bool = False) -> DataFrame:
    """Linear correction obs = a + b * model learnt on each site and height's earlier
    half of pair times and scored on the later half (midpoint included)."""
    p = centre_box(pairs).select("site", "height_m", "ts", "obs_value", "model_value")
    keys = ["site", "height_m"]
    span = p.groupBy(*keys).agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    half = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1"))
    p = p.join(span, keys).withColumn(
        "_train", F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("ts")) * 2 < half
    )
    fit = least_squares(p.where(F.col("_train")), keys, "model_value", "obs_value", min_n=3).withColumnRenamed(
        "n", "n_train"
    )
    corrected = F.col("a") + F.col("b") * F.col("model_value")
    if non_negative:
        # greatest() skips nulls, and a site without a fit has no corrected value.
        corrected = F.when(F.col("b").isNotNull(), F.greatest(corrected, F.lit(0.0)))
    test = p.where(~F.col("_train")).join(fit.select(*keys, "a", "b"), keys, "left")
    scored = test.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("model_value") - F.col("obs_value"), 2))).alias("raw_rmse"),
        F.sqrt(F.avg(F.pow(corrected - F.col("obs_value"), 2))).alias("corrected_rmse"),
    )
    out = span.select(*keys).join(fit, keys, "left").join(scored, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        "a",
        "b",
        "raw_rmse",
        "corrected_rmse",
    )


def sensor_drift_trend(temp_pairs: DataFrame) -> DataFrame:
    """Least-squares trend per day of the daily mean observed-minus-model residual."""
    p = centre_box(temp_pairs).withColumn("day", F.to_date("ts"))
    daily = p.groupBy("site", "height_m", "day").agg(F.avg(F.col("obs_value") - F.col("model_value")).alias("r"))
    first = F.min("day").over(Window.partitionBy("site", "height_m"))
    daily = daily.withColumn("x", F.datediff(F.col("day"), first).cast("double"))
    fit = least_squares(daily, ["site", "height_m"], "x", "r", min_n=2)
    means = daily.groupBy("site", "height_m").agg(F.avg("r").alias("_mr"))
    return fit.join(means, ["site", "height_m"]).select(
        "site",
        "height_m",
        F.col("n").alias("n_days"),
        F.col("b").alias("slope_per_day"),
        F.coalesce(F.col("a"), F.col("_mr")).alias("intercept"),
    )


def weibull_wind_fit(wind_pairs: DataFrame, min_n: int = 10) -> DataFrame:
    """Weibull shape and scale of observed and modelled centre-box speeds per site and height."""
    p = centre_box(wind_pairs)
    samples = p.select("site", "height_m", F.lit("obs").alias("source"), F.col("obs_value").alias("x")).unionByName(
        p.select("site", "height_m", F.lit("model").alias("source"), F.col("model_value").alias("x"))
    )
    return weibull_fit(samples, ["site", "height_m", "source"], "x", min_n=min_n)


def error_by_stability(mast_pairs: DataFrame, richardson: DataFrame) -> DataFrame:
    """Centre-box error of mast pairs by stability class of the hour."""
    p = centre_box(mast_pairs).join(richardson.select("site", "ts", "ri_vector"), ["site", "ts"], "left")
    p = p.withColumn("stability", stability_class(F.col("ri_vector")))
    return p.groupBy("site", "product", "height_m", "stability").agg(
        *error_aggs("model_value", "obs_value", with_mae=False)
    )


def bias_by_wind_sector(temp_pairs: DataFrame, lower_wind_10min: DataFrame) -> DataFrame:
    """Centre-box mast temperature error by the observed lower-level wind direction sector."""
    wind = lower_wind_10min.where(F.col("dir_deg").isNotNull()).select(
        "site", "ts", sector(F.col("dir_deg")).alias("sector")
    )
    p = centre_box(temp_pairs).join(wind, ["site", "ts"])
    return p.groupBy("site", "height_m", "sector").agg(*error_aggs("model_value", "obs_value", with_mae=False))


def inversion_frequency(obs_means: DataFrame, model_temp: DataFrame, low: float = 2.0, high: float = 30.0) -> DataFrame:
    """Per mast and day, hours with the upper height warmer than the lower one, observed and modelled."""
    o = obs_means.where(F.col("height_m").isin(low, high)).groupBy("site", "ts").agg(
        F.max(F.when(F.col("height_m") == low, F.col("temp_c"))).alias("o_lo"),
        F.max(F.when(F.col("height_m") == high, F.col("temp_c"))).alias("o_hi"),
    )
    m = (
        model_temp.where((F.col("gridbox") == F.col("site")) & F.col("height_m").isin(low, high))
        .groupBy("site", "ts")
        .agg(
            F.max(F.when(F.col("height_m") == low, F.col("temp_c"))).alias("m_lo"),
            F.max(F.when(F.col("height_m") == high, F.col("temp_c"))).alias("m_hi"),
        )
    )
    h = o.join(m, ["site", "ts"]).dropna(subset=["o_lo", "o_hi", "m_lo", "m_hi"]).withColumn("day", F.to_date("ts"))
    return h.groupBy("site", "day").agg(
        F.count("*").alias("n_hours"),
        F.sum((F.col("o_hi") > F.col("o_lo")).cast("long")).alias("obs_inversions"),
        F.sum((F.col("m_hi") > F.col("m_lo")).cast("long")).alias("model_inversions"),
    )


def adjacent_layers(sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Pairs of adjacent thermometer heights of each mast: ``site, lower_m, upper_m``."""
    masts = sites.where(F.col("kind") == "mast").select("site")
    h = sensors.where(F.col("kind") == "temp").select("site", "height_m").distinct().join(masts, "site")
    nxt = F.lead("height_m").over(Window.partitionBy("site").orderBy("height_m"))
    return h.select("site", F.col("height_m").alias("lower_m"), nxt.alias("upper_m")).where(F.col("upper_m").isNotNull())


def lapse_rate_comparison(obs_means: DataFrame, model_temp: DataFrame, layers: DataFrame) -> DataFrame:
    """Observed against modelled temperature gradient (K/m) per mast layer."""
    o = obs_means.where(F.col("temp_c").isNotNull()).select("site", "height_m", "ts", F.col("temp_c").alias("o"))
    m = model_temp.where((F.col("gridbox") == F.col("site")) & F.col("temp_c").isNotNull()).select(
        "site", "height_m", "ts", F.col("temp_c").alias("m")
    )
    both = o.join(m, ["site", "height_m", "ts"])
    lo = both.select("site", "ts", F.col("height_m").alias("lower_m"), F.col("o").alias("o_lo"), F.col("m").alias("m_lo"))
    hi = both.select("site", "ts", F.col("height_m").alias("upper_m"), F.col("o").alias("o_hi"), F.col("m").alias("m_hi"))
    j = layers.join(lo, ["site", "lower_m"]).join(hi, ["site", "upper_m", "ts"])
    dz = F.col("upper_m") - F.col("lower_m")
    g = j.select(
        "site",
        "lower_m",
        "upper_m",
        ((F.col("o_hi") - F.col("o_lo")) / dz).alias("og"),
        ((F.col("m_hi") - F.col("m_lo")) / dz).alias("mg"),
    )
    out = g.groupBy("site", "lower_m", "upper_m").agg(
        F.count("*").alias("n"), F.avg("og").alias("obs_gradient"), F.avg("mg").alias("model_gradient")
    )
    return out.withColumn("bias", F.col("model_gradient") - F.col("obs_gradient"))


def neighbour_spread(model_temp: DataFrame) -> DataFrame:
    """Spread of model temperature across a site's boxes per time and height."""
    t = model_temp.where(F.col("temp_c").isNotNull())
    return t.groupBy("site", "ts", "height_m").agg(
        F.count("*").alias("n_boxes"), (F.max("temp_c") - F.min("temp_c")).alias("spread_c")
    )


def direction_error(obs_dirs: DataFrame, model_wind: DataFrame) -> DataFrame:
    """Model minus observed wind direction wrapped into (-180, 180]."""
    from vindkast.functions.wind import wrap_signed_deg

    o = obs_dirs.where(F.col("dir_deg").isNotNull()).select("site", "height_m", "ts", F.col("dir_deg").alias("obs_dir_deg"))
    m = model_wind.where(F.col("dir_deg").isNotNull()).select(
        "site", "gridbox", "height_m", "ts", F.col("dir_deg").alias("model_dir_deg")
    )
    d = wrap_signed_deg(F.col("model_dir_deg") - F.col("obs_dir_deg"))
    return (
        m.join(o, ["site", "height_m", "ts"])
        .select("site", "gridbox", "height_m", "ts", "obs_dir_deg", "model_dir_deg", d.alias("diff_deg"))
        .withColumn("abs_diff_deg", F.abs(F.col("diff_deg")))
    )
