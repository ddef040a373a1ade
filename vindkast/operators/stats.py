"""Scores, regressions and distribution fits, all as distributed aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize


def error_aggs(model: str, obs: str, with_mae: bool = True) -> list[Column]:
    """n, bias (mean of model - observed), optional MAE, and RMSE."""
    d = F.col(model) - F.col(obs)
    out = [F.count("*").alias("n"), F.avg(d).alias("bias")]
    if with_mae:
        out.append(F.avg(F.abs(d)).alias("mae"))
    out.append(F.sqrt(F.avg(d * d)).alias("rmse"))
    return out


def pearson(x: str, y: str) -> Column:
    """Pearson correlation from population moments; NULL when either side is constant."""
    sx, sy = F.stddev_pop(F.col(x)), F.stddev_pop(F.col(y))
    return F.when((sx > 0) & (sy > 0), F.covar_pop(F.col(x), F.col(y)) / (sx * sy))


def agreement(pairs: DataFrame, keys: list[str], model: str = "model_value", obs: str = "obs_value") -> DataFrame:
    """Count, bias, MAE, RMSE and correlation of model against observation per key."""
    return pairs.groupBy(*keys).agg(*error_aggs(model, obs), pearson(model, obs).alias("corr"))


def least_squares(df: DataFrame, keys: list[str], x: str, y: str, min_n: int = 2) -> DataFrame:
    """Fit y = a + b x per key: ``n, a, b``; b (and a) NULL for constant x or n < min_n."""
    vx = F.var_pop(F.col(x))
    b = F.when((F.count("*") >= min_n) & (vx > 0), F.covar_pop(F.col(x), F.col(y)) / vx)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n"), b.alias("b"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
        .withColumn("a", F.when(F.col("b").isNotNull(), F.col("_my") - F.col("b") * F.col("_mx")))
        .drop("_mx", "_my")
    )


def weibull_fit(
    samples: DataFrame, keys: list[str], value: str = "x", min_n: int = 10, max_iter: int = 100, tol: float = 1e-12
) -> DataFrame:
    """Maximum-likelihood Weibull shape ``shape_k`` and scale ``scale_c`` per key.

    Newton's method on the profile score g(k) = S1/S0 - 1/k - mean(ln x), with
    S0 = sum x^k, S1 = sum x^k ln x, S2 = sum x^k ln^2 x, g'(k) = (S2 S0 - S1^2)/S0^2 + 1/k^2.
    Each step is one grouped aggregate over the samples joined to the current estimates
    (one small row per key), so the work stays distributed; the driver only sees the
    largest step size. The score grows with k, so each step also narrows the range that holds
    the solution, and a step that would leave it halves (or doubles) k's range instead. Samples
    must be positive. A group whose samples are all equal has no finite maximum-likelihood
    shape; it keeps its row with NULL shape and scale, and so does a group that has not
    converged after ``max_iter`` steps. Samples are divided by their group's largest value while
    fitting, so powers of them stay finite.
    """
    data = samples.select(*keys, F.col(value).alias("x")).where(F.col("x") > 0)
    base = (
        data.groupBy(*keys)
        .agg(F.count("*").alias("n"), F.avg(F.log("x")).alias("mlog"), F.stddev_pop(F.log("x")).alias("slog"), F.max("x").alias("top"))
        .where(F.col("n") >= min_n)
        .withColumn("mlog", F.col("mlog") - F.log("top"))
    )
    base = materialize(base)
    data = materialize(data.join(base.select(*keys, "top"), keys).withColumn("lx", F.log(F.col("x") / F.col("top"))).drop("top"))
    # Start from the log-moment estimate k = pi / (sqrt(6) * sd(ln x)).
    est = base.where(F.col("slog") > 0).select(
        *keys, "mlog", F.lit(0.0).alias("low"), F.lit(math.inf).alias("high"), (F.lit(1.2825498301618641) / F.col("slog")).alias("k")
    )
    for _ in range(max_iter):
        xk = F.exp(F.col("k") * F.col("lx"))
        sums = (
            data.join(est, keys)
            .groupBy(*keys, "mlog", "low", "high", "k")
            .agg(
                F.sum(xk).alias("s0"),
                F.sum(xk * F.col("lx")).alias("s1"),
                F.sum(xk * F.col("lx") * F.col("lx")).alias("s2"),
            )
        )
        g = F.col("s1") / F.col("s0") - F.lit(1.0) / F.col("k") - F.col("mlog")
        dg = (F.col("s2") * F.col("s0") - F.col("s1") * F.col("s1")) / (F.col("s0") * F.col("s0")) + F.lit(
            1.0
        ) / (F.col("k") * F.col("k"))
        newton = F.col("k") - g / dg
        low, high = F.when(g < 0, F.col("k")).otherwise(F.col("low")), F.when(g > 0, F.col("k")).otherwise(F.col("high"))
        middle = F.when(high < math.inf, (low + high) / 2).otherwise(low * 2)
        new_k = F.when((newton >= low) & (newton <= high), newton).otherwise(middle)
        nxt = sums.select(
            *keys, "mlog", low.alias("low"), high.alias("high"), new_k.alias("k"), F.abs(new_k - F.col("k")).alias("_d")
        )
        nxt = materialize(nxt)
        worst = nxt.agg(F.max(F.col("_d") / F.col("k"))).first()[0]
        est = nxt.withColumn("settled", F.col("_d") <= F.col("k") * 1e-9).drop("_d")
        if worst is None or worst < tol:
            break
    xk = F.exp(F.col("k") * F.col("lx"))
    if "settled" in est.columns:
        est = est.where("settled")
    scale = data.join(est, keys).groupBy(*keys, "k").agg(F.avg(xk).alias("m"))
    return base.select(*keys, "n", "top").join(scale, keys, "left").select(
        *keys,
        "n",
        F.col("k").alias("shape_k"),
        (F.col("top") * F.pow(F.col("m"), F.lit(1.0) / F.col("k"))).alias("scale_c"),
    )
