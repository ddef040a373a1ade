"""Time buckets, dense series and level pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the left-closed tumbling bucket of ``minutes`` holding ``ts`` (keeps TIMESTAMP_NTZ)."""
    return F.window(ts, f"{minutes} minutes").start


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, 60)


def mean_by_bucket(df: DataFrame, keys: list[str], minutes: int, cols: list[str], count_as: str | None = None) -> DataFrame:
    """Mean of each column per key and bucket, labelled by the bucket start as ``ts``.
    Missing values are skipped; buckets without rows do not appear."""
    aggs = [F.avg(c).alias(c) for c in cols]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    return df.groupBy(*keys, bucket_start(F.col("ts"), minutes).alias("ts")).agg(*aggs)


def dense_buckets(spans: DataFrame, keys: list[str], minutes: int, first: str = "first", last: str = "last") -> DataFrame:
    """Every bucket start from ``first`` to ``last`` (inclusive) per key, as ``ts``.

    Spans expand day by day first and then within each day, so no generated array holds
    more than one day of buckets however long a series runs.
    """
    day0 = F.to_timestamp_ntz(F.date_format(F.col(first), "yyyy-MM-dd"))
    days = spans.select(
        *keys,
        first,
        last,
        F.explode(F.sequence(day0, F.col(last), F.expr("INTERVAL 1 DAY"))).alias("_day"),
    )
    lo = F.greatest(F.col("_day"), F.col(first))
    hi = F.least(F.col("_day") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"), F.col(last))
    step = F.expr(f"make_dt_interval(0, 0, {int(minutes)}, 0)")
    return days.where(lo <= hi).select(*keys, F.explode(F.sequence(lo, hi, step)).alias("ts"))


def fill_between(df: DataFrame, keys: list[str], anchor: str, minutes: int) -> DataFrame:
    """Bucketed rows (one per key and bucket start ``ts``) from each key's first to its
    last bucket where ``anchor`` is not NULL, with every empty bucket in between added
    as a row of NULLs; rows outside that span drop.

    The input is read once: a window per key finds the span and each row's successor,
    and each row emits itself plus the empty buckets up to that successor. A key's rows
    are its buckets, not its raw readings, so the window holds one row per bucket.
    """
    values = [c for c in df.columns if c not in keys and c != "ts"]
    by_key = Window.partitionBy(*keys)
    anchored = F.when(F.col(anchor).isNotNull(), F.col("ts"))
    bounded = df.select(
        "*", F.min(anchored).over(by_key).alias("_first"), F.max(anchored).over(by_key).alias("_last")
    ).where((F.col("ts") >= F.col("_first")) & (F.col("ts") <= F.col("_last")))
    step = F.expr(f"make_dt_interval(0, 0, {int(minutes)}, 0)")
    nxt = F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts"))
    stepped = bounded.select(*keys, "ts", *values, nxt.alias("_next"))
    upto = F.coalesce(F.col("_next") - step, F.col("ts"))
    filled = stepped.select("*", F.explode(F.sequence(F.col("ts"), upto, step)).alias("_b"))
    own = F.col("_b") == F.col("ts")
    return filled.select(*keys, F.col("_b").alias("ts"), *[F.when(own, F.col(c)).alias(c) for c in values])


def pivot_heights(df: DataFrame, keys: list[str], heights: list[float], cols: dict[str, str]) -> DataFrame:
    """One column per measure and height, e.g. ``{"temp_c": "t"}`` gives ``t_10`` and ``t_30``.

    Written as conditional aggregates so the pivot needs no extra pass to find values.
    """
    aggs = []
    for src, short in cols.items():
        for h in heights:
            label = f"{short}_{int(h) if float(h).is_integer() else str(h).replace('.', '_')}"
            aggs.append(F.max(F.when(F.col("height_m") == F.lit(float(h)), F.col(src))).alias(label))
    return df.where(F.col("height_m").isin([float(h) for h in heights])).groupBy(*keys).agg(*aggs)
