"""Quality rules and record selection for observation series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plausible raw thermometer range (degrees Celsius, both bounds exclusive) and the
# anemometer speed cap (m/s, exclusive) used for mast data.
TEMP_MIN_C = -17.0
TEMP_MAX_C = 40.0
SPEED_CAP_MS = 15.0


def temp_in_range(t: Column, lo: float = TEMP_MIN_C, hi: float = TEMP_MAX_C) -> Column:
    return (t > F.lit(lo)) & (t < F.lit(hi))


def speed_below_cap(s: Column, hi: float = SPEED_CAP_MS) -> Column:
    return s < F.lit(hi)


def qc_temperature(df: DataFrame, col: str = "temp_c", lo: float = TEMP_MIN_C, hi: float = TEMP_MAX_C) -> DataFrame:
    """Keep raw readings with lo < t < hi."""
    return df.where(temp_in_range(F.col(col), lo, hi))


def qc_speed(df: DataFrame, col: str = "speed_ms", hi: float = SPEED_CAP_MS) -> DataFrame:
    """Keep readings below the speed cap; there is no lower bound and NULL drops."""
    return df.where(speed_below_cap(F.col(col), hi))


def drop_calm(df: DataFrame, col: str = "speed_ms", calm: float = 0.5) -> DataFrame:
    """Keep speeds strictly above ``calm``."""
    return df.where(F.col(col) > F.lit(calm))


def drop_repeats(df: DataFrame, record: list[str]) -> DataFrame:
    """Identical records count once (bag to set over the listed fields)."""
    return df.dropDuplicates(record).select(*record)


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def time_slice(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Rows with start <= ts <= end; either bound may be None."""
    c = F.col(col)
    if start is not None:
        df = df.where(c >= _ntz(start))
    if end is not None:
        df = df.where(c <= _ntz(end))
    return df


def _ntz(v) -> Column:
    text = v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)
    return F.lit(text).cast("timestamp_ntz")


def in_first_ten_minutes(ts: Column) -> Column:
    """True for readings whose 10-minute bucket starts on the hour.

    Filtering readings like this before averaging gives exactly the buckets that start
    at minute 0, without computing the other five buckets of each hour.
    """
    return F.minute(ts) < 10


def latest_record(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the one row that sorts last by ``order`` (e.g. the newest export).

    A max over a struct whose leading fields are the ordering columns picks the winner
    in one hash aggregate, combined map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    lead = order + [c for c in rest if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in lead])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
