"""Comparing runs, time shifts, neighbours and period bounds, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import log_df, sensors_df
from vindkast.plans import nearby, stability
from vindkast.sources.mast_log import parse_mast_log

T0 = dt.datetime(2024, 3, 4)
KEYS = "site string, product string, height_m double, ts timestamp_ntz, "


def series(spark, values, name, first=0):
    rows = [("s", "temp", 2.0, T0 + dt.timedelta(hours=first + n), v) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, KEYS + f"{name} double")


def test_holes_take_the_best_neighbour(spark):
    sites = spark.createDataFrame([("a", 60.0, 10.0), ("b", 60.05, 10.0), ("far", 62.0, 10.0)], "site string, lat double, lon double")
    rows = [("a", T0 + dt.timedelta(hours=h), 2.0 * h + 1) for h in range(16) if h not in (5, 9)]
    rows += [(s, T0 + dt.timedelta(hours=h), float(h)) for s in ("b", "far") for h in range(16) if not (s == "b" and h == 9)]
    got = nearby.gap_filled_temperature(spark.createDataFrame(rows, "site string, ts timestamp_ntz, temp_c double"), sites)
    got = {(r["site"], r["ts"].hour): (r["temp_c"], r["donor"]) for r in got.collect()}
    assert got["a", 5] == (pytest.approx(11.0), "b")
    assert got["a", 9] == got["b", 9] == (None, None)
    assert got["a", 4] == (9.0, None) and len(got) == 48


def test_period_bounds_are_inclusive(spark):
    lines = [f"2018-01-10 0{h}:00:00, {s}+{v}.00+090.0-5.00-{v}.00+0.00+0" for h in range(1, 5) for s, v in (("a", 1), ("b", 3))]
    temps, winds, _ = parse_mast_log(log_df(spark, lines))
    profile = stability.stability_profile(temps, winds, sensors_df(spark), "2018-01-10 02:00:00", "2018-01-10 03:00:00")
    assert [r[0].hour for r in profile.select("ts").orderBy(F.col("ts")).collect()] == [2, 3]
