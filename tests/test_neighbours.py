"""Observations checked against neighbours, and forecast ranges, on made-up series."""

import datetime as dt
import math
import random
import statistics
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vindkast.plans.forecast import forecast_range
from vindkast.plans.nearby import _reject_by_rounds, corrected_temperature_grid, neighbour_check
from vindkast.sources.grid import GRID_FIELDS

START = dt.datetime(2023, 12, 31, 12)


def check(rows, near):
    """The check for one time, round by round."""
    left, out, number = dict(rows), {}, 1
    while True:
        seen = {s: [left[o] for o in near[s] if o in left] for s in left}
        off = {s: round(abs(left[s] - statistics.median(v)), 9) for s, v in seen.items() if len(v) >= 2}
        bad = [s for s, x in off.items() if x > 3 and all(x >= off.get(o, 0) for o in near[s])]
        if not bad:
            return out | {s: ("accepted" if s in off else "unchecked", off.get(s), None) for s in left}
        for s in bad:
            out[s] = ("rejected", off[s], number)
            del left[s]
        number += 1


def test_neighbour_check_matches_plain_rounds(spark):
    draw = random.Random(5)
    # Sites on a line 8 km apart: neighbours are at most two places away.
    places = {f"s{n}": n for n in range(12)} | {"alone": 60}
    near = {s: [o for o, m in places.items() if o != s and abs(m - n) <= 2] for s, n in places.items()}
    rows, want = [], {}
    for h in range(40):
        ts = START + dt.timedelta(hours=h)
        here = {s: draw.choice([0.0, 0.5, 1.0, 4.0, 6.0, -9.0]) for s in places if draw.random() < 0.8}
        rows += [(s, 2.0, ts, 5.0 + d, 5.0) for s, d in here.items()]
        want |= {(s, 2.0, ts): r for s, r in check(here, near).items()}
    sites = [(s, 8 * n / 111.19, 9.0) for s, n in places.items()]
    got = neighbour_check(
        spark.createDataFrame(rows, "site string, height_m double, ts timestamp_ntz, obs_value double, model_value double"),
        spark.createDataFrame(sites, "site string, lat double, lon double"),
    ).collect()
    assert len(got) == len(want)
    assert {(r["site"], r["height_m"], r["ts"]): (r["status"], r["deviation"], r["round"]) for r in got} == want
    assert max(r["round"] or 0 for r in got) > 1


def test_neighbour_check_holds_no_table_of_site_pairs():
    """One hour of 6,000 made-up sites that are all neighbours: 36 million pairs, 6,000 rows."""
    size = 6000
    rows = pd.DataFrame({"site": [f"s{n}" for n in range(size)], "height_m": 2.0, "ts": START, "lat": 59.0, "lon": 9.0, "d": 0.0})
    rows.loc[7, "d"], rows.loc[8, "d"] = 5.0, -8.0
    tracemalloc.start()
    got = _reject_by_rounds(rows, 20.0, 3.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.loc[got["status"] == "rejected", ["site", "deviation", "round"]].values.tolist() == [["s7", 5.0, 2], ["s8", 8.0, 1]]
    assert (got["status"] != "rejected").sum() == size - 2
    assert peak < 100e6 < size * size * 8


def test_corrected_grid_matches_plain_formula(spark):
    """Sites and cells 5 km apart, over several tiles and two days, with a repeated error."""
    draw = random.Random(3)
    km = 360 / (2 * math.pi * 6371)
    hours = [START + dt.timedelta(hours=6 * h) for h in range(4)]
    cells = [(j, i, 5 * j * km, 5 * i * km) for j in range(7) for i in range(4)]
    sites = [(f"s{n}", draw.uniform(0, 20) * km, draw.uniform(0, 10) * km) for n in range(6)]
    errors = [(s, ts, draw.uniform(-3, 3)) for s, _, _ in sites for ts in hours if draw.random() < 0.7]
    errors.append(errors[0])
    grid = spark.createDataFrame([(ts, j, i, lat, lon, 280.0) for ts in hours for j, i, lat, lon in cells], "ts timestamp_ntz, j int, i int, lat double, lon double, t2_k double")
    for field in set(GRID_FIELDS) - set(grid.columns):
        grid = grid.withColumn(field, F.lit(0.0))
    got = corrected_temperature_grid(
        grid, spark.createDataFrame(errors, "site string, ts timestamp_ntz, error double"), spark.createDataFrame(sites, "site string, lat double, lon double")
    ).collect()
    assert len(got) == len(cells) * len(hours)
    place = {s: (lat, lon) for s, lat, lon in sites}
    for row in got:
        lat, lon = 5 * row["j"] * km, 5 * row["i"] * km
        near = [(math.dist(place[s], (lat, lon)) / km, e) for s, ts, e in errors if ts == row["ts"]]
        parts = [((100 - r * r) / (100 + r * r), e) for r, e in near if r < 10]
        shift = sum(w * e for w, e in parts) / sum(w for w, _ in parts) if parts else 0.0
        assert row["n_sites"] == len(parts)
        assert row["corrected_c"] == pytest.approx(6.85 - shift, abs=1e-4)


SERIES = "site string, product string, height_m double, ts timestamp_ntz, "


@pytest.mark.parametrize("product", ["temp", "wind_speed"])
def test_range_from_similar_earlier_hours(spark, product):
    """Across a new year, with many equally near hours and a missing model hour."""
    draw = random.Random(2)
    model = {START + dt.timedelta(hours=h): float(draw.randint(0, 2)) for h in range(60) if h != 30}
    seen = {t: draw.uniform(0, 3) for t in model}
    hour = dt.timedelta(hours=1)
    states = {t: (model[t - hour], m, model[t + hour]) for t, m in model.items() if t - hour in model and t + hour in model}

    def ranges(shift):
        frames = [
            spark.createDataFrame([("s", product, 10.0, t, v + by) for t, v in values.items()], SERIES + f"{name} double")
            for values, name, by in ((seen, "obs_value", 0.0), (model, "model_value", shift))
        ]
        return {r["ts"]: (r["model_value"], r["corrected"], r["low"], r["high"]) for r in forecast_range(*frames).collect()}

    want = {}
    for t, state in states.items():
        earlier = [e for e in states if e <= t - 6 * hour]
        nearest = sorted(earlier, key=lambda e: (sum((a - b) ** 2 for a, b in zip(state, states[e])), t - e))[:10]
        if len(nearest) == 10:
            values = [model[t] + seen[e] - model[e] for e in nearest]
            values = [max(v, 0.0) for v in values] if product == "wind_speed" else values
            want[t] = (model[t], statistics.median(values), min(values), max(values))
    got, shifted = ranges(0.0), ranges(4.0)
    assert want and set(got) == set(want) == set(shifted)
    for t, row in want.items():
        assert got[t] == pytest.approx(row)
        assert shifted[t] == pytest.approx((row[0] + 4.0, *row[1:]))
