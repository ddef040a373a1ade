"""Areas of stable air and paths of air, against plain walks over made-up grids."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from vindkast import jobs

START = dt.datetime(2024, 3, 4, 20)
HOUR = dt.timedelta(hours=1)


def areas_of(cells):
    """Connected sets of ``(ts, j, i)`` by a plain search."""
    left, found = set(cells), []
    while left:
        area, todo = set(), [left.pop()]
        while todo:
            ts, j, i = cell = todo.pop()
            area.add(cell)
            around = {(ts, j + 1, i), (ts, j - 1, i), (ts, j, i + 1), (ts, j, i - 1), (ts + HOUR, j, i), (ts - HOUR, j, i)}
            todo += around & left
            left -= around
        found.append(area)
    return found


def km(lat1, lon1, lat2, lon2):
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(a))


def walk(lat, lon, start, cells, winds, steps, max_km):
    """One path, looking at every cell in every step."""
    lat, lon = math.radians(lat), math.radians(lon)
    for n in range(steps + 1):
        if n == steps:
            return n, lat, lon, "complete"
        far, j, i = min((km(lat, lon, math.radians(a), math.radians(o)), j, i) for j, i, a, o in cells)
        if far > max_km:
            return n, lat, lon, "off_grid"
        hour = (start - (n + 1) * dt.timedelta(minutes=10)).replace(minute=0)
        if (hour, j, i) not in winds:
            return n, lat, lon, "no_wind"
        ue, ve = winds[hour, j, i]
        lat, lon = lat - ve * 600 / 6371000, lon - ue * 600 / (6371000 * math.cos(lat))


def test_origin_job_covers_every_site_and_time(spark, small_dir):
    got = jobs.air_origin(spark, small_dir)
    grid = jobs.Workspace(spark, small_dir).grid
    assert got.columns == ["site", "ts", "steps", "lat", "lon", "ended"]
    want = jobs.Workspace(spark, small_dir).sites.count() * grid.select("ts").distinct().count()
    assert got.count() == got.select("site", "ts").distinct().count() == want
    first = grid.agg(F.min("ts")).first()[0]
    assert {r["ended"] for r in got.where(F.col("ts") == F.lit(first)).collect()} == {"no_wind"}
