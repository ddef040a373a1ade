"""Every line of a raw feed lands exactly once: in its typed table or in its quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from vindkast import jobs
from vindkast.sources.feeds import classify_station_obs, classify_station_wind, rejected

FEEDS = [
    ("mast_wind", jobs.ingest_mast_wind_feed, jobs.mast_wind_feed_rejects, ["site", "file_name", "line_no"]),
    ("station_obs", jobs.ingest_station_obs, jobs.station_obs_rejects, ["file_name", "line_no"]),
    ("station_wind", jobs.ingest_station_wind, jobs.station_wind_rejects, ["file_name", "line_no"]),
]


def _dirs(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("table,typed,rejects,keys", FEEDS, ids=[f[0] for f in FEEDS])
def test_each_line_lands_once(spark, data_root, table, typed, rejects, keys):
    for d in _dirs(data_root):
        lines = spark.read.parquet(os.path.join(d, f"{table}.parquet")).select(*keys).distinct()
        good = typed(spark, d).select(*keys)
        bad = rejects(spark, d)
        assert set(bad.columns) == set(keys) | {"line", "reason"}
        assert bad.where(F.col("reason").isNull()).count() == 0
        both = good.unionByName(bad.select(*keys))
        assert both.count() == lines.count()
        assert both.distinct().count() == lines.count()
        assert both.join(lines, keys, "left_anti").count() == 0


def test_station_reject_reasons(spark):
    # Export lines made up for the test: a header, a disclaimer, a good record, a bad
    # time, a non-numeric station and a short line.
    obs = [
        "St.no;Time(UTC);DD;FF;TA;TA_10",
        "Data are provided as is",
        "18700;2018-01-10 01:00:00;190;3.1;-4.2;-4.0",
        "18700;2018-01-10 25:00:00;190;3.1;-4.2;-4.0",
        "18x00;2018-01-10 02:00:00;190;3.1;-4.2;-4.0",
        "18700;2018-01-10 03:00:00;190",
    ]
    df = spark.createDataFrame([("obs.csv", n + 1, line) for n, line in enumerate(obs)], "file_name string, line_no long, line string")
    got = sorted((r["line_no"], r["reason"]) for r in rejected(classify_station_obs(df)).collect())
    assert got == [(1, "bad_station"), (2, "field_count"), (4, "bad_time"), (5, "bad_station"), (6, "field_count")]
    wind = ["18700 (1);2018-01-10 01:00:00;190;3.1", "Station;Time;DD;FF", "18700;2018-01-10 01:10:00;190"]
    df = spark.createDataFrame([("wind.csv", n + 1, line) for n, line in enumerate(wind)], "file_name string, line_no long, line string")
    got = sorted((r["line_no"], r["reason"]) for r in rejected(classify_station_wind(df)).collect())
    assert got == [(2, "bad_station"), (3, "field_count")]
