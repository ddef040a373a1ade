"""Brute-force and property checks for operators that have no reference SQL."""

import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vindkast import jobs
from vindkast.functions.wind import circular_mean_aggs, finish_circular_mean, sector, speed_class
from vindkast.operators.rose import wind_rose
from vindkast.operators.sequences import gaps_between_readings
from vindkast.operators.spatial import haversine_km, nearest_cell
from vindkast.operators.stats import least_squares, weibull_fit
from vindkast.operators.timeseries import dense_buckets
from vindkast.plans import observations


def test_weibull_solves_the_score_equation(spark):
    rng = np.random.default_rng(7)
    x = 7.0 * rng.weibull(2.2, 3000)
    rows = [("a", float(v)) for v in x] + [("flat", 3.0)] * 12 + [("few", 1.0), ("few", 2.0)]
    got = {r["g"]: r for r in weibull_fit(spark.createDataFrame(rows, "g string, x double"), ["g"], "x").collect()}
    k = got["a"]["shape_k"]
    lx = np.log(x)
    assert (x**k * lx).sum() / (x**k).sum() - 1 / k - lx.mean() == pytest.approx(0.0, abs=1e-9)
    assert got["a"]["scale_c"] == pytest.approx(((x**k).mean()) ** (1 / k), rel=1e-9)
    assert abs(k - 2.2) < 0.15
    assert got["flat"]["shape_k"] is None and got["flat"]["n"] == 12
    assert "few" not in got


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 1.5 - 0.7 * x + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)] + [("c", 1.0, 2.0)] * 3, "k string, x double, y double")
    got = {r["k"]: r for r in least_squares(df, ["k"], "x", "y", min_n=3).collect()}
    b, a = np.polyfit(x, y, 1)
    assert got["g"]["b"] == pytest.approx(b, rel=1e-9) and got["g"]["a"] == pytest.approx(a, rel=1e-9)
    assert got["c"]["b"] is None and got["c"]["a"] is None


def assert_near_ranks(row, values, shares):
    """Each share of a row is one of the sorted values, at most 1 % of them from its exact rank."""
    n = len(values)
    assert row["n"] == n
    for name, share in shares.items():
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row[name], rel_tol=0, abs_tol=1e-12)]
        assert any(abs(k - math.ceil(share * n)) <= max(1, math.ceil(0.01 * n)) for k in ranks)


def test_approx_error_quantiles_pick_ranked_values(spark, small_dir):
    pairs = jobs.Workspace(spark, small_dir).pairs().where("gridbox = site").toPandas()
    out = jobs.approx_error_quantiles(spark, small_dir).collect()
    assert out
    for r in out:
        g = pairs[(pairs.site == r["site"]) & (pairs["product"] == r["product"]) & (pairs.height_m == r["height_m"])]
        d = np.sort((g.model_value - g.obs_value).to_numpy())
        assert_near_ranks(r, d, {"q05": 0.05, "q50": 0.5, "q95": 0.95})


def test_approx_speed_percentiles_pick_ranked_values(spark, small_dir):
    means = observations.mast_speed_10min(jobs.Workspace(spark, small_dir).wind_readings).toPandas()
    out = jobs.approx_speed_percentiles(spark, small_dir).collect()
    assert len(out) == len(means[["site", "height_m"]].drop_duplicates()) > 0
    for r in out:
        g = means[(means.site == r["site"]) & (means.height_m == r["height_m"])]
        assert_near_ranks(r, np.sort(g.speed_ms.to_numpy()), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def test_gaps_match_a_sorted_scan(spark):
    # Readings of one sensor over three days, with gaps inside a day and across midnight.
    times = ["2024-03-04 00:00:00", "2024-03-04 00:20:00", "2024-03-04 01:30:00", "2024-03-04 23:50:00",
             "2024-03-05 00:10:00", "2024-03-05 00:10:00", "2024-03-07 06:00:00"]
    df = spark.createDataFrame([("m", "s", t) for t in times], "site string, sensor_id string, ts string")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = sorted((str(r["gap_start"]), str(r["gap_end"]), r["minutes"]) for r in gaps_between_readings(df, ["site", "sensor_id"]).collect())
    assert got == [
        ("2024-03-04 00:20:00", "2024-03-04 01:30:00", 70.0),
        ("2024-03-04 01:30:00", "2024-03-04 23:50:00", 1340.0),
        ("2024-03-05 00:10:00", "2024-03-07 06:00:00", 3230.0),
    ]


def test_nearest_cell_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    cells = [(j, i, 60.0 + 0.03 * j + rng.normal(scale=0.002), 179.9 + 0.05 * i - (360.0 if i > 2 else 0.0)) for j in range(6) for i in range(5)]
    sites = [("s1", 60.05, 179.95), ("s2", 60.1, -179.93), ("far", 10.0, 10.0), ("s3", 60.0, 179.9)]
    cdf = spark.createDataFrame(cells, "j int, i int, lat double, lon double")
    sdf = spark.createDataFrame(sites, "site string, lat double, lon double")
    got = {r["site"]: (r["j"], r["i"]) for r in nearest_cell(sdf, cdf).collect()}
    pairs = sdf.crossJoin(cdf.withColumnRenamed("lat", "clat").withColumnRenamed("lon", "clon")).select(
        "site", "j", "i", haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon")).alias("d")
    )
    want = {}
    for r in sorted(pairs.collect(), key=lambda r: (r["site"], r["d"], r["j"], r["i"])):
        if r["d"] <= 50 and r["site"] not in want:
            want[r["site"]] = (r["j"], r["i"])
    assert got == want and "far" not in got


def test_dense_buckets_cover_each_span(spark):
    spans = spark.createDataFrame(
        [("a", "2024-03-04 22:00:00", "2024-03-06 01:00:00"), ("b", "2024-03-04 05:00:00", "2024-03-04 05:00:00")],
        "k string, first string, last string",
    ).select("k", F.col("first").cast("timestamp_ntz").alias("first"), F.col("last").cast("timestamp_ntz").alias("last"))
    got = dense_buckets(spans, ["k"], 60).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"a": 28, "b": 1}


@settings(max_examples=15, deadline=None)
@given(
    dirs=st.lists(st.floats(min_value=0, max_value=359.9, allow_nan=False), min_size=1, max_size=8),
    shift=st.floats(min_value=-180, max_value=180, allow_nan=False),
)
def test_rotating_directions_rotates_the_mean(spark, dirs, shift):
    df = spark.createDataFrame([(0, d, (d + shift) % 360) for d in dirs], "k int, a double, b double")
    agg = df.groupBy("k").agg(*circular_mean_aggs("a", "ma"), *circular_mean_aggs("b", "mb"))
    r = finish_circular_mean(finish_circular_mean(agg, "ma"), "mb").first()
    if r["ma"] is None or r["mb"] is None:
        return
    s, c = np.mean(np.sin(np.radians(dirs))), np.mean(np.cos(np.radians(dirs)))
    if math.hypot(s, c) < 1e-6:
        return
    diff = ((r["mb"] - r["ma"] - shift) + 180) % 360 - 180
    assert abs(diff) < 1e-6


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 360), st.floats(0, 30)), min_size=1, max_size=40), st.integers(1, 6))
def test_rose_counts_sum_to_eligible_rows_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame([("s", d, v) for d, v in rows], "site string, dir_deg double, speed_ms double").repartition(parts)
    rose = wind_rose(df, ["site"]).collect()
    eligible = sum(1 for d, v in rows if 0 <= d <= 360 and v >= 0.5)
    assert sum(r["n"] for r in rose) == eligible
    single = {(r["sector"], r["speed_class"]): r["n"] for r in wind_rose(df.coalesce(1), ["site"]).collect()}
    assert single == {(r["sector"], r["speed_class"]): r["n"] for r in rose}


def test_rose_binning_matches_python(spark):
    vals = [(float(d), float(s)) for d in np.linspace(0, 360, 97) for s in (0.5, 2.49, 2.5, 7.3, 14.5, 20.0)]
    df = spark.createDataFrame(vals, "d double, s double")
    got = df.select(sector(F.col("d")).alias("a"), speed_class(F.col("s")).alias("b")).collect()
    for (d, s), r in zip(vals, got):
        assert r["a"] == int(math.floor((d + 11.25) / 22.5)) % 16
        assert r["b"] == min(int(math.floor((s - 0.5) / 2.0)), 7)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.agreement_stats(spark, small_dir).select("site", "product", "gridbox", "height_m", "n").collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, jobs.agreement_stats(spark, small_dir).select("site", "product", "gridbox", "height_m", "n").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and one


def test_raw_text_lines_are_numbered_per_file(spark, tmp_path):
    from vindkast.sources.tables import read_text_lines

    for site, n in (("a", 5), ("b", 3)):
        d = tmp_path / f"site={site}"
        d.mkdir()
        (d / "240304.TXT").write_text("".join(f"line {k}\n" for k in range(1, n + 1)))
    got = sorted((r["site"], r["file_name"], r["line_no"], r["line"]) for r in read_text_lines(spark, str(tmp_path), "*.TXT").collect())
    assert got == [("a", "240304.TXT", k, f"line {k}") for k in range(1, 6)] + [("b", "240304.TXT", k, f"line {k}") for k in range(1, 4)]
    assert os.path.isdir(tmp_path)


def test_raw_text_numbering_survives_file_splits(spark, tmp_path):
    from vindkast.sources.tables import read_text_lines

    lines = [f"2024-03-04 00:{k // 60:02d}:{k % 60:02d}, a+1.0+90.0-1.0+0.5+0.5+0" for k in range(400)]
    (tmp_path / "big.TXT").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(k + 1, line) for k, line in enumerate(lines)]


def test_sparse_step_dedup_matches_full_grouping(spark):
    from vindkast.operators.spatial import one_copy_per_step, single_steps

    # Steps 0-3 of two cells; step 1 of cell (0, 0) is written twice identically, step 2
    # of cell (0, 1) three times with different values, the rest once.
    rows = [
        (0, 0, 0, [1.0, 2.0], 5.0),
        (1, 0, 0, [1.5, 2.5], 5.5),
        (1, 0, 0, [1.5, 2.5], 5.5),
        (2, 0, 0, [1.0, None], None),
        (0, 0, 1, [3.0, 4.0], 6.0),
        (2, 0, 1, [3.0, 4.0], 6.0),
        (2, 0, 1, [3.1, 4.0], 6.0),
        (2, 0, 1, [3.0, 4.2], 6.1),
        (3, 0, 1, [], 7.0),
    ]
    df = spark.createDataFrame(rows, "ts int, j int, i int, prof array<double>, t double")
    keys = ["ts", "j", "i"]
    got = single_steps(df, ["prof", "t"], ["prof", "t"])
    want = one_copy_per_step(df, keys, ["prof", "t"])
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.count() == 6
    kept = {(r["ts"], r["i"]): (r["prof"], r["t"]) for r in got.collect()}
    assert kept[2, 1] == ([3.1, 4.0], 6.0)
    # A narrower result comes from the same copy.
    few = single_steps(df, ["prof", "t"], ["t"])
    assert {(r["ts"], r["i"]): r["t"] for r in few.collect()} == {k: v[1] for k, v in kept.items()}
