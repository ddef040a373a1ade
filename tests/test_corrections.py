"""Missing fits, nearly equal samples and repeated flushes, on made-up rows."""

import datetime as dt
import math

import pytest

from vindkast import jobs
from vindkast.operators.stats import weibull_fit
from vindkast.plans import analysis
from vindkast.streaming.mast_log import _flush_open_buckets, read_stream_output

PAIR = "site string, gridbox string, product string, height_m double, ts timestamp_ntz, obs_value double, model_value double"


def test_no_fit_gives_no_corrected_error(spark):
    """A constant model cannot be fitted; its correction must not count as calm."""
    start = dt.datetime(2024, 3, 4)
    rows = [("s", "s", "wind", 10.0, start + dt.timedelta(hours=h), 4.0 + h, 5.0) for h in range(12)]
    got = analysis.mos_correction(spark.createDataFrame(rows, PAIR), non_negative=True).first()
    assert got["b"] is None and got["corrected_rmse"] is None and got["n_test"] > 0


def test_weibull_of_nearly_equal_speeds(spark):
    rows = [("a", 10.0 + 0.001 * i) for i in range(12)] + [("b", float(i + 1)) for i in range(12)]
    got = {r["name"]: r for r in weibull_fit(spark.createDataFrame(rows, "name string, x double"), ["name"]).collect()}
    assert got["a"]["shape_k"] > 1000 and got["a"]["scale_c"] == pytest.approx(10.007, abs=0.002)
    assert 1 < got["b"]["shape_k"] < 4


@pytest.mark.parametrize("odd_one", [1e-9, 9.999999, 10.000001, 1e7])
def test_weibull_of_equal_speeds_but_one(spark, odd_one):
    """Samples for which plain Newton steps go astray still have their one solution."""
    x = [10.0] * 11 + [odd_one]
    got = weibull_fit(spark.createDataFrame([("a", v) for v in x], "name string, x double"), ["name"]).first()
    logs = [math.log(v / max(x)) for v in x]
    powers = [math.exp(got["shape_k"] * v) for v in logs]
    score = sum(p * v for p, v in zip(powers, logs)) / sum(powers) - 1 / got["shape_k"] - sum(logs) / len(logs)
    assert score == pytest.approx(0, abs=1e-6 * max(map(abs, logs)))


def test_weibull_that_has_not_settled_has_no_shape(spark):
    rows = spark.createDataFrame([("a", float(i + 1)) for i in range(12)], "name string, x double")
    assert weibull_fit(rows, ["name"], max_iter=1).first()["shape_k"] is None


def test_flushing_again_doubles_no_bucket(spark, tmp_path):
    """Two idle restarts change nothing; a bucket the stream emits later replaces its flush."""
    out, schema = str(tmp_path / "out"), "site string, height_m double, ts timestamp_ntz, temp_c double"
    t = [dt.datetime(2024, 3, 4, h) for h in range(3)]
    spark.createDataFrame([("s", 2.0, t[0], 1.0)], schema).write.parquet(out)
    rows = spark.createDataFrame([("s", 2.0, t[0], 1.0), ("s", 2.0, t[1], 2.0), ("s", 2.0, t[2], 3.0)], schema)
    for _ in range(3):
        _flush_open_buckets(spark, rows, out, ["site", "height_m", "ts"], None)
        assert sorted(r["temp_c"] for r in read_stream_output(spark, out).collect()) == [1.0, 2.0, 3.0]
    spark.createDataFrame([("s", 2.0, t[1], 2.5)], schema).write.mode("append").parquet(out)
    assert sorted(r["temp_c"] for r in read_stream_output(spark, out).collect()) == [1.0, 2.5, 3.0]


def test_calibration_beside_uncalibrated_stability(spark, small_dir):
    both = jobs.calibrated_stability(spark, small_dir)
    assert both.columns == ["site", "ts", "ri_speed", "ri_vector", "cal_ri_speed", "cal_ri_vector", "class_changed"]
    rows = both.collect()
    plain = {(r["site"], r["ts"]): (r["ri_speed"], r["ri_vector"]) for r in jobs.richardson_series(spark, small_dir).collect()}
    assert rows and {(r["site"], r["ts"]): (r["ri_speed"], r["ri_vector"]) for r in rows} == plain
    sensors = jobs.Workspace(spark, small_dir).sensors.where("kind = 'temp' and height_m in (10, 30)").collect()
    calibrated = {r["site"] for r in sensors if r["cal_slope"] or r["cal_offset"]}
    classes = lambda ri: (ri >= 0) + (ri >= 0.25)
    for r in rows:
        assert (r["ri_vector"] is None) == (r["cal_ri_vector"] is None) == (r["class_changed"] is None)
        assert r["site"] in calibrated or r["ri_vector"] == r["cal_ri_vector"]
        assert r["ri_vector"] is None or r["class_changed"] == (classes(r["ri_vector"]) != classes(r["cal_ri_vector"]))
    assert any(r["ri_vector"] != r["cal_ri_vector"] for r in rows)
