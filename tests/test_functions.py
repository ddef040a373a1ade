import math

import pytest
from pyspark.sql import functions as F

from vindkast.functions.text import finite_double, parse_timestamp, split_signed
from vindkast.functions.thermo import calibrate, model_air_temperature_c, theta_at_height
from vindkast.functions.wind import mean_direction, rotate_to_earth, sector, speed_class, wind_direction, wind_speed
from vindkast.operators.profile import interp_to_height, temperature_at


def one(spark, expr, schema="x double", row=(0.0,)):
    return spark.createDataFrame([row], schema).select(expr.alias("r")).first()["r"]


def test_calibration_at_each_height(spark):
    coeffs = [(0.0, 0.0), (0.01, 0.1), (-0.02, 0.25), (0.005, -0.3), (0.002, -0.05), (-0.004, 0.08)]
    want = [-5, -5.05, -5.35, -4.675, -4.94, -5.1]
    df = spark.createDataFrame([(-5.0, a, b) for a, b in coeffs], "t double, a double, b double")
    got = [r[0] for r in df.select(calibrate(F.col("t"), F.col("a"), F.col("b"))).collect()]
    assert got == pytest.approx(want, abs=1e-4)


def test_speed_and_direction(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, -5.0), (-5.0, 0.0), (0.0, 5.0), (5.0, 0.0), (0.0, 0.0)], "u double, v double")
    got = df.select(wind_speed(F.col("u"), F.col("v")).alias("s"), wind_direction(F.col("u"), F.col("v")).alias("d")).collect()
    assert got[0]["s"] == pytest.approx(5.0)
    assert got[0]["d"] == pytest.approx(216.869898, abs=1e-6)
    assert [r["d"] for r in got[1:]] == pytest.approx([360, 90, 180, 270, 180])


def test_rotation_keeps_speed(spark):
    df = spark.createDataFrame([(3.0, -4.0, 0.3)], "u double, v double, a double")
    ue, ve = rotate_to_earth(F.col("u"), F.col("v"), F.col("a"))
    r = df.select(wind_speed(ue, ve).alias("s")).first()
    assert r["s"] == pytest.approx(5.0)


def test_potential_temperature(spark):
    df = spark.createDataFrame([(268.15 - 273.15, 269.15 - 273.15)], "t10 double, t30 double")
    r = df.select(theta_at_height(F.col("t10"), 10.0).alias("a"), theta_at_height(F.col("t30"), 30.0).alias("b")).first()
    assert r["a"] == pytest.approx(268.245833, abs=1e-6)
    assert r["b"] == pytest.approx(269.438673, abs=1e-6)


def test_model_air_temperature(spark):
    r = one(spark, model_air_temperature_c(F.lit(-30.0), F.lit(1000.0), F.lit(98000.0)))
    assert r == pytest.approx(-3.9242, abs=1e-4)


def test_sector_edges(spark):
    dirs = [0.0, 11.24, 11.25, 348.74, 348.75, 360.0]
    df = spark.createDataFrame([(d,) for d in dirs], "d double")
    assert [r[0] for r in df.select(sector(F.col("d"))).collect()] == [0, 0, 1, 15, 0, 0]


def test_speed_class_edges(spark):
    speeds = [0.49, 0.5, 2.5, 14.49, 14.5, 99.0]
    df = spark.createDataFrame([(s,) for s in speeds], "s double")
    assert [r[0] for r in df.select(speed_class(F.col("s"))).collect()] == [None, 0, 1, 6, 7, 7]


@pytest.mark.parametrize(
    "dirs,want",
    [([350.0, 10.0], 0.0), ([80.0, 100.0], 90.0), ([270.0, 0.0], 315.0), ([360.0], 0.0), ([90.0, 270.0], None)],
)
def test_circular_mean(spark, dirs, want):
    df = spark.createDataFrame([(d,) for d in dirs], "d double")
    r = df.agg(F.avg(F.sin(F.radians("d"))).alias("s"), F.avg(F.cos(F.radians("d"))).alias("c")).select(
        mean_direction(F.col("s"), F.col("c")).alias("m")
    ).first()["m"]
    if want is None:
        assert r is None
    else:
        assert r == pytest.approx(want, abs=1e-9)


def test_interpolation_and_extrapolation(spark):
    df = spark.createDataFrame(
        [([20.0, 60.0, 100.0], [-4.0, -2.0, -3.0], h) for h in (10.0, 20.0, 30.0, 75.0, 100.0, 120.0)],
        "z array<double>, t array<double>, h double",
    )
    got = [r[0] for r in df.select(temperature_at(F.col("z"), F.col("t"), F.col("h"))).collect()]
    assert got[:5] == pytest.approx([-3.935, -4.0, -3.5, -2.375, -3.0])
    assert got[5] is None


def test_wind_keeps_lowest_value_below_first_level(spark):
    df = spark.createDataFrame([([20.0, 60.0], [2.0, 4.0], 5.0)], "z array<double>, v array<double>, h double")
    assert df.select(interp_to_height(F.col("z"), F.col("v"), F.col("h"))).first()[0] == 2.0


def test_timestamp_parsing_is_strict(spark):
    texts = ["2024-03-04 01:00:00", "2024-03-04 19-26:10", "2024-02-30 01:00:00", " 2024-03-04 01:00:00", "2024-3-4 01:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert str(got[0]) == "2024-03-04 01:00:00"
    assert got[1:] == [None, None, None, None]
    iso = spark.createDataFrame([("2024-03-04T01:00:00",), ("2024-03-04 01:00:00",)], "s string")
    got = [r[0] for r in iso.select(parse_timestamp(F.col("s"), "yyyy-MM-dd'T'HH:mm:ss")).collect()]
    assert str(got[0]) == "2024-03-04 01:00:00" and got[1] is None


def test_finite_double(spark):
    texts = ["1.5", " -2 ", "", "nan", "NaN", "inf", "-Infinity", "x", "-", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(finite_double(F.col("s"))).collect()]
    assert got == [1.5, -2.0, None, None, None, None, None, None, None, None]


def test_split_signed_keeps_signs(spark):
    r = one(spark, split_signed(F.lit("+4.12+213.0-1.30+2.25")), "x string", ("",))
    assert r == ["+4.12", "+213.0", "-1.30", "+2.25"]
    assert math.isclose(float(r[2]), -1.3)
