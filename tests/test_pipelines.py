import pytest
from pyspark.sql import functions as F

from tests.helpers import log_df, rows_of, sensors_df
from vindkast.plans import observations, roses, stability, verify
from vindkast.sources.feeds import parse_mast_wind_feed
from vindkast.sources.mast_log import classify_mast_log, parse_mast_log


def model_temps(spark):
    rows = [
        ("mast", "mast", 0, 10.0, "2018-01-10 01:00:00", -4.5),
        ("mast", "north", 1, 10.0, "2018-01-10 01:00:00", -4.75),
        ("mast", "mast", 0, 30.0, "2018-01-10 01:00:00", -4.25),
        ("mast", "mast", 0, 10.0, "2018-01-10 02:00:00", -5.0),
    ]
    df = spark.createDataFrame(rows, "site string, gridbox string, box_order int, height_m double, ts string, temp_c double")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def model_winds(spark):
    rows = [
        ("mast", "mast", 0, 10.0, "2018-01-10 01:00:00", 0.5, 360.0),
        ("mast", "mast", 0, 30.0, "2018-01-10 01:00:00", 5.0, 216.87),
    ]
    df = spark.createDataFrame(
        rows, "site string, gridbox string, box_order int, height_m double, ts string, speed_ms double, dir_deg double"
    )
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_every_line_lands_once(spark):
    c = classify_mast_log(log_df(spark)).collect()
    kinds = [(r["kind"], r["reason"]) for r in c]
    assert all((k is None) != (reason is None) for k, reason in kinds)
    temps, winds, rejects = parse_mast_log(log_df(spark))
    assert temps.count() == 7 and winds.count() == 4
    assert rows_of(rejects, "line_no", "reason") == [(1, "bad_time"), (13, "short_payload")]


def test_wind_payload_keeps_signs(spark):
    _, winds, _ = parse_mast_log(log_df(spark))
    a = winds.where("sensor_id = 'a' and speed_ms = 1").first()
    assert (a["dir_deg"], a["temp_c"], a["u_ms"], a["v_ms"], a["aux"]) == (90.0, -5.0, -1.0, 0.0, "+0")


def test_temperature_value_with_blank_after_tag(spark):
    temps, _, _ = parse_mast_log(log_df(spark))
    assert temps.where("line_no = 8").first()["temp_c"] == -4.0


def test_verify_mast_temperature_pairs(spark):
    temps, _, _ = parse_mast_log(log_df(spark))
    readings = observations.mast_temperature_readings(temps, sensors_df(spark))
    pairs = verify.verify_mast_temperature(readings, model_temps(spark))
    got = rows_of(pairs, "gridbox", "height_m", "obs_temp_c", "model_temp_c")
    assert [g[:2] for g in got] == [("mast", 10.0), ("mast", 30.0), ("north", 10.0)]
    assert [g[2] for g in got] == pytest.approx([-5.05, -4.33, -5.05], abs=1e-5)


def test_verify_mast_wind_pairs(spark):
    _, winds, _ = parse_mast_log(log_df(spark))
    readings = observations.mast_wind_readings(winds, sensors_df(spark))
    pairs = verify.verify_mast_wind(readings, model_winds(spark))
    assert rows_of(pairs, "height_m", "obs_speed_ms", "model_speed_ms") == [(10.0, 1.0, 0.5), (30.0, 3.0, 5.0)]


FEED = [
    "2018-01-10T01:00:00,2.0,350,1",
    "2018-01-10T01:05:00,4.0,10,1.0",
    "2018-01-10T01:10:00,0.5,90,2",
    "2018-01-10 01:20:00,3.0,90,2",  # a space instead of T: rejected
    "2018-01-10T01:30:00,nan,90,3",  # unknown level: kept by the parser, dropped by the rose
]


def feed_df(spark):
    rows = [("mast", "wind2.txt", n + 1, line) for n, line in enumerate(FEED)]
    return spark.createDataFrame(rows, "site string, file_name string, line_no long, line string")


def test_feed_parser(spark):
    feed = parse_mast_wind_feed(feed_df(spark))
    assert rows_of(feed, "line_no", "level", "speed_ms") == [(1, 1, 2.0), (2, 1, 4.0), (3, 2, 0.5), (5, 3, None)]


def test_mast_roses(spark):
    readings = observations.mast_feed_readings(parse_mast_wind_feed(feed_df(spark)), sensors_df(spark))
    hourly = roses.mast_rose(readings, top_of_hour_only=True)
    every = roses.mast_rose(readings, top_of_hour_only=False)
    assert rows_of(hourly, "height_m", "sector", "speed_class", "n") == [(10.0, 0, 1, 1)]
    assert rows_of(every, "height_m", "sector", "speed_class", "n") == [(10.0, 0, 1, 1), (30.0, 4, 0, 1)]


@pytest.mark.parametrize("unsigned,want_vector", [(False, 0.054529), (True, 0.218116)])
def test_richardson(spark, unsigned, want_vector):
    temps, winds, _ = parse_mast_log(log_df(spark))
    prof = stability.stability_profile(temps, winds, sensors_df(spark), unsigned=unsigned)
    r = stability.richardson_series(prof).collect()
    assert len(r) == 1
    assert r[0]["ri_speed"] == pytest.approx(0.218116, abs=1e-6)
    assert r[0]["ri_vector"] == pytest.approx(want_vector, abs=1e-6)


def test_richardson_null_for_zero_shear(spark):
    lines = [
        "2018-01-10 01:00:00, A0 02 00 00 00 00, T:-4.50",
        "2018-01-10 01:00:00, A0 03 00 00 00 00, T:-4.00",
        "2018-01-10 01:00:05, a+3.00+090.0-5.00+3.00+0.00+0",
        "2018-01-10 01:00:05, b+3.00+090.0-4.00+3.00+0.00+0",
    ]
    temps, winds, _ = parse_mast_log(log_df(spark, lines))
    r = stability.richardson_series(stability.stability_profile(temps, winds, sensors_df(spark))).first()
    assert r["ri_speed"] is None and r["ri_vector"] is None


def test_dense_hours_leave_gaps_null(spark):
    lines = [
        "2018-01-10 01:00:00, A0 02 00 00 00 00, T:-4.50",
        "2018-01-10 03:10:00, A0 02 00 00 00 00, T:-2.50",
    ]
    temps, winds, _ = parse_mast_log(log_df(spark, lines))
    means = stability.hourly_means(observations.mast_temperature_readings(temps, sensors_df(spark)), winds.limit(0).join(
        sensors_df(spark).select("site", "sensor_id", "height_m"), ["site", "sensor_id"]
    ))
    dense = stability.dense_hourly_temperature(means).orderBy("ts").collect()
    assert [str(r["ts"]) for r in dense] == ["2018-01-10 01:00:00", "2018-01-10 02:00:00", "2018-01-10 03:00:00"]
    assert dense[1]["temp_c"] is None and dense[0]["temp_c"] is not None


def test_fill_between_matches_brute_force(spark):
    import datetime as dt

    from vindkast.operators.timeseries import fill_between

    h = dt.timedelta(hours=1)
    t0 = dt.datetime(2018, 1, 10, 0, 0)
    # Key 'a': an anchored span from hour 2 to hour 7 with a row before it (dropped), a
    # row inside it without the anchor (kept) and a row after it (dropped). Key 'b': a
    # single anchored hour. Key 'c': no anchored hour at all (no rows).
    rows = [
        ("a", t0, None, 1.0),
        ("a", t0 + 2 * h, 5.0, None),
        ("a", t0 + 3 * h, None, 2.0),
        ("a", t0 + 7 * h, 6.0, 3.0),
        ("a", t0 + 9 * h, None, 4.0),
        ("b", t0 + 5 * h, 1.5, None),
        ("c", t0 + 1 * h, None, 7.0),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, s double, t double")
    got = rows_of(fill_between(df, ["k"], "s", 60), "k", "ts", "s", "t")
    want = []
    by_key = {}
    for k, ts, s, t in rows:
        by_key.setdefault(k, {})[ts] = (s, t)
    for k, series in by_key.items():
        anchored = [ts for ts, (s, _) in series.items() if s is not None]
        if not anchored:
            continue
        ts = min(anchored)
        while ts <= max(anchored):
            s, t = series.get(ts, (None, None))
            want.append((k, ts, s, t))
            ts += h
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_strict_parsing_fails_on_a_bad_line(spark):
    good = [
        "2018-01-10 01:00:00, A0 02 00 00 00 00, T:-4.50",
        "2018-01-10 01:00:05, a+3.00+090.0-5.00+3.00+0.00+0",
    ]
    temps, winds, _ = parse_mast_log(log_df(spark, good), strict=True)
    assert temps.count() == 1 and winds.count() == 1
    # A truncated wind payload, made up for the test.
    temps, winds, _ = parse_mast_log(log_df(spark, good + ["2018-01-10 01:00:15, a+2.00+180.0"]), strict=True)
    with pytest.raises(Exception, match="unreadable line .*:3 \\(short_payload\\)"):
        winds.count()
    feed = spark.createDataFrame(
        [("mast", "wind.csv", 1, "2018-01-10T01:00:00,3.0,90.0,1"), ("mast", "wind.csv", 2, "speed,dir")],
        "site string, file_name string, line_no long, line string",
    )
    assert parse_mast_wind_feed(feed).count() == 1
    with pytest.raises(Exception, match="wind.csv:2 \\(field_count\\)"):
        parse_mast_wind_feed(feed, strict=True).count()
