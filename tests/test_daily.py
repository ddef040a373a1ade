"""Deliveries of raw files: batches in any order, repeated and stopped ones, late lines."""

import datetime as dt
import os

from tests.helpers import MAST_SENSORS, sensors_df
from vindkast.plans import daily
from vindkast.session import checkpoint_root
from vindkast.sources.feeds import parse_station_obs
from vindkast.sources.saved import DayTables

MODEL = "site string, gridbox string, height_m double, ts timestamp_ntz, {} double, day date"
LOG = "site string, file_name string, line_no long, line string"
OBS = "file_name string, line_no long, line string"
HOURS = [dt.datetime(2024, 3, d, h) for d in (4, 5, 6) for h in (0, 23)]


def verification(spark, path):
    sites = spark.createDataFrame([("mast", None), ("station", "100")], "site string, station_id string")
    sensors = sensors_df(spark, MAST_SENSORS + [("station", "t", "temp", 2.0, 0.0, 0.0), ("station", "w", "wind", 10.0, 0.0, 0.0)])
    places = [("mast", 2.0), ("station", 2.0)]
    temp = spark.createDataFrame([(s, s, h, t, 1.0, t.date()) for s, h in places for t in HOURS], MODEL.format("temp_c"))
    wind = spark.createDataFrame([("station", "station", 10.0, t, 3.0, t.date()) for t in HOURS], MODEL.format("speed_ms"))
    return daily.DailyVerification(spark, str(path), sites, sensors, temp, wind)


def log_line(ts, temp):
    return f"{ts:%Y-%m-%d %H:%M:%S}, A0 01 00 00 00 00, T:{temp}"


# Made-up logger files (the second holds a late line of the first day) and station exports (the
# second revises the first).
LOGS = {"0304.TXT": [log_line(HOURS[0], 2.0), log_line(HOURS[1], 4.0)], "0305.TXT": [log_line(HOURS[2], 3.0), log_line(HOURS[0] + dt.timedelta(minutes=5), 6.0)]}
EXPORTS = {
    "w1.csv": ["100;2024-03-04 00:00:00;90;2;5;5", "100;2024-03-06 00:00:00;90;2;5;5"],
    "w2.csv": ["100;2024-03-04 00:00:00;90;4;7;7", "100;2024-03-06 00:00:00;;;;"],
}


def log_rows(spark, *names):
    return spark.createDataFrame([("mast", f, n + 1, line) for f in names for n, line in enumerate(LOGS[f])], LOG)


def obs_rows(spark, *names):
    return spark.createDataFrame([(f, n + 1, line) for f in names for n, line in enumerate(EXPORTS[f])], OBS)


def scores(v):
    return sorted((r["site"], r["product"], str(r["day"]), r["n"], r["bias"]) for r in v.scores().collect())


EXPECTED = [
    ("mast", "temp", "2024-03-04", 2, -3.0),  # hours of mean 4 and 4 against 1
    ("mast", "temp", "2024-03-05", 1, -2.0),
    ("station", "temp", "2024-03-04", 1, -6.0),
    ("station", "wind_speed", "2024-03-04", 1, -1.0),
]


def test_any_batches_equal_one_delivery(spark, tmp_path):
    whole = verification(spark, tmp_path / "whole")
    whole.deliver(log_rows(spark, *LOGS), obs_rows(spark, *EXPORTS))
    assert scores(whole) == EXPECTED

    parts = verification(spark, tmp_path / "parts")
    assert scores(parts) == []
    parts.deliver(log_rows(spark, "0305.TXT"), obs_rows(spark, "w1.csv"))
    assert ("station", "temp", "2024-03-06", 1, -4.0) in scores(parts)
    # The revision leaves the third day without complete records: its rows go.
    parts.deliver(log_rows(spark, "0304.TXT"), obs_rows(spark, "w2.csv"))
    assert scores(parts) == EXPECTED
    parts.deliver(log_rows(spark, "0305.TXT"), obs_rows(spark, "w1.csv"))
    assert scores(parts) == EXPECTED
    assert parts.tables.read("mast_records").count() == 4


def test_stopped_delivery_leaves_the_tables_as_they_were(spark, tmp_path, monkeypatch):
    v = verification(spark, tmp_path)
    v.deliver(log_rows(spark, "0304.TXT"), obs_rows(spark, "w1.csv"))
    before = scores(v)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(v.tables, "finish", stop)
        try:
            v.deliver(log_rows(spark, "0305.TXT"), obs_rows(spark, "w2.csv"))
        except KeyboardInterrupt:
            pass
    assert scores(v) == before
    v.deliver(log_rows(spark, "0305.TXT"), obs_rows(spark, "w2.csv"))
    assert scores(v) == EXPECTED


def test_delivery_of_text_folders(spark, tmp_path):
    log, obs = tmp_path / "log" / "site=mast", tmp_path / "obs"
    log.mkdir(parents=True)
    obs.mkdir()
    for folder, files in ((log, LOGS), (obs, EXPORTS)):
        for name, lines in files.items():
            (folder / name).write_text("\n".join(lines) + "\n")
    v = verification(spark, tmp_path / "tables")
    v.deliver_folders(str(log.parent), str(obs))
    assert scores(v) == EXPECTED


def test_station_table_merges_files_in_any_order(spark, tmp_path):
    def merged(path, *batches):
        tables = daily.station_obs_table(spark, str(tmp_path / path))
        for names in batches:
            daily.merge_station_obs(tables, parse_station_obs(obs_rows(spark, *names)))
        return sorted((str(r["ts"]), r["speed_ms"], r["file_name"]) for r in tables.read("station_obs").collect())

    want = [("2024-03-04 00:00:00", 4.0, "w2.csv"), ("2024-03-06 00:00:00", None, "w2.csv")]
    assert merged("one", ["w1.csv", "w2.csv"]) == want
    assert merged("two", ["w2.csv"], ["w1.csv"], ["w2.csv"]) == want


def test_saved_tables_compute_their_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(n):
        computed.add(1)
        return n, dt.date(2024, 3, 1 + n % 3)

    rows = spark.createDataFrame(spark.sparkContext.range(0, 90, numSlices=3).map(count), "v int, day date")
    tables = DayTables(spark, str(tmp_path), {"values": "v int"})
    assert tables.write(tables.start(), "values", rows).count() == 90
    assert computed.value == 90


def test_saved_tables_write_no_copy_of_their_rows(spark, tmp_path):
    # Repeated rows, rows without a day and an empty table go straight to their folders.
    tables = DayTables(spark, str(tmp_path), {"values": "v int"})
    rows = spark.createDataFrame([(n, dt.date(2024, 3, n) if n else None) for n in (0, 1, 1, 2, 3)], "v int, day date")
    copies = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
    os.makedirs(copies, exist_ok=True)
    before = os.listdir(copies)
    for some in (rows, rows.where("v < 0")):
        saved = tables.write(tables.start(), "values", some)
        assert sorted(map(repr, saved.collect())) == sorted(map(repr, some.collect()))
    assert os.listdir(copies) == before
