"""Logger files that land day by day, with stops and restarts between them."""

import pytest

from tests.helpers import log_df, rows_of, sensors_df
from tests.test_plans import plan_text
from vindkast.plans.observations import mast_temperature_10min, mast_temperature_readings
from vindkast.sources.mast_log import classify_mast_log, mast_temperatures
from vindkast.streaming import mast_log as stream

BUCKET = ("site", "height_m", "ts", "n")


def day_of_lines(day: int) -> list[str]:
    """Made-up lines of one day: readings every six hours, each written twice; from the
    second day on also a late one of the evening before; and a line that is no record."""
    lines = [f"2018-01-{day:02d} {h:02d}:0{m}:00, A0 02 00 00 00 00, T:-{day}.{m}0" for h in (0, 6, 12, 18) for m in (1, 2)]
    late = [f"2018-01-{day - 1:02d} 18:03:00, A0 02 00 00 00 00, T:-9.00"] if day > 10 else []
    return lines + lines + late + ["logger restarted"]


@pytest.fixture
def landing(spark, tmp_path):
    """A folder and a function that lands the file of a day there."""
    folder = str(tmp_path / "landing")

    def land(day: int) -> None:
        files = log_df(spark, day_of_lines(day), file_name=f"1801{day}.TXT")
        files.write.mode("append").partitionBy("site", "file_name").parquet(folder)

    return folder, land


def test_stream_emits_final_buckets_and_flushes_the_rest_once(spark, tmp_path, landing):
    folder, land = landing
    sensors = sensors_df(spark)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run(flush: bool) -> None:
        stream.stream_mast_temperature_10min(spark, folder, sensors, out, checkpoint, flush=flush)

    def expected():
        landed = spark.read.schema(stream.LOG_FILE_SCHEMA).parquet(folder)
        readings = mast_temperature_readings(mast_temperatures(classify_mast_log(landed)), sensors)
        return rows_of(mast_temperature_10min(readings), *BUCKET)

    for day in (10, 11, 12, 13):
        land(day)
        run(flush=False)
    emitted = rows_of(spark.read.parquet(out), *BUCKET)
    # The newest reading is of the 13th, 18:02: what ended a day before that is final.
    assert emitted == [r for r in expected() if (r[2].day, r[2].hour) < (12, 18)]
    assert {r[3] for r in emitted if r[2].hour == 18} == {3}

    for _ in range(2):
        run(flush=True)
        assert rows_of(stream.read_stream_output(spark, out), *BUCKET) == expected()
    land(14)
    run(flush=True)
    assert rows_of(stream.read_stream_output(spark, out), *BUCKET) == expected()


def test_incremental_load_takes_each_line_once(spark, tmp_path, landing):
    folder, land = landing
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    for day in (10, 11, None):
        if day:
            land(day)
        stream.load_mast_log_incrementally(spark, folder, target, checkpoint, max_bytes_per_trigger=1)
    records, rejects = (stream.read_loaded(spark, target, name) for name in ("records", "rejects"))
    lines = {(f"1801{d}.TXT", n + 1): line for d in (10, 11) for n, line in enumerate(day_of_lines(d))}
    refused = {k for k, line in lines.items() if line == "logger restarted"}
    assert rows_of(records, "file_name", "line_no") == sorted(lines.keys() - refused)
    assert rows_of(rejects, "file_name", "line_no", "line") == sorted((*k, lines[k]) for k in refused)
    assert records.columns == stream.RECORD_COLUMNS and rejects.columns == stream.REJECT_COLUMNS


def test_flush_leaves_out_lines_before_the_open_buckets(spark, tmp_path):
    # Made-up lines around the bucket that a watermark of 12:00 may still hold open.
    old = ["2018-01-10 11:49:59, A0 02 00 00 00 00, T:-4.50", "2017-12-31 23:00:00, A0 02 00 00 00 00, T:-4.50", None]
    new = ["2018-01-10 11:50:00, A0 02 00 00 00 00, T:-4.50", " 2018-01-10 13:00:00, A0 02 00 00 00 00, T:-4.50"]
    log_df(spark, old + new).write.parquet(str(tmp_path / "log"))
    landed = spark.read.parquet(str(tmp_path / "log"))
    recent = stream._lines_since(landed, "2018-01-10 12:00:00.000")
    assert sorted(r["line"] for r in recent.collect()) == sorted(new)
    assert "GreaterThanOrEqual(line,2018-01-10 11:50:00)" in plan_text(recent)
    assert stream._lines_since(landed, None).count() == len(old + new)
