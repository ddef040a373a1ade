"""Physical plans: no cartesian products or nested-loop joins, no Python evaluation,
and filters and column pruning reach the Parquet scans."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from vindkast import jobs

JOBS = [
    n
    for n in dir(jobs)
    if not n.startswith("_")
    and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == "vindkast.jobs"
    and n not in ("Workspace", "verification_run", "results_by_group", "site_temperature", "site_wind")
    and not n.endswith("_roundtrip")
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans a {op}"


def test_grid_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.grid_surface_wind(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    grid = [s for s in schemas if "u10_ms" in s]
    assert grid and all("theta_pert_k" not in s and "ph_base" not in s for s in grid)


def test_dimension_filters_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.verify_station_wind(spark, small_dir))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,wind)" in text or "EqualTo(kind,wind)" in text


def test_grid_scan_prunes_variables_and_pushes_the_time_range(spark, small_dir):
    import os

    from vindkast.sources.grid import scan_model_grid

    df = scan_model_grid(spark, os.path.join(small_dir, "model_grid.parquet"), ["t2_k"], "2024-03-04 01:00:00", "2024-03-04 02:00:00")
    text = plan_text(df)
    assert "ReadSchema: struct<ts:timestamp_ntz,j:int,i:int,t2_k:double>" in text
    assert "GreaterThanOrEqual(ts" in text and "LessThanOrEqual(ts" in text
    times = {str(r["ts"]) for r in df.select("ts").distinct().collect()}
    assert times == {"2024-03-04 01:00:00", "2024-03-04 02:00:00"}
    with pytest.raises(ValueError):
        scan_model_grid(spark, os.path.join(small_dir, "model_grid.parquet"), ["nope"])


@pytest.mark.parametrize("name", ["richardson_series", "mast_hourly_means", "qc_summary", "agreement_stats"])
def test_jobs_using_both_record_kinds_parse_the_log_once(spark, small_dir, name):
    # The logger lines are parsed once when the job is built; the plan it returns reads
    # the typed records written then, never the raw logger table (the only line table
    # these jobs read that has a site column; station exports have none).
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert not [s for s in schemas if "line:string" in s and "site:string" in s]
    assert [s for s in schemas if "kind:string" in s and "sensor_id:string" in s]


def test_deliveries_read_the_folders_of_their_days_only(spark, tmp_path):
    from datetime import date

    from vindkast.sources.saved import DayTables

    days = [date(2024, 3, d) for d in range(1, 6)]
    tables = DayTables(spark, str(tmp_path), {"values": "v int"})
    for n, some in enumerate([days, days[1:2], days[1:3]]):
        version = tables.start()
        tables.write(version, "values", spark.createDataFrame([(n, day) for day in some], "v int, day date"))
        tables.finish(version, some)
    touched = tables.read("values", days[:2])
    assert sorted(map(tuple, touched.collect())) == [(0, days[0]), (2, days[1])]
    text = plan_text(touched)
    assert re.search(r"PartitionFilters: \[.*concat_ws\(/", text), text
    assert len(touched.select("_metadata.file_path").distinct().collect()) == 2
    assert sorted(r["v"] for r in tables.read("values").collect()) == [0, 0, 0, 2, 2]


@pytest.mark.parametrize("name", ["grid_surface_wind", "grid_level_temperature", "grid_fields_at_heights", "domain_rose_10m"])
def test_whole_grid_jobs_do_not_shuffle_a_row_per_cell_and_time(spark, small_dir, name):
    from vindkast.operators.spatial import repeated_times
    from vindkast.sources.tables import read_table

    text = plan_text(repeated_times(read_table(spark, small_dir, "model_grid")))
    assert "partial_bit_or" in text
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(getattr(jobs, name)(spark, small_dir)))
    assert not [keys for keys in exchanges if re.search(r"\bts#", keys) and re.search(r"\bj#", keys)]


@pytest.mark.parametrize("name", ["verify_station_wind", "verify_station_temperature"])
def test_pairs_read_model_values_and_not_profiles(spark, small_dir, name):
    # Profiles are interpolated once, when the job is built; every reader gets the values.
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "gridbox:string" in text and "ph_base" not in text


def test_site_extract_shuffles_no_profiles(spark):
    from vindkast.operators.spatial import extract_points

    grid = spark.range(12).selectExpr("timestamp_ntz'2024-03-04 00:00:00' ts", "cast(id div 4 as int) j", "cast(id % 4 as int) i", "id * 1.5D t2_k")
    stencil = spark.createDataFrame([("s", "s", 0, 1, 1), ("s", "north", 1, 2, 1)], "site string, gridbox string, box_order int, j int, i int")
    got = extract_points(grid, stencil, ["t2_k"])
    assert sorted((r["gridbox"], r["t2_k"]) for r in got.collect()) == [("north", 13.5), ("s", 7.5)]
    assert "hashpartitioning" not in plan_text(got)
    twice = grid.unionByName(grid.where("j = 1").withColumn("t2_k", F.col("t2_k") + 1))
    assert sorted((r["gridbox"], r["t2_k"]) for r in extract_points(twice, stencil, ["t2_k"]).collect()) == [("north", 13.5), ("s", 8.5)]


def test_rows_kept_by_outcome_are_read_from_their_own_folder(spark):
    from vindkast.session import materialize_by

    rows = "v int, kind string"
    kept = materialize_by(spark.createDataFrame([(1, "temp"), (2, "wind"), (3, None), (4, "temp")], rows), "kind")
    temps = kept.where(F.col("kind") == "temp")
    assert re.search(r"PartitionFilters: \[.*kind#", plan_text(temps))
    assert sorted(r["v"] for r in temps.collect()) == [1, 4]
    assert [r["v"] for r in kept.where(F.col("kind").isNull()).collect()] == [3]
    assert [r["v"] for r in kept.where(F.col("kind").isNotNull()).orderBy("v").collect()] == [1, 2, 4]
    assert materialize_by(spark.createDataFrame([], rows), "kind").where(F.col("kind").isNull()).collect() == []


def test_tables_written_in_folders_compute_their_rows_once(spark, tmp_path):
    from vindkast.session import write_in_folders

    computed = spark.sparkContext.accumulator(0)

    def count(n):
        computed.add(1)
        return n, (None, "a", "b")[n % 3]

    rows = spark.createDataFrame(spark.sparkContext.range(0, 90, numSlices=3).map(count), "v int, site string")
    write_in_folders(rows, str(tmp_path / "values"), ["site"])
    assert computed.value == 90
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "values")).collect())) == sorted((n, (None, "a", "b")[n % 3]) for n in range(90))
