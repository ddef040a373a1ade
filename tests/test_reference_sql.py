"""Each job against its reference SQL, run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from vindkast import jobs
from vindkast.plans.reference_sql import REFERENCE_SQL
from vindkast.sources.tables import INPUT_TABLES

# Compared on the odd rows too: nulls, repeated rows, and repeated model time steps whose
# copies differ.
ON_ODD_ROWS = {
    "site_temperature", "site_wind", "nearest_cell", "grid_surface_wind", "grid_level_temperature",
    "grid_fields_at_heights", "domain_rose_10m", "agreement_stats", "model_timing_error", "stability_verification", "stable_episodes",
    "corrected_temperature_grid", "gap_filled_temperature", "forecast_range", "daily_verification_update",
    "ingest_mast_temperature", "ingest_mast_wind", "mast_log_rejects", "ingest_mast_wind_feed",
    "ingest_station_obs", "ingest_station_wind", "station_obs_upsert", "mast_temperature_10min",
    "mast_hourly_means", "circular_mean_10min", "mast_rose_10min", "mast_rose_hourly",
    "station_rose_hourly", "station_rose_10min", "richardson_series", "theta_wind_series",
    "qc_summary", "sensor_gaps", "richardson_series_unsigned", "wind_profile_pivot", "wind_shear_exponent",
    "dense_hourly_series", "station_temperature_long", "sensor_completeness", "duplicate_records_report",
}


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, cols):
    df = df[cols].copy()
    for c in cols:
        first = df[c].dropna().iloc[0] if df[c].notna().any() else None
        if pd.api.types.is_datetime64_any_dtype(df[c]) or isinstance(first, (dt.date, dt.datetime)):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif first is not None and hasattr(first, "__len__") and not isinstance(first, str):
            df[c] = df[c].map(lambda v: None if v is None else repr([round(float(x), 9) for x in v]))
    floats = [c for c in cols if pd.api.types.is_float_dtype(df[c])]
    keys = [c for c in cols if c not in floats]
    return df.sort_values(keys + floats, na_position="first").reset_index(drop=True), keys, floats


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    g, keys, floats = normalise(got, cols)
    w, _, _ = normalise(want.astype({c: got[c].dtype for c in cols if pd.api.types.is_float_dtype(got[c])}), cols)
    for c in keys:
        gv, wv = g[c].tolist(), w[c].tolist()
        assert [str(x) for x in gv] == [str(x) for x in wv], f"column {c} differs"
    for c in floats:
        for a, b in zip(g[c].tolist(), w[c].tolist()):
            if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
                assert (a is None or math.isnan(a)) and (b is None or math.isnan(b)), f"column {c}: {a} vs {b}"
            else:
                assert a == pytest.approx(b, rel=1e-6, abs=1e-6), f"column {c}: {a} vs {b}"


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    want = duck(small_dir, REFERENCE_SQL[name])
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(ON_ODD_ROWS))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    got = getattr(jobs, name)(spark, odd).toPandas()
    want = duck(odd, REFERENCE_SQL[name])
    assert_same(got, want)
