"""Small builders for hand-made test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

SENSOR_COLUMNS = "site string, sensor_id string, kind string, height_m double, cal_slope double, cal_offset double"

# A mast with six thermometers, anemometers a (10 m) and b (30 m), and the two level
# codes of the cleaned wind feed; thermometer ids and coefficients are made up.
MAST_SENSORS = [
    ("mast", "A0 01 00 00 00 00", "temp", 2.0, 0.0, 0.0),
    ("mast", "A0 02 00 00 00 00", "temp", 10.0, 0.01, 0.1),
    ("mast", "A0 03 00 00 00 00", "temp", 30.0, -0.02, 0.25),
    ("mast", "A0 04 00 00 00 00", "temp", 50.0, 0.005, -0.3),
    ("mast", "A0 05 00 00 00 00", "temp", 65.0, 0.002, -0.05),
    ("mast", "A0 06 00 00 00 00", "temp", 75.0, -0.004, 0.08),
    ("mast", "a", "wind", 10.0, 0.0, 0.0),
    ("mast", "b", "wind", 30.0, 0.0, 0.0),
    ("mast", "1", "level", 10.0, 0.0, 0.0),
    ("mast", "2", "level", 30.0, 0.0, 0.0),
]

# Logger lines in the mast format, made up for the tests: a banner, temperatures around
# 01:00 including both range limits, wind from a, b and the discarded c, a 15 m/s spike
# and a truncated payload.
SAMPLE_LOG = [
    "logger restarted",
    "2018-01-10 01:00:00, A0 02 00 00 00 00, T:-4.50",
    "2018-01-10 01:09:59, A0 02 00 00 00 00, T:-5.50",
    "2018-01-10 01:10:00, A0 02 00 00 00 00, T:-3.00",
    "2018-01-10 01:20:00, A0 02 00 00 00 00, T:-7.00",
    "2018-01-10 01:01:00, A0 02 00 00 00 00, T:-17.00",
    "2018-01-10 01:02:00, A0 03 00 00 00 00, T:40.00",
    "2018-01-10 01:03:00, A0 03 00 00 00 00, T: -4.00",
    "2018-01-10 01:00:05, a+1.00+090.0-5.00-1.00+0.00+0",
    "2018-01-10 01:00:05, b+3.00+270.0-4.00+3.00+0.00+0",
    "2018-01-10 01:00:05, c+4.00+270.0-3.50+4.00+0.00+0",
    "2018-01-10 01:00:10, a+15.00+270.0-5.00+15.00+0.00+0",
    "2018-01-10 01:00:15, a+2.00+180.0",
]


def sensors_df(spark, rows=MAST_SENSORS):
    return spark.createDataFrame(rows, SENSOR_COLUMNS)


def log_df(spark, lines=SAMPLE_LOG, site="mast", file_name="180110.TXT"):
    rows = [(site, file_name, n + 1, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "site string, file_name string, line_no long, line string")


def ntz(text: str):
    return F.lit(text).cast("timestamp_ntz")


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
