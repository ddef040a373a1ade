"""Parsers for the cleaned mast wind feed and the two station export formats.

Each parser returns one DataFrame holding every line with either its typed fields or a
reject reason, plus helpers that split it into the typed table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.text import finite_double, leading_digits, parse_once, parse_timestamp

MAST_WIND_FEED_COLUMNS = ["site", "file_name", "line_no", "ts", "speed_ms", "dir_deg", "level"]
STATION_OBS_COLUMNS = [
    "file_name",
    "line_no",
    "station_id",
    "ts",
    "dir_deg",
    "speed_ms",
    "temp_2m_c",
    "temp_10m_c",
]
STATION_WIND_COLUMNS = ["file_name", "line_no", "station_id", "ts", "dir_deg", "speed_ms"]


def _integral(d):
    return F.when(d == F.floor(d), d.try_cast("int"))


def classify_mast_wind_feed(feed: DataFrame) -> DataFrame:
    """Lines ``yyyy-MM-ddTHH:mm:ss,<speed>,<dir>,<level>``.

    Another field count ('field_count') or a timestamp in any other layout ('bad_time')
    rejects the line. Unreadable speed or direction is NULL; the level is the fourth
    field's number when it is whole, so ``1.0`` is level 1 and unknown levels stay.
    """
    f = F.split(F.col("line"), ",", -1)
    parsed = parse_once(
        feed,
        ["site", "file_name", "line_no", "line"],
        {
            "_nf": F.size(f),
            "ts": parse_timestamp(F.trim(F.get(f, 0)), "yyyy-MM-dd'T'HH:mm:ss"),
            "speed_ms": finite_double(F.get(f, 1)),
            "dir_deg": finite_double(F.get(f, 2)),
            "level": _integral(finite_double(F.get(f, 3))),
        },
    )
    reason = F.when(F.col("_nf") != 4, F.lit("field_count")).when(F.col("ts").isNull(), F.lit("bad_time"))
    return parsed.withColumn("reason", reason).drop("_nf")


def classify_station_obs(obs: DataFrame) -> DataFrame:
    """Semicolon lines ``<station>;<ts>;<dir>;<speed>;<T 2 m>;<T 10 m>``.

    Headers, disclaimers and lines whose id is not all digits or whose time does not
    parse are rejects; missing measures ('', '-', 'x', ...) become NULL.
    """
    f = F.split(F.col("line"), ";", -1)
    parsed = parse_once(
        obs,
        ["file_name", "line_no", "line"],
        {
            "_nf": F.size(f),
            "station_id": F.trim(F.get(f, 0)),
            "ts": parse_timestamp(F.trim(F.get(f, 1))),
            "dir_deg": finite_double(F.get(f, 2)),
            "speed_ms": finite_double(F.get(f, 3)),
            "temp_2m_c": finite_double(F.get(f, 4)),
            "temp_10m_c": finite_double(F.get(f, 5)),
        },
    )
    reason = (
        F.when(F.col("_nf") != 6, F.lit("field_count"))
        .when(~F.col("station_id").rlike(r"^\d+$"), F.lit("bad_station"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("reason", reason).drop("_nf")


def classify_station_wind(wind: DataFrame) -> DataFrame:
    """Semicolon lines ``<station> (<code>);<ts>;<dir>;<speed>``; the station id is the
    leading digits of the first field."""
    f = F.split(F.col("line"), ";", -1)
    parsed = parse_once(
        wind,
        ["file_name", "line_no", "line"],
        {
            "_nf": F.size(f),
            "station_id": leading_digits(F.get(f, 0)),
            "ts": parse_timestamp(F.trim(F.get(f, 1))),
            "dir_deg": finite_double(F.get(f, 2)),
            "speed_ms": finite_double(F.get(f, 3)),
        },
    )
    reason = (
        F.when(F.col("_nf") != 4, F.lit("field_count"))
        .when(F.col("station_id").isNull(), F.lit("bad_station"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("reason", reason).drop("_nf")


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """``classified`` with a check that fails the job at the first line holding a reject
    reason; the error names the file, the line number and the reason. The check runs in
    the tasks that parse the lines, so no extra pass or driver action is needed."""
    origin = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    message = F.concat(F.lit("unreadable line "), origin, F.lit(" ("), F.col("reason"), F.lit(")"))
    return classified.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())


def accepted(classified: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """The typed rows of a classified feed; with ``strict`` a rejected line fails the job
    instead of going to the quarantine."""
    if strict:
        classified = fail_on_reject(classified)
    return classified.where(F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame) -> DataFrame:
    """The quarantined lines of a classified feed, with their origin and reason."""
    keep = [c for c in ("site", "file_name", "line_no", "line", "reason") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*keep)


def parse_mast_wind_feed(feed: DataFrame, strict: bool = False) -> DataFrame:
    return accepted(classify_mast_wind_feed(feed), MAST_WIND_FEED_COLUMNS, strict)


def parse_station_obs(obs: DataFrame, strict: bool = False) -> DataFrame:
    return accepted(classify_station_obs(obs), STATION_OBS_COLUMNS, strict)


def parse_station_wind(wind: DataFrame, strict: bool = False) -> DataFrame:
    return accepted(classify_station_wind(wind), STATION_WIND_COLUMNS, strict)
