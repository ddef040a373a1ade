"""Raw mast logger lines: classify, parse and quarantine.

A logger file interleaves two record kinds:

* temperature ``yyyy-MM-dd HH:mm:ss, <sensor id>, T:<value>``
* wind ``yyyy-MM-dd HH:mm:ss, <letter><speed><dir><temp><u><v><var>``, whose numbers are
  joined only by their signs, e.g. ``a+4.12+213.0-1.30+2.25+3.45+1``.

Everything here is a projection over the line table, so one scan classifies every line
into exactly one of the temperature table, the wind table or the rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.functions.text import finite_double, parse_once, parse_timestamp, split_signed, strip_leading
from vindkast.sources.feeds import fail_on_reject

TEMP_COLUMNS = ["site", "file_name", "line_no", "ts", "sensor_id", "temp_c"]
WIND_COLUMNS = [
    "site",
    "file_name",
    "line_no",
    "ts",
    "sensor_id",
    "speed_ms",
    "dir_deg",
    "temp_c",
    "u_ms",
    "v_ms",
    "aux",
]
REJECT_COLUMNS = ["site", "file_name", "line_no", "line", "reason"]
# Parsed fields that make up a record, without the line's origin.
TEMP_RECORD = ["site", "ts", "sensor_id", "temp_c"]
WIND_RECORD = ["site", "ts", "sensor_id", "speed_ms", "dir_deg", "temp_c", "u_ms", "v_ms", "aux"]

_WIND_VALUES = ["speed_ms", "dir_deg", "temp_c", "u_ms", "v_ms"]


def classify_mast_log(log: DataFrame) -> DataFrame:
    """Every line with its kind ('temp', 'wind' or NULL), parsed fields and, for lines
    that yield no record, a reject reason.

    Reasons, first match wins: 'empty', 'bad_time', 'short_payload', 'bad_value'.
    Each field is parsed once in a first projection; kind and reason are then simple
    tests on those columns, which keeps the generated code small.
    """
    keep = ["site", "file_name", "line_no", "line"]
    fields = F.col("_f")
    third = F.get(fields, 2)
    payload = F.trim(F.get(fields, 1))
    split = parse_once(log, keep, {"_f": F.split(F.col("line"), ",", -1)})
    parsed = parse_once(
        split,
        keep,
        {
            "_blank": F.col("line").rlike(r"^\s*$"),
            "_nf": F.size(fields),
            "_third_blank": third.rlike(r"^\s*$"),
            "ts": parse_timestamp(F.trim(F.get(fields, 0))),
            "_field2": payload,
            "_temp": finite_double(strip_leading(third, " T:")),
            "_tokens": split_signed(F.substr(payload, F.lit(2))),
        },
    ).select(
        "*",
        F.size("_tokens").alias("_nt"),
        *[finite_double(F.get(F.col("_tokens"), k)).alias(f"_w_{name}") for k, name in enumerate(_WIND_VALUES)],
        F.get(F.col("_tokens"), 5).alias("_aux"),
    )
    temp_shape = (F.col("_nf") == 3) & ~F.col("_third_blank")
    wind_shape = (F.col("_nf") == 2) | ((F.col("_nf") == 3) & F.col("_third_blank"))
    wind_ok = wind_shape & (F.col("_nt") >= 6)
    for name in _WIND_VALUES:
        wind_ok = wind_ok & F.col(f"_w_{name}").isNotNull()
    has_ts = F.col("ts").isNotNull()
    kind = F.when(has_ts & temp_shape & F.col("_temp").isNotNull(), F.lit("temp")).when(has_ts & wind_ok, F.lit("wind"))
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~has_ts, F.lit("bad_time"))
        .when(wind_shape & (F.col("_nt") < 6), F.lit("short_payload"))
        .otherwise(F.lit("bad_value"))
    )
    staged = parsed.withColumn("kind", kind)
    is_temp = F.col("kind") == "temp"
    is_wind = F.col("kind") == "wind"
    return staged.select(
        "site",
        "file_name",
        "line_no",
        "line",
        "kind",
        F.when(F.col("kind").isNull(), reason).alias("reason"),
        "ts",
        F.when(is_temp, F.col("_field2")).when(is_wind, F.substring(F.col("_field2"), 1, 1))
        .alias("sensor_id"),
        F.when(is_temp, F.col("_temp")).when(is_wind, F.col("_w_temp_c")).alias("temp_c"),
        *[F.when(is_wind, F.col(f"_w_{n}")).alias(n) for n in ("speed_ms", "dir_deg", "u_ms", "v_ms")],
        F.when(is_wind, F.col("_aux")).alias("aux"),
    )


def mast_temperatures(classified: DataFrame) -> DataFrame:
    """Typed temperature records, one per accepted line."""
    return classified.where(F.col("kind") == "temp").select(*TEMP_COLUMNS)


def mast_winds(classified: DataFrame) -> DataFrame:
    """Typed wind records, one per accepted line; u and v keep their signs."""
    return classified.where(F.col("kind") == "wind").select(*WIND_COLUMNS)


def mast_log_rejects(classified: DataFrame) -> DataFrame:
    """Lines that yield no record, unchanged, with the reason."""
    return classified.where(F.col("kind").isNull()).select(*REJECT_COLUMNS)


def parse_mast_log(log: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(temperatures, winds, rejects) from a line table ``site, file_name, line_no, line``.

    With ``strict`` a line that yields no record fails the job (naming its file, line
    number and reason) instead of going to the rejects table.
    """
    c = classify_mast_log(log)
    if strict:
        c = fail_on_reject(c)
    return mast_temperatures(c), mast_winds(c), mast_log_rejects(c)
