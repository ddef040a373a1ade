"""Streaming jobs over logger files as they land.

Landing layout: one Parquet file set per logger file under
``<source>/site=<site>/file_name=<name>/`` holding ``line_no, line`` (the same line
table the batch jobs read). Every job keeps its progress and state in a checkpoint
folder, so it can be stopped and restarted at any point and resumes where it left off.

Event time is the parsed reading time; for watermarks it is carried as a zoned
timestamp in the session time zone (UTC in sessions built by :mod:`vindkast.session`)
and turned back into a zone-less time on output. A stream has one watermark across all
sites, so logger files should land roughly in time order for every site (each day's
files together); a line counts if it is at most ``lateness`` behind the newest reading
seen from any site.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vindkast.functions.thermo import calibrate
from vindkast.operators.quality import in_first_ten_minutes, temp_in_range
from vindkast.plans.observations import sensors_of_kind
from vindkast.plans.verify import pair_model_obs
from vindkast.sources.mast_log import REJECT_COLUMNS, TEMP_RECORD, classify_mast_log

LOG_FILE_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("site", StringType()),
        StructField("file_name", StringType()),
    ]
)
RECORD_COLUMNS = ["site", "file_name", "line_no", "kind", "ts", "sensor_id", "temp_c", "speed_ms", "dir_deg", "u_ms", "v_ms"]
DEFAULT_LATENESS = "1 day"


def read_log_stream(spark: SparkSession, source_dir: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Logger lines of every file landing under ``source_dir``."""
    reader = spark.readStream.schema(LOG_FILE_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir).select("site", "file_name", "line_no", "line")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def load_mast_log_incrementally(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, max_bytes_per_trigger: int | None = None
) -> None:
    """Parse newly landed logger files into one table at ``target_dir``, processing whatever
    has arrived and then stopping. ``read_loaded`` gives its records or its rejected lines.

    Each micro-batch parses its lines once and writes its own folder, replacing it if the
    batch is ever re-run after a failure, and the file source remembers which files were
    taken in which batch, so every line lands exactly once across any number of stops and
    restarts.
    """
    columns = RECORD_COLUMNS + [c for c in REJECT_COLUMNS if c not in (*RECORD_COLUMNS, "line")]
    refused_line = F.when(F.col("kind").isNull(), F.col("line")).alias("line")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = classify_mast_log(batch).select(*columns, refused_line)
        lines.write.mode("overwrite").parquet(os.path.join(target_dir, f"batch_id={batch_id}"))

    query = (
        read_log_stream(spark, source_dir, max_bytes_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_loaded(spark: SparkSession, target_dir: str, name: str = "records") -> DataFrame:
    """The loaded ``records`` of both kinds, or the ``rejects`` with their reasons."""
    lines = spark.read.parquet(target_dir)
    if name == "rejects":
        return lines.where(F.col("kind").isNull()).select(*REJECT_COLUMNS)
    return lines.where(F.col("kind").isNotNull()).select(*RECORD_COLUMNS)


def _temperature_buckets(lines: DataFrame, sensors: DataFrame, lateness: str, top_of_hour_only: bool) -> DataFrame:
    c = classify_mast_log(lines)
    temps = c.where(F.col("kind") == "temp").select(*TEMP_RECORD).withColumn("_et", F.col("ts").cast("timestamp"))
    temps = temps.withWatermark("_et", lateness).dropDuplicatesWithinWatermark(TEMP_RECORD)
    temps = temps.where(temp_in_range(F.col("temp_c")))
    if top_of_hour_only:
        temps = temps.where(in_first_ten_minutes(F.col("ts")))
    j = temps.join(sensors_of_kind(sensors, "temp"), ["site", "sensor_id"])
    j = j.withColumn("temp_c", calibrate(F.col("temp_c"), F.col("cal_slope"), F.col("cal_offset")))
    agg = j.groupBy("site", "height_m", F.window("_et", "10 minutes").alias("w")).agg(
        F.avg("temp_c").alias("temp_c"), F.count("*").alias("n")
    )
    return agg.select("site", "height_m", F.col("w.start").cast("timestamp_ntz").alias("ts"), "temp_c", "n")


FLUSHED = "_open_buckets_flushed"
BUCKET_KEYS = ("site", "gridbox", "height_m", "ts")


def _watermark_of(query: StreamingQuery):
    """The query's current event-time watermark as a zone-less timestamp, or None."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark or mark.startswith("1970-01-01T00:00:00"):
        return None
    return mark.replace("T", " ").replace("Z", "")


def _lines_since(lines: DataFrame, watermark) -> DataFrame:
    """Without the lines whose reading is older than any bucket that ``watermark`` holds open.

    A reading's line begins with its time, whose text sorts as the time does, so old lines are
    told by a comparison and need no parsing. All landed files are still read.
    Lines that begin with a blank sort before all digits and stay: blanks before a time are allowed.
    """
    if watermark is None:
        return lines
    first = _first_open(watermark).cast("string")
    return lines.where((F.col("line") >= first) | (F.col("line") < F.lit("0")))


def _first_open(watermark) -> Column:
    """The earliest start of a bucket that the watermark still holds open."""
    return F.lit(watermark).cast("timestamp_ntz") - F.expr("INTERVAL 10 MINUTES")


def _flush_open_buckets(spark, batch_rows: DataFrame, emitted_dir: str, keys: list[str], watermark) -> None:
    """After a bounded replay, write the buckets the watermark still holds open.

    Buckets that end after the watermark were never emitted; they are computed from the
    landed lines with a batch query (limited to readings after the watermark less one
    bucket) and written beside the output, skipping any key already emitted. Each flush has
    its own numbered folder: ``read_stream_output`` takes a bucket from the newest one, and
    from none once the stream itself has emitted it, so restarts never double a row.
    """
    if watermark is not None:
        batch_rows = batch_rows.where(F.col("ts") >= _first_open(watermark))
    try:
        emitted = spark.read.parquet(emitted_dir).select(*keys)
        batch_rows = batch_rows.join(emitted, keys, "left_anti")
    except Exception as err:  # nothing emitted yet: the output folder has no files
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    batch_rows.write.parquet(os.path.join(emitted_dir, FLUSHED, f"flush={time.time_ns()}"))


def stream_mast_temperature_10min(
    spark: SparkSession,
    source_dir: str,
    sensors: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    max_bytes_per_trigger: int | None = None,
    flush: bool = False,
) -> None:
    """10-minute means of calibrated mast temperature, each bucket written once final.

    Identical records count once and lines up to ``lateness`` behind the newest reading
    still count; a bucket is appended to ``output_dir`` when the watermark passes its end.
    With ``flush`` (for a replay of a finished period) the buckets still open at the end
    are appended too.
    """
    from vindkast.plans.observations import mast_temperature_10min, mast_temperature_readings
    from vindkast.sources.mast_log import mast_temperatures

    lines = read_log_stream(spark, source_dir, max_bytes_per_trigger)
    buckets = _temperature_buckets(lines, sensors, lateness, top_of_hour_only=False)
    query = (
        buckets.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if flush:
        landed = spark.read.schema(LOG_FILE_SCHEMA).parquet(source_dir).select("site", "file_name", "line_no", "line")
        watermark = _watermark_of(query)
        recent = _lines_since(landed, watermark)
        rows = mast_temperature_10min(
            mast_temperature_readings(mast_temperatures(classify_mast_log(recent)), sensors)
        ).select("site", "height_m", "ts", "temp_c", "n")
        _flush_open_buckets(spark, rows, output_dir, ["site", "height_m", "ts"], watermark)


def stream_verification_pairs(
    spark: SparkSession,
    source_dir: str,
    sensors: DataFrame,
    model_temp: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    max_bytes_per_trigger: int | None = None,
    flush: bool = False,
) -> None:
    """Mast temperature pairs written as the logger files arrive.

    Each hour's first 10-minute bucket is averaged as in the batch pairing and, once the
    watermark has passed it, joined with the fixed model extract ``model_temp`` (a static
    table in a stream-static join) and appended to ``output_dir``.
    """
    from vindkast.plans.observations import mast_temperature_readings
    from vindkast.plans.verify import verify_mast_temperature
    from vindkast.sources.mast_log import mast_temperatures

    lines = read_log_stream(spark, source_dir, max_bytes_per_trigger)
    obs = _temperature_buckets(lines, sensors, lateness, top_of_hour_only=True).withColumnRenamed("temp_c", "obs_temp_c")
    model = model_temp.select("site", "gridbox", "height_m", "ts", F.col("temp_c").alias("model_temp_c"))
    pairs = pair_model_obs(obs, model, "obs_temp_c", "model_temp_c")
    query = (
        pairs.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if flush:
        landed = spark.read.schema(LOG_FILE_SCHEMA).parquet(source_dir).select("site", "file_name", "line_no", "line")
        watermark = _watermark_of(query)
        recent = _lines_since(landed, watermark)
        rows = verify_mast_temperature(
            mast_temperature_readings(mast_temperatures(classify_mast_log(recent)), sensors), model_temp
        )
        _flush_open_buckets(spark, rows, output_dir, ["site", "gridbox", "height_m", "ts"], watermark)


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything a bucketed stream wrote, each bucket once: its committed files, and the
    newest flush of buckets that the stream has not emitted."""
    committed = spark.read.parquet(output_dir)
    flushed_dir = os.path.join(output_dir, FLUSHED)
    try:
        flushed = spark.read.parquet(flushed_dir)
    except Exception as err:  # no flush has run
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return committed
    keys = [c for c in BUCKET_KEYS if c in committed.columns]
    newest = (
        flushed.join(committed.select(*keys), keys, "left_anti")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*committed.columns), "flush").alias("row"))
    )
    return committed.unionByName(newest.select("row.*"))
