"""Streaming wind-rose counts from station exports as their files land.

Landing layout: ``<source>/file_name=<name>/`` holding ``line_no, line`` per export file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vindkast.functions.wind import CALM_MS, sector, speed_class
from vindkast.plans.observations import STATION_WIND_RECORD, station_sites
from vindkast.session import materialize
from vindkast.sources.feeds import STATION_WIND_COLUMNS, accepted, classify_station_wind
from vindkast.sources.saved import DayTables
from vindkast.streaming.mast_log import _run

EXPORT_FILE_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("file_name", StringType()),
    ]
)


RECORDS = "station_id string, ts timestamp_ntz, dir_deg double, speed_ms double"
COUNTS = "site string, sector int, speed_class int, n bigint"


def rose_tables(spark: SparkSession, output_dir: str) -> DayTables:
    return DayTables(spark, output_dir, {"records": RECORDS, "counts": COUNTS})


def _day_counts(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Rose counts by day of distinct records."""
    counted = records.where(
        F.col("dir_deg").isNotNull() & (F.col("speed_ms") > F.lit(CALM_MS)) & F.col("dir_deg").between(0.0, 360.0)
    ).join(station_sites(sites), "station_id")
    return counted.groupBy(
        "day", "site", sector(F.col("dir_deg")).alias("sector"), speed_class(F.col("speed_ms")).alias("speed_class")
    ).agg(F.count("*").alias("n"))


def stream_station_wind_rose(
    spark: SparkSession,
    source_dir: str,
    sites: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Rose counts per station site, kept current as export files arrive.

    Records repeated by any later export count once, whatever order the exports arrive in.
    Exports land per station, so event time does not advance evenly and a watermark would
    drop whole stations as late. The stream therefore keeps no state: each micro-batch is
    merged into a saved table of distinct records by day, and only the days that it touches
    are read, merged and counted anew. A batch that is run again after a failure changes
    nothing. Calms, records without direction or speed, and unknown stations drop.
    """
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = reader.parquet(source_dir).select("file_name", "line_no", "line")
    records = accepted(classify_station_wind(lines), STATION_WIND_COLUMNS).select(*STATION_WIND_RECORD)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        tables = rose_tables(batch.sparkSession, output_dir)
        new = materialize(batch.distinct().withColumn("day", F.to_date("ts")))
        days = tables.days_of(new)
        if days:
            version = tables.start()
            merged = tables.write(version, "records", tables.read("records", days).unionByName(new).distinct())
            tables.write(version, "counts", _day_counts(merged, sites))
            tables.finish(version, days)

    query = (
        records.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_rose(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts over all days: ``site, sector, speed_class, n``."""
    counts = rose_tables(spark, output_dir).read("counts")
    return counts.groupBy("site", "sector", "speed_class").agg(F.sum("n").alias("n"))
