"""The model grid: many output files read as one dataset along time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType, TimestampNTZType

# One row per output time and grid cell; profiles are ordered bottom-up, with one more
# element in the staggered geopotential arrays than in the mass-level arrays.
GRID_SCALARS = ["lat", "lon", "terrain_m", "alpha_rad", "t2_k", "u10_ms", "v10_ms"]
GRID_PROFILES = ["theta_pert_k", "p_pert_pa", "p_base_pa", "ph_pert", "ph_base", "u_west", "u_east", "v_south", "v_north"]
GRID_FIELDS = GRID_SCALARS + GRID_PROFILES
GRID_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType()), StructField("j", IntegerType()), StructField("i", IntegerType())]
    + [StructField(c, DoubleType()) for c in GRID_SCALARS]
    + [StructField(c, ArrayType(DoubleType())) for c in GRID_PROFILES]
)


def scan_model_grid(
    spark: SparkSession, path: str | list[str], variables: list[str] | None = None, start=None, end=None
) -> DataFrame:
    """Model output files under ``path`` as one grid table ``ts, j, i, <variables>``.

    The declared schema types every file the same way (a file that disagrees fails the
    read instead of being silently reinterpreted). Only the chosen variables are read from
    the files, and the optional inclusive time range is handed to the Parquet reader, so
    row groups outside it are skipped.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(GRID_SCHEMA).parquet(*paths)
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("ts") <= F.lit(str(end)).cast("timestamp_ntz"))
    cols = variables if variables is not None else GRID_FIELDS
    unknown = sorted(set(cols) - set(GRID_FIELDS))
    if unknown:
        raise ValueError(f"unknown grid variables: {unknown}")
    return df.select("ts", "j", "i", *cols)
