"""Exact duplicate documents, combined step by step so that no group meets in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per input row: ``<id_col>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal texts the row
    with the largest id stays. Copies are combined three times, each time under their
    digest *and* their full text: inside each input partition, then per salt, then over
    the salts. A group of any size therefore reaches a task as at most one row per input
    partition or salt. Each row finds its group by SHA-256 afterwards.

    Rows without an id lose to rows with one. Rows that repeat both id and text are
    counted each and share the verdict. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    per_salt = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "salt", "text")
        .agg(F.max("id").alias("id"), F.count("*").alias("n"))
    )
    groups = materialize(
        per_salt.groupBy("digest", "text")
        .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size")
    )
    return rows.select("id", "digest").join(groups, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
