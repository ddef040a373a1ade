"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a
codebook, learnt by Lloyd rounds that compare only what may have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vindkast.llm.vectors import lists, matrix, usable
from vindkast.session import SteppedTable


@dataclass
class VectorCodes:
    """``codes`` has a row per vector; ``codebooks`` holds the entries by part and number."""

    codes: DataFrame
    codebooks: np.ndarray

    def codebooks_sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to each entry, in whole numbers."""
    difference = x[:, None, :] - entries[None, :, :]
    return (difference * difference).sum(axis=2)


def nearest_entries(x, entries, moved, code, distance):
    """The nearest entry of each row of ``x`` and its distance; ties go to the lower number.

    ``code`` and ``distance`` are those of the round before, and ``moved`` tells which entries
    have changed since. Where a row's entry stayed, the other entries that stayed are still no
    nearer, so only moved ones are compared with the stored distance. The other rows are
    compared with all entries.
    """
    code, distance = code.copy(), distance.copy()
    scan = moved[code]
    if scan.any():
        all_distances = squared(x[scan], entries)
        code[scan] = all_distances.argmin(axis=1)
        distance[scan] = all_distances.min(axis=1)
    active = np.flatnonzero(moved)
    if len(active) and not scan.all():
        near = squared(x[~scan], entries[active])
        number, least = active[near.argmin(axis=1)], near.min(axis=1)
        old, stored = code[~scan], distance[~scan]
        closer = (least < stored) | ((least == stored) & (number < old))
        code[~scan], distance[~scan] = np.where(closer, number, old), np.where(closer, least, stored)
    return code, distance


def _assign(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with new codes and distances. Each task adds a last row with the sum and
    number of the parts that it gave to each entry."""
    parts, entries, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x = matrix(batch.column("x"), np.int64).reshape(-1, parts, width)
            codes, distances = matrix(batch.column("codes"), np.int64), matrix(batch.column("distances"), np.int64)
            new = [nearest_entries(x[:, p], codebooks[p], moved[p], codes[:, p], distances[:, p]) for p in range(parts)]
            for p, (code, _) in enumerate(new):
                np.add.at(sums[p], code, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
            codes, distances = (np.stack(columns, axis=1) for columns in zip(*new))
            done = [batch.column("row"), batch.column("x"), lists(codes), lists(distances)]
            yield pa.record_batch([*done, pa.nulls(len(x), done[-1].type)], names=columns)
        if sums.any():
            yield pa.record_batch([*(pa.nulls(1, c.type) for c in done), lists(sums.reshape(1, -1))], names=columns)

    columns = [*rows.columns, "sums"]
    kinds = [*(field.dataType for field in rows.schema), ArrayType(LongType())]
    return rows.mapInArrow(assign, StructType([StructField(name, kind) for name, kind in zip(columns, kinds)]))


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> VectorCodes:
    """Codes of the vectors: their other columns, ``codes`` and ``error``.

    Each component becomes the whole number floor(``scale`` · x), and each vector is cut into
    ``parts`` equal parts. A part position's codebook starts as that part of the vectors with
    the ``entries`` smallest ids. Each round gives every part to the nearest entry, then moves
    each entry to the mean of its parts, rounded down; entries without parts stay. After the
    rounds, parts are given out once more: ``codes`` are the numbers of their entries,
    ``error`` the sum of the squared distances.

    Only the codebooks and their sums reach the driver. Codes and distances are written with
    the vectors after each round, in place of those of the round before.

    Vectors that are null, hold a null or non-finite component or have another length than
    the smallest id's are left out. Ties of ids go to the lesser vector, and ids that are
    missing come last. Repeated rows count each. An empty table gives no codes. Components so
    large that errors may not fit in 64 bits end the job with an error.
    """
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    rows = usable(vectors, id_col, vector_col)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    first = [r[0] for r in rows.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(whole).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    limit = int((2**63 / size) ** 0.5 / 2)
    inside = F.forall("x", lambda x: F.abs(x) < limit)
    x = F.when(inside, F.col("x")).otherwise(F.raise_error(F.lit(f"a component times {scale} is beyond {limit}")))

    codebooks = np.array(first, np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    moved = np.ones(codebooks.shape[:2], bool)
    none = F.array_repeat(F.lit(0).cast("long"), parts)
    state = rows.select(F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("row"), whole.alias("x"))
    state = state.select("row", x.alias("x"), none.alias("codes"), none.alias("distances"))
    table = SteppedTable(spark, "vector-codes")
    for _ in range(rounds if first else 0):
        step = table.replace(_assign(state, codebooks, moved))
        sums = np.zeros(codebooks.size + moved.size, np.int64)
        for r in step.select(F.posexplode("sums").alias("place", "part_sum")).groupBy("place").agg(F.sum("part_sum")).collect():
            sums[r[0]] = r[1]
        sums = sums.reshape(*moved.shape, -1)
        used = sums[:, :, -1:]
        means = np.where(used > 0, sums[:, :, :-1] // np.maximum(used, 1), codebooks)
        moved = (means != codebooks).any(axis=2)
        codebooks = means
        state = step.where("row is not null").select("row", "x", "codes", "distances")
    if first:
        state = table.replace(_assign(state, codebooks, moved)).where("row is not null")
    return VectorCodes(
        state.select(
            *[F.col("row").getField(f"c{i}").alias(c) for i, c in enumerate(others)],
            F.transform("codes", lambda c: c.cast("int")).alias("codes"),
            F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"),
        ),
        codebooks,
    )
