"""Vectors as numbers that tasks can work on in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """The rows whose vector is given and holds only finite numbers; without ``zero`` it must
    also hold one other than 0. Vectors whose length is not that of the smallest id's are
    left out too, as they cannot be compared."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(finite)
    if not zero:
        rows = rows.where(F.exists(vector_col, lambda x: x != 0))
    first = rows.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector_col)).first()
    return rows.where(F.size(vector_col) == (first[0] if first else 0))


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """The rows of a column of lists of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The column of lists that holds the rows of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype="int32") * rows.shape[1], rows.ravel())
