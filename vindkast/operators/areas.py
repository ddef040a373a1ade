"""Connected areas of marked grid cells, followed over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.operators.components import connected_components
from vindkast.session import materialize

BLOCK_CELLS = 64
HOUR = np.timedelta64(1, "h")


def _first_of_area(cells: pd.DataFrame) -> pd.DataFrame:
    """Each cell of one block with the first cell (by time, j, i) that it is linked to in there."""
    cells = cells.sort_values(["ts", "j", "i"], ignore_index=True)
    ts, j, i = cells["ts"], cells["j"], cells["i"]
    index = pd.MultiIndex.from_arrays([ts, j, i])
    after = np.concatenate([index.get_indexer(pd.MultiIndex.from_arrays(k)) for k in ([ts, j, i + 1], [ts, j + 1, i], [ts + HOUR, j, i])])
    cell = np.tile(np.arange(len(cells)), 3)[after >= 0]
    after = after[after >= 0]
    first = np.arange(len(cells))
    while (first[cell] != first[after]).any():
        a, b = first[cell], first[after]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]
    return cells.assign(first_ts=ts.to_numpy()[first], first_j=j.to_numpy()[first], first_i=i.to_numpy()[first])


def linked_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Areas of the distinct marked cells ``ts, j, i``.

    Cells are linked to those beside them at the same time and to themselves one hour earlier
    or later. Returns every cell with its ``part``, the piece of its area within one day and
    64 by 64 cells, and for parts that continue in other blocks ``part, area``. Parts and areas
    are named by their first cell, a struct of ``ts, j, i``.

    A task labels one block, whatever the size of the area, and only cells on the faces of
    blocks are joined to find parts that belong together.
    """
    block = [F.to_date("ts"), F.floor(F.col("j") / BLOCK_CELLS), F.floor(F.col("i") / BLOCK_CELLS)]
    schema = "ts timestamp_ntz, j int, i int, first_ts timestamp_ntz, first_j int, first_i int"
    labelled = cells.select("ts", "j", "i").groupBy(*block).applyInPandas(lambda pdf: _first_of_area(pdf[["ts", "j", "i"]]), schema)
    first = F.struct(F.col("first_ts").alias("ts"), F.col("first_j").alias("j"), F.col("first_i").alias("i"))
    parts = materialize(labelled.select("ts", "j", "i", first.alias("part")))

    later = F.col("ts") + F.expr("INTERVAL 1 HOUR")
    faces = [
        (F.pmod(F.col("i") + 1, F.lit(BLOCK_CELLS)) == 0, F.struct("ts", "j", (F.col("i") + 1).alias("i"))),
        (F.pmod(F.col("j") + 1, F.lit(BLOCK_CELLS)) == 0, F.struct("ts", (F.col("j") + 1).alias("j"), "i")),
        (F.to_date(later) != F.to_date("ts"), F.struct(later.alias("ts"), "j", "i")),
    ]
    across = F.explode(F.array_compact(F.array(*[F.when(on_face, beyond) for on_face, beyond in faces])))
    links = parts.select(F.col("part").alias("a"), across.alias("to")).select("a", "to.*")
    pairs = links.join(parts.withColumnRenamed("part", "b"), ["ts", "j", "i"]).select("a", "b")
    return parts, connected_components(pairs).select(F.col("node").alias("part"), F.col("root").alias("area"))
