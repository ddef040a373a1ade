"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately, so that k centroids each give k² cells.
A search visits the cells in the order of their summed distance to the query's halves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vindkast.llm.vectors import matrix, usable
from vindkast.session import materialize

BIN = 1 << 17  # entries that share a shuffle key
BLOCK = 2048  # vectors that are compared at once


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of a sample that fits in memory; ones that lose all rows stay where they are."""
    centroids = sample[np.random.default_rng(1).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        own = np.eye(k)[squared_distances(sample, centroids).argmin(1)]
        sizes = own.sum(0)[:, None]
        centroids = np.where(sizes > 0, own.T @ sample / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass
class MultiIndex:
    """``entries`` (``id, x, cell``) are sorted by cell; ``counts`` are their numbers by cell."""

    halves: tuple[np.ndarray, np.ndarray]
    entries: DataFrame
    counts: np.ndarray

    def half_distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves of the rows of ``x`` to their centroids."""
        cut = self.halves[0].shape[1]
        return squared_distances(x[:, :cut], self.halves[0]), squared_distances(x[:, cut:], self.halves[1])

    def bins(self) -> tuple[np.ndarray, np.ndarray]:
        """Each cell's first shuffle key and how many it has. Small neighbouring cells share a
        key; a cell of any size is cut into as many as it needs."""
        start = self.counts.cumsum() - self.counts
        first = start // BIN
        return first, np.maximum(start + self.counts - 1, start) // BIN - first + 1


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", fit_rows: int = 20_000) -> MultiIndex:
    """Index all vectors that can be compared and have an id.

    Centroids are learnt from about ``fit_rows`` vectors drawn from all. There are about four
    cells per root of the number of vectors, and at most 1024², so their counts stay small.
    """
    usable_rows = usable(vectors.where(F.col(id_col).isNotNull()), id_col, vector_col, zero=False)
    rows = usable_rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    n = rows.count()
    drawn = rows.sample(min(1.0, fit_rows / max(1, n)), seed=3).limit(2 * fit_rows).select("x").toArrow()["x"].combine_chunks()
    sample = matrix(drawn if len(drawn) else rows.limit(1).select("x").toArrow()["x"].combine_chunks(), float) if n else np.zeros((1, 2))
    k = min(1024, len(sample), math.ceil(2 * n**0.25) or 1)
    cut = (sample.shape[1] + 1) // 2
    index = MultiIndex((fit_centroids(sample[:, :cut], k), fit_centroids(sample[:, cut:], k)), rows, np.zeros(k * k, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = half_distances(matrix(batch.column("x"), float))
            cells = left.argmin(1) * k + right.argmin(1)
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.int64())], names=["id", "x", "cell"])

    half_distances = MultiIndex(index.halves, None, None).half_distances
    placed = rows.mapInArrow(place, "id long, x array<double>, cell long")
    index.entries = materialize(placed.repartitionByRange("cell", "id").sortWithinPartitions("cell"))
    for r in index.entries.groupBy("cell").count().collect():
        index.counts[r["cell"]] = r["count"]
    return index


def nearest_cells(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int]]:
    """Summed distance and number of each cell, nearest first, from the distances of a
    query's halves to their centroids."""
    a, b = left.argsort(), right.argsort()
    waiting = [(left[a[0]] + right[b[0]], 0, 0)]
    while waiting:
        distance, i, j = heapq.heappop(waiting)
        yield distance, a[i] * len(right) + b[j]
        if j == 0 and i + 1 < len(a):
            heapq.heappush(waiting, (left[a[i + 1]] + right[b[0]], i + 1, 0))
        if j + 1 < len(b):
            heapq.heappush(waiting, (left[a[i]] + right[b[j + 1]], i, j + 1))


def nearest_in_block(query_ids, queries, ids, x, open_to, k: int):
    """Query number, id and distance of the ``k`` nearest rows of ``x`` for each query, of
    those that ``open_to`` allows. Ties go to the smaller id."""
    rough = np.where(open_to & (query_ids[:, None] != ids), squared_distances(queries, x), np.inf)
    last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    # Rough distances may be off in their last digits, so near ties are measured anew.
    q, at = np.nonzero((rough <= (last + 1e-9 * (1 + last))[:, None]) & np.isfinite(rough))
    distance = np.sqrt(((queries[q] - x[at]) ** 2).sum(1))
    order = np.lexsort((ids[at], distance, q))
    q, at, distance = q[order], at[order], distance[order]
    nth = np.arange(len(q)) - np.searchsorted(q, q)
    return q[nth < k], at[nth < k], distance[nth < k]


def nearest_of_all(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest per ``query_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def entries_to_visit(index: MultiIndex, queries: DataFrame, k: int, recall: float, pilots: int = 64) -> int:
    """How many entries a search must visit to find the share ``recall`` of the true nearest
    neighbours, measured on up to ``pilots`` queries that are compared with every entry."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(pilots).toArrow()
    if not len(some):
        return 0
    ids, x = some["id"].to_numpy(), matrix(some["x"].combine_chunks(), float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, cells = batch.column("id").to_numpy(), batch.column("cell").to_numpy()
            if len(others):
                q, at, distance = nearest_in_block(ids, x, others, matrix(batch.column("x"), float), True, k)
                yield pa.record_batch([ids[q], others[at], distance, cells[at]], names=["query_id", "vec_id", "score", "cell"])

    found = index.entries.mapInArrow(compare, "query_id long, vec_id long, score double, cell long")
    wanted: dict[int, list[int]] = {}
    for r in nearest_of_all(found, k).select("query_id", "cell").collect():
        wanted.setdefault(r["query_id"], []).append(r["cell"])
    visited = []
    for i, left, right in zip(ids, *index.half_distances(x)):
        seen, missing = 0, wanted.get(i, [])
        for _, cell in nearest_cells(left, right):
            if not missing:
                break
            seen += int(index.counts[cell])
            visited += [seen] * missing.count(cell)
            missing = [c for c in missing if c != cell]
    return int(np.quantile(visited, recall, method="higher")) if visited else 0


def nearest_neighbours(index: MultiIndex, queries: DataFrame, k: int = 10, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest entries of each query (``id, x``) by Euclidean distance, as found:
    ``query_id, rank, vec_id, score``. Entries with the query's own id are no candidates, and
    ties go to the smaller id.

    A query visits cells until they hold as many entries as ``entries_to_visit`` says for
    ``recall``; all entries of these cells are compared with it. Cells are packed into bins, and
    queries meet entries in blocks by bin, so a cell that holds a third of all vectors is
    spread over many tasks. Of queries that share an id the lesser vector counts.
    """
    queries = materialize(queries.groupBy("id").agg(F.min("x").alias("x")))
    wanted = entries_to_visit(index, queries, k, recall)
    counts, (first_bin, n_bins), centroids = index.counts, index.bins(), MultiIndex(index.halves, None, None)
    side = len(index.halves[1])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries in blocks by bin, each with the summed distance of its last cell."""
        for batch in batches:
            x = matrix(batch.column("x"), float)
            by_bin: dict[int, list[int]] = {}
            reach = np.zeros(len(x))
            for i, (left, right) in enumerate(zip(*centroids.half_distances(x))):
                seen, bins = 0, set()
                for distance, cell in nearest_cells(left, right):
                    if counts[cell]:
                        bins.update(range(first_bin[cell], first_bin[cell] + n_bins[cell]))
                    seen, reach[i] = seen + counts[cell], distance
                    if seen >= wanted:
                        break
                for b in bins:
                    by_bin.setdefault(int(b), []).append(i)
            for b, rows in by_bin.items():
                for start in range(0, len(rows), BLOCK):
                    some = rows[start : start + BLOCK]
                    values = [[b], [batch.column("id").to_numpy()[some]], [reach[some]], [x[some].ravel()]]
                    yield pa.record_batch([pa.array(v) for v in values], names=["bin", "query_ids", "reach", "query_x"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries in blocks by bin; they come sorted by cell."""
        for batch in batches:
            ids, cells, x = batch.column("id").to_numpy(), batch.column("cell").to_numpy(), matrix(batch.column("x"), float)
            bins = first_bin[cells] + np.arange(len(ids)) % n_bins[cells]
            for b in np.unique(bins):
                rows = np.flatnonzero(bins == b)
                for start in range(0, len(rows), BLOCK):
                    some = rows[start : start + BLOCK]
                    values = [[int(b)], [ids[some]], [cells[some]], [x[some].ravel()]]
                    yield pa.record_batch([pa.array(v) for v in values], names=["bin", "ids", "cells", "x"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row].values.to_numpy() for name in batch.schema.names}
                x, cells = of["x"].reshape(len(of["ids"]), -1), of["cells"]
                left, right = centroids.half_distances(of["query_x"].reshape(len(of["query_ids"]), -1))
                # A block holds few cells, so their distances are looked up once per cell.
                own, at = np.unique(cells, return_inverse=True)
                near = left[:, own // side] + right[:, own % side] <= (of["reach"] * (1 + 1e-9) + 1e-12)[:, None]
                some = near.any(1)
                if some.any():
                    ids, some_x = of["query_ids"][some], of["query_x"].reshape(len(some), -1)[some]
                    q, found, distance = nearest_in_block(ids, some_x, of["ids"], x, near[some][:, at], k)
                    yield pa.record_batch([ids[q], of["ids"][found], distance], names=["query_id", "vec_id", "score"])

    asked = queries.mapInArrow(visits, "bin long, query_ids array<long>, reach array<double>, query_x array<double>")
    stored = index.entries.mapInArrow(blocks, "bin long, ids array<long>, cells array<long>, x array<double>")
    found = stored.join(asked, "bin").drop("bin").mapInArrow(compare, "query_id long, vec_id long, score double")
    return nearest_of_all(found, k).select("query_id", "rank", "vec_id", "score")
