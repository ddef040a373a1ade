"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.operators.components import connected_components
from vindkast.session import materialize

BITS = 64
# Reference fingerprints whose distances are stored with each fingerprint. They are the
# rows of a Walsh matrix, of which any two differ in exactly half the bits, so each
# distance tells something that the others do not.
N_PIVOTS = 16


def pivots(n: int = N_PIVOTS) -> list[int]:
    """``n`` reference fingerprints as signed 64-bit integers."""
    rows = [sum((bin(r & b).count("1") & 1) << b for b in range(BITS)) for r in range(1, n + 1)]
    return [r - (1 << BITS) if r >> (BITS - 1) else r for r in rows]


def simhash(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased words of ``text`` in shingles of ``shingle`` words, as an
    unsigned 64-bit integer. A text with fewer words is one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    # One buffer holds all words; a shingle is the slice from its first to its last word.
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    view = memoryview(joined)
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    hashes = np.fromiter((digest(view[s:e], 42) for s, e in spans), np.uint64, len(words) - k + 1)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part : part + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, fp`` with the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), signed(F.col(text_col)).alias("fp"))


def _tables(max_bits: int, blocks: int) -> list[int]:
    """Masks of ``blocks - max_bits`` of the blocks that 64 bits are cut into: fingerprints
    at most ``max_bits`` apart agree on at least one mask."""
    edge = [round(BITS * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(blocks)]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_fingerprints(distinct: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs ``a, b`` (a < b) of the distinct fingerprints ``fp`` that differ in at most
    ``max_bits`` bits.

    Each fingerprint carries its distances to the pivots. Two fingerprints d bits apart
    cannot differ by more than d in any of these, so a pair whose largest coordinate
    difference exceeds ``max_bits`` is discarded, and the survivors are verified bit by
    bit. Only fingerprints that agree on all but ``max_bits`` of ``blocks`` blocks are
    ever paired; no close pair escapes that, and more blocks mean longer keys for larger
    corpora. A pair is reported by the first key it shares.
    """
    reference = pivots()
    masks = _tables(max_bits, blocks)
    keyed = distinct.select(
        "fp",
        F.array(*[_distance(F.col("fp"), F.lit(p)).cast("byte") for p in reference]).alias("to_pivots"),
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("mask_no", "key"),
    )
    a = keyed.select("mask_no", "key", F.col("fp").alias("a"), F.col("to_pivots").alias("pa"))
    b = keyed.select("mask_no", "key", F.col("fp").alias("b"), F.col("to_pivots").alias("pb"))
    close = F.lit(True)
    for i in range(len(reference)):
        close = close & (F.abs(F.col("pa")[i] - F.col("pb")[i]) <= max_bits)
    return (
        a.join(b, ["mask_no", "key"])
        .where((F.col("a") < F.col("b")) & close & (_distance(F.col("a"), F.col("b")) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3, blocks: int = 6
) -> DataFrame:
    """One row per input row: ``<id_col>, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document itself included.
    Documents with one fingerprint are joined through it, so copies add no pairs.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Repeated
    rows come back each; rows without an id get the smallest id of their component, null
    if it has none. Other columns are ignored.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle))
    distinct = materialize(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = materialize(connected_components(near_fingerprints(distinct.select("fp"), max_bits, blocks)))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = materialize(grouped.join(smallest, "root").select("fp", "component_id"))
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
