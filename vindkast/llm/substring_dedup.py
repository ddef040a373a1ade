"""Passages that occur more than once, inside a document or across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize

ANCHOR_WORDS = 8
# Odd multipliers of the two rolling hashes (fractional bits of the golden ratio and of pi).
_STEPS = (0x9E3779B97F4A7C15, 0x243F6A8885A308D3)


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, step: int) -> np.ndarray:
    """A hash of each run of ``length`` words, from the words' hashes."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(step) + hashes[i : i + n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``window`` words the place and the hash of its anchor: the first of
    its short runs with the smallest hash. Equal windows have equal anchors."""
    runs = run_hashes(hashes, min(ANCHOR_WORDS, window), _STEPS[0])
    n = len(hashes) - window + 1
    if n < 1:
        return np.empty(0, np.int64), runs[:0]
    # Minimum over 1, 2, 4, ... runs, with the place of the first one that has it.
    at, least, width, span = np.arange(len(runs)), runs, 1, len(runs) - n + 1
    while width < span:
        shift = min(width, span - width)
        keep = least[:-shift] <= least[shift:]
        at = np.where(keep, at[:-shift], at[shift:])
        least = np.where(keep, least[:-shift], least[shift:])
        width += shift
    return at, least


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _anchor_lists(window: int):
    @F.pandas_udf("array<long>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                at, least = anchors(word_hashes(_split(text)), window)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                out.append(least[first].view(np.int64))
            yield pd.Series(out)

    return found


def _candidate_windows(window: int):
    """The places and 128-bit hashes of the windows whose anchor is in ``shared``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t1, t2, copies, text, shared in batch[["t1", "t2", "copies", "text", "shared"]].itertuples(index=False):
                hashes = word_hashes(_split(text))
                at = np.flatnonzero(np.isin(anchors(hashes, window)[1].view(np.int64), shared))
                yield pd.DataFrame(
                    {
                        "t1": t1,
                        "t2": t2,
                        "copies": copies,
                        "start": at.astype(np.int32),
                        "w1": run_hashes(hashes, window, _STEPS[0])[at].view(np.int64),
                        "w2": run_hashes(hashes, window, _STEPS[1])[at].view(np.int64),
                    }
                )

    return found


def _cut(window: int):
    """The text without the words of repeated windows, and how many words it had and lost."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, copied, starts in batches:
            out = []
            for text, whole, at in zip(texts, copied, starts):
                words = _split(text)
                n = len(words)
                if whole and n >= window:
                    words = []
                elif at is not None:
                    edge = np.zeros(n + 1, np.int64)
                    edge[at] += 1
                    edge[np.asarray(at) + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:n]) == 0)]
                out.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
            yield pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return cut


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``docs`` without the words of every run of ``window`` words that starts anywhere else
    too, plus ``n_words`` and ``n_removed``. The kept words are joined by one space.

    Every occurrence goes, the first included; runs are judged on the input as it is.
    Each window is known by an anchor inside it, and equal windows have equal anchors. So
    only windows whose anchor occurs twice are hashed (128 bits) and counted: about a
    fourteenth of the words are shuffled to find the anchors, and then just the passages
    that look repeated. Texts that are copied whole are counted once, with their number.

    Null, empty and short texts lose nothing; a null text becomes empty. Repeated rows are
    copies of each other. Other columns stay; older ``n_words`` and ``n_removed`` columns
    are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rows = docs.select(
        F.struct(*others).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id")
    ).withColumns({"t1": F.xxhash64("text"), "t2": F.xxhash64(F.lit(1), "text")})
    texts = materialize(
        rows.select("t1", "t2", "id", _anchor_lists(window)("text").alias("anchors"))
        .groupBy("t1", "t2")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("anchors").alias("anchors"))
    )
    weight = F.sum(F.least("copies", F.lit(2)))
    places = texts.select("t1", "t2", "copies", "first_id", F.explode("anchors").alias("anchor"))
    shared = materialize(places.groupBy("anchor").agg(weight.alias("n")).where("n > 1").select("anchor"))
    hits = materialize(
        places.join(shared, "anchor").groupBy("t1", "t2", "copies", "first_id").agg(F.collect_set("anchor").alias("shared"))
    )
    windows = materialize(
        rows.select("t1", "t2", "id", "text")
        .join(hits, ["t1", "t2"])
        .where(F.col("id").eqNullSafe(F.col("first_id")))
        .select("t1", "t2", "copies", "text", "shared")
        .mapInPandas(_candidate_windows(window), "t1 long, t2 long, copies long, start int, w1 long, w2 long")
    )
    repeated = materialize(windows.groupBy("w1", "w2").agg(weight.alias("n")).where("n > 1").select("w1", "w2"))
    partly = (
        windows.where("copies = 1").join(repeated, ["w1", "w2"]).groupBy("t1", "t2").agg(F.collect_set("start").alias("starts"))
    )
    found = materialize(
        partly.select("t1", "t2", F.lit(False).alias("whole"), "starts").unionByName(
            texts.where("copies > 1").select("t1", "t2", F.lit(True).alias("whole"), F.lit(None).cast("array<int>").alias("starts"))
        )
    )
    kept = (
        rows.drop("id")
        .join(found, ["t1", "t2"], "left")
        .select("row", _cut(window)("text", F.coalesce("whole", F.lit(False)), "starts").alias("cut"))
    )
    return kept.select(
        *[F.col("cut.text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c in others or c == text_col],
        "cut.n_words",
        "cut.n_removed",
    )
