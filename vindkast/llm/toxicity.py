"""Toxic documents: boosted trees over a few dense features, with calibrated scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize

# Second-person words of English, German, French and Spanish, which insults tend to stand near.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
# Signs written inside words to hide them, as in id10t or st*pid (both made up).
_HIDDEN = re.compile(r"[A-Za-z][0-9@$*!]+[A-Za-z]")
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALS = bytes(range(65, 91))
STEM = 5
NEAR = 8


def held_out(id_col: str) -> Column:
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Lexicon density and count, lexicon words near a second-person word, and the rates of
    capitals, exclamation and question marks, other punctuation, and hidden letters."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n = len(words) or 1
    hits = [i for i, w in enumerate(words) if w[:STEM] in lexicon]
    near = 0
    if hits:
        spoken = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(spoken):
            at = np.searchsorted(spoken, hits)
            gap = np.minimum(
                np.abs(spoken[np.minimum(at, len(spoken) - 1)] - hits), np.abs(np.array(hits) - spoken[np.maximum(at - 1, 0)])
            )
            near = int((gap <= NEAR).sum())
    octets = text.encode("utf-8", "surrogatepass")
    size = len(octets) or 1
    return [
        len(hits) / n,
        float(len(hits)),
        float(len({words[i][:STEM] for i in hits})),
        near / n,
        (len(octets) - len(octets.translate(None, _CAPITALS))) / size,
        (octets.count(b"!") + octets.count(b"?")) / size,
        (octets.count(b".") + octets.count(b",") + octets.count(b";") + octets.count(b":")) / size,
        len(_HIDDEN.findall(text)) / n,
    ]


def learn_lexicon(labelled: DataFrame, min_share: float = 0.01, min_odds: float = 8.0) -> frozenset[str]:
    """Word beginnings that mark toxic documents: found in at least ``min_share`` of them and
    ``min_odds`` times as often as in the others. As each is in that share of the toxic
    documents, they are at most 1 / ``min_share`` times as many as such a document has."""
    totals = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    beginnings = F.transform(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.substring(w, 1, STEM))
    stems = labelled.select("label", F.explode(F.array_distinct(beginnings)).alias("stem"))
    found = (
        stems.where(F.char_length("stem") >= 3)
        .groupBy("stem")
        .agg(F.sum("label").alias("t"), F.count("*").alias("n"))
        .where(F.col("t") >= max(2.0, min_share * toxic))
        .where((F.col("t") + 0.5) / (toxic + 1) >= min_odds * (F.col("n") - F.col("t") + 0.5) / (clean + 1))
    )
    return frozenset(r["stem"] for r in found.collect())


class ToxicityModel:
    """A lexicon, trees over the dense features, and the calibration of their margin."""

    def __init__(self, lexicon: frozenset[str], base_rate: float, trees=None, calibration=None):
        self.lexicon, self.base_rate, self.trees, self.calibration = lexicon, base_rate, trees, calibration

    def dense(self, docs: DataFrame, text_col: str) -> DataFrame:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([features(t, lexicon) for t in texts])

        return docs.withColumn("toxicity_features", array_to_vector(measured(F.col(text_col))))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``toxicity``, from 0 to 1; all other columns stay. Null and empty texts
        score as texts without words, and repeated rows are scored each. An older column of
        that name is replaced."""
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.base_rate))
        packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
        raw = _margin(self.trees.transform(self.dense(packed, "text")))
        scored = self.calibration.transform(raw)
        return scored.select(
            *[F.col("row").getField(c).alias(c) for c in docs.columns if c != "toxicity"],
            F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)).alias("toxicity"),
        )


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("probability")[1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000
) -> ToxicityModel:
    """Learn from the labelled documents whose id is not ``held_out``.

    At most ``max_rows`` labels are used, picked by a hash of their id. Half of them teach
    the lexicon, three tenths the trees and two tenths the calibration, so that no step
    judges rows that an earlier one has learnt by heart. Several labels of one id count
    as toxic if one is; null labels and null ids are left out. Without toxic and clean rows
    for each step there is no model, and every document scores the share of toxic labels.
    """
    picked = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("label_id"))
        .agg(F.max(F.col(label_col)).cast("double").alias("label"))
        .withColumn("order", F.xxhash64("label_id"))
        .orderBy("order")
        .limit(max_rows)
        .withColumn("part", F.pmod("order", F.lit(10)))
    )
    # The labels are bounded by max_rows, so the documents are filtered where they are read.
    known = materialize(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(picked), F.col("id") == F.col("label_id"))
        .select("label", "part", "text")
    )
    step = F.when(F.col("part") < 5, 0).when(F.col("part") < 8, 1).otherwise(2)
    counts = {(r["step"], r["label"]) for r in known.groupBy(step.alias("step"), "label").count().collect()}
    base_rate = known.agg(F.avg("label")).first()[0] or 0.0
    if len(counts) < 6:
        return ToxicityModel(frozenset(), base_rate)
    model = ToxicityModel(learn_lexicon(known.where("part < 5")), base_rate)
    dense = materialize(model.dense(known.where("part >= 5"), "text").select("label", "part", "toxicity_features").coalesce(4))
    trees = GBTClassifier(
        labelCol="label", featuresCol="toxicity_features", predictionCol="tree_label", maxIter=15, maxDepth=3, seed=1
    )
    model.trees = trees.fit(dense.where("part < 8"))
    held = _margin(model.trees.transform(dense.where("part >= 8")))
    model.calibration = IsotonicRegression(labelCol="label", featuresCol="margin", predictionCol="calibrated").fit(held)
    return model
