"""From raw documents to packed training sequences, in stages that are each written and
read back.

Every stage takes null, empty and very long texts, and an empty table. Columns that a stage
does not work on come back unchanged, whatever their names. Rows without an id stay until
they are packed; rows that share an id are treated each, unless a stage says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vindkast.llm import line_dedup, mixing, packing, simhash_dedup, toxicity
from vindkast.llm.common import in_one, out_of, table
from vindkast.session import materialize

WORKED_ON = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage works on in one column, where their names
    cannot meet those that an operator adds."""
    return docs.select(*WORKED_ON, in_one([c for c in docs.columns if c not in WORKED_ON]).alias("rest"))


def _put_back(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    rest = out_of("rest", [c for c in columns if c not in WORKED_ON])
    return docs.select(*WORKED_ON, *rest, *added).select(*columns, *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"))
    return _put_back(model.score(_set_aside(docs)).where("toxicity < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others have too. All documents stay; those left
    without text are near copies of each other for the next stage. ``n_chars`` is that of
    the new text."""
    kept = _put_back(line_dedup.drop_shared_lines(_set_aside(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast("long"))
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows that
    share an id all stay if one of them does, and rows without an id stay."""
    classes = simhash_dedup.near_duplicates(docs, shingle=3, max_bits=3)
    first = classes.where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``mix_position``, their place in an order that mixes the sources
    at target weights. An older column of that name is replaced."""
    older = docs.drop("mix_position")
    mixed = mixing.mix_sources(_set_aside(older)).repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return _put_back(mixed, older.columns, "mix_position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 1024 tokens, which follow the mixed order."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, vocabulary, place_col="mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is written to the
    shared checkpoint folder and read back."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
