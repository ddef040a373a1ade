"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vindkast.llm import exact_dedup, filter_audit, line_dedup, mixing, packing, pii, quality, simhash_dedup
from vindkast.llm import substring_dedup, toxicity, vector_codes, vector_search, warc
from vindkast.llm.common import table
from vindkast.session import materialize, run_folder


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of identical documents stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them, and the
    checksum of what is left."""
    kept = line_dedup.drop_shared_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a training order that mixes the sources at target weights."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source"))
    return mixed.select("doc_id", "source", "mix_weight", "mix_slot", "mix_position")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of each document and where they lie in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels"))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        toxicity.held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and which documents they keep."""
    judged = quality.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to an archive that stores each payload once, and rebuild every
    record from it; ``record_crc32`` is the checksum of its bytes."""
    path = run_folder(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    records = warc.with_record(warc.read_archive(spark, path))
    return records.withColumn("record_crc32", F.crc32("record")).drop("header", "payload", "record")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because they stand in a passage that occurs more
    than once, and the checksum of what is left."""
    kept = substring_dedup.drop_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str):
        one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in each of their orders."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight codes of four bits, with its error and that of its label."""
    compressed = vector_codes.compress_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = materialize(
        compressed.codes.select(
            "vec_id",
            "label",
            F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
            "error",
        )
    )
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(compressed.codebooks_sha256()).alias("codebooks_sha256")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    index = vector_search.build_index(table(spark, data_dir, "embeddings"))
    return vector_search.nearest_neighbours(index, index.entries.where("id % 100 = 0").select("id", "x"))
