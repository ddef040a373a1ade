"""What each text filter removes, alone and behind the others, in every order of the filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize

LETTERS = "ABCDE"
A, B, C, D, E = (1 << i for i in range(5))

_CAPITALS = bytes(range(65, 91))
_INNER_BYTES = bytes(range(128, 192))  # those of a character after its first
_SYMBOLS = b"#$%&*|"
ROWS_PER_SALT = 10_000


def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, one bit each. A: fewer than 100 words.
    B: under 80 % of the words differ. C: over 10 % of the characters are capitals A to Z.
    D: it holds one of ``#$%&*|``. Words are split at ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _INNER_BYTES))
    return (
        A * (len(words) < 100)
        | B * (100 * len(set(words)) < 80 * len(words))
        | C * (100 * capitals > 10 * characters)
        | D * (len(text.translate(None, _SYMBOLS)) < len(text))
    )


def _failed_filters(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([failed_filters(t) for t in texts], dtype="int32")


def earlier_copies(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``id, part, text, hash``) whose exact text a smaller id has too:
    ``id, part, hash``.

    ``repeated`` holds the hashes that occur more than once with their number ``copies``, so
    only texts that may have a copy are compared. A text's smallest id stands for all others
    in the semi-join, and is spread over as many salts as the text has ten thousands of copies.
    """
    salts = F.floor(F.col("copies") / ROWS_PER_SALT) + 1
    suspects = materialize(docs.join(repeated, "hash").withColumn("salts", salts))
    first = (
        suspects.groupBy("hash", "text")
        .agg(F.min("id").alias("first_id"), F.first("salts").alias("salts"))
        .select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    )
    salted = suspects.withColumn("salt", F.pmod(F.xxhash64("id"), "salts"))
    same = (
        (salted["hash"] == first["hash"])
        & (salted["text"] == first["text"])
        & (salted["salt"] == first["salt"])
        & (first["first_id"] < salted["id"])
    )
    return salted.join(first, same, "left_semi").select("id", "part", "hash")


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """How five filters act on each part of ``docs`` in each of their 120 orders: one row per
    ``part, filter_order, step``.

    A to D are those of ``failed_filters``; E drops a text that a row with a smaller id has
    too. ``kept`` and ``removed`` count the documents after and at the step, ``redundant``
    those that fail its filter and were gone already, ``unique_fails`` those that fail no
    other filter. ``good_lost`` and ``toxic_lost`` are the removed ones with ``quality`` or
    ``toxic`` 1 in ``labels``. ``shapley`` adds up what the step's filter removes over all
    orders.

    Documents are counted by the set of filters they fail. These counts, 32 per part at most,
    give all orders. Null texts are empty, null parts are the empty string, and rows without
    an id have no smaller one. Repeated rows count each; of several labels of an id one
    that is 1 is enough, and labels without an id mark nothing. Without documents there are no rows. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    fails = F.pandas_udf(_failed_filters, "int")(F.col("text").cast("binary"))
    judged = materialize(rows.select("id", "part", "hash", fails.alias("fails")))

    repeated = judged.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1")
    copies = earlier_copies(rows, repeated)
    all_failures = judged.withColumn("n", F.lit(1)).unionByName(
        copies.withColumn("fails", F.lit(E)).withColumn("n", F.lit(0))
    )
    by_document = all_failures.groupBy("id", "part", "hash").agg(F.bit_or("fails").alias("fails"), F.sum("n").alias("n"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    sets = by_document.join(marks, "id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )
    return _in_every_order(materialize(sets))


def _in_every_order(sets: DataFrame) -> DataFrame:
    """The audit from the number of documents per part and set of failed filters."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(LETTERS)])
    failed = F.concat(*[F.when(F.col("fails").bitwiseAND(1 << i) > 0, x).otherwise("") for i, x in enumerate(LETTERS)])
    steps = (
        sets.select("*", failed.alias("failed"), F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
        .withColumn("letter", F.expr("substr(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, substr(filter_order, 1, step - 1), '') <> failed"))
        .withColumn("fails_here", F.expr("contains(failed, letter)"))
    )
    here = F.col("fails_here") & ~F.col("gone")

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    # A document that fails m filters is removed by each of them in one of m orders.
    share = F.when(F.col("fails_here"), F.col("n") * F.expr(f"{math.factorial(len(LETTERS))} div length(failed)")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails_here") & ~F.col("gone")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("fails_here") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(share).cast("long").alias("shapley"),
    )
