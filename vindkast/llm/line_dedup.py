"""Removing lines that many documents share: menus, banners, licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.llm.common import WHITESPACE, ascii_lower
from vindkast.session import materialize


def line_key(line: Column) -> Column:
    """What two lines must share to be the same line: no outer white space, A-Z as a-z."""
    return ascii_lower(F.btrim(line, F.lit(WHITESPACE)))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the 1-based positions ``dropped``, cut out as the runs between them."""
    edges = F.concat(F.array(F.lit(0)), F.sort_array(dropped), F.array(F.size(lines) + 1))
    runs = F.zip_with(
        F.slice(edges, F.lit(1), F.size(edges) - 1),
        F.slice(edges, F.lit(2), F.size(edges) - 1),
        lambda a, b: F.slice(lines, a + 1, b - a - 1),
    )
    return F.flatten(runs)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, max_docs: int = 1
) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n`` and are compared by ``line_key``. A key of at least ``min_chars``
    characters found in more than ``max_docs`` documents loses all its lines, except in
    the smallest document id that holds it. Other lines stay in place.

    Lines are exploded and hashed (128 bits); only hashes, ids and positions are shuffled
    to count documents and to find what goes. The text moves once, to meet its positions.

    A null or empty text is one empty line. Rows that share an id count as one document;
    rows without an id together count as one that never keeps a line others hold. All
    columns stay; older ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(
        F.struct(*others).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    lines = (
        rows.select("id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select("id", "text_hash", (F.col("pos") + 1).alias("pos"), line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    if max_docs == 1:
        per_line = lines.groupBy("h1", "h2").agg(
            F.min("id").alias("keeper"), F.max("id").alias("last"), F.count("id").alias("with_id"), F.count("*").alias("n")
        )
        shared = per_line.where(
            (F.col("keeper") < F.col("last")) | ((F.col("with_id") > 0) & (F.col("with_id") < F.col("n")))
        )
    else:
        per_doc = lines.select("h1", "h2", "id").distinct()
        shared = per_doc.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") > max_docs)
    # Written first: the join then sees its real size, and can split the lines of a very common key.
    shared = materialize(shared.select("h1", "h2", "keeper"))
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("d_id"), F.col("text_hash").alias("d_hash"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    split = rows.join(
        dropped, F.col("id").eqNullSafe(F.col("d_id")) & (F.col("text_hash") == F.col("d_hash")), "left"
    ).select("row", "text", "dropped", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    # The generator keeps filters on the new text from splitting it once per run of lines.
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    )
    return split.select(
        *[kept.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c in others or c == text_col],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
