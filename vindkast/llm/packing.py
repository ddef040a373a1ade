"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import heapq
import json
import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.llm.common import rank_within, running_total
from vindkast.session import materialize

# How byte-level BPE vocabularies split text before merging. A run of white space leaves
# its last character to the next word; only that rule needs a look-ahead.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_LONG_GAP = re.compile(r"\s\s\S")
END_OF_DOCUMENT = 0
TOKENS_AT_ONCE = 2_000_000


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from text to token ids, for a byte-level BPE file of the tokenizers library.

    Ids are those that the library gives without adding special tokens; special tokens
    written out in a text get their own id there, and here.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    whole = tiktoken.Encoding("whole", pat_str=_WORDS + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=special)
    # Without look-ahead the splitter is much faster, and equal where no gap is longer than one.
    plain = tiktoken.Encoding("plain", pat_str=_WORDS + r"|\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return whole.encode(text, allowed_special="all")
        return (whole if _LONG_GAP.search(text) else plain).encode_ordinary(text)

    return encode


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    max_tokens: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    place_col: str | None = None,
) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``max_tokens``.

    ``id, place, start, length, doc_tokens, packed``. ``place`` is the whole number in
    ``place_col``, 0 if there is none. ``packed`` holds the ids in two bytes each, or in four
    if the document has one that needs them; ``_unpacked`` reads it.
    A document's ids end with id 0, so a null or empty text is that one id. Each document
    gives full pieces and one shorter rest. ``vocabulary`` must be readable on every
    executor.
    """

    def pieces_of(documents: list[tuple[int, np.ndarray]], batch: pa.RecordBatch) -> pa.RecordBatch:
        """Pieces of documents, each given by its row in ``batch`` and its ids."""
        rows, sizes = np.array([row for row, _ in documents], np.int64), np.array([len(ids) for _, ids in documents], np.int64)
        n_pieces = -(-sizes // max_tokens)
        start = (np.arange(n_pieces.sum()) - np.repeat(n_pieces.cumsum() - n_pieces, n_pieces)) * max_tokens
        length = np.minimum(np.repeat(sizes, n_pieces) - start, max_tokens)
        packed = []
        for _, ids in documents:
            small = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            packed += [small[at : at + max_tokens].tobytes() for at in range(0, len(ids), max_tokens)]
        of = pa.array(np.repeat(rows, n_pieces))
        columns = [batch.column("id").take(of), batch.column("place").take(of), start, length, np.repeat(sizes, n_pieces)]
        return pa.record_batch([*columns, pa.array(packed, pa.binary())], names=["id", "place", "start", "length", "doc_tokens", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            documents, n = [], 0
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py()), END_OF_DOCUMENT], np.int32)
                documents.append((row, ids))
                n += len(ids)
                if n >= TOKENS_AT_ONCE:
                    yield pieces_of(documents, batch)
                    documents, n = [], 0
            if documents:
                yield pieces_of(documents, batch)

    place = F.coalesce(F.col(place_col).cast("long"), F.lit(0)) if place_col else F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), place.alias("place"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(cut, f"id {kind}, place long, start long, length long, doc_tokens long, packed binary")


def _unpacked(packed: pa.Array, length: pa.Array) -> pa.Array:
    """The ids of each piece, and their checksum as little-endian unsigned 32-bit integers."""
    sizes = length.to_numpy()
    ids = [np.frombuffer(p.as_buffer(), f"<u{len(p.as_buffer()) // n}").astype("<u4", copy=False) for p, n in zip(packed, sizes)]
    values = np.concatenate(ids).view(np.int32) if ids else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()).astype(np.int32), values)
    return pa.StructArray.from_arrays([lists, pa.array([zlib.crc32(x) for x in ids], pa.int64())], names=["ids", "crc32"])


def plan_sequences(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a histogram of piece lengths.

    Lengths are placed longest first, each into the sequences with the least in them, or
    into new ones where none has room. Sequences of one pattern are handled as a range, so
    the work depends on the number of lengths and not of pieces. Returns placements
    ``length, first_rank, count, first_sequence, offset``: the pieces of a length from
    ``first_rank`` on go, one each, to the sequences from ``first_sequence`` on.
    """
    placed, packs, n_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, filled = 0, histogram[length], []
        while left:
            if packs and packs[0][0] + length <= max_tokens:
                fill, first, count = heapq.heappop(packs)
            else:
                fill, first, count = 0, n_sequences, left
                n_sequences += left
            n = min(left, count)
            placed.append((length, rank, n, first, fill))
            if n < count:
                heapq.heappush(packs, (fill, first + n, count - n))
            heapq.heappush(packs, (fill + length, first, n))
            rank, left = rank + n, left - n
    return placed


def _plan_stretch(histogram: pd.DataFrame, max_tokens: int, in_place: bool) -> pd.DataFrame:
    """The placements of one stretch. Steps of the golden section visit every sequence once
    and spread neighbours, which are of like lengths, evenly."""
    placed = plan_sequences(dict(zip(histogram["length"], histogram["count"])), max_tokens)
    n_sequences = max(first + n for _, _, n, first, _ in placed)
    step = max(1, round(0.618 * n_sequences)) if in_place else 1
    while math.gcd(step, n_sequences) > 1:
        step += 1
    plan = pd.DataFrame(placed, columns=["length", "first_rank", "n", "first_sequence", "offset"])
    return plan.assign(stretch=histogram["stretch"].iloc[0], step=step, n_sequences=n_sequences)


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024, stretch_pieces: int | None = None) -> DataFrame:
    """``number, sequence_id, offset`` for each of ``pieces`` (``number, place, length``), in
    sequences of at most ``max_tokens``.

    Sequences are numbered from the longest piece on. With ``stretch_pieces`` they follow the
    ``place`` of their pieces instead: places are cut into stretches of equal width, which
    hold that many pieces on average. Each is packed by itself, and its sequences are
    numbered evenly across the lengths.

    A stretch is planned from its histogram of lengths (``max_tokens`` numbers), and each
    piece finds its sequence by its rank among the pieces of its length. ``pieces`` is read
    several times and should be a written table.
    """
    stretch = F.lit(0).cast("long")
    if stretch_pieces:
        n, last = pieces.agg(F.count("*"), F.max("place")).first()
        stretch = F.floor(F.col("place") / max(1, ((last or 0) + 1) * stretch_pieces // max(n, 1)))
    binned = pieces.select("number", "length", stretch.alias("stretch"))
    histogram = materialize(binned.groupBy("stretch", "length").count())
    plan = materialize(
        histogram.groupBy("stretch").applyInPandas(
            lambda group: _plan_stretch(group, max_tokens, stretch_pieces is not None),
            "stretch long, length long, first_rank long, n long, first_sequence long, offset long, step long, n_sequences long",
        )
    )
    sizes = plan.select("stretch", "n_sequences").distinct()
    starts = running_total(sizes, "stretch", "n_sequences", "before").select("stretch", "before")
    largest = histogram.agg(F.max("count")).first()[0] or 0
    ranked = rank_within(binned, ["stretch", "length"], "number", largest, "nth").alias("piece")
    found = ranked.join(
        plan.join(starts, "stretch").alias("plan"),
        F.expr(
            "piece.stretch = plan.stretch and piece.length = plan.length and nth >= first_rank and nth < first_rank + n"
        ),
    )
    return found.select(
        "number", F.expr("before + (first_sequence + nth - first_rank) * step % n_sequences").alias("sequence_id"), "offset"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    max_tokens: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    place_col: str | None = None,
    stretch_pieces: int = 1024,
) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece, ``<id_col>, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, ids``.

    The ``ids`` of a sequence's pieces, in the order of ``offset``, are the sequence.
    Sequences are to be padded to ``max_tokens``, those whose length is a power of two
    excepted. The checksum is over the packed ids as little-endian unsigned 32-bit integers.

    With ``place_col``, a whole number from 0 on, sequences come in the order of their
    documents' places, to within a stretch of about ``stretch_pieces`` pieces.

    Every id of every document lies in exactly one piece. Repeated rows are packed each.
    An empty table gives no pieces. Other columns of ``docs`` are ignored.

    Pieces are numbered when they are written. Only their numbers, places and lengths are
    sorted and ranked; the ids meet their sequence by the number.
    """
    tokens = token_pieces(docs, vocabulary, max_tokens, id_col, text_col, place_col)
    pieces = materialize(tokens.withColumn("number", F.monotonically_increasing_id()))
    packed = pack_pieces(pieces, max_tokens, stretch_pieces if place_col else None)
    tokens = F.arrow_udf(_unpacked, "struct<ids:array<int>,crc32:long>")("packed", "length")
    return pieces.join(materialize(packed), "number").withColumn("tokens", tokens).select(
        F.col("id").alias(id_col), "start", "length", F.col("tokens.crc32").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tokens.ids"
    )
