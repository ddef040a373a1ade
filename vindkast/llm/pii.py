"""Personal data in text: strict forms, and identifiers known by the words before them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.llm.common import in_one, out_of
from vindkast.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters starts. The patterns say so and never step
# back into a run, so time stays linear on long runs of digits or letters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers that may be identifiers without having a strict form.
_NUMBER = re.compile(r"(?<![\w.+-])[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
# Addresses whose signs are spelled out, in brackets or set apart by spaces. A plain "at"
# needs a spelled-out dot: "look at example.com" is no address.
_AT = r" ?[(\[{] ?(?i:at|@) ?[)\]}] ?| ?@ ?"
_SPELLED_DOT = r" ?[(\[{] ?(?i:dot|\.) ?[)\]}] ?| (?i:dot) "
_DOT = _SPELLED_DOT + r"| \. |\."
_LOOSE_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++"
    rf"(?:(?:{_AT})[A-Za-z0-9-]++(?:(?:{_DOT})[A-Za-z0-9-]++)++| (?i:at) [A-Za-z0-9-]++(?:(?:{_SPELLED_DOT})[A-Za-z0-9-]++)++)"
)
_LOOSE_IP = re.compile(rf"(?<![\w.+-])[0-9]{{1,3}}+(?:(?:{_SPELLED_DOT}| ?\. ?)[0-9]{{1,3}}+){{3}}(?!\w)")
_SIGNS = [(re.compile(rf"{_AT}| (?i:at) "), "@"), (re.compile(_DOT + r"| ?\. ?"), ".")]
_WORD = re.compile(r"[^\W\d_]+")

_FOUND = "array<struct<kind:string,start:int,end:int,seed:boolean,value:string,pattern:string>>"


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of e-mail addresses, IPv4 addresses, card and phone numbers."""
    spans = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            last = m.end()
            spans.append(("email", start, last))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() < 64 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _plain(kind: str, written: str) -> str:
    """An identifier without the ways of writing it."""
    if kind in ("card", "phone"):
        return re.sub(r"[ ().-]", "", written)
    for sign, plain in _SIGNS:
        written = sign.sub(plain, written)
    return written


def loose_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of what may be an identifier without having a strict form."""
    spans = [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in _LOOSE_IP.finditer(text) if all(int(n) <= 255 for n in re.findall("[0-9]+", m[0]))]
    for m in _NUMBER.finditer(text):
        spans.append(("card" if sum(c.isdigit() for c in m[0]) >= 12 else "phone", *m.span()))
    return spans


def _occurrences(text: str | None) -> list[dict]:
    """Strict spans as seeds, and looser candidates that overlap none of them. Each has its
    lexical pattern: the two words before it."""
    text = text or ""
    seeds = strict_spans(text)
    found = [(kind, start, end, True) for kind, start, end in seeds]
    for kind, first, last in loose_spans(text):
        if not any(start < last and first < end for _, start, end in seeds):
            found.append((kind, first, last, False))
    words = [m.span() for m in _WORD.finditer(text)] if found else []
    starts = [first for first, _ in words]

    def before(start: int) -> str:
        n = bisect_left(starts, start)
        return " ".join(text[first : min(last, start)].lower() for first, last in words[max(0, n - 2) : n])

    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "seed": seed,
            "value": _plain(kind, text[start:end]),
            "pattern": before(start),
        }
        for kind, start, end, seed in found
    ]


def _find_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([_occurrences(t) for t in texts])


def trusted_patterns(edges: DataFrame, rounds: int, min_seeds: int, min_confidence: float) -> DataFrame:
    """``kind, pattern`` of the contexts that stand before identifiers and little else.

    ``edges`` are distinct ``kind, pattern, value, seed``. A pattern's confidence is the
    mean over its values; a value's is 1 for seeds, else the best of its patterns. Each
    round lets values found by trusted patterns speak for further patterns.
    """
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(rounds):
        patterns = materialize(
            scored.groupBy("kind", "pattern")
            .agg(F.avg("score").alias("confidence"), F.sum((F.col("score") >= min_confidence).cast("long")).alias("known"))
            .where((F.col("known") >= min_seeds) & (F.col("confidence") >= min_confidence))
        )
        if i == rounds - 1:
            return patterns.select("kind", "pattern")
        values = materialize(
            edges.where(~F.col("seed")).join(patterns, ["kind", "pattern"]).groupBy("kind", "value").agg(F.max("confidence").alias("best"))
        )
        scored = edges.join(values, ["kind", "value"], "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        )


def find_personal_data(
    docs: DataFrame, text_col: str = "text", rounds: int = 3, min_seeds: int = 5, min_confidence: float = 0.8
) -> DataFrame:
    """``docs`` without the text and with ``strict`` and ``spans``: arrays of ``start, rank,
    end, kind`` in order, in code points, the end exclusive.

    ``strict`` are matches of the strict forms. They are the seeds of a bootstrap: the two
    words before an identifier are its pattern, and patterns that stand before at least
    ``min_seeds`` known identifiers and, in ``min_confidence`` of their uses, before no
    other candidate of their kind are trusted. ``spans`` adds the candidates that follow a
    trusted pattern: numbers, and addresses that are spelled out or spaced.

    Patterns are learnt over all documents. Texts are read once and not shuffled; only
    candidates and their contexts are. Null and empty texts have no spans, repeated rows are
    searched each, and all other columns stay.
    """
    others = [c for c in docs.columns if c not in (text_col, "strict", "spans")]
    found = materialize(
        docs.select(
            in_one(others).alias("row"), F.monotonically_increasing_id().alias("nth"), F.pandas_udf(_find_all, _FOUND)(F.col(text_col)).alias("found")
        )
    )
    each = found.select("nth", F.inline("found")).where("pattern <> ''")
    edges = materialize(each.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed")))
    trusted = trusted_patterns(edges, rounds, min_seeds, min_confidence)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    more = (
        each.where("not seed")
        .join(trusted, ["kind", "pattern"])
        .groupBy("nth")
        .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias("more"))
    )
    strict = F.transform(
        F.filter("found", lambda s: s["seed"]),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int").alias("rank"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return (
        found.withColumn("strict", strict)
        .select("nth", "row", "strict")
        .join(more, "nth", "left")
        .select(
            *out_of("row", others),
            "strict",
            F.when(F.col("more").isNull(), F.col("strict")).otherwise(F.sort_array(F.concat("strict", "more"))).alias("spans"),
        )
    )
