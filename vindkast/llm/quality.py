"""Quality rules for text, checked cheapest and most telling first."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vindkast.llm.common import NOT_SPACE

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Each rule is an SQL condition that is true for a document to reject. Rules may use the
# text and the counts of text_counts.
RULES = {
    "many symbols": "10 * n_symbols > n_words",
    "repeated lines": "n_dup_lines > 2 and 3 * n_dup_lines > n_words_lines",
    "odd word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few words with letters": r"2 * regexp_count(text, '[^\\x20\\x09-\\x0D]*\\p{L}[^\\x20\\x09-\\x0D]*') < n_words",
    "shouting": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
    "exclamations": "5 * regexp_count(text, '!') > n_words",
}
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the document), its ``text`` and what the rules count in it.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_words_lines``
    (lines with a word), ``n_dup_lines`` (of these, equal to an earlier one) and
    ``n_repeat_words``: words in runs of five that occur twice or more in the text.

    Repeated runs are found inside the row: run hashes are sorted with their places, and
    equal neighbours are repeats. Most texts have none and skip the sort.
    """
    split = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row",
        "text",
        F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"),
    )
    n_runs = F.size("words") - (WINDOW - 1)
    hashed = split.withColumn(
        "runs",
        F.when(n_runs > 1, F.transform(F.sequence(F.lit(1), n_runs), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))),
    )
    placed = hashed.withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("runs")) < F.size("runs"),
            F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def neighbours(column: str, f) -> Column:
        n = F.size(column) - 1
        return F.zip_with(F.slice(column, F.lit(1), n), F.slice(column, F.lit(2), n), f)

    same = neighbours("sorted", lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    repeats = placed.withColumn("starts", F.array_sort(F.array_distinct(F.flatten(same))))
    steps = neighbours("starts", lambda a, b: F.least(b - a, F.lit(WINDOW)))
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_words_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(WINDOW), lambda s, x: s + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    # A later filter on a count stops at the generator. Pushed below it, the filter would
    # split the text again for every word.
    return repeats.select("row", "text", F.inline(F.array(counts)))


def order_rules(docs: DataFrame, rules: dict[str, str], text_col: str = "text", sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per cost on a sample of about ``sample_rows`` rows from all of
    ``docs``. The order changes how fast rows are judged, not how.

    A rule costs the characters it reads: the length of the text each time it names the text,
    and one for each count. Unlike clock time this is the same in every run, and the order
    with it. Ties go to the rule given first."""
    if not rules:
        return []
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = text_counts(docs.select(text_col).sample(share, seed=7), text_col)
    rejected = [F.count_if(F.expr(rule)).alias(f"r{i}") for i, rule in enumerate(rules.values())]
    length, *counts = sample.agg(F.coalesce(F.avg(F.char_length("text")), F.lit(1.0)), *rejected).first()

    def cost(rule: str) -> float:
        return len(re.findall(r"\btext\b", rule)) * length + len(re.findall(r"\b(?:n_|word_)\w+", rule))

    gain = {name: n / max(1.0, cost(rule)) for (name, rule), n in zip(rules.items(), counts)}
    return sorted(gain, key=lambda name: -gain[name])


def judge_quality(docs: DataFrame, text_col: str = "text", rules: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules with fewer than ten words or with more than a fifth of its
    words in repeated runs. The others go through ``rules`` until one rejects them:
    ``rejected_by`` names it, and a text that several reject may name any of these.

    A null or empty text has no words and fails. Repeated rows are judged each. Other
    columns stay; older columns with names of the new ones are replaced.
    """
    rules = RULES if rules is None else rules
    counted = text_counts(docs, text_col)
    verdict = F.when(F.expr(BASE_FAILED), F.lit("base"))
    for name in order_rules(docs, rules, text_col):
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    new = [*counts, "base_failed", "rejected_by", "kept"]
    judged = counted.withColumn("verdict", verdict)
    return judged.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new],
        *counts,
        F.expr(BASE_FAILED).alias("base_failed"),
        F.col("verdict").alias("rejected_by"),
        F.col("verdict").isNull().alias("kept"),
    )
