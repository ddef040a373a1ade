"""The filter audit against a plain count over every order, on made-up documents."""

import random
import re
from itertools import permutations

import pytest

from vindkast.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, fails string, n string, hash string"


def plain_audit(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in labels if toxic == 1 and i is not None}
    failed = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }
        failed.append((i, lang or "", {x for x, is_failed in fails.items() if is_failed}))
    removed_by = {}
    found = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in failed}:
            left = [(i, f) for i, p, f in failed if p == part]
            gone = []
            for step, x in enumerate(order, 1):
                here = [(i, f) for i, f in left if x in f]
                redundant = sum(x in f for _, f in gone)
                gone += here
                left = [(i, f) for i, f in left if x not in f]
                removed_by[part, x] = removed_by.get((part, x), 0) + len(here)
                unique = sum(p == part and f == {x} for _, p, f in failed)
                found[part, order, step] = (
                    len(left), len(here), redundant, unique, sum(i in good for i, _ in here), sum(i in toxic for i, _ in here),
                )
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def collected(df):
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("per_salt", [2, filter_audit.ROWS_PER_SALT])
def test_every_order_of_the_filters(spark, monkeypatch, per_salt):
    monkeypatch.setattr(filter_audit, "ROWS_PER_SALT", per_salt)
    rng = random.Random(2)
    prose = lambda n, size: " ".join(rng.choice(["wörd", "Word", "SHOUT"]) + str(rng.randrange(size)) for _ in range(n))
    texts = [prose(rng.choice([40, 99, 100, 150]), rng.choice([50, 10_000])) for _ in range(50)]
    texts += [texts[3]] * 6 + [texts[7] + " #"] * 3 + [None, "", " \n", "plain " * 5000, "é" * 200 + "A" * 20, "|"]
    rng.shuffle(texts)
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    rows += [(5, texts[5], "en")] * 2 + [(None, texts[3], "en"), (None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 60, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", "y", "z", "h") for r in rows], SCHEMA).repartition(3)
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert collected(found) == plain_audit(rows, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).isEmpty()
    one = spark.createDataFrame([(1, None, None, *"abcd")], SCHEMA)
    audited = collected(filter_audit.audit_filters(one, labels))
    assert len(audited) == 600 and audited["", "ABCDE", 1] == (0, 1, 0, 1, 0, 0, 120)
