"""Vector codes and vector search against plain Python statements of their results."""

import hashlib
import math
import random

import numpy as np
import pytest

from vindkast.llm import vector_codes, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, row string, x string"


def made_up_vectors(n=300, size=16):
    """Vectors around a few centres, with copies and ties, and rows that take no part."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(6)]
    rows = [(i * 2, [float(np.float32(c + rng.gauss(0, 0.05))) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(1001 + 2 * i, [0.25, -0.5] * (size // 2)) for i in range(40)]
    rows += [(1, None), (3, [math.nan] * size), (5, [math.inf] + [0.0] * (size - 1)), (7, [None] + [0.0] * (size - 1)), (9, [0.0] * size)]
    rng.shuffle(rows)
    return [(i, v, None if i % 3 == 0 else i % 4) for i, v in rows]


def as_table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(4)


def usable(rows):
    return sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Every part is compared with every entry in every round."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in usable(rows)}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    split = {i: cut(v) for i, v in whole.items()}
    books = [[split[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((far(x, e), k) for k, e in enumerate(books[p])) for p, x in enumerate(v)] for i, v in split.items()}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [split[i][p] for i, f in found.items() if f[p][1] == k]
                if mine:
                    books[p][k] = [sum(column) // len(mine) for column in zip(*mine)]
    codes = {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in assign().items()}
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_codes_equal_those_of_full_comparisons(spark):
    rows = made_up_vectors()
    found = vector_codes.compress_vectors(as_table(spark, rows))
    assert found.codes.columns == ["vec_id", "label", "row", "x", "codes", "error"]
    got = {r["vec_id"]: (r["codes"], r["error"]) for r in found.codes.collect()}
    assert (got, found.codebooks_sha256()) == plain_codes(rows)
    assert {r["x"] for r in found.codes.collect()} == {"c"}


def test_codes_of_few_vectors_and_of_none(spark):
    rows = made_up_vectors(n=3)[:0] + [(4, [1.0] * 8, 1), (4, [1.0] * 8, 1), (None, [0.5] * 8, None), (6, [1.0] * 16, 1)]
    found = vector_codes.compress_vectors(as_table(spark, rows))
    assert sorted((str(r["vec_id"]), r["codes"], r["error"]) for r in found.codes.collect()) == [
        ("4", [0] * 8, 0), ("4", [0] * 8, 0), ("None", [2] * 8, 0),
    ]
    empty = vector_codes.compress_vectors(as_table(spark, [(1, None, 1)]))
    assert empty.codes.isEmpty() and empty.codes.columns[-2:] == ["codes", "error"]
    with pytest.raises(Exception, match="beyond"):
        vector_codes.compress_vectors(as_table(spark, [(1, [1e30] * 8, 1)])).codes.collect()


def plain_neighbours(rows, k=10):
    x = {i: np.array(v, float) for i, v, _ in usable(rows) if any(v)}
    near = lambda q: sorted((float(np.sqrt(((x[q] - v) ** 2).sum())), i) for i, v in x.items() if i != q)[:k]
    return {q: near(q) for q in x if q % 20 == 0}


def searched(spark, rows, **options):
    index = vector_search.build_index(as_table(spark, rows))
    return index, vector_search.nearest_neighbours(index, index.entries.where("id % 20 = 0").select("id", "x"), **options)


def test_search_finds_the_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BIN", 64)  # cells are spread over several bins
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    rows = made_up_vectors(n=900)
    true = plain_neighbours(rows)
    index, found = searched(spark, rows, recall=1.0)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert by_query.keys() == true.keys() and index.counts.sum() == len([1 for _, v, _ in usable(rows) if any(v)])
    assert all([rank for rank, _, _ in f] == list(range(1, 11)) for f in by_query.values())
    hits = sum(len({i for _, i in true[q]} & {i for _, i, _ in f}) for q, f in by_query.items())
    assert hits >= 0.97 * 10 * len(true)
    lookup = {i: np.array(v, float) for i, v, _ in usable(rows)}
    assert all(abs(s - np.linalg.norm(lookup[q] - lookup[i])) < 1e-12 for q, f in by_query.items() for _, i, s in f)


def test_search_among_copies_and_few_vectors(spark):
    same = [(i, [0.5, 0.25, 0.0, 1.0], 0) for i in range(60)]
    _, found = searched(spark, same)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    assert [got[20, rank] for rank in range(1, 11)] == list(range(10))
    assert [got[0, rank] for rank in range(1, 11)] == list(range(1, 11))
    _, found = searched(spark, [(20, [1.0, 2.0], 0), (21, [3.0, 2.0], 0), (None, [3.0, 2.0], 0), (22, [0.0, 0.0], 0)])
    assert [tuple(r) for r in found.collect()] == [(20, 1, 21, 2.0)]
    assert searched(spark, [(1, None, 0)])[1].isEmpty()
