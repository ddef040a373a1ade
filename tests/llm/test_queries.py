"""The corpus queries over a whole data folder, against plain Python statements of their results."""

import random
import zlib

import pytest

from tests.llm import brute
from tests.llm.test_operators import made_up_rows
from tests.llm.test_vectors import SCHEMA, made_up_vectors, plain_codes, usable
from vindkast.llm import queries


def held_out(doc):
    return zlib.crc32(str(doc).encode()) % 5 == 0


def texts_for_each_rule():
    """Invented texts of different words, each of which one quality rule rejects."""
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    words = lambda count, n: [word(n) for _ in range(count)]
    line = " ".join(words(4, 5))
    return [
        " ".join(w + "#" for w in words(20, 5)),
        "\n".join([line, words(1, 6)[0]] * 3 + [" ".join(words(60, 6))] + [words(1, 7)[0]] * 3),
        " ".join(words(20, 30)),
        " ".join(str(rng.randrange(10**4, 10**5)) for _ in range(20)),
        " ".join(words(20, 6)).upper(),
        " ".join(w + "!" for w in words(20, 6)),
        " ".join(words(20, 6)),
    ]


@pytest.fixture(scope="module")
def rows():
    # Invented identifiers; none belongs to anybody.
    personal = ["é a.b@example.com and 10.0.0.1", "4111 1111 1111 1111 +1 (974) 555-3436 10.0.0.256", "x@y.z x@y.z"]
    return made_up_rows() + list(enumerate(personal + texts_for_each_rule(), start=1000))


@pytest.fixture(scope="module")
def vectors():
    return made_up_vectors()


@pytest.fixture(scope="module")
def folder(spark, rows, vectors, tmp_path_factory):
    """Labels call every document toxic, except those that are held out."""
    path = str(tmp_path_factory.mktemp("queries"))
    labels = [(i, int(not held_out(i)), 1) for i, _ in rows]
    tables = {
        "documents": spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in rows], "doc_id long, text string, source string"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int, quality int"),
        "pages": spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in rows], "page_id long, url string, html string"),
        "embeddings": spark.createDataFrame([(*v, "a", "b", "c") for v in vectors], SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def results(df, *columns):
    return {r[0]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize(
    "query,count,plain",
    [
        (queries.shared_lines, ("n_lines", "n_dropped"), brute.without_shared_lines),
        (queries.repeated_passages, ("n_words", "n_removed"), brute.without_repeated_passages),
    ],
)
def test_checksums_of_what_is_left(spark, folder, rows, query, count, plain):
    want = {doc: (n, gone, brute.sha256(text)) for doc, (n, gone, text) in plain(rows).items()}
    assert results(query(spark, folder), *count, "kept_sha256") == want


def test_places_of_personal_data(spark, folder, rows):
    want = {}
    for doc, text in rows:
        found = brute.personal_data(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        kinds = [kind for kind, _, _ in found]
        want[doc] = (*map(kinds.count, ["email", "ip", "card", "phone"]), brute.sha256(listed), listed)
    got = results(queries.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert got == want


def test_quality_rules_reject_what_they_name(spark, folder, rows):
    want = {doc: brute.passes_quality(text) for doc, text in rows}
    assert [want[1003 + n] for n in range(7)] == [False] * 6 + [True]
    assert {doc: kept for doc, (kept,) in results(queries.quality_verdicts(spark, folder), "kept").items()} == want


def test_labels_that_are_held_out_teach_nothing(spark, folder, rows):
    got = results(queries.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert got == {doc: (held_out(doc), 1.0, 1) for doc, _ in rows}


def test_archived_pages(spark, folder, rows):
    got = results(queries.archived_pages(spark, folder), "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == brute.archive_records(rows)


def test_codes_and_errors_by_label(spark, folder, vectors):
    codes, checksum = plain_codes(vectors)
    label = {i: x for i, _, x in usable(vectors)}
    total = {x: sum(error for i, (_, error) in codes.items() if label[i] == x) for x in set(label.values())}
    want = {i: ("".join(f"{c:02x}" for c in code), error, total[label[i]], checksum) for i, (code, error) in codes.items()}
    assert results(queries.compressed_vectors(spark, folder), "code", "error", "label_error", "codebooks_sha256") == want


def test_mix_weighs_sources_by_the_root_of_their_size(spark, folder, rows):
    got = queries.source_mix(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(doc for doc, _ in rows)
    assert len({r["mix_position"] for r in got}) == len(rows)
    sizes = [sum(doc % 3 == s for doc, _ in rows) ** 0.5 for s in range(3)]
    for r in got:
        assert r["mix_weight"] == pytest.approx(sizes[r["doc_id"] % 3] / sum(sizes), abs=1e-3)
