"""The corpus operators against plain Python statements of their results, on made-up rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from vindkast.llm import exact_dedup, line_dedup, mixing, packing, pii, quality, simhash_dedup, substring_dedup, toxicity, warc
from vindkast.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, row string, id string, kept string, n_words string"


def made_up_rows():
    """Copies, near copies, shared lines and passages, and odd texts, all invented."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Änder", "ÉTÉ", "Straße"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", " \t\n", "one", "two words", "\n\n", "a" * 5000, "short\nshort\nshort"]
    shared_line, passage, base = "This Line is shared, by many", prose(50), prose(300)
    for i in range(60):
        parts = [prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, len(parts)), f"  {shared_line.upper() if i % 2 else shared_line}\t")
        if i % 7 == 0:
            parts.insert(0, passage)
        texts.append("\n".join(parts))
    texts += [base + " " + prose(2) for _ in range(12)] + [texts[20]] * 9 + [passage + " " + passage, prose(20000)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3, texts[n]) for i, n in enumerate(order)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", "y", "z", "n") for i, t in rows], SCHEMA).repartition(5)


def results(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_duplicates(docs, rows):
    found = exact_dedup.exact_duplicates(docs)
    assert results(found, "keep_id", "group_size", "kept", "text_sha256") == brute.exact_groups(rows)


def test_shared_lines(docs, rows):
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == docs.columns + ["n_lines", "n_dropped"]
    assert results(found, "n_lines", "n_dropped", "text") == brute.without_shared_lines(rows)


def test_lines_may_stay_in_more_documents(spark):
    docs = spark.createDataFrame([(i, "a line to count\nx") for i in range(3)], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(docs, max_docs=3).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.drop_shared_lines(docs, max_docs=2).agg(F.sum("n_dropped")).first()[0] == 2


def test_near_duplicates(docs, rows):
    found = simhash_dedup.near_duplicates(docs)
    assert results(found, "fingerprint", "component_id") == brute.near_groups(rows)


def test_close_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 40, np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4))) for c in centres for _ in range(12)}
    signed = {p: int(np.array([p], np.uint64).view(np.int64)[0]) for p in prints}
    df = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    expected = {frozenset((signed[a], signed[b])) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    for blocks in (4, 6):
        got = [frozenset((r["a"], r["b"])) for r in simhash_dedup.near_fingerprints(df, 3, blocks).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(pairs).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_repeated_passages(docs, rows):
    found = substring_dedup.drop_repeated_passages(docs)
    assert results(found, "n_words", "n_removed", "text") == brute.without_repeated_passages(rows)


def test_quality_counts(docs, rows):
    found = quality.judge_quality(docs)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert results(found, *columns) == {i: brute.text_counts(t) for i, t in rows}
    assert found.where("base_failed and kept").isEmpty()
    assert found.where("kept <> (rejected_by is null)").isEmpty()


def test_verdicts_do_not_depend_on_the_order_of_rules(docs, monkeypatch):
    kept = results(quality.judge_quality(docs), "kept")
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules, text_col: sorted(rules, reverse=True))
    assert results(quality.judge_quality(docs), "kept") == kept


def test_archive_gives_back_every_page(spark, tmp_path):
    # Invented pages: two large ones that repeat, small ones, a null and a broken address.
    html = ["<p>é</p>" * 300, "x" * 999, "y" * 1000, None, ""]
    rows = [(i, html[i % 5]) for i in range(23)]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\n", h, "x") for i, h in rows], "page_id long, url string, html string, payload string")
    warc.write_archive(pages, str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a"))
    got = {r["page_id"]: r for r in records.collect()}
    fields = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {i: tuple(r[f] for f in fields) for i, r in got.items()} == brute.archive_records(rows)
    assert all(bytes(got[i]["payload"]).decode() == (h or "") for i, h in rows)
    for r in warc.with_record(records).collect():
        head, _, body = bytes(r["record"]).partition(b"\r\n\r\n")
        assert f"Content-Length: {len(body) - 4}".encode() in head


def test_mix_keeps_every_source_within_a_block(spark):
    sizes = {"a": 600, "b": 150, None: 90, "": 60}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.25, None: 0.15, "": 0.1}
    mixed = mixing.mix_sources(docs, weights, block=5, period=100).collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in mixed) == sorted((i, s or "") for i, s in rows)
    assert len({r["mix_position"] for r in mixed}) == len(rows)
    slots = {r["mix_slot"]: r["source"] for r in mixed}
    for t in range(1, 100):
        for s, w in weights.items():
            assert abs(sum(slots[x] == s for x in range(t)) - w * t) < 1


def test_packing_is_a_round_trip(docs, rows):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, max_tokens=64).toPandas().sort_values(["doc_id", "start"])
    by_doc = dict(list(pieces.groupby("doc_id")))
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for piece in by_doc[doc]["ids"] for t in piece] == ids
        assert set(by_doc[doc]["doc_tokens"]) == {len(ids)}
    assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 64


def test_token_ids_of_odd_texts():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.load_encoder(path)
    for text in ["", "a  b", " \n\n x\t", "it's  1234 €uro 　x", "<|endoftext|> x", "日本語 🙂\r\n", "x" * 3000]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_strict_personal_data():
    # Invented identifiers; none belongs to anybody.
    texts = [
        "a.b@c.d%x@e.f.g @h.i k@l m@@n.o", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "+1 (974) 555-3436. +12 +1((((((2", None, "", "9" * 3000, "a" * 3000 + "@", "é 4111111111111111",
        "1.2.3." + "0" * 5000 + "4", "1.2.3." + "9" * 5000,
    ]
    assert [pii.strict_spans(t or "") for t in texts] == [brute.personal_data(t) for t in texts]


def test_personal_data_beside_columns_of_any_name(spark):
    # An invented address, after words longer than any line.
    docs = spark.createDataFrame([("x" * 90 + " y" * 90 + " a@b.cd", "kept", 1)], "text string, _ string, row int")
    found = pii.find_personal_data(docs).first()
    assert (found["_"], found["row"], [s["kind"] for s in found["strict"]]) == ("kept", 1, ["email"])


def test_contexts_reveal_identifiers_without_a_strict_form(spark):
    # Invented numbers after a phrase that mostly introduces strict phone numbers.
    texts = [f"please call me at +1 (974) 555-34{i:02d} now" for i in range(20)]
    texts += ["they call me at 555 123-4567 now", "we sold over 555 123-4567 pieces", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = results(pii.find_personal_data(docs), "strict", "spans")
    assert [len(got[i][1]) - len(got[i][0]) for i in (0, 20, 21, 22)] == [0, 1, 0, 0]
    assert texts[20][got[20][1][0]["start"] : got[20][1][0]["end"]] == "555 123-4567"


def test_contexts_reveal_each_kind_of_identifier(spark):
    # Invented identifiers after phrases that introduce strict ones; none belongs to anybody.
    cards = [n for n in range(4111111111110000, 4111111111110200) if pii.passes_luhn(str(n))]
    strict = {
        "email": [f"write to user{i}@example.com now" for i in range(9)],
        "ip": [f"the server address 10.0.0.{i} answers" for i in range(9)],
        "card": [f"paid with card {n} today" for n in cards[:9]],
        "phone": [f"call me at +1 (974) 555-34{i:02d} now" for i in range(9)],
    }
    loose = [
        ("email", "write to ", "jane (at) example (dot) com"), ("email", "write to ", "jane at mail dot example dot com"),
        ("ip", "the server address ", "10 dot 0 dot 0 dot 77"), ("ip", "the server address ", "10[.]0[.]0[.]78"),
        ("card", "paid with card ", "4111 1111 1111 1112"), ("phone", "call me at ", "555 123-4567"),
    ]
    texts = [before + found + " too" for _, before, found in loose] + ["we saw jane (at) example (dot) com", "look at example.com"]
    docs = spark.createDataFrame(list(enumerate(texts + sum(strict.values(), []))), "doc_id long, text string")
    got = results(pii.find_personal_data(docs), "strict", "spans")
    assert all(len(s) == 1 and s == found for i, (s, found) in got.items() if i >= len(texts))
    spans = [[(s["kind"], texts[i][s["start"] : s["end"]]) for s in got[i][1]] for i in range(len(texts))]
    assert spans == [[(kind, found)] for kind, _, found in loose] + [[], []]


def test_toxicity_on_held_out_documents(spark):
    # Invented text: "grumbolt" and "vexlings" stand for insults.
    rng = random.Random(1)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(60)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            for _ in range(3):
                text.insert(rng.randint(0, 60), rng.choice(["grumbolt", "vexlings"]))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.train_toxicity(docs, labels).score(docs).withColumn("held", toxicity.held_out("doc_id")).collect()
    right = [(r["toxicity"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in scored if r["held"] and r["doc_id"] < 5000]
    assert len(scored) == 1202 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert sum(right) / len(right) > 0.97


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["toxicity"] for r in model.score(docs).collect()] == [0.0, 0.0]


def operators(path):
    return {
        "exact": exact_dedup.exact_duplicates,
        "lines": line_dedup.drop_shared_lines,
        "near": simhash_dedup.near_duplicates,
        "passages": substring_dedup.drop_repeated_passages,
        "quality": quality.judge_quality,
        "mix": mixing.mix_sources,
        "personal": pii.find_personal_data,
    }


@pytest.mark.parametrize("name", list(operators("")))
def test_empty_tables_and_missing_ids(spark, name):
    run = operators("")[name]
    schema = "doc_id long, text string, source string"
    assert run(spark.createDataFrame([], schema)).isEmpty()
    odd = [(None, None, None), (None, "some text of a row without id", "s"), (7, "some text of a row without id", None), (7, "some text of a row without id", None)]
    assert run(spark.createDataFrame(odd, schema)).count() == 4


def test_packing_missing_ids_and_empty_tables(spark):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = spark.createDataFrame([(None, "a b"), (2**60 + 1, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["length"]) for r in packing.pack_documents(odd, path).collect()} == {(None, 3), (2**60 + 1, 1)}
    assert packing.pack_documents(odd.limit(0), path).isEmpty()
