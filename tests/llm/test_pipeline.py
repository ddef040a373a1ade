"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

import os
import random
import zlib
from array import array

import pytest

import corpus_pipeline
from vindkast.llm import packing, queries

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, toxicity string, n_lines string, mix_slot string, row string, _ string"
EXTRA = ["toxicity", "n_lines", "mix_slot", "row", "_"]
SHARED = "a line that many documents share"


def made_up_documents():
    """Plain documents, toxic ones, near copies and odd rows. All text is invented, and
    "grumbolt" stands for an insult."""
    rng = random.Random(4)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    texts, toxic = {}, {}
    for i in range(600):
        text = prose(60)
        toxic[i] = int(i % 3 == 0)
        if toxic[i]:
            for _ in range(4):
                text.insert(rng.randint(0, 60), "grumbolt")
        texts[i] = " ".join(text) + (f"\n{SHARED}" if i % 10 == 1 else "")
    copied = " ".join(prose(2000))
    texts |= {1000 + i: f"{copied} end{i}" for i in range(5)}
    texts |= {2000: None, 2001: "", 2002: " ".join(prose(50_000))}
    return texts, toxic


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts, toxic = made_up_documents()
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "a", "b", "c", "d", "e") for i, t in texts.items()]
    rows += [(None, "a row without an id", "s1", 19, "a", "b", "c", "d", "e")] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    texts, toxic = made_up_documents()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] + ["mix_position"] * (name == "source mix")
        seen[name] = docs.collect()
        assert {tuple(r[c] for c in EXTRA) for r in seen[name]} == {("a", "b", "c", "d", "e")}
        assert sum(r["doc_id"] is None for r in seen[name]) == 2

    ids = {name: {r["doc_id"] for r in rows} for name, rows in seen.items()}
    assert len([i for i in ids["toxicity"] if toxic.get(i)]) < 10
    assert len([i for i in texts if not toxic.get(i) and i not in ids["toxicity"]]) < 10
    assert ids["line dedup"] == ids["toxicity"]
    with_line = [r for r in seen["line dedup"] if SHARED in (r["text"] or "")]
    assert len(with_line) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in seen["line dedup"])
    assert ids["line dedup"] - ids["near dedup"] == {1001, 1002, 1003, 1004, 2001}
    assert sorted(str(r[:-1]) for r in seen["source mix"]) == sorted(str(r[:]) for r in seen["near dedup"])

    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == ids["source mix"]


def test_first_sequences_hold_the_sources_at_their_weights(spark):
    # Invented documents: one source has most of them, and each source its own length.
    sizes = {"hot": (6000, 120), "short": (600, 20), "long": (600, 700)}
    texts = [(s, " a" * (words + i % 50)) for s, (n, words) in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    pieces = corpus_pipeline.pack(spark, corpus_pipeline.materialize(corpus_pipeline.mix(spark, docs, "")), "").toPandas()
    assert sorted(pieces["doc_id"]) == list(range(len(texts)))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 1024
    n_sequences = pieces["sequence_id"].nunique()
    assert pieces["sequence_id"].max() == n_sequences - 1
    assert pieces["length"].sum() > 0.95 * 1024 * n_sequences

    root = {s: n**0.5 for s, (n, _) in sizes.items()}
    in_order = pieces.sort_values("sequence_id")["doc_id"].map(lambda i: texts[i][0])
    for n in (1000, 2000, 3000):
        for source, share in in_order[:n].value_counts(normalize=True).items():
            assert abs(share - root[source] / sum(root.values())) < 0.05


def test_packed_sequences_hold_the_token_ids(spark, tmp_path):
    texts = ["some words", None, "more " * 3000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, mix_position long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encode = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for packed in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        rows = packed.orderBy("doc_id", "start").collect()
        for i, text in enumerate(texts):
            assert [x for r in rows if r["doc_id"] == i for x in r["ids"]] == [*encode(text or ""), 0]
        assert all(r["ids_crc32"] == zlib.crc32(array("I", r["ids"]).tobytes()) for r in rows)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
