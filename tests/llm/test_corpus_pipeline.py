"""The chain of stages from raw documents to sequences, on documents made up for the test."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(3000)]


def prose(seed, n=150):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def corpus(scratch):
    """A folder with 60 plain texts, 30 of junk, and one case for each stage; returns the texts by name too."""
    passage, item = prose(1000, 60), prose(2000, 40)
    texts = {i: prose(i) for i in range(60)} | {i: prose(i).replace(" ", "### ") for i in range(60, 90)}
    texts |= {100: texts[0], 101: f"{texts[1]} end", 110: f"{prose(110)} {passage}", 111: f"{passage} {prose(111)}"}
    texts |= {120: f"{prose(120)} {item} {prose(121)}"}
    rows = [{"doc_id": i, "text": x, "lang": "en", "source": f"s{i % 3}", "n_chars": len(x)} for i, x in texts.items()]
    pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/documents.parquet")
    labels = [{"doc_id": i, "quality": int(i < 60), "toxic": 0} for i in range(90)]
    pq.write_table(pa.Table.from_pylist(labels), f"{scratch}/labels.parquet")
    pq.write_table(pa.Table.from_pylist([{"item_id": 0, "text": item}]), f"{scratch}/benchmark.parquet")
    return scratch, texts, passage


def test_each_stage_acts_on_what_the_last_one_kept(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        if i < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            kept.append({x["doc_id"]: x["text"] for x in docs.collect()})
    good = set(texts) - set(range(60, 90))
    assert set(kept[0]) == good
    assert set(kept[1]) == good - {100, 101}
    assert kept[2] == {i: texts[i] for i in kept[1]} | {111: texts[111].removeprefix(passage + " ")}
    assert set(kept[3]) == set(kept[2]) - {120}
    pieces = docs.toPandas()
    assert set(pieces.doc_id) == set(kept[3])
    lengths = pieces.groupby("doc_id").agg(length=("length", "sum"), tokens=("doc_tokens", "first"))
    assert (lengths.length == lengths.tokens).all()


def test_stages_on_missing_repeated_and_no_documents(spark, corpus):
    folder, texts, _ = corpus
    odd = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, texts[3], "en", "s", 9), (3, texts[3], "en", "s", 9)]
    docs = spark.createDataFrame(odd, DOCUMENTS)
    left = [4, 3, 3, 3]  # the repeated row is one document from the second stage on
    for (name, stage), n in zip(corpus_pipeline.STAGES[:4], left):
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() == n, name
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == 3
    none = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).isEmpty(), name
