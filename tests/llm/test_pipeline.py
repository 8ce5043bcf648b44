"""The pipeline's stages one after another on odd rows, and on an empty table.  All texts here are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

#: The last columns have the names of columns that the stages make for themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _hash string, _id string, _words string, text_hash string, kept string"
KEPT = ["x", "y", "z", "v", "w"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)

    def text(n):
        return " ".join(f"wörd{rng.randrange(5000)}" for _ in range(n))

    base, passage = text(200), text(60)
    found = {0: None, 1: "", 2: " \n", 3: "123 456", 10: base, 11: base, 12: base + " end", 20: text(40) + " " + passage, 21: passage + " " + text(40), 30: text(9000)}
    return found | {i: text(50 + i) for i in range(40, 60)}


def test_stages_keep_clean_texts_and_all_columns(spark, texts, tmp_path):
    rows = [(i, t, "de", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), *KEPT) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[40] + " own", None, None, None, *KEPT)], SCHEMA)
    results = []
    for number, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        results.append(docs)
    for frame in results[:4]:
        assert frame.columns == results[0].columns
        assert {tuple(r) for r in frame.select("_hash", "_id", "_words", "text_hash", "kept").collect()} == {tuple(KEPT)}
    known, distinct, fresh, mixed = ([r["doc_id"] for r in frame.collect()] for frame in results[:4])
    clean = {30, *range(41, 60)}
    assert not {0, 1, 2, 3} & set(known) and {10, 11, 12, 20, 21} | clean <= set(known)
    assert len({10, 11, 12} & set(distinct)) == 1 and {20, 21} | clean <= set(distinct) and distinct.count(59) == 1
    left = {r["doc_id"]: r for r in results[2].collect()}
    assert all(left[i]["text"] == texts[i] for i in clean) and set(fresh) == set(distinct)
    for i in (20, 21):  # the shared passage is gone, with whole characters
        assert len(left[i]["text"]) < 0.6 * len(texts[i]) and "�" not in left[i]["text"] and left[i]["n_chars"] == len(left[i]["text"])
    assert set(mixed) <= set(fresh)
    assert {r["doc_id"] for r in results[4].collect()} == set(mixed)


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
