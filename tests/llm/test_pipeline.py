"""The corpus pipeline on a small folder of tables whose texts are made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from ledgerlake.llm.graphs import components
from ledgerlake.llm.near_duplicates import near_duplicates


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefghijk", k=pick.randint(3, 8))) for _ in range(3000)]
    texts = ["\n".join(" ".join(pick.choices(words, k=15)) for _ in range(8)) for _ in range(40)]
    shared = " ".join(pick.choices(words, k=30))
    item = " ".join(pick.choices(words, k=40))
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100, texts[0]), (101, texts[1] + " end"), (102, texts[2] + "\n" + shared), (103, "\n\n".join((texts[3][::-1], shared, texts[4][::-1])))]
    rows += [(104, texts[5][::-1] + " " + item), (105, None), (106, ""), (107, "too short"), (None, texts[6][::-1])]
    path = tmp_path_factory.mktemp("tables")
    columns = "doc_id long, text string, n_words string, kept string, items string"
    spark.createDataFrame([(i, t, "my words", "mine", "my items") for i, t in rows], columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), dict(rows), shared


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    path, texts, shared = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        assert {(r.n_words, r.kept, r["items"]) for r in docs.collect()} == {("my words", "mine", "my items")}
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["quality rules"].keys() == texts.keys() - {105, 106, 107}
    assert left["near duplicates"].keys() == left["quality rules"].keys() - {100, 101, 102}
    cut = left["repeated passages"]
    assert cut == left["near duplicates"]  # the copy that held the shared passage first is gone
    assert left["benchmark contamination"].keys() == cut.keys() - {104}


def test_line_breaks_stay_around_a_passage(spark, folder):
    _, texts, shared = folder
    docs = spark.createDataFrame([(1, texts[1] + " " + shared), (2, texts[103])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert got == {1: texts[1] + " " + shared, 2: texts[103].replace(shared + "\n\n", "")}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder[0]).collect()
    assert {r.doc_id for r in packed} == {*range(40), 103, None}


def test_ids_of_any_size(spark):
    big = 2**63 - 40
    links = spark.createDataFrame([(big + i, big + i + 1) for i in range(30)] + [(-(2**63), -5)], "a long, b long")
    assert {r.component for r in components(links).collect()} == {big, -(2**63)}
    text = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(big + i, text) for i in range(30)], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates(documents).where("kept").collect()] == [big]
    same_id = spark.createDataFrame([(7, f"{text} {i} {text}") for i in range(60)] + [(7, f"w{i} " * 9) for i in range(60)], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, same_id, "").count() >= 60
