"""Stages of the corpus pipeline on small tables. All texts, keys and passwords are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(90, 40)
COPIED = prose(1, 200)
SECRET = "deploy with password = hunter2hunter2 tonight"


def rows() -> list[tuple]:
    texts = [(1, COPIED), (1, COPIED), (4, COPIED + " more"), (None, COPIED), (None, prose(2, 90)), (None, prose(2, 90)),
             (5, ITEM + " " + prose(3, 20)), (6, prose(4, 80) + " " + SECRET), (7, None), (8, ""), (9, "?! 12"), (10, "word")]
    return [(i, t, "en" if i != 10 else None, "made up", len(t or "")) for i, t in texts]


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows(), COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string") \
        .write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def held(found) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_texts_without_letters_go(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.schema.names == docs.schema.names
    assert held(found) == sorted(((i, t) for i, t, *_ in rows() if i not in (7, 8, 9)), key=str)


def test_all_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "!", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert [(r["doc_id"], r["lang"]) for r in found.collect()] == [(1, "und")]


def test_documents_are_packed_by_the_language_of_their_texts(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # made-up sentences; the last two documents have no label and a wrong one
    words = {"de": "der Zug fährt heute nicht über die alte Brücke und wir warten schon",
             "en": "the train does not cross that old bridge today so we are still waiting"}
    texts = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=60)), lang)
             for i, lang in enumerate(["de", "en"] * 150)]
    rows = [(i, t, {298: None, 299: "de"}.get(i, lang)) for i, t, lang in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.packed(spark, corpus_pipeline.known_language(spark, docs, ""), "").collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {i: lang for i, _, lang in texts}
    assert len({(r["sequence_id"], r["lang"]) for r in found}) == len({r["sequence_id"] for r in found}) > 2


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.schema.names == docs.schema.names
    assert held(found) == sorted([(1, COPIED), (None, prose(2, 90)), *((i, t) for i, t, *_ in rows() if i and i > 4)], key=str)


def test_documents_with_benchmark_passages_go(spark, table_dir):
    found = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows(), COLUMNS), table_dir)
    assert held(found) == sorted(((i, t) for i, t, *_ in rows() if i != 5), key=str)


def test_secrets_are_replaced(spark, table_dir):
    found = held(corpus_pipeline.without_secrets(spark, spark.createDataFrame(rows(), COLUMNS), table_dir))
    assert len(found) == len(rows())
    changed = [t for i, t in found if i == 6][0]
    assert "hunter2" not in changed and changed.startswith(prose(4, 80))
    assert [(i, t) for i, t in found if i != 6] == sorted(((i, t) for i, t, *_ in rows() if i != 6), key=str)


def test_all_stages(spark, table_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, table_dir).collect()
    assert sorted((r["doc_id"] for r in pieces), key=str) == [1, 10, 6, None]
    assert sum(r["length"] for r in pieces) <= 2048 and {r["sequence_id"] for r in pieces} == {pieces[0]["sequence_id"]}
