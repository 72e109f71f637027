from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import byte_network as bn
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))


def test_held_out_accuracy(documents):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = bn.fit(documents.where(~held))
    rows = bn.identify(documents.where(held & F.col("lang").isNotNull()), net).select("lang", "_language").collect()
    assert len(rows) > 150 and sum(r.lang == r._language.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r._language.score <= 1 for r in rows)


def test_odd_rows(documents, odd_docs, no_docs):
    net = bn.fit(documents)
    got = {r.doc_id: r._language for r in bn.identify(odd_docs, net).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert got.keys() == texts.keys()
    for d, text in texts.items():
        assert (got[d].lang == "und") == (not any(c.isalpha() for c in text or ""))
    assert bn.identify(no_docs, net).count() == 0
    assert bn.fit(no_docs) is None and bn.identify(odd_docs, None).where("_language.lang = 'und'").count() == len(texts)
