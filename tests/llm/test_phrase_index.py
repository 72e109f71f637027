from __future__ import annotations

import re

import pytest

from tallyspark.llm import phrase_index as pi
from tests.llm.conftest import odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.fixture(scope="module")
def items(spark):
    texts = [prose(2, 120), prose(5, 12), "Word", None, "?!", "Été à la carte", "aaaa " * 20, prose(77, 40), prose(2, 120)]
    return spark.createDataFrame([(i + 8, t, "x") for i, t in enumerate(texts)], "item_id long, text string, window string")


def brute(text, items):
    doc, hit, met = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(len(w) - 12, 1) if w else 0):
            window = w[i:i + 13]
            for j in range(len(doc) - len(window) + 1):
                if doc[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    met.add(str(item_id))
    return len(doc), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_a_plain_search(odd_docs, items):
    tests = [(r.item_id, r.text) for r in items.collect()]
    got = {r.doc_id: r for r in pi.contamination(odd_docs, items).collect()}
    assert len(got) == odd_docs.count()
    for i, text in enumerate(odd_texts()):
        r = got[3 * i]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute(text, tests), text


def test_words_in_another_order_are_near_matches(spark):
    phrase = "alpha beta gamma delta epsilon"
    docs = spark.createDataFrame([(1, "so beta alpha gamma then delta epsilon it is"), (2, phrase),
                                  (3, "alpha beta gamma delta and so on until epsilon")], "doc_id long, text string")
    items = spark.createDataFrame([("q", phrase)], "item_id string, text string")
    assert {(r.doc_id, r.exact) for r in pi.find_matches(pi.split_texts(docs), items, 13, slop=1).collect()} == {(1, False), (2, True)}


def test_empty_tables(odd_docs, no_docs, items):
    assert pi.contamination(no_docs, items).count() == 0
    rows = pi.contamination(odd_docs, items.limit(0)).collect()
    assert len(rows) == odd_docs.count() and not any(r.contaminated for r in rows)
