from __future__ import annotations

import random
import re

import pytest

from tallyspark.llm.minhash_forest import near_duplicates
from tests.llm.conftest import odd_texts, prose


def brute(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for d, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[d] = {tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()
    parent = {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d), root(d) == d) for d in texts}


def edited_copies(n: int) -> list[str]:
    """Copies of some texts with up to a tenth of the words replaced, so that many pairs are near the threshold."""
    rng = random.Random(8)
    out = []
    for i in range(n):
        words = prose(i % 9, 150).split()
        for k in range(rng.randrange(0, 12)):
            words[rng.randrange(len(words))] = f"w{i}x{k}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    texts = {5 * i % 2003: t for i, t in enumerate(odd_texts() + edited_copies(500))}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words, percent / 100).collect()}
    want = brute(texts, words, percent)
    wrong = [d for d in want if got[d] != want[d]]
    assert got.keys() == want.keys() and not wrong, (len(wrong), [(got[d], want[d]) for d in wrong[:5]])


def test_empty_table_and_rows_without_id(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, True), (1, True), (1, True)]
