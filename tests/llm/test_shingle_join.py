"""Similarity join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tallyspark.llm import shingle_join
from tests.llm.conftest import odd_texts, prose


def all_pairs(rows: list[tuple[int | None, str | None]], words: int, percent: int) -> set[tuple]:
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set())
    least = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if i is not None and j is not None and a and b and least[j] < least[i] \
                        and 100 * len(a & b) >= percent * len(a | b):
                    least[i], changed = least[j], True
    return {(i, len(s), least.get(i)) for (i, _), s in zip(rows, sets)}


def near_copies(n: int, seed: int) -> list[str]:
    """Copies of one text, each with other words changed: some are alike only through others."""
    rng, base, out = random.Random(seed), prose(seed, 150).split(), []
    for k in range(n):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 4, 6])):
            words[at] = f"changed{k}x{at}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("part_docs", [1024, 12])
def test_equals_all_pairs(spark, monkeypatch, part_docs):
    monkeypatch.setattr(shingle_join, "PART_DOCS", part_docs)
    shared = prose(50, 90)
    texts = odd_texts() + near_copies(60, 8) + near_copies(9, 9) + [prose(100 + i, 60) + " " + shared for i in range(25)] \
        + [shared + f" {i}" for i in range(4)] + [" ".join(prose(9, 12).split()[:k]) for k in range(1, 12)]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, shared), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, front string, hub int")
    found = [tuple(r) for r in shingle_join.similar_documents(docs).collect()]
    assert len(found) == len(rows)
    assert set(found) == all_pairs(rows, 5, 80)


def test_repeated_rows_and_no_rows(spark, no_docs):
    rows = [(5, prose(1, 40)), (5, prose(1, 40)), (2, prose(1, 40)), (9, prose(3, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in shingle_join.similar_documents(docs).collect()) == [
        (2, 36, 2), (5, 36, 2), (5, 36, 2), (9, 36, 9)]
    assert shingle_join.similar_documents(no_docs).count() == 0


def test_links_within_equal_plain_comparison():
    rng = np.random.default_rng(5)
    base = rng.integers(1, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(1, 60), replace=False),
                                      rng.integers(1, 2**63, rng.integers(0, 4), dtype=np.uint64)])) for _ in range(80)]
    found = shingle_join.links_within(sets, 60)
    parent = list(range(80))
    def root(x): return x if parent[x] == x else root(parent[x])
    for a, b in found:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))
        parent[root(a)] = root(b)
    for a in range(80):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b])):
                assert root(a) == root(b)
