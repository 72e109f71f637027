"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tallyspark.llm import collocations
from tests.llm.conftest import WORDS


def all_phrases(rows: list[tuple[str | None, str | None]], top: int) -> list[tuple]:
    """The same report from plain dictionaries of every phrase."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, ranked = sum(c for p, c in f.items() if len(p) == 1), []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 30:
                continue
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            inside = any(b >= 30 and 100 * b >= 80 * a for longer, b in f.items() if len(longer) > len(phrase) and any(
                longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1)))
            if not inside:
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(7)
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " \t\n"), (None, "lone"), ("", "?! ,")]
    for i in range(400):
        words = [rng.choice(WORDS[:9] + ["New  York", "Straße nach\tÜbel", "new york city hall", "und", "İ"]) for _ in range(60)]
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(w + rng.choice(["", "", "", ",", ".\n"]) for w in words)))
    return rows + rows[-20:]


def test_equals_plain_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, lang, 1, "x") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, text string, lang string, n int, word string")
    found = sorted(tuple(r) for r in collocations.collocations(docs.repartition(3), top=40).collect())
    expected = all_phrases(rows, 40)
    assert len(expected) > 60
    assert found == expected


def test_no_phrases(spark, no_docs, odd_docs):
    assert collocations.collocations(no_docs).count() == 0
    langs = {r["lang"] for r in collocations.collocations(odd_docs).collect()}
    assert langs <= {"en"}


def test_trie_bursts_and_gives_away_subtrees(monkeypatch):
    monkeypatch.setattr(collocations, "TABLE_ENTRIES", 10)
    rng, trie, plain, merged = np.random.default_rng(1), collocations.PhraseTrie(2), Counter(), Counter()
    for _ in range(30):
        phrases = np.unique(rng.integers(1, 60, (400, 2)).astype(np.uint64), axis=0)
        counts = rng.integers(1, 9, len(phrases))
        trie.add(phrases, counts)
        plain.update(dict(zip(map(tuple, phrases.tolist()), counts.tolist())))
        for run, n in trie.spill(1500):
            assert run.tolist() == sorted(run.tolist())
            merged.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert any(isinstance(child, dict) for child in trie.root.values())
    for run, n in trie.spill(0):
        merged.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert merged == plain and trie.used == 0
