from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tallyspark.llm import repeats
from tallyspark.llm.repeats import Rule, without_repeats
from tests.llm.conftest import odd_texts, prose


def brute(texts: dict, rule: Rule) -> dict:
    """Look up every run of every text in one table."""
    units = {d: (re.findall(rb"[^\x20\x09-\x0D]+", t) if rule.unit == "word" else [bytes([b]) for b in t])
             for d, t in texts.items()}
    places = defaultdict(list)
    for d in sorted(units):
        for i in range(len(units[d]) - rule.length + 1):
            places[tuple(units[d][i:i + rule.length])].append((d, i))
    gone = {d: set() for d in units}
    for found in places.values():
        for d, i in found[1:] if rule.keep_first else found if len(found) > 1 else []:
            gone[d] |= set(range(i, i + rule.length))
    joint = b" " if rule.unit == "word" else b""
    return {d: (len(u), len(gone[d]), sum(i - 1 not in gone[d] for i in gone[d]),
                joint.join(x for i, x in enumerate(u) if i not in gone[d])) for d, u in units.items()}


def many_copies() -> list[str]:
    """Copies of one text with a word changed here or there, and pieces of it inside other texts."""
    words = prose(11, 200).split()
    out = []
    for i in range(40):
        own = list(words)
        own[(i * 37) % 200] = f"new{i}"
        own[(i * 11) % 200] = f"other{i % 5}"
        out.append(" ".join(own[i % 7:]))
        out.append(prose(100 + i, i) + " " + " ".join(words[i:i + 60 + i]))
    return out


@pytest.mark.parametrize("rule", [Rule("word", 20, True), Rule("byte", 400, False), Rule("byte", 60, False),
                                  Rule("word", 7, True)])
def test_equals_a_table_of_all_runs(spark, odd_docs, rule):
    texts = odd_texts() + many_copies()
    docs = spark.createDataFrame([(7 * i % 1009, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    want = brute({7 * i % 1009: (t or "").encode() for i, t in enumerate(texts)}, rule)
    got = {r.doc_id: (r.n, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, rule).collect()}
    assert got.keys() == want.keys()
    wrong = [d for d in want if got[d] != want[d]]
    assert not wrong, (len(wrong), wrong[:5], [got[d][:3] for d in wrong[:5]], [want[d][:3] for d in wrong[:5]])


def test_empty_table(no_docs):
    assert without_repeats(no_docs, Rule("word", 20, True)).count() == 0


def test_texts_are_shuffled_once(spark, odd_docs, tmp_path, capsys):
    """The join with open places and the join with spans read one and the same shuffle."""
    odd_docs.write.parquet(str(tmp_path / "docs"))
    set_here = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in set_here}
    try:
        for k, v in set_here.items():
            spark.conf.set(k, v)
        without_repeats(spark.read.parquet(str(tmp_path / "docs")), Rule("byte", 400, False)).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", capsys.readouterr().out)


@pytest.mark.parametrize("rule", [Rule("word", 20, True), Rule("byte", 100, False)])
def test_common_passage_in_other_text_each_time(spark, monkeypatch, rule):
    """No task may hold all places of a passage that stands in most documents."""
    extend = repeats.extend

    def extend_few(rows, rule):
        assert rows.groupby("hash").size().max() <= 1000
        return extend(rows, rule)

    monkeypatch.setattr(repeats, "extend", extend_few)
    passage = prose(70, 26).split()
    texts = {i: " ".join([prose(2000 + i, 3 + i % 20), *passage[i % 3:(13, 22, 26)[i % 7 % 3]], prose(9000 + i, i % 25)])
             for i in range(2500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = brute({d: t.encode() for d, t in texts.items()}, rule)
    got = {r.doc_id: (r.n, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, rule).collect()}
    assert sum(w[1] > 0 for w in want.values()) > 1000
    assert got == want
