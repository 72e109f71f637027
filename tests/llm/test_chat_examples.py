"""The chat turns here are made up for the tests; some imitate the markers of the format."""

from __future__ import annotations

import hashlib

import pytest

from tallyspark.llm import chat_examples as ce

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi <|end|> \\l \\b <|assistant|>"), (1, 2, "assistant", "a\\b<b>"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "left open \\"),
    (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (None, 0, "assis|>tant", "x"), (None, None, None, "y" * 70_000),
    (3, 0, "user", "no reply"), (4, 0, "assistant", "东京 😀"),
]


@pytest.fixture(scope="module")
def talks(spark):
    rows = [(*t, "clash") for t in TURNS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")


def expected() -> dict:
    by: dict = {}
    for conv, turn, role, text in TURNS:
        by.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {k: [(r, t) for *_, r, t in sorted(v)] for k, v in by.items()}


def test_round_trip(talks):
    got = {r.conv_id: r for r in ce.read_back(ce.expand(talks)).collect()}
    want = expected()
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [(t.role, t.text) for t in got[conv].turns] == turns
        assert got[conv].loss_text == "".join(t for r, t in turns if r == "assistant")


def test_each_reply_is_one_example_with_only_itself_trainable(talks):
    rows = [r for r in ce.expand(talks).orderBy("example").collect() if r.conv_id == 1]
    assert [r.formatted[r.loss_start:r.loss_start + r.loss_chars] for r in rows] == ["a\\bb\\lb\\g", "", ""]
    assert [r.formatted.count(ce.END) for r in rows] == [3, 5, 6]
    assert all(rows[1].formatted.startswith(rows[0].formatted) for _ in rows)


def test_digest_and_empty_table(talks):
    got = {r.conv_id: r for r in ce.digest(ce.expand(talks)).collect()}
    for conv, turns in expected().items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert ce.digest(ce.expand(talks.limit(0))).count() == 0
