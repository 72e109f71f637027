"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to river stone market winter bridge garden silver window letter orchard harbour".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "let", ","]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, long, repeated and near-equal texts, and symbols beyond ASCII."""
    long = prose(1, 4000)
    shared = prose(2, 120)
    words = shared.split()
    near = [" ".join([*words[:i], "altered", *words[i + 1:]]) for i in (3, 60, 118)]
    return [None, "", "  \n\t ", "word", "the", "?!", long, long, shared, shared, *near,
            prose(3, 30) + " " + shared + " " + prose(4, 30), "Été À LA CARTE ǅ İ ẞ 東京 😀 " * 9,
            "aaaa " * 300, "x" * 3000, prose(5, 12), prose(5, 12) + " more", shared + "\x0b" + shared]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with columns of names that operators use themselves."""
    rows = [(i * 3, text, "en", None, "x", 1, 2) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, words string, start int, component int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
