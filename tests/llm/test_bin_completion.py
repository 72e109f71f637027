from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import bin_completion as bc
from tests.llm.conftest import odd_texts, prose


def fewest(lengths: list[int], capacity: int) -> int:
    """Fewest bins by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for room in set(bins):
            if room >= lengths[i]:
                rest = list(bins)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*bins, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_plans_hold_every_piece_and_are_near_the_fewest():
    rng, more = random.Random(4), 0
    for _ in range(60):
        lengths = [rng.randrange(3, 60) for _ in range(rng.randrange(0, 10))]
        plan = bc.plan_packing(Counter(lengths), 60)
        held = Counter()
        for pattern, copies in plan:
            assert sum(pattern) <= 60
            for length in pattern:
                held[length] += copies
        assert held == Counter(lengths)
        more += sum(n for _, n in plan) - fewest(lengths, 60)
    assert more <= 1


def test_triples_that_fill_their_sequences():
    for seed in range(8):
        rng, lengths = random.Random(seed), []
        for _ in range(6):
            large = rng.randrange(38, 49)
            second = rng.randrange(26, (100 - large) // 2 + 1)
            lengths += [large, second, 100 - large - second]
        assert sum(n for _, n in bc.plan_packing(Counter(lengths), 100)) == 6


def test_all_undominated_fillings_are_tried():
    counts = Counter([9, 8, 6, 5, 5, 3])
    search = bc.Search(counts, 20, 10_000)
    pieces = list(counts.elements())

    def held_by(small: tuple, large: tuple) -> bool:
        """Whether the pieces of ``small`` fit into those of ``large`` as if these were sequences."""
        if not small:
            return True
        return any(small[0] <= room and held_by(small[1:], (*large[:i], room - small[0], *large[i + 1:]))
                   for i, room in enumerate(large))

    for room in range(1, 21):
        every = {tuple(sorted(c, reverse=True)) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room}
        best = {a for a in every if not any(a != b and held_by(a, b) for b in every)}
        assert set(search.fillings(room)) == best


def test_large_histograms_come_close_to_the_bound():
    rng = random.Random(4)
    histogram = Counter(rng.randrange(1, 2049) // rng.randrange(1, 9) + 1 for _ in range(5000))
    histogram = {min(k, 2048): v * 1000 for k, v in histogram.items()}
    bins = sum(n for _, n in bc.plan_packing(histogram))
    assert bins <= 1.001 * sum(k * v for k, v in histogram.items()) / 2048 + 1


def test_pieces_of_about_a_third_of_the_capacity():
    rng = random.Random(4)
    lengths = Counter(rng.randrange(600, 801) for _ in range(20_000))
    plan = bc.plan_packing(lengths)
    held = Counter()
    for pattern, copies in plan:
        assert sum(pattern) <= 2048
        held.update({k: n * copies for k, n in Counter(pattern).items()})
    assert held == lengths
    assert sum(n for _, n in plan) <= 7519


@pytest.fixture(scope="module")
def tokenizer_json():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bc.read_tokenizer()


def test_pieces_and_places(spark, no_docs, tokenizer_json):
    texts = dict(enumerate([*odd_texts(), *(prose(i, 40 * i) for i in range(60)), "don't stop\x85x -- <b>5%</b> ΟΔΟΣ é́ l'été!?"]))
    docs = spark.createDataFrame([(d, t, 9) for d, t in texts.items()], "doc_id long, text string, length int")
    rows = bc.pack(bc.cut_pieces(docs, tokenizer_json)).collect()
    own, tokenizer = defaultdict(list), Tokenizer.from_str(tokenizer_json)
    for r in rows:
        own[r.doc_id].append(r)
    for d, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want = [(k, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes())) for k, i in enumerate(range(0, len(ids), 2048))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(own[d], key=lambda r: r.piece)] == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert bc.pack(bc.cut_pieces(no_docs, tokenizer_json)).count() == 0


class Watched:
    """A tokenizer that notes the words it is given."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer, self.words = Tokenizer.from_str(tokenizer_json), []

    def __getattr__(self, name: str):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts: list[str], **how):
        self.words += [word for t in texts for word in t.split()]
        return self.tokenizer.encode_batch_fast(texts, **how)


def test_words_are_encoded_once(tokenizer_json):
    """Case and punctuation behind a word don't make it a new one; hardly any is encoded again."""
    bases = [a + b + c for a in ("thon", "inger", "été", "uxle") for b in map(chr, range(97, 123)) for c in map(chr, range(97, 123))]
    texts = [" ".join((w.capitalize() if w[0] < "z" else w) + mark for w in bases) for mark in ("", ",", ".", "!")]
    watched = Watched(tokenizer_json)
    words = bc.WordTokens(watched)
    watched.words = []
    found = [ids for text in texts for ids in words.of([text, text.lower()])]
    assert len(watched.words) <= 1.01 * len(bases)
    want = [words.tokenizer.encode(t, add_special_tokens=False).ids for text in texts for t in (text, text.lower())]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want


@pytest.mark.parametrize("parts, ids", [(1 << 21, 1 << 23), (64, 1 << 23), (1 << 21, 500), (4, 4)])
def test_tokens_of_texts_whatever_is_kept(monkeypatch, tokenizer_json, parts, ids):
    monkeypatch.setattr(bc, "KEPT_PARTS", parts)
    monkeypatch.setattr(bc, "KEPT_IDS", ids)
    # the marks of special tokens inside texts are made up for this test
    texts = [*(t or "" for t in odd_texts()), *(prose(i, 300) for i in range(20)), "x<|endoftext|>y <|ENDOFTEXT|>, <|startoftext|>",
             "I'LL 'tis a'sb.'s café's É.É×3 ÷é÷ a÷. “é”, é.—x 中文。abc,中 12ab3 á. a̸= x≠ ﬁ. İ.i A.\t.b\r\n\x0b\x0cq a\x0b! a\x1cb"]
    words, tokenizer = bc.WordTokens(Tokenizer.from_str(tokenizer_json)), Tokenizer.from_str(tokenizer_json)
    for some in (texts[:40], texts[40:], texts):
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(own, "<u4").tolist() for own in words.of(some)] == want


def test_sequences_hold_one_kind(spark):
    rows = [(i, 0, 0, 300 + 7 * (i % 50), ["de", "en", None][i % 3]) for i in range(300)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, lang string")
    found, sequences = bc.pack(pieces, kind="lang").collect(), defaultdict(list)
    assert sorted((r.doc_id, r.lang, r.length) for r in found if r.lang) == sorted((i, k, n) for i, _, _, n, k in rows if k)
    for r in found:
        sequences[r.sequence_id].append(r)
    for held in sequences.values():
        assert len({r.lang for r in held}) == 1
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        assert sum(r.length for r in held) <= 2048
