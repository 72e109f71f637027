"""Token alignment against whole texts encoded at once. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tallyspark.llm import token_alignment
from tests.llm.conftest import odd_texts, prose


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The same numbers from both tokenizers over whole texts and a comparison of all byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = list(accumulate(map(len, tokens)))
        return list(zip([0, *ends], ends))

    rows, counts = [], Counter()
    for text in texts:
        want = b" " + (text or "").encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            rows.append((0, 0, [], ""))
            continue
        sa, sb = spans(a_bytes), spans(b_bytes)
        common = {e for _, e in sa} & {e for _, e in sb}
        group_a, group_b, links = defaultdict(list), defaultdict(list), []
        for ids, s, groups in ((a.ids, sa, group_a), (b, sb, group_b)):
            k = 0
            for i, (_, end) in zip(ids, s):
                groups[k].append(str(i))
                k += end in common
        j = 0
        for i, (lo, hi) in zip(a.ids, sa):
            while sb[j][1] <= lo:
                j += 1
            m = j
            while m < len(sb) and sb[m][0] < hi:
                links.append((i, b[m]))
                m += 1
        counts.update(set(links))
        text_of = ";".join(",".join(group_a[g]) + "|" + ",".join(group_b[g]) for g in range(len(common)))
        rows.append((len(a.ids), len(b), links, text_of))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(na, nb, t.count(";") + 1 if t else 0, len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(t.encode()).hexdigest() if t else "")
            for na, nb, links, t in rows]


@pytest.mark.parametrize("range_bytes", [1 << 16, 300])
def test_equals_whole_texts(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(token_alignment, "FANIN", 3)
    texts = odd_texts() + [
        " lead", "trail ", "a  b   c\t d \n\n e", "it's <|endoftext|> <s> </s> <unk> <0x41>", "x▁y z", "  　 a\u0085 b",
        "\x1c a \x1f b\x00c", "日本語の文章は空白なしで続く。" * 60, "don't we'll I'M", "é ́ x", "0123 456,789.00 €",
        "👩‍👩‍👧 🏳️‍🌈 " * 5, " ", "  ", "\n", prose(8, 700) + "  " + "ab" * 900 + " " + prose(9, 300)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (3, "word", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, codes string")
    found = token_alignment.alignments(docs, token_alignment.read_tokenizers()).collect()
    assert len(found) == len(rows)
    expected = plain_alignment([r[1] for r in rows])
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(((r[0], *e) for r, e in zip(rows, expected)), key=key)


def test_no_rows(spark, no_docs):
    assert token_alignment.alignments(no_docs, token_alignment.read_tokenizers()).count() == 0


def test_fragments_join_in_any_order():
    rng = random.Random(4)
    tokenizers = token_alignment.loaded(*token_alignment.read_tokenizers())
    tokens = tokenizers.tokens("extraordinarilyuncharacteristic 東京都庁舎" * 9)
    size = tokens.a_ends[-1]
    for _ in range(40):
        cuts = [0, *sorted(rng.sample(range(1, size), 6)), size]
        parts = [token_alignment.Fragment.of(tokens.within(a, b)) for a, b in zip(cuts[:-1], cuts[1:])]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert parts[0].whole() == token_alignment.grouped(tokens)
