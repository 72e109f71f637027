"""How the tokens of two tokenizers line up in the same texts.

Byte offsets where tokens of both end cut a text into groups. A stretch of bytes knows the groups that lie
inside it; the tokens before its first common end and after its last one stay open until its neighbours are
added. Such fragments can be joined in any bracketing, so a very long text is cut into byte ranges that are
tokenised by different tasks, and their fragments are joined in a tree.

Neither tokenizer joins characters across a single space between other characters. The parts between such
spaces are aligned once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import blocks, id_and_text, saved

#: Bytes of a text that are tokenised and joined as one fragment, and fragments joined at a time.
RANGE_BYTES, FANIN = 1 << 16, 8
#: Parts of texts that a worker process remembers.
KEPT_PARTS = 200_000

_between = re.compile(r"(?<=\S) (?=\S)")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Groups:
    """Closed groups in order: ``text`` as ``a1,a2|b1;a3|b2``, the links' codes and the numbers of tokens."""
    text: str = ""
    codes: list[int] = field(default_factory=list)
    n: int = 0
    n_a: int = 0
    n_b: int = 0

    def __add__(self, other: Groups) -> Groups:
        return Groups(";".join(t for t in (self.text, other.text) if t), self.codes + other.codes, self.n + other.n,
                      self.n_a + other.n_a, self.n_b + other.n_b)


@dataclass
class Tokens:
    """Ids and ends (byte offsets) of consecutive tokens of both tokenizers."""
    a: list[int] = field(default_factory=list)
    a_ends: list[int] = field(default_factory=list)
    b: list[int] = field(default_factory=list)
    b_ends: list[int] = field(default_factory=list)

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(self.a + other.a, self.a_ends + other.a_ends, self.b + other.b, self.b_ends + other.b_ends)

    def within(self, low: int, high: int) -> Tokens:
        """Tokens that end after ``low`` and at ``high`` at the latest."""
        i, j = np.searchsorted(self.a_ends, [low, high], "right")
        k, m = np.searchsorted(self.b_ends, [low, high], "right")
        return Tokens(self.a[i:j], self.a_ends[i:j], self.b[k:m], self.b_ends[k:m])


def grouped(tokens: Tokens) -> Groups:
    """Groups of tokens that start at a common offset and end at one. Tokens that overlap are linked."""
    out, groups, i, j, first_a, first_b = Groups(n_a=len(tokens.a), n_b=len(tokens.b)), [], 0, 0, 0, 0
    while i < len(tokens.a):
        out.codes.append(tokens.a[i] << 32 | tokens.b[j])
        left = tokens.a_ends[i] - tokens.b_ends[j]
        i, j = i + (left <= 0), j + (left >= 0)
        if not left:
            groups.append(",".join(map(str, tokens.a[first_a:i])) + "|" + ",".join(map(str, tokens.b[first_b:j])))
            first_a, first_b = i, j
    out.text, out.n = ";".join(groups), len(groups)
    return out


@dataclass
class Fragment:
    """A byte range: tokens up to its first common end, groups after it, and tokens after the last common end.

    Without a common end all tokens are in ``head`` and ``groups`` is None.
    """
    head: Tokens = field(default_factory=Tokens)
    groups: Groups | None = None
    tail: Tokens = field(default_factory=Tokens)

    @staticmethod
    def of(tokens: Tokens) -> Fragment:
        ends = np.intersect1d(tokens.a_ends, tokens.b_ends)
        if not len(ends):
            return Fragment(tokens)
        return Fragment(tokens.within(-1, ends[0]), grouped(tokens.within(ends[0], ends[-1])),
                        tokens.within(ends[-1], 1 << 62))

    def __add__(self, other: Fragment) -> Fragment:
        if self.groups is None:
            return Fragment(self.head + other.head, other.groups, other.tail)
        if other.groups is None:
            return Fragment(self.head, self.groups, self.tail + other.head)
        return Fragment(self.head, self.groups + grouped(self.tail + other.head) + other.groups, other.tail)

    def whole(self) -> Groups:
        """Groups of a whole text, which starts and ends at common offsets."""
        return grouped(self.head) + (self.groups or Groups())


class Tokenizers:
    """Both tokenizers, and the groups of the text parts met so far."""

    def __init__(self, ranks_file: bytes, pieces_file: bytes):
        import sentencepiece
        import tiktoken
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
                        for name in names]
        self.a_sizes = {rank: len(token) for token, rank in ranks.items()}
        self.known: dict[str, tuple | None] = {}

    def tokens(self, text: str, start: int = 0) -> Tokens | None:
        """Tokens of a space and ``text``; None if the pieces don't give the same bytes back, as bytes always do."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        b_bytes = [self.b_bytes[i] for i in b]
        if b"".join(b_bytes) != b" " + text.encode():
            return None
        return Tokens(a, (np.cumsum([self.a_sizes[i] for i in a]) + start).tolist(),
                      b, (np.cumsum([len(t) for t in b_bytes]) + start).tolist())

    def _learn(self, parts: list[str]) -> None:
        """Remember text, link codes (as bytes) and counts of the groups of some parts; None if bytes are not given back."""
        for part, b in zip(parts, self.b.encode(parts, num_threads=1)):
            b_bytes = [self.b_bytes[i] for i in b]
            self.known[part] = None
            if b"".join(b_bytes) == b" " + part.encode():  # the other one always gives them back
                a = self.a.encode_ordinary(" " + part)
                own = grouped(Tokens(a, list(accumulate([self.a_sizes[i] for i in a])), b, list(accumulate(map(len, b_bytes)))))
                self.known[part] = own.text, array("q", own.codes).tobytes(), own.n, own.n_a, own.n_b

    def parts(self, texts: list[str]) -> Iterator[list[tuple | None]]:
        """What is known of the parts of each text."""
        split = [_between.split(t) for t in texts]
        new = {p for parts in split for p in parts if p not in self.known}
        if len(self.known) + len(new) > KEPT_PARTS:  # what these texts use is likely to be met again
            self.known = {p: self.known[p] for parts in split for p in parts if p in self.known}
        self._learn(list(new))
        known = self.known
        return ([known[p] for p in parts] for parts in split)


_loaded: dict[str, Tokenizers] = {}


def loaded(ranks_file: bytes, pieces_file: bytes) -> Tokenizers:
    """The tokenizers of these files; one worker process loads them once for all its tasks."""
    key = hashlib.sha256(ranks_file + pieces_file).hexdigest()
    if key not in _loaded:
        _loaded[key] = Tokenizers(ranks_file, pieces_file)
    return _loaded[key]


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """Contents of both tokenizer files in ``folder``, by default the one that TOKENIZER_DIR names."""
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


_RESULT = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "codes array<long>, times array<int>")


def _result(row: int, doc_id: int | None, text: str, codes: np.ndarray, n: int, n_a: int, n_b: int) -> tuple:
    codes, times = np.unique(codes, return_counts=True)
    digest = hashlib.sha256(text.encode()).hexdigest() if n else ""
    return row, doc_id, n_a, n_b, n, int(times.sum()), digest, codes, times


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _row_numbers() -> Iterator[int]:
    """Numbers that no other task of the same stage gives."""
    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def _short_texts(docs: DataFrame, files) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tallyspark.llm import token_alignment as here  # the module itself, so that tasks share its tokenizers
        tokenizers, numbers = here.loaded(*files.value), _row_numbers()
        for batch in batches:
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            texts = [t or "" for t in batch["text"]]
            for i, j in blocks(np.array([len(t) for t in texts])):
                out = []
                for doc_id, text, parts in zip(ids[i:j], texts[i:j], tokenizers.parts(texts[i:j])):
                    if not text or any(p is None for p in parts):
                        out.append(_result(next(numbers), doc_id, "", np.empty(0, np.int64), 0, 0, 0))
                    else:
                        groups, codes, *n = zip(*parts)
                        out.append(_result(next(numbers), doc_id, ";".join(groups), np.frombuffer(b"".join(codes), np.int64), *map(sum, n)))
                yield _frame(out, _RESULT)

    return docs.mapInPandas(rows, _RESULT)


def _ranges(text: str) -> Iterator[tuple[int, str]]:
    """Parts of a text of about ``RANGE_BYTES``, cut at single spaces, with the byte offset of each."""
    start = offset = 0
    while start < len(text):
        cut = _between.search(text, start + RANGE_BYTES)
        part = text[start:cut.start() if cut else len(text)]
        yield offset, part
        start, offset = start + len(part) + 1, offset + len(part.encode()) + 1


def _long_texts(docs: DataFrame, files) -> DataFrame:
    """The same for texts of more than one byte range: ranges become fragments, which are joined level by level."""
    fragments = "row long, doc_id long, low long, fragment binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = _row_numbers()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                row = -1 - next(numbers)
                yield _frame([(row, doc_id, *part) for part in _ranges(text)], "row, doc_id, low, part")

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tallyspark.llm import token_alignment as here
        tokenizers = here.loaded(*files.value)
        for batch in batches:
            for row, doc_id, low, part in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                tokens, out = tokenizers.tokens(part, low), []
                if tokens is None:
                    out.append((row, doc_id, low, None))
                else:  # a part without spaces may be longer than one range
                    for start in range(low, tokens.a_ends[-1], RANGE_BYTES):
                        own = tokens.within(start, start + RANGE_BYTES)
                        out.append((row, doc_id, start, pickle.dumps(Fragment.of(own))))
                yield _frame(out, fragments)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("low")
        whole = None if rows["fragment"].isna().any() else pickle.dumps(
            reduce(lambda x, y: x + y, map(pickle.loads, rows["fragment"])))
        return _frame([(rows["row"].iloc[0], rows["doc_id"].iloc[0], rows["low"].iloc[0], whole)], fragments)

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, _, fragment in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                g = pickle.loads(fragment).whole() if fragment else Groups()
                yield _frame([_result(row, doc_id, g.text, np.array(g.codes, np.int64), g.n, g.n_a, g.n_b)], _RESULT)

    parts = docs.mapInPandas(cut, "row long, doc_id long, low long, part string").repartition("row", "low")
    rows = saved(parts.mapInPandas(tokenised, fragments), "fragments")
    span, last = RANGE_BYTES, rows.agg(F.max("low")).first()[0] or 0
    while span <= last:
        span *= FANIN
        rows = rows.groupBy("row", F.floor(F.col("low") / span)).applyInPandas(joined, fragments)
    return rows.mapInPandas(results, _RESULT)


def alignments(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Token groups and links of every text under both tokenizers (contents of ``files``).

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of overlapping tokens),
    ``n_best`` (links whose ids are linked in as many documents as any other pair with the same first id),
    ``count_sum`` (documents with the ids of a link, summed over links) and ``groups_sha256``. Null and empty
    texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens: all numbers are 0 and
    the digest is empty. Repeated rows and ids count as documents of their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    docs = id_and_text(docs)
    long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))
    rows = saved(_short_texts(docs.where(~long), shared).unionByName(_long_texts(docs.where(long), shared)), "alignments")
    pairs = rows.select(F.explode("codes").alias("code")).groupBy("code").count()
    same_first = Window.partitionBy(F.shiftright("code", 32))
    pairs = saved(pairs.withColumn("best", F.col("count") == F.max("count").over(same_first)), "linked-ids")
    links = rows.select("row", F.explode(F.arrays_zip("codes", "times")).alias("link")).select("row", "link.*")
    # the pairs outgrow a broadcast as the corpus grows, so they are never sent whole
    sums = links.join(pairs.hint("merge"), links.codes == pairs.code).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
