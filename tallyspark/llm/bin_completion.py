"""Packing of tokenised documents into sequences by bin completion.

Only the number of pieces of each length matters for a packing, and lengths are bounded by the capacity. So
the driver plans with a histogram: a few thousand patterns, each used many times. The pieces themselves stay
distributed; a piece finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import blocks, gapless_number, word_parts

CAPACITY = 2048
#: Parts of words whose tokens a worker keeps in memory (a power of two), and the number of these tokens.
KEPT_PARTS, KEPT_IDS = 1 << 21, 1 << 23
#: Steps that the search for a better packing takes in vain before it settles for the best one found.
STEPS = 200_000

Pattern = tuple[int, ...]
Packing = list[tuple[Pattern, int]]


def best_fit(counts: Counter, capacity: int) -> Packing:
    """Best-fit decreasing: each piece goes to the fullest sequence that has room. Equal steps are taken at once."""
    open_bins: dict[int, list[list]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                pattern, copies = open_bins[room].pop()
                if not open_bins[room]:
                    rooms[room] = False
            else:
                room, pattern, copies = capacity, (), left
            fill = min(room // length, left)
            used = min(copies, left // fill)
            if used < copies and pattern:
                open_bins.setdefault(room, []).append([pattern, copies - used])
                rooms[room] = True
            after = room - fill * length
            open_bins.setdefault(after, []).append([pattern + (length,) * fill, used])
            rooms[after] = True
            left -= used * fill
    return [(p, n) for bins in open_bins.values() for p, n in bins if n]


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that pieces need at least: those over half the capacity stand apart, and small ones only fill their gaps.

    For each k, gaps of less than k are lost to pieces of k and more.
    """
    half, lengths = capacity // 2, np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    k = lengths[:half + 1]
    gaps = (number[capacity - k] - number[half]) * capacity - (total[capacity - k] - total[half])
    small = total[half] - total[np.maximum(k - 1, 0)]
    return int(number[-1] - number[half]) + max(0, int(-(-(small - gaps) // capacity).max()))


def _spread(bits: int, width: int) -> int:
    """``bits`` with each set bit repeated at the ``width`` places above it."""
    done = 0
    while done < width:
        step = min(done + 1, width - done)
        bits |= bits << step
        done += step
    return bits


def dominated(filling: Pattern, waste: int, counts: list[int]) -> bool:
    """Whether one piece left over fits beside ``filling``, or for a smaller one, or for several no longer in all."""
    one = several = 0
    for piece in filling:
        several |= (several | one) << piece
        one |= 1 << piece
    better = _spread(several, waste) | (_spread((one | 1) << 1, waste - 1) if waste else 0)
    used = Counter(filling)
    return any(counts[k] > used[k] for k in range(1, min(better.bit_length(), len(counts))) if better >> k & 1)


class Search:
    """Branch and bound over the pieces left, in ``counts`` by length.

    The largest piece left is completed by each undominated filling in turn. A pattern is used as often as the
    pieces allow, and on backtracking once.
    """

    def __init__(self, start: Counter, capacity: int, steps: int):
        self.capacity, self.steps, self.left = capacity, steps, steps
        self.counts = [start[k] for k in range(capacity + 1)]
        #: By length: the sums that pieces of up to this length can have, as bits.
        self.sums, mask, sums = [1], (2 << capacity) - 1, 1
        for k in range(1, capacity + 1):
            step = k
            while self.counts[k] and step <= capacity:
                sums |= sums << step & mask
                step *= 2
            self.sums.append(sums)

    def exact(self, target: int, top: int, totals: np.ndarray) -> Iterator[Pattern]:
        """Pieces of at most ``top`` that add up to ``target``, larger ones first."""
        self.left -= 1
        top, counts = min(top, target), self.counts
        if not target:
            yield ()
        elif top == target and counts[target]:
            yield (target,)  # dominates all others
        elif self.sums[top] >> target & 1:
            for piece in range(top, 0, -1):
                if not counts[piece]:
                    continue
                if totals[piece] < target or self.left < 0:
                    return
                for n in range(min(counts[piece], target // piece), 0, -1):
                    for rest in self.exact(target - n * piece, piece - 1, totals):
                        yield (piece,) * n + rest

    def fillings(self, room: int) -> Iterator[Pattern]:
        """All undominated ways to fill ``room``, least waste first."""
        totals = np.cumsum(np.array(self.counts[:room + 1]) * np.arange(room + 1))
        if totals[-1] <= room:
            yield tuple(k for k in range(room, 0, -1) for _ in range(self.counts[k]))
            return
        largest = next(k for k in range(room, 0, -1) if self.counts[k])
        for waste in range(room - largest + 1):
            for filling in self.exact(room - waste, room, totals):
                if not dominated(filling, waste, self.counts):
                    yield filling

    def patterns(self, largest: int) -> Iterator[tuple[Pattern, int]]:
        """Sequences that hold ``largest``, which is no longer in ``counts``, and how often to use each."""
        again = []
        for filling in self.fillings(self.capacity - largest):
            pattern = (largest, *filling)
            copies = min((self.counts[k] + (k == largest)) // n for k, n in Counter(pattern).items())
            yield pattern, copies
            if copies > 1:
                again.append(pattern)
        for pattern in again:
            yield pattern, 1

    def take(self, pattern: Pattern, copies: int) -> None:
        for k in pattern:
            self.counts[k] -= copies

    def better(self, best: Packing, bound: int) -> Packing:
        """A packing in fewer sequences than ``best`` if the search finds one."""
        size, used, done = sum(n for _, n in best), 0, []
        open_nodes: list[tuple[int, Iterator]] = []

        def descend() -> None:
            largest = next(k for k in range(self.capacity, 0, -1) if self.counts[k])
            self.counts[largest] -= 1
            open_nodes.append((largest, self.patterns(largest)))

        descend()
        while open_nodes and size > bound and self.left > 0:
            largest, patterns = open_nodes[-1]
            pattern, copies = next(patterns, (None, 0))
            self.counts[largest] += 1
            if pattern:
                self.take(pattern, copies)
                done.append((pattern, copies))
                used += copies
                rest = np.array(self.counts)
                if rest.any() and used + lower_bound(rest, self.capacity) < size:
                    descend()
                    continue
                if not rest.any() and used < size:
                    best, size, self.left = list(done), used, self.steps
            else:
                open_nodes.pop()
            if done:
                pattern, copies = done.pop()
                self.take(pattern, -copies)
                used -= copies
            if open_nodes:
                self.counts[open_nodes[-1][0]] -= 1
        return best


def _apart(counts: Counter, capacity: int, steps: int) -> Iterator[Packing]:
    """Packings that keep large pieces out of the sequences of k pieces, for several k.

    Where no piece is small, a sequence holds k pieces only if they are of 1/k of the capacity on average. Large
    pieces in such sequences would use up the small ones that others need.
    """
    lengths = np.array(sorted(counts))
    numbers = np.array([counts[int(x)] for x in lengths])
    means = np.cumsum(lengths * numbers) / np.cumsum(numbers)
    for k in range(2, 9):
        small = int(np.searchsorted(means, capacity / k, "right"))
        if 0 < small < len(lengths):
            parts = [{int(x): counts[int(x)] for x in part} for part in (lengths[:small], lengths[small:])]
            yield [row for part in parts for row in plan_packing(part, capacity, steps, apart=False)]


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS, apart: bool = True) -> Packing:
    """Patterns and how often each is used, for as few sequences as the search finds.

    Best-fit decreasing gives the first packing. Bin completion then looks for a better one until it meets the
    lower bound or has tried everything. As that can take for ever, it also ends after ``steps`` steps without a
    better packing. With ``apart``, large and small pieces are then also packed apart.
    """
    start = Counter({k: v for k, v in histogram.items() if v})
    if not start:
        return []
    size = lambda packing: sum(n for _, n in packing)
    bound = lower_bound(np.array([start[k] for k in range(capacity + 1)]), capacity)
    best = best_fit(start, capacity)
    if size(best) > bound:
        best = Search(start, capacity, steps).better(best, bound)
    if apart and size(best) > bound:
        best = min([best, *_apart(start, capacity, steps)], key=size)
    return best


# --- tokens and places ------------------------------------------------------------------------------


class WordTokens:
    """Token ids of the parts of words, kept in memory once they are known.

    No token goes on across white space, nor from a letter to anything but a letter. So texts are cut into parts
    there, and each part is encoded alone. A part is known by its hash. Most parts of a new text are known already;
    new ones of Latin letters are encoded many at a time, any other alone.
    """

    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    AT_ONCE = 1000

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        words = tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(words.values()) + 1, dtype=bool)
        self.ends[[i for word, i in words.items() if word.endswith("</w>")]] = True
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        upper = " ".join(ascii_uppercase)
        self.lowers = self._ids(upper) == self._ids(upper.lower())
        self.hashes = np.zeros(KEPT_PARTS, dtype=np.uint64)
        self.first, self.number = np.zeros(KEPT_PARTS, dtype=np.int64), np.zeros(KEPT_PARTS, dtype=np.int32)
        self.ids, self.used = np.zeros(KEPT_IDS, dtype="<u4"), 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = dict.fromkeys(parts)
        simple = list(filter(self.LETTERS.fullmatch, found))
        for i in range(0, len(simple), self.AT_ONCE):
            some = simple[i:i + self.AT_ONCE]
            data = self._ids(" ".join(some))
            cuts = [0, *(4 * np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 4).tolist()]
            if len(cuts) == len(some) + 1:
                found.update(zip(some, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        return [self._ids(part) if found[part] is None else found[part] for part in parts]

    def _places(self, data: bytes, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part begin in ``ids``, and their number."""
        slot, other = ((x & np.uint64(KEPT_PARTS - 1)).astype(np.int64) for x in (hashes, hashes >> np.uint64(32)))
        slot = np.where((self.hashes[slot] == hashes) | (self.hashes[slot] == 0), slot, other)
        first, number = self.first[slot], self.number[slot]
        new = np.flatnonzero(self.hashes[slot] != hashes)
        if len(new):
            _, one, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            found = self._encode([data[i:j].decode() for i, j in zip(start[one].tolist(), end[one].tolist())])
            ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found])
            if self.used + len(ids) > len(self.ids):  # forget all parts and begin again with those at hand
                self.hashes[:] = 0
                self.ids, self.used = np.zeros(max(KEPT_IDS, 2 * len(ids)), "<u4"), 0
                return self._places(data, start, end, hashes)
            self.ids[self.used:self.used + len(ids)] = ids
            places = self.used + np.cumsum(sizes) - sizes
            self.used += len(ids)
            self.hashes[slot[one]], self.first[slot[one]], self.number[slot[one]] = hashes[one], places, sizes
            first[new], number[new] = places[same], sizes[same]
        return first, number

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian bytes."""
        whole = {i: self._ids(t) for i, t in enumerate(texts) if any(token in t for token in self.added)}
        own = [b"" if i in whole else t.encode() for i, t in enumerate(texts)]
        data = b" ".join([b"", *own, b""])
        start, end, hashes = word_parts(data, self.lowers)
        first, number = self._places(data, start, end, hashes)
        ends = np.concatenate([[0], np.cumsum(number, dtype=np.int64)])
        ids = self.ids[np.repeat(first - ends[:-1], number) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(start, np.cumsum([1, *(len(t) + 1 for t in own)]))].tolist()
        return (whole[i] if i in whole else ids[cuts[i]:cuts[i + 1]].tobytes() for i in range(len(texts)))


def read_tokenizer(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


_loaded: dict[str, WordTokens] = {}


def loaded(tokenizer_json: str) -> WordTokens:
    """The tokenizer of this content; one worker process loads it once and keeps its words for all its tasks."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _loaded:
        from tokenizers import Tokenizer
        _loaded[key] = WordTokens(Tokenizer.from_str(tokenizer_json))
    return _loaded[key]


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0,
               kind: str | None = None) -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian
    32-bit numbers). ``end_id`` closes every document, so null and empty texts are one piece of one token.
    ``tokenizer_json`` is the content of a tokenizer file whose words end at white space and at the end of letters. The string column ``kind``
    of ``docs``, if given, is kept.
    """
    kept = [kind] if kind else []
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tallyspark.llm import bin_completion as here  # the module itself, so that tasks share its tokenizer
        words = here.loaded(shared.value)
        for batch in batches:
            texts, docs, out = [t or "" for t in batch["text"]], batch["doc_id"].tolist(), []
            for first, last in blocks(np.array([len(t) for t in texts])):
                for row, doc, ids in zip(range(first, last), docs[first:last], words.of(texts[first:last])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        out.append((row, doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            found = pd.DataFrame(out, columns=["_row", "doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.assign(**{c: batch[c].to_numpy()[found["_row"]] for c in kept}).drop(columns="_row")

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *kept).mapInPandas(
        pieces, ", ".join(["doc_id long, piece int, start long, length long, ids_crc32 long", *[f"`{c}` string" for c in kept]]))


def pack(pieces: DataFrame, capacity: int = CAPACITY, kind: str | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each in as few sequences as the plan finds.

    With ``kind``, a string column of few values such as the language, no sequence holds pieces of two kinds.
    The pieces are written to the shared checkpoint folder once, so that the histogram and the places come
    from the same rows. Which of several pieces of one length takes which place is arbitrary but fixed.
    """
    pieces = pieces.checkpoint()
    by = F.col(kind) if kind else F.lit(None).cast("string")
    histograms: dict[str | None, Counter] = {}
    for r in pieces.groupBy(by.alias("kind"), "length").count().collect():
        histograms.setdefault(r["kind"], Counter())[r["length"]] = r["count"]
    order = {k: i for i, k in enumerate(sorted(histograms, key=lambda k: (k is None, k)))}
    places, sequence = [], 0
    for k, i in order.items():
        taken: Counter = Counter()
        for pattern, copies in plan_packing(histograms[k], capacity):
            offset = 0
            for length in pattern:
                places.append(((i * (capacity + 1) + length) << 36, taken[length], sequence, offset))
                taken[length] += copies
                offset += length
            sequence += copies
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    keys = table[:, 0] + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(kinds: pd.Series, length: pd.Series, number: pd.Series) -> pd.DataFrame:
        group = np.array([order[k] for k in kinds], dtype=np.int64) * (capacity + 1) + length.to_numpy()
        own = table[np.searchsorted(keys, (group << 36) + number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": own[:, 2] + number.to_numpy() - own[:, 1], "offset": own[:, 3]})

    numbered = gapless_number(pieces, [kind, "length"] if kind else ["length"], F.struct("doc_id", "piece", "start"), "_number")
    return numbered.withColumn("_place", place(by, "length", "_number")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")
