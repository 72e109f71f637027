"""Phrases whose words stand together far more often than apart, per language.

Words become 64-bit ids that differ between languages, so a phrase is a short path of ids. Every task counts
its phrases in a burst trie: nodes branch on the word ids, and below them hash tables hold the counts; a table
that grows too large bursts into a node. A trie over its size limit gives its largest subtrees away as sorted
runs, which Spark merges by phrase.

Long phrases are only counted where the shorter ones inside them are frequent. The frequent ones travel to the
tasks as a bit table of fixed size, which may let a rare phrase pass but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import RangeHash, bit_table, blocks, byte_hash, held_in, mix, saved

LONGEST = 4
#: Fewest occurrences of a phrase that is reported.
LEAST = 30
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
ABSORBED = 80
#: Entries a trie holds before it gives subtrees away, and entries of a table before it bursts.
TRIE_ENTRIES, TABLE_ENTRIES = 1_000_000, 1 << 15
#: Branches of a node.
BRANCHES = 64
#: Distinct words a task holds before it passes their counts on.
KEPT_WORDS = 500_000

_ends_piece = np.zeros(256, dtype=bool)
_ends_piece[list(b".,;:!?\n\x0b\x0c\r")] = True
_ends_word = _ends_piece.copy()
_ends_word[list(b" \t")] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


class PhraseTable:
    """Counts by phrase (rows of word ids) in an open-addressed hash table that doubles when half full."""

    def __init__(self, length: int, slots: int = 1 << 10):
        self.used, self.phrases, self.counts = 0, np.zeros((slots, length), np.uint64), np.zeros(slots, np.int64)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of distinct phrases."""
        if 2 * (self.used + len(phrases)) > len(self.counts):
            old = self.entries()
            slots = len(self.counts)
            while slots < 4 * (self.used + len(phrases)):
                slots *= 2
            self.__init__(phrases.shape[1], slots)
            self._insert(*old)
        self._insert(phrases, counts)

    def _insert(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        code = phrases[:, 0]
        for i in range(1, phrases.shape[1]):
            code = mix(code) + phrases[:, i]
        slot = (mix(code) % np.uint64(len(self.counts))).astype(np.int64)
        while len(slot):
            free = self.counts[slot] == 0
            self.phrases[slot[free]] = phrases[free]
            own = (self.phrases[slot] == phrases).all(axis=1)
            self.used += int((own & free).sum())
            self.counts[slot[own]] += counts[own]
            slot, phrases, counts = (slot[~own] + 1) % len(self.counts), phrases[~own], counts[~own]

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        full = self.counts > 0
        return self.phrases[full], self.counts[full]


class PhraseTrie:
    """Phrase counts below a trie whose i-th level branches on the i-th word."""

    def __init__(self, length: int):
        self.length, self.root, self.used = length, {}, 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        self.used += self._add(self.root, 0, phrases, counts)

    def _add(self, node: dict, level: int, phrases: np.ndarray, counts: np.ndarray) -> int:
        branch = (phrases[:, level] % np.uint64(BRANCHES)).astype(np.int64)
        order = np.argsort(branch, kind="stable")
        cuts = np.searchsorted(branch[order], np.arange(BRANCHES + 1))
        new = 0
        for key in np.flatnonzero(np.diff(cuts)).tolist():
            rows = order[cuts[key]:cuts[key + 1]]
            if key not in node:
                node[key] = PhraseTable(self.length)
            child = node[key]
            if isinstance(child, dict):
                new += self._add(child, level + 1, phrases[rows], counts[rows])
                continue
            before = child.used
            child.add(phrases[rows], counts[rows])
            new += child.used - before
            if child.used > TABLE_ENTRIES and level + 1 < self.length:
                node[key] = {}
                self._add(node[key], level + 1, *child.entries())
        return new

    def _tables(self, node: dict | PhraseTable) -> list[PhraseTable]:
        return [t for child in node.values() for t in self._tables(child)] if isinstance(node, dict) else [node]

    def spill(self, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees until ``limit`` entries are left; each is a run sorted by phrase."""
        sizes = {key: sum(t.used for t in self._tables(child)) for key, child in self.root.items()}
        for key in sorted(sizes, key=sizes.get, reverse=True):
            if self.used <= limit:
                return
            parts = [t.entries() for t in self._tables(self.root.pop(key))]
            self.used -= sizes[key]
            phrases, counts = np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])
            order = np.lexsort(phrases.T[::-1])
            yield phrases[order], counts[order]


def _words(texts: list[bytes], langs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Id, piece, text number, start and end of every word; places count in the texts joined by line ends."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_ends_word[data], prepend=True))
    start, end = edge[0::2], edge[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    names = np.frombuffer(b"".join(langs), dtype=np.uint8)
    lang_ends = np.cumsum([len(x) for x in langs])
    salt = byte_hash(names).of(lang_ends - [len(x) for x in langs], lang_ends)
    ids = mix(byte_hash(_lower[data]).of(start, end) + mix(salt)[text])
    return ids, np.cumsum(_ends_piece[data])[start], text, start, end


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    for batch in batches:
        texts = [t.encode() for t in batch["text"]]
        langs = [x.encode() for x in batch["lang"]]
        for i, j in blocks(np.array([len(t) for t in texts])):
            yield texts[i:j], langs[i:j]


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of each language with its id: ``id``, ``lang``, ``word``, ``n``, summed within tasks only."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame() -> pd.DataFrame:
            return pd.DataFrame([(k, *v) for k, v in found.items()], columns=["id", "lang", "word", "n"])

        found: dict[int, list] = {}
        for texts, langs in _batches(batches):
            ids, _, text, start, end = _words(texts, langs)
            distinct, first, n = np.unique(ids.view(np.int64), return_index=True, return_counts=True)
            joined = b"\n".join(texts).lower()
            for key, lang, a, b, count in zip(distinct.tolist(), text[first].tolist(), start[first].tolist(),
                                              end[first].tolist(), n.tolist()):
                if key in found:
                    found[key][2] += count
                else:
                    found[key] = [langs[lang].decode(), joined[a:b].decode(), count]
            if len(found) > KEPT_WORDS:
                yield frame()
                found.clear()
        yield frame()

    return docs.mapInPandas(rows, "id long, lang string, word string, n long")


def phrase_counts(docs: DataFrame, shortest: int, longest: int, frequent: np.ndarray) -> DataFrame:
    """Frequent phrases of ``shortest`` to ``longest`` words: ids ``w1``, ``w2``, ... (0 beyond the end) and ``n``.

    ``frequent`` is the bit table of frequent words if pairs are counted, of frequent pairs for longer phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = [f"w{i + 1}" for i in range(longest)]

    def known(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
        return held_in(shared.value, (first << np.uint64(1)) ^ second)

    def frame(phrases: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({name: phrases[:, i].view(np.int64) for i, name in enumerate(names)} | {"n": counts})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PhraseTrie(longest)
        for texts, langs in _batches(batches):
            ids, piece, *_ = _words(texts, langs)
            ids = np.concatenate([ids, np.zeros(longest, np.uint64)])
            ranges = RangeHash(ids)
            piece = np.concatenate([piece, np.full(longest, -1)])
            at = np.arange(len(ids) - longest)
            # places where a phrase of the length at hand starts, as it grows word by word
            if shortest == 2:
                at = at[known(ids[at], np.uint64(0))]
            for length in range(2, longest + 1):
                at = at[piece[at] == piece[at + length - 1]]
                last = ids[at + length - 1]
                at = at[known(last, np.uint64(0)) if shortest == 2 else known(ids[at + length - 2], last)]
                if length < shortest or not len(at):
                    continue
                _, first, counts = np.unique(ranges.of(at, at + length), return_index=True, return_counts=True)
                phrases = np.zeros((len(first), longest), np.uint64)
                for i in range(length):
                    phrases[:, i] = ids[at[first] + i]
                trie.add(phrases, counts)
            if trie.used > TRIE_ENTRIES:
                for run in trie.spill(TRIE_ENTRIES // 2):
                    yield frame(*run)
        for run in trie.spill(0):
            yield frame(*run)

    return docs.mapInPandas(rows, ", ".join(f"{x} long" for x in [*names, "n"])).groupBy(*names).agg(
        F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def _cut_scores(phrases: DataFrame) -> DataFrame:
    """``phrase``, ``a`` and ``cut``: score, number of words before the cut and both parts' counts."""
    part = phrases.select(F.col("phrase").alias("part"), F.col("a").alias("count"))
    cuts = phrases.where(F.size("phrase") > 1).select(
        "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.slice("phrase", F.lit(1), F.col("k"))).join(part, "part") \
        .select("phrase", "a", "k", F.col("count").alias("l"))
    cuts = cuts.withColumn("part", F.slice("phrase", F.col("k") + 1, F.size("phrase"))).join(part, "part")
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) DIV (cast(l AS decimal(20, 0)) + count)")
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct(
        score.cast("long").alias("score"), "k", "l", F.col("count").alias("r"))).alias("cut"))


def _not_absorbed(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer phrase holds nearly always."""
    inner = F.expr("""flatten(transform(sequence(2, size(phrase) - 1), n ->
                      transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))""")
    longer = (phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("phrase").agg(F.max("longer").alias("longer")))
    a, held = F.col("a").cast("decimal(20, 0)"), F.coalesce("longer", F.lit(0)).cast("decimal(20, 0)")
    return phrases.join(longer, "phrase", "left").where(held * 100 < a * ABSORBED).drop("longer")


def collocations(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases don't cross punctuation or line ends; ASCII letters count in lower case. ``a`` is how often a phrase
    stands in the texts, ``l`` and ``r`` how often the two parts do at the cut where ``score``, two million times
    a / (l + r), is lowest; ``n`` is the number of words of the language. Null and empty texts have no words, a
    null language is ``und``, repeated rows count each time, and columns other than ``lang`` and ``text`` are
    ignored. Without a phrase of 30 occurrences the result is empty.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string")).where(F.length("text") > 0)
    counted = saved(word_counts(docs), "word-counts")
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = saved(counted.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"),
                                            F.sum("n").alias("n")).where(F.col("n") >= LEAST), "words")
    pairs = saved(phrase_counts(docs, 2, 2, bit_table(words.select(F.shiftleft("id", 1).alias("code")))), "pairs")
    longer = phrase_counts(docs, 3, LONGEST, bit_table(pairs.select(F.shiftleft("w1", 1).bitwiseXOR(F.col("w2")).alias("code"))))
    ids = F.filter(F.array(*[f"w{i + 1}" for i in range(LONGEST)]), lambda w: w != 0)
    phrases = saved(words.select(F.array("id").alias("phrase"), F.col("n").alias("a"))
                    .union(pairs.select(F.array("w1", "w2"), "n")).union(longer.select(ids, "n")), "phrases")
    found = _not_absorbed(_cut_scores(phrases))
    spelt = (found.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
             .groupBy(F.col("phrase").alias("ids"), "a", "cut", "lang")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))),
                                           lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
