"""Repeated runs of a fixed length in a corpus, found by doubling from half that length.

Units are words or bytes. Every run of ``length`` units holds an anchor: of its parts of half that length,
the one with the smallest hash. Equal runs have equal anchors, so it is enough to look at anchors, which are
a small share of all positions:

1. Anchors are grouped by their hash and by the hash of their surroundings, which hold every run around the
   anchor. Anchors with equal surroundings are settled at once, however many there are.
2. Anchors that occur with different surroundings are extended to the full length. One place stands for each
   kind of surroundings. The places are sorted by what follows the anchor and, unit by unit, by what
   precedes it.
3. The places of anchors that occur very often are too many to sort in one task. Their full-length runs are
   hashed instead and counted by a distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import (RangeHash, _BYTE_CODES, blocks, id_and_text, mix, saved, shuffle_width,
                                   word_hashes)

_PLACE_BITS = np.uint64(28)
_NONE = np.uint64(2**64 - 1)
#: Anchors with more places than this are extended by hashes of their runs, not by sorting in one task.
SORTED_PLACES = 1000
#: Places whose runs are hashed at a time, which bounds a task's memory.
_HASHED_PLACES = 512


@dataclass(frozen=True)
class Rule:
    """What counts as repeated: runs of ``length`` words or bytes, all of their places or all but the first."""

    unit: str  # "word" or "byte"
    length: int
    keep_first: bool

    @property
    def anchor(self) -> int:
        return self.length // 2

    def codes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """64-bit codes of all units and the index of each text's first unit, with the end as last entry."""
        if self.unit == "word":
            hashes, bounds, _, _ = word_hashes(texts, lower=False)
            return hashes, bounds
        return (_BYTE_CODES[np.frombuffer(b"".join(texts), dtype=np.uint8)],
                np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima to both sides of every width-th place."""
    n = len(values)
    padded = np.full(-(-(n + width) // width) * width, _NONE)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:max(n - width + 1, 0)], ahead[width - 1:width - 1 + max(n - width + 1, 0)])


def find_anchors(texts: list[bytes], rule: Rule) -> tuple[np.ndarray, ...]:
    """Anchors of some texts: text index, place in the text, hash, and hash of the surroundings."""
    codes, bounds = rule.codes(texts)
    size, more = rule.anchor, rule.length - rule.anchor
    ranges = RangeHash(codes)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    place = np.arange(max(len(codes) - size + 1, 0))
    hashes = ranges.of(place, place + size)
    valid = place + size <= bounds[text[:len(place)] + 1]
    packed = np.where(valid, (hashes >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64), _NONE)
    least = sliding_least(packed, more + 1)
    least = least[np.flatnonzero(np.diff(least, prepend=_NONE))]
    at = np.unique((least[least != _NONE] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64))
    own = text[at]
    first, last = bounds[own], bounds[own + 1]
    at, own, first, last = (x[last - first >= rule.length] for x in (at, own, first, last))
    around = mix(ranges.of(np.maximum(at - more, first), at) * np.uint64(3) + ranges.of(at, np.minimum(at + rule.length, last)))
    return own, at - first, hashes[at], around


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def anchor_rows(docs: DataFrame, rule: Rule) -> DataFrame:
    """All anchors of ``docs``: ``hash``, ``around``, ``doc_id``, ``at``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            ids = batch["doc_id"].to_numpy()
            for i, j in blocks(np.array([len(t) for t in texts])):
                own, at, hashes, around = find_anchors([t.encode() for t in texts[i:j]], rule)
                yield pd.DataFrame({"hash": _signed(hashes), "around": _signed(around), "doc_id": ids[i:j][own],
                                    "at": at.astype(np.int32)})

    return docs.mapInPandas(rows, "hash long, around long, doc_id long, at int")


def surroundings(docs: DataFrame, rule: Rule) -> DataFrame:
    """``docs`` (doc_id, text, places) as one row a place: hash, doc_id, at, and the units before and behind the anchor."""
    size, more = rule.anchor, rule.length - rule.anchor

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, ids, places, before, behind = [], [], [], [], []
            for doc, text, own in zip(batch["doc_id"], batch["text"], batch["places"]):
                data = (text or "").encode()
                codes, _ = rule.codes([data])
                units = codes if rule.unit == "word" else np.frombuffer(data, np.uint8)
                at = np.sort(np.asarray(own, dtype=np.int64))
                hashes.append(RangeHash(codes).of(at, at + size))
                ids.append(np.full(len(at), doc))
                places.append(at)
                before += [units[max(p - more, 0):p][::-1].tobytes() for p in at.tolist()]
                behind += [units[p + size:p + rule.length].tobytes() for p in at.tolist()]
            if hashes:
                yield pd.DataFrame({"hash": _signed(np.concatenate(hashes)), "doc_id": np.concatenate(ids),
                                    "at": np.concatenate(places).astype(np.int32), "before": before, "behind": behind})

    return docs.mapInPandas(rows, "hash long, doc_id long, at int, before binary, behind binary")


def runs_around(docs: DataFrame, rule: Rule) -> DataFrame:
    """``docs`` (doc_id, text, places) as one row for each full-length run around each place.

    ``run`` is the hash of the run and of ``reach``, the number of its units before the anchor at ``at``.
    """
    reaches = np.arange(rule.length - rule.anchor + 1)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, waiting = [], 0
            for doc, text, own in zip(batch["doc_id"], batch["text"], batch["places"]):
                codes, _ = rule.codes([(text or "").encode()])
                ranges, places = RangeHash(codes), np.asarray(own, dtype=np.int64)
                for i in range(0, len(places), _HASHED_PLACES):
                    at = np.repeat(places[i:i + _HASHED_PLACES], len(reaches))
                    reach = np.tile(reaches, len(at) // len(reaches))
                    inside = (at >= reach) & (at - reach + rule.length <= len(codes))
                    at, reach = at[inside], reach[inside]
                    runs = mix(ranges.of(at - reach, at - reach + rule.length) * np.uint64(3) + reach.astype(np.uint64))
                    found.append((_signed(runs), np.full(len(at), doc), at.astype(np.int32), reach.astype(np.int32)))
                    waiting += len(at)
                    if waiting >= _HASHED_PLACES * len(reaches):
                        yield pd.DataFrame(dict(zip(("run", "doc_id", "at", "reach"), map(np.concatenate, zip(*found)))))
                        found, waiting = [], 0
            if found:
                yield pd.DataFrame(dict(zip(("run", "doc_id", "at", "reach"), map(np.concatenate, zip(*found)))))

    return docs.mapInPandas(rows, "run long, doc_id long, at int, reach int")


def repeated_runs(runs: DataFrame, rule: Rule) -> DataFrame:
    """What ``extend`` returns, from the rows of ``runs_around``."""
    place = F.struct("doc_id", "at")
    again = (runs.groupBy("run").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
             .select(F.xxhash64("run").alias("_key"), "first"))
    same = F.xxhash64("run") == F.col("_key")
    if rule.keep_first:
        same = same & (place != F.col("first"))
    return runs.join(again, same).groupBy("doc_id", "at").agg(
        F.max("reach").alias("last"), F.min("reach").alias("least")).select(
        "doc_id", (F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("least") + rule.length).alias("end"))


def _common(groups: np.ndarray, sides: list[bytes], units: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by group and side; rank of each row, and how many units each sorted row shares with the one before."""
    data = np.frombuffer(b"".join(s.ljust(units * width, b"\0") for s in sides), np.uint8).reshape(len(sides), -1)
    keyed = np.concatenate([groups.astype(">i8").view(np.uint8).reshape(-1, 8), data], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{keyed.shape[1]}").ravel(), kind="stable")
    differs = (data[order[1:]] != data[order[:-1]]).reshape(-1, units, width).any(axis=2)
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), units)
    shared[groups[order[1:]] != groups[order[:-1]]] = -1
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.concatenate([[-1], shared])


def extend(rows: pd.DataFrame, rule: Rule) -> pd.DataFrame:
    """Repeated runs around anchors: ``doc_id``, ``start``, ``end`` for each place that lies in one.

    Step by step the run reaches one unit further back and one less ahead. Places whose runs are equal then
    form a class: they are neighbours in both orders.
    """
    more, width = rule.length - rule.anchor, 8 if rule.unit == "word" else 1
    rows = rows.sort_values(["doc_id", "at"], kind="stable")
    groups = np.unique(rows["hash"].to_numpy(), return_inverse=True)[1]
    sides = []
    for column in ("before", "behind"):
        rank, shared = _common(groups, rows[column].tolist(), more, width)
        sides.append((rank, shared, rows[column].str.len().to_numpy() // width))
    (back, back_shared, n_back), (ahead, ahead_shared, n_ahead) = sides
    first, last = np.full(len(rows), -1), np.full(len(rows), -1)
    for reach in range(more + 1):
        able = np.flatnonzero((n_back >= reach) & (n_ahead >= more - reach))
        if len(able) < 2:
            continue
        keys = (np.cumsum(back_shared < reach)[back[able]] * (len(rows) + 1)
                + np.cumsum(ahead_shared < more - reach)[ahead[able]])
        order = np.argsort(keys, kind="stable")  # rows stand in the order of their places
        again = keys[order[1:]] == keys[order[:-1]]
        hit = np.concatenate([[False], again])
        if not rule.keep_first:
            hit[:-1] |= again
        hit = able[order[hit]]
        last[hit] = reach
        first[hit] = np.where(first[hit] < 0, reach, first[hit])
    found = first >= 0
    at = rows["at"].to_numpy()[found]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[found], "start": at - last[found],
                         "end": at - first[found] + rule.length})


def _kinds(rows: DataFrame) -> DataFrame:
    """Each anchor's kinds of surroundings, with the number of places and the first of them."""
    return rows.groupBy("hash", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))


def _with_open_places(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents with one place for each kind of surroundings, for anchors that have several: doc_id, text, places."""
    kinds = _kinds(rows)
    many = kinds.groupBy("hash").agg(F.count("*").alias("kinds")).where("kinds > 1").select(F.xxhash64("hash").alias("_key"))
    places = (kinds.join(many, F.xxhash64("hash") == F.col("_key")).groupBy(F.col("first.doc_id").alias("_doc"))
              .agg(F.collect_list("first.at").alias("places")))
    return docs.join(places, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "places")


def repeated_spans(docs: DataFrame, rule: Rule) -> DataFrame:
    """Spans of units that lie in repeated runs: ``doc_id``, ``spans`` (start, end), for documents that have any.

    ``docs`` has ``doc_id`` and ``text``. Rows without an id get no spans.

    Counts are joined to their rows by xxhash64 of the key, which is one to one for a long. Such a join has a
    shuffle of its own, apart from that of the counts, so that Spark can split the rows of a very common key.
    """
    found = anchor_rows(docs, rule)
    again = found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select(
        F.xxhash64("hash").alias("_key"), (F.col("n") > SORTED_PLACES).alias("often"))
    rows = saved(found.join(again, F.xxhash64("hash") == F.col("_key")).drop("_key"), "anchors")
    kind = F.xxhash64("hash", "around").alias("kind")
    copied = _kinds(rows).where("n > 1").select(F.xxhash64("hash", "around").alias("_kind"), "first")
    same = F.col("kind") == F.col("_kind")
    if rule.keep_first:
        same = same & (F.struct("doc_id", "at") != F.col("first"))
    settled = rows.select(kind, "doc_id", "at").join(copied, same).select(
        "doc_id", F.greatest(F.col("at") - (rule.length - rule.anchor), F.lit(0)).alias("start"),
        (F.col("at") + rule.length).alias("end"))
    sides = surroundings(_with_open_places(docs, rows.where("NOT often")), rule)
    groups = 4 * shuffle_width(docs.sparkSession)
    spans = settled.union(sides.groupBy(F.pmod("hash", F.lit(groups)).alias("group")).applyInPandas(
        lambda pdf: extend(pdf, rule), "doc_id long, start int, end int"))
    often = rows.where("often")
    if not often.isEmpty():
        spans = spans.union(repeated_runs(saved(runs_around(_with_open_places(docs, often), rule), "runs"), rule))
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def removed(n: int, spans: list) -> np.ndarray:
    """Which of ``n`` units some span covers."""
    change = np.zeros(n + 1, dtype=np.int64)
    if spans is not None and len(spans):
        pairs = np.array([(s["start"], min(s["end"], n)) for s in spans], dtype=np.int64)
        np.add.at(change, pairs[:, 0], 1)
        np.add.at(change, pairs[:, 1], -1)
    return np.cumsum(change)[:n] > 0


def without_repeats(docs: DataFrame, rule: Rule) -> DataFrame:
    """Every document without its repeated runs: ``doc_id``, ``kept`` (bytes), ``n``, ``n_removed``, ``n_spans``.

    Kept words are joined by one space; kept bytes follow each other, and may cut a character in two. Null and
    empty texts have no units. Runs are judged on the input, not on what is left of it, and never cross
    documents. Other input columns are ignored.
    """
    docs = id_and_text(docs)
    spans = repeated_spans(docs.where("doc_id IS NOT NULL"), rule).withColumnRenamed("doc_id", "_doc")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, own in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = (text or "").encode()
                units = data.split() if rule.unit == "word" else np.frombuffer(data, np.uint8)
                gone = removed(len(units), own)
                if rule.unit == "word":
                    kept = b" ".join([w for w, g in zip(units, gone.tolist()) if not g]) if gone.any() else b" ".join(units)
                else:
                    kept = units[~gone].tobytes() if gone.any() else data
                out.append((doc, kept, len(units), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            yield pd.DataFrame(out, columns=["doc_id", "kept", "n", "n_removed", "n_spans"])

    # rows without an id are kept apart, so that both joins read one and the same shuffle of the texts
    known = docs.where("doc_id IS NOT NULL").join(spans, F.col("doc_id") == F.col("_doc"), "left")
    unknown = docs.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return (known.select("doc_id", "text", "spans").union(unknown)
            .mapInPandas(rows, "doc_id long, kept binary, n long, n_removed long, n_spans long"))
