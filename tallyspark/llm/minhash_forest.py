"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document's shingles give one minimum for each of many hash functions. Each tree of the forest sorts all
documents by the minima of its own functions. Documents that share a long prefix there are candidates; where
many documents share one, the prefix grows until few do. Candidates whose signatures agree form loose
clusters, and inside a cluster links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import (RangeHash, blocks, connected_components, id_and_text, saved, shuffle_width,
                                   word_hashes)

TREES = 12
#: Minima a tree sorts by, and how many of them candidates share at least.
DEPTH, LEAST_DEPTH = 8, 4
#: Regions of a tree with more documents than this are told apart by longer prefixes.
REGION = 256
#: Documents of a cluster that one task compares at a time.
CLUSTER_BLOCK = 4096
#: Signature values kept for the first comparison, and how far their agreement may fall below the threshold:
#: four standard deviations.
COMPARED, SLACK = 48, 0.21

_MULTIPLIERS = np.random.default_rng(3).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, ASCII letters in lower case.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    out: list[np.ndarray] = []
    for i, j in blocks(np.array([len(t) for t in texts])):
        codes, bounds, _, _ = word_hashes(texts[i:j], lower=True)
        ranges = RangeHash(codes)
        start = np.arange(max(len(codes) - words + 1, 0))
        runs = ranges.of(start, start + words)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= words:
                out.append(np.unique(runs[first:last - words + 1]))
            else:
                out.append(ranges.of(np.array([first]), np.array([last])) if last > first else runs[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Low 16 bits of the minimum of every hash function for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), len(_MULTIPLIERS)), dtype=">u2")
    for k, factor in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(joined * factor, starts)
        out[:, k] = (least ^ (least >> np.uint64(17)) ^ (least >> np.uint64(39))) & np.uint64(0xFFFF)
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``same`` (hash of the whole set) and ``signature``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for i, j in blocks(np.array([len(t) for t in texts])):
                sets = shingle_sets([t.encode() for t in texts[i:j]], words)
                full = [k for k, s in enumerate(sets) if len(s)]
                signed: list[bytes | None] = [None] * len(sets)
                if full:
                    for k, row in zip(full, signatures([sets[k] for k in full])):
                        signed[k] = row.tobytes()
                same = [int(RangeHash(s).of(np.array([0]), np.array([len(s)])).view(np.int64)[0]) for s in sets]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[i:j], "n_shingles": [len(s) for s in sets],
                                    "same": same, "signature": signed})

    return docs.mapInPandas(rows, "doc_id long, n_shingles long, same long, signature binary")


def _agreeing(codes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Edges that connect all rows which agree in ``least`` values, directly or through others."""
    if len(codes) == 2:
        return [(0, 1)] if (codes[0] == codes[1]).sum() >= least else []
    alike = (codes[:, None] == codes[None]).sum(axis=2, dtype=np.int16) >= least
    left, edges = np.ones(len(codes), dtype=bool), []
    for root in range(len(codes)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            near = np.flatnonzero(alike[queue.pop()] & left)
            left[near] = False
            queue += near.tolist()
            edges += [(root, int(x)) for x in near]
    return edges


def _regions(labels: np.ndarray, start: int, end: int, depth: int) -> Iterator[np.ndarray]:
    """Groups of candidates among sorted rows start to end, which share ``depth`` values."""
    if end - start <= REGION:
        if end - start > 1:
            yield np.arange(start, end)
    elif depth == labels.shape[1]:
        for i in range(start, end, REGION):
            yield np.unique(np.concatenate([[start], np.arange(i, min(i + REGION, end))]))
    else:
        cuts = [start, *(np.flatnonzero(labels[start + 1:end, depth] != labels[start:end - 1, depth]) + start + 1), end]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield from _regions(labels, int(a), int(b), depth + 1)
        heads = np.array(cuts[:-1])
        for i in range(0, len(heads), REGION - 1):
            yield np.unique(np.concatenate([heads[:1], heads[i:i + REGION - 1]]))


def candidate_edges(sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) that connect documents with agreeing signatures which are neighbours in some tree."""
    size = 2 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    label = F.expr(f"substring(signature, tree * {size} + 1, {size})")
    least = int(np.ceil(COMPARED * (threshold - SLACK)))

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        trees = np.concatenate([p["tree"].to_numpy() for p in parts])
        ids = np.concatenate([p["doc_id"].to_numpy() for p in parts])
        labels = np.frombuffer(b"".join(bytes(x) for p in parts for x in p["label"]), ">u2").reshape(len(ids), DEPTH)
        codes = np.frombuffer(b"".join(bytes(x) for p in parts for x in p["codes"]), np.uint8).reshape(len(ids), COMPARED)
        new = (labels[1:, :LEAST_DEPTH] != labels[:-1, :LEAST_DEPTH]).any(axis=1) | (trees[1:] != trees[:-1])
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        out = []
        for k in np.flatnonzero(np.diff(cuts) > 1):
            for group in _regions(labels, int(cuts[k]), int(cuts[k + 1]), LEAST_DEPTH):
                out += [(ids[group[a]], ids[group[b]]) for a, b in _agreeing(codes[group], least)]
        yield pd.DataFrame(out, columns=["a", "b"])

    # the lower half of every other minimum
    codes = F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(COMPARED - 1)), lambda i: F.hex(
        F.substring(F.col("signature"), i * 4 + 2, F.lit(1)))), ""))
    ordered = (sketched.select("doc_id", "signature", codes.alias("codes")).select("*", tree)
               .select("tree", label.alias("label"), "doc_id", "codes")
               .repartitionByRange(shuffle_width(sketched.sparkSession), "tree", "label", "doc_id")
               .sortWithinPartitions("tree", "label", "doc_id"))
    return ordered.mapInPandas(edges, "a long, b long").distinct()


def _links(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Edges that connect all documents linked by shingle sets of at least ``threshold`` similarity.

    Goes from each document to those not reached yet. Sizes and signatures rule most of them out.
    """
    codes = (signatures(sets)[:, ::2] & 0xFF).astype(np.uint8)
    sizes = np.array([len(s) for s in sets])
    percent, least = round(threshold * 100), int(np.ceil(COMPARED * (threshold - SLACK)))
    left, edges = np.ones(len(ids), dtype=bool), []
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            x = queue.pop()
            rest = np.flatnonzero(left)
            rest = rest[(np.minimum(sizes[rest], sizes[x]) * 100 >= percent * np.maximum(sizes[rest], sizes[x]))]
            rest = rest[(codes[rest] == codes[x]).sum(axis=1) >= least]
            if not len(rest):
                continue
            joined = np.concatenate([sets[y] for y in rest])
            place = np.minimum(np.searchsorted(sets[x], joined), sizes[x] - 1)
            common = np.add.reduceat((sets[x][place] == joined).astype(np.int64),
                                     np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
            near = rest[100 * common >= percent * (sizes[rest] + sizes[x] - common)]
            left[near] = False
            queue += near.tolist()
            edges += [(int(ids[x]), int(ids[y])) for y in near]
    return edges


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Class of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (in whole
    percent). ``component_id`` is the smallest id that links lead to, and that document is kept. Null and
    empty texts and texts of white space have no shingles and stay alone, as do rows without an id. Rows that
    share an id share a class. Other input columns are ignored.
    """
    docs = id_and_text(docs)
    sketched = saved(sketches(docs, words), "sketches")
    full = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # equal sets are one node, however many documents have them
    heads = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("head"))
    nodes = saved(full.join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                  "nodes")
    loose = candidate_edges(nodes, threshold).checkpoint()
    ends = loose.select(F.col("a").alias("node")).union(loose.select(F.col("b").alias("node"))).distinct()
    clusters = connected_components(ends, loose)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
        F.least(F.col("part"), j).alias("low"), F.greatest(F.col("part"), j).alias("high")))
    dealt = (clusters.join(sizes, "component").withColumn("part", part)
             .select("node", "component", F.explode(cells).alias("cell")))
    texts = docs.join(dealt, F.col("doc_id") == F.col("node")).select("doc_id", "text", "component", "cell")

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        found = _links(rows["doc_id"].to_numpy(), shingle_sets([t.encode() for t in rows["text"]], words), threshold)
        return pd.DataFrame(found, columns=["a", "b"])

    links = texts.groupBy("component", "cell").applyInPandas(confirm, "a long, b long").checkpoint()
    linked = connected_components(ends, links).withColumnRenamed("node", "head")
    classes = heads.join(linked, "head", "left").select(
        F.col("same").alias("_same"), F.col("n_shingles").alias("_n"), F.coalesce("component", "head").alias("class"))
    alike = (F.col("same") == F.col("_same")) & (F.col("n_shingles") == F.col("_n"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("class", "doc_id")).otherwise(F.col("doc_id"))
    return (sketched.join(classes, alike, "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
