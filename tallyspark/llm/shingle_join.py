"""Exact similarity join of documents on their word shingles, by filters under several orders of all shingles.

If two sets overlap enough, they share a shingle near the front of both, whatever the order in which all
shingles are put. Three orders are used:

* by hash: only the front part of each set is looked at;
* by frequency within those front parts: each set keeps its rarest shingles there, so passages that many
  documents share rarely make candidates;
* by a second hash: candidates must share a shingle at the front of this order too.

Candidates that pass all of them are compared on their full sets. Documents are grouped around the smallest
id they share a rare shingle with; large groups are linked through representatives first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import bit_table, connected_components, held_in, id_and_text, mix, saved
from tallyspark.llm.minhash_forest import shingle_sets

#: Shared shingles looked for in the front parts: one for every so many of the set.
SHARE = 5
#: Documents, and bytes of shingles, in one part of a group.
PART_DOCS, PART_BYTES = 1024, 8 << 20
#: Distinct shingles compared at a time.
SLAB = 2048


def _spare(n, percent: int):
    """How many shingles of a set of ``n`` a linked set may lack."""
    return n * (100 - percent) // 100


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def fronts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document ``n_shingles``, ``same`` (hash of the whole set) and ``front``, its first shingles by hash."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets([(t or "").encode() for t in batch["text"]], words)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            ends = _spare(sizes, percent) + np.maximum(sizes // SHARE, 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "same": [set_hash(s) for s in sets],
                                "front": [s[:k].view(np.int64) for s, k in zip(sets, ends)]})

    return docs.mapInPandas(rows, "doc_id long, n_shingles long, same long, front array<long>")


def rare_shingles(front: DataFrame, percent: int) -> DataFrame:
    """``same`` and ``shingle``: the rarest shingles of every distinct front that stand in other fronts too.

    Linked sets share one of every ``SHARE`` shingles of the smaller set within their fronts. A set may thus
    leave out all but one of as many, the most frequent, as the smallest set it can be linked with shares.
    """
    rows = front.select("same", "n_shingles", F.explode("front").alias("shingle"))
    counts = rows.groupBy("shingle").count().where("count > 1")
    smallest = F.expr(f"n_shingles - n_shingles * {100 - percent} DIV 100")
    looked_at = F.expr(f"n_shingles * {100 - percent} DIV 100 + greatest(n_shingles DIV {SHARE}, 1)")
    kept = looked_at - F.greatest(F.floor(smallest / SHARE), F.lit(1)) + 1
    shared = (rows.join(counts, "shingle").groupBy("same", "n_shingles")
              .agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("shared")))
    # shingles that no other front has come first in the order by frequency
    left = F.greatest(kept - (looked_at - F.size("shared")), F.lit(0)).cast("int")
    return shared.select("same", F.explode(F.slice("shared", F.lit(1), left)["shingle"]).alias("shingle"))


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the links of a matrix connect."""
    left, edges = np.ones(len(linked), dtype=bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            x = queue.pop()
            near = np.flatnonzero(linked[x] & left)
            left[near] = False
            queue += near.tolist()
            edges += [(x, y) for y in near.tolist()]
    return edges


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets linked by at least ``percent`` similarity, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place <= _spare(sizes, percent)[owner]
    again = np.lexsort((mix(flat), owner))
    second = np.zeros(len(flat), dtype=bool)
    second[again[first]] = True
    order = np.argsort(flat, kind="stable")
    new = np.concatenate([[True], flat[order][1:] != flat[order][:-1]])
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    order, number = order[shared], np.cumsum((new & shared)[shared]) - 1

    def common(chosen: np.ndarray) -> np.ndarray:
        """Number of chosen shingles that each two sets have in common."""
        total = np.zeros((len(sets), len(sets)), dtype=np.float32)
        rows, columns = owner[order[chosen[order]]], number[chosen[order]]
        cuts = np.searchsorted(columns, np.arange(0, columns[-1] + SLAB + 1, SLAB)) if len(columns) else [0]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            slab = np.zeros((len(sets), min(SLAB, columns[b - 1] - k * SLAB + 1) if b > a else 1), dtype=np.float32)
            slab[rows[a:b], columns[a:b] - k * SLAB] = 1
            total += slab @ slab.T
        return total

    near = (common(first) > 0) & (common(second) > 0)
    np.fill_diagonal(near, False)
    if not near.any():
        return []
    both = common(np.ones(len(flat), dtype=bool)).astype(np.int64)
    return _spanning(near & (100 * both >= percent * (sizes[:, None] + sizes[None] - both)))


def _compared(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the documents of each cell (``hub``, ``x``, ``y``)."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        ids = rows["node"].tolist()
        found = links_within([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent) if len(ids) > 1 else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"])

    return cells.join(sets, "node").groupBy("hub", "x", "y").applyInPandas(compare, "a long, b long").checkpoint()


def links(rare: DataFrame, sets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents whose sets are similar enough.

    Documents that share a rare shingle are in one group. The first part of a group represents it and is compared
    with each other part. Then only documents outside a group's largest class are left to compare with all parts.
    """
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = saved(rare.join(hubs, "shingle").select("hub", "node").distinct().join(sizes, "node"), "groups")
    parts = members.groupBy("hub").agg(F.ceil(F.greatest(
        F.count("*") / PART_DOCS, F.sum("n_shingles") * 8 / PART_BYTES)).cast("int").alias("parts"))
    dealt = members.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    everywhere = F.sequence(F.least(F.lit(1), F.col("parts") - 1), F.col("parts") - 1)
    cells = dealt.select("hub", "node", F.lit(0).alias("x"), F.explode(
        F.when(F.col("part") == 0, everywhere).otherwise(F.array("part"))).alias("y"))
    found = _compared(cells, sets, percent)
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return found
    ends = large.select("node").distinct()
    classes = connected_components(ends.union(found.select("a")).union(found.select("b")).distinct(), found) \
        .withColumnRenamed("node", "_node")
    classed = large.join(classes, F.col("node") == F.col("_node")).select("hub", "node", "parts", "part", "component")
    largest = (classed.groupBy("hub", "component").count().groupBy("hub")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    apart = classed.join(largest, "hub").where("component != largest")
    rests = apart.groupBy("hub").agg(F.ceil(F.count("*") / PART_DOCS).cast("int").alias("rests"))
    against = classed.join(rests, "hub").select(
        "hub", "node", F.explode(F.sequence(F.lit(1), F.col("rests"))).alias("x"), F.col("part").alias("y"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("rests")).cast("int") + 1
    rest = apart.join(rests, "hub").select("hub", "node", own.alias("x"), F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("y"))
    return found.union(_compared(against.union(rest), sets, percent))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document by its links: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked if their sets of ``words``-word shingles (ASCII letters in lower case) are at least
    ``percent`` similar by Jaccard; no link is missed. ``component_id`` is the smallest id that links lead to. A
    text of fewer words is one shingle; null and empty texts and texts of white space have none and stay alone,
    as do rows without an id. Rows that share an id are told apart by their texts. Other columns are ignored.
    """
    docs = id_and_text(docs)
    front = fronts(docs, words, percent)
    kinds = saved(front.drop("front"), "shingle-counts")
    usable = "n_shingles > 0 AND doc_id IS NOT NULL"
    # equal sets are one node, however many documents have them; the first of these stands for them
    heads = saved(kinds.where(usable).groupBy("same").agg(
        F.min("doc_id").alias("head"), F.max("n_shingles").alias("n_shingles")), "heads")
    rare = saved(rare_shingles(front.where(usable), percent).withColumnRenamed("same", "node"), "rare-shingles")
    shared = rare.groupBy("shingle").count().where("count > 1")
    compared = saved(rare.join(shared, "shingle").select("node").distinct().join(heads, F.col("node") == F.col("same"))
                     .select("node", "head"), "compared")
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(compared.select(F.col("head").alias("code"))))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["doc_id"].notna() & batch["text"].notna()]
            batch = batch[held_in(wanted.value, batch["doc_id"].to_numpy(np.int64))]
            sets = shingle_sets([t.encode() for t in batch["text"]], words)
            yield pd.DataFrame({"node": [set_hash(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    sets = saved(docs.mapInPandas(full_sets, "node long, shingles binary").join(compared.select("node"), "node", "left_semi")
                 .dropDuplicates(["node"]), "sets")
    found = links(rare, sets, heads.select(F.col("same").alias("node"), "n_shingles"), percent).checkpoint()
    ends = found.select(F.col("a").alias("node")).union(found.select("b")).distinct()
    joined = heads.join(connected_components(ends, found), F.col("same") == F.col("node"), "left").select(
        "same", "head", F.coalesce("component", "same").alias("component"))
    classes = joined.join(joined.groupBy("component").agg(F.min("head").alias("class")), "component").select(
        F.col("same").alias("_same"), "class")
    return kinds.join(classes, (F.col("same") == F.col("_same")) & F.expr(usable), "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))
