"""Sharding by a weighted hash tree: regions hold racks, racks hold shards.

A row descends the tree. At each level every child draws an exponential number from the row's key and
the child's name, divided by the child's weight; the smallest draw wins, so a child gets rows in
proportion to its weight. A draw depends on nothing else, so when the weights in one subtree change,
rows move only into or out of that subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import gapless_number

#: region name -> rack name -> shard number -> weight
Topology = dict[str, dict[str, dict[int, float]]]


def even_topology(shards: int, racks: int = 2, per_rack: int = 4) -> Topology:
    """Shards 0 to ``shards - 1`` of weight 1, ``per_rack`` to a rack and ``racks`` to a region."""
    tree: Topology = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(topology: Topology, shard: int, weight: float = 1.0) -> Topology:
    """The topology with one more shard, in a region of its own.

    No weight inside an old region changes, so rows move only into the new shard.
    """
    return {**topology, f"added{shard}": {f"added{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(_weight(x) for x in node.values()) if isinstance(node, dict) else float(node)


def _descend(key: Column, node: dict, path: str) -> Column:
    """Shard that ``key`` reaches below ``node``."""
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    if len(children) == 1:
        winner = None
    else:
        def draw(name: object, weight: float) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
            return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight)

        winner = F.array_min(F.array(*[F.struct(draw(name, _weight(child)).alias("draw"), F.lit(i).alias("child"))
                                       for i, (name, child) in enumerate(children)])).getField("child")
    below = [_descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
             for name, child in children]
    if winner is None:
        return below[0]
    if not any(isinstance(child, dict) for _, child in children):
        return F.element_at(F.array(*below), winner + 1)
    chosen = F.when(winner == 0, below[0])
    for i, column in enumerate(below[1:], 1):
        chosen = chosen.when(winner == i, column)
    return chosen


def shard_of(key: Column, topology: Topology) -> Column:
    """Shard number for ``key``. A null key counts as a key of its own; shards of weight 0 get nothing."""
    if _weight(topology) <= 0:
        raise ValueError("a topology needs at least one shard with a positive weight")
    return _descend(F.coalesce(key.cast("string"), F.lit("")), topology, "").cast("int")


def assign_shards(docs: DataFrame, topology: Topology, more: Topology | None = None) -> DataFrame:
    """Place every document and number the rows of each shard without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard`` (the shard under topology ``more``, else null). A null text counts as empty. Rows with
    one ``doc_id`` share a shard and have slots of their own. Other input columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(key, topology).alias("shard"),
        (shard_of(key, more) if more else F.lit(None).cast("int")).alias("grown_shard"))
    return gapless_number(placed, ["shard"], F.col("doc_id"), "slot")
