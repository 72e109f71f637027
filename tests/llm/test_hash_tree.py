from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm import hash_tree as ht


def place(spark, n, tree):
    return [r[0] for r in spark.range(n).select(ht.shard_of(F.col("id"), tree)).collect()]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    for shards in (1, 5, 16):
        tree = ht.even_topology(shards)
        before, after = place(spark, 8000, tree), place(spark, 8000, ht.grown(tree, shards))
        moved = [b for a, b in zip(before, after) if a != b]
        assert moved and set(moved) == {shards}
        assert abs(len(moved) - 8000 / (shards + 1)) < 5 * (8000 / (shards + 1)) ** 0.5


def test_rows_follow_weights_and_move_only_in_the_changed_region(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}, "s": {2: 2.0}}, "b": {"t": {3: 2.0, 4: 0.0}}}
    before = place(spark, 16000, tree)
    counts = Counter(before)
    assert counts[4] == 0
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 2)):
        assert abs(counts[shard] - 2000 * weight) < 250
    heavier = {**tree, "a": {**tree["a"], "r": {0: 1.0, 1: 6.0}}}
    moved = {(a, b) for a, b in zip(before, place(spark, 16000, heavier)) if a != b}
    assert moved and all(b in (0, 1, 2) for _, b in moved)


def test_slots_sizes_and_odd_rows(spark, odd_docs, no_docs):
    twice = odd_docs.union(odd_docs.limit(3)).union(
        spark.createDataFrame([(None, "no id", None, None, None, None, None)], odd_docs.schema))
    rows = ht.assign_shards(twice, ht.even_topology(3)).collect()
    assert len(rows) == twice.count()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()} | {None: "no id"}
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert ht.assign_shards(no_docs, ht.even_topology(3)).count() == 0
