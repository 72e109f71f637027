"""Benchmark decontamination with a positional inverted index over the training documents.

The terms of every test window are ranked by how often they occur in the training documents. Postings of
the rarest term of each window give the places where the window could start; the lists of the other terms
are then intersected there, each shifted by the term's offset in the window.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import saved

#: Between words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters beyond ASCII that lower() would change.
CASED = r"[[\p{javaUpperCase}\p{Lt}]&&[^A-Z]]"
#: Search terms are looked up in sets of at most this many, so a large benchmark takes several passes.
TERMS_A_PASS = 50_000
#: Terms of the test set that are sent to all tasks to be counted; more of them are joined by a shuffle.
BROADCAST_TERMS = 500_000


def words(text: Column) -> Column:
    """Words of ``text`` with the letters A to Z, and only those, in lower case."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lowered = F.when(text.rlike(CASED), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)) \
        .otherwise(F.lower(text))
    # regexp_extract_all copies the text for every match, which takes long on long texts
    return F.array_remove(F.split(lowered, GAP), "")


def test_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of ``length`` consecutive words of each item: ``item_id``, ``window``.

    An item of fewer words is one window; an item without words has none.
    """
    split = items.select("item_id", words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (split.where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.lit(length)))).alias("window"))
            .distinct())


def lookup(spark: SparkSession, terms: list[str]) -> Callable[[Column], Column]:
    """Test whether a word is one of ``terms``, by a constant hash table of short lists."""
    size = 2 * len(terms) + 1
    lists: list[list[str]] = [[] for _ in range(size)]
    place = F.pmod(F.hash("term"), F.lit(size))
    for term, i in spark.createDataFrame([(t,) for t in terms], "term string").select("term", place).collect():
        lists[i].append(term)
    table = F.array(*[F.array(*[F.lit(t) for t in own]).cast("array<string>") for own in lists])
    return lambda word: F.array_contains(F.get(table, F.pmod(F.hash(word), F.lit(size))), word)


def split_texts(docs: DataFrame) -> DataFrame:
    """Words ``w`` of each document in order, as a saved table, so that each text is split only once."""
    return saved(docs.select(F.col("doc_id").cast("long"), words(F.col("text")).alias("w")), "document-words")


def postings(split: DataFrame, terms: list[str], before: int, after: int) -> DataFrame:
    """Index entries of some terms: ``doc_id``, ``term``, ``position`` and the words around it.

    ``around`` holds the words from ``before`` words in front of the position to ``after`` words behind it,
    and ``at`` the term's place in them, from 1.
    """
    sought = lookup(split.sparkSession, terms)
    places = F.filter(F.sequence(F.lit(0), F.size("w")), lambda i: sought(F.get("w", i)))
    entries = F.transform(places, lambda i: F.struct(F.get("w", i).alias("term"), i.alias("position")))
    first = lambda e: F.greatest(e["position"] - before, F.lit(0))
    near = F.transform(entries, lambda e: F.struct(
        e["term"].alias("term"), e["position"].alias("position"), (e["position"] - first(e) + 1).alias("at"),
        F.slice("w", first(e) + 1, e["position"] - first(e) + 1 + after).alias("around")))
    return split.select("doc_id", F.explode(near).alias("e")).select("doc_id", "e.*")


def rarest_terms(split: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the ``term`` that is rarest in the documents and its ``offset``.

    Windows with a term that no document has are left out: they can't occur.
    """
    terms = windows.select(F.explode("window").alias("term")).distinct()
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    counts = (split.select(F.explode("w").alias("term")).join(terms, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    placed = windows.select("*", F.posexplode("window").alias("offset", "term")).join(counts, "term", "left")
    window = Window.partitionBy("item_id", "window")
    return (placed.withColumn("missing", F.max(F.col("n").isNull()).over(window))
            .withColumn("place", F.row_number().over(window.orderBy("n", "term", "offset")))
            .where("place = 1 AND NOT missing").select("item_id", "window", "offset", "term"))


def find_matches(split: DataFrame, items: DataFrame, length: int = 13, slop: int = 2) -> DataFrame:
    """Places where test windows of ``length`` words occur in the documents, given by ``split_texts``.

    Returns ``doc_id``, ``item_id``, ``start`` (word, from 0), ``n_words`` and ``exact``. An exact match has
    the window's words in order. Any other match has all of them in some order around the rarest one, in
    ``slop`` words more than the window has. Null texts have no words. Repeated rows give repeated matches.
    """
    sought = saved(rarest_terms(split, test_windows(items, length)), "test-windows")
    # the terms that pass through the driver are words of the test set
    rare = sorted(r["term"] for r in sought.select("term").distinct().collect())
    reach = length - 1 + slop
    size, start = F.size("window"), F.col("at") - F.col("offset")
    in_order = (start >= 1) & (F.slice("around", F.greatest(start, F.lit(1)), size) == F.col("window"))
    starts = F.sequence(F.greatest(F.col("at") - size - slop + 1, F.lit(1)), F.col("at"))
    nearby = F.exists(starts, lambda s: F.size(F.array_except("window", F.slice("around", s, size + slop))) == 0)
    found = None
    for i in range(0, max(len(rare), 1), TERMS_A_PASS):
        entries = postings(split, rare[i:i + TERMS_A_PASS] or [""], reach, reach).join(sought, "term")
        part = entries.withColumn("exact", in_order).where(F.col("exact") | nearby).select(
            "doc_id", "item_id", (F.col("position") - F.col("offset")).alias("start"), size.alias("n_words"), "exact")
        found = part if found is None else found.union(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """How much of each document stands in the test items, one row a document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (ids of the items met,
    as sorted strings), ``near_items`` (those met by words in another order) and ``contaminated``: some word
    is hit and at least ``least_share`` of all words are. Rows with one ``doc_id`` share their matches.
    """
    split = split_texts(docs)
    matches = find_matches(split, items, length)
    name = F.col("item_id").cast("string")
    ranges = F.collect_set(F.when(F.col("exact"), F.struct("start", "n_words")))
    hits = matches.groupBy("doc_id").agg(
        ranges.alias("ranges"), F.sort_array(F.collect_set(F.when(F.col("exact"), name))).alias("items"),
        F.sort_array(F.collect_set(F.when(~F.col("exact"), name))).alias("near_items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "ranges", lambda r: F.sequence(r["start"], r["start"] + r["n_words"] - 1))))
    none = F.array().cast("array<string>")
    hits = hits.select(F.col("doc_id").alias("_of"), F.size(covered).cast("long").alias("hit"), "items", "near_items")
    counted = split.select("doc_id", F.size("w").cast("long").alias("n_words"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return counted.join(hits, F.col("doc_id") == F.col("_of"), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share))).alias("contaminated"))
