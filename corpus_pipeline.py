"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes (spark, docs, table_dir) and returns a DataFrame. All but the last return the columns of
``documents``, so a stage can be left out or run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bin_completion, byte_network, minhash_forest, phrase_index, secret_scan
from tallyspark.llm.common import read_table, saved


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


#: From this score on, the language of a text counts for more than the ``lang`` that came with it.
SURE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with their language, by which they are packed later; texts without any letter go.

    A missing ``lang`` is filled in, and one that the text clearly contradicts is replaced. If no document has a
    ``lang`` to learn from, all are kept and marked as of unknown language.
    """
    told = byte_network.identify(docs.where(F.col("text").rlike(r"\p{L}")), byte_network.fit(docs))
    lang = F.when(F.col("lang").isNull() | (F.col("_language.score") >= SURE), F.col("_language.lang")).otherwise(F.col("lang"))
    return told.withColumn("lang", lang).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Repeated rows count once. Rows without an id are told apart by their text and only stay if no document with
    an id is like them. Null and empty texts are near duplicates of nothing.
    """
    text_id = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), text_id))
    classes = minhash_forest.near_duplicates(known.select(F.col("_id").alias("doc_id"), "text"))
    dropped = classes.where("NOT kept").select(F.col("doc_id").alias("_id")).distinct()
    repeated = known.groupBy("_id").count().where("count > 1").select("_id")
    left = known.join(dropped, "_id", "left_anti")
    once = left.join(repeated, "_id", "left_anti")
    return once.unionByName(left.join(repeated, "_id", "left_semi").dropDuplicates(["_id", "text"])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark, those without words included."""
    return _without(docs, phrase_index.contamination(docs, read_table(spark, table_dir, "benchmark")).where("contaminated"))


def without_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, repeated rows included, with a mark in place of each secret; null texts stay null."""
    found = secret_scan.add_spans(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("_spans")))
    n_chars = F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens, each of one language.

    A text without words is one closing token.
    """
    pieces = bin_completion.cut_pieces(docs, bin_completion.read_tokenizer(), kind="lang")
    return bin_completion.pack(pieces, kind="lang")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
