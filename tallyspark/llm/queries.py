"""Queries of (spark, table_dir): each operator over its whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (bin_completion, byte_network, collocations, hash_tree, minhash_forest, phrase_index,
                            repeats, secret_scan, shingle_join, token_alignment)
from tallyspark.llm.common import read_table


def hash_tree_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard, slot and size of every document in 16 shards, and its shard if there were one more."""
    tree = hash_tree.even_topology(16)
    placed = hash_tree.assign_shards(read_table(spark, table_dir, "documents"), tree, hash_tree.grown(tree, 16))
    return placed.withColumn("law", F.lit("key"))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and a digest and list of their spans."""
    docs = read_table(spark, table_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items, the items, and whether it is contaminated."""
    found = phrase_index.contamination(read_table(spark, table_dir, "documents"),
                                       read_table(spark, table_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, by a network trained on the three quarters that are not held out."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = byte_network.identify(docs, byte_network.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("_language.lang").alias("lang_pred"),
                        F.col("_language.score").alias("score"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return bin_completion.pack(bin_completion.cut_pieces(read_table(spark, table_dir, "documents"),
                                                         bin_completion.read_tokenizer()))


def repeated_words_removed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without words in runs of 20 words that already stand earlier in the corpus."""
    cut = repeats.without_repeats(read_table(spark, table_dir, "documents"), repeats.Rule("word", 20, keep_first=True))
    return cut.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without bytes in runs of 400 bytes that stand anywhere else too."""
    cut = repeats.without_repeats(read_table(spark, table_dir, "documents"), repeats.Rule("byte", 400, keep_first=False))
    return cut.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class of every document whose sets of three-word shingles are linked by a similarity of 85 % or more."""
    return minhash_forest.near_duplicates(read_table(spark, table_dir, "documents"), words=3, threshold=0.85)


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.collocations(read_table(spark, table_dir, "documents"))


def similar_document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class of every document whose sets of five-word shingles are linked by a similarity of 80 % or more."""
    return shingle_join.similar_documents(read_table(spark, table_dir, "documents"))


def aligned_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return token_alignment.alignments(read_table(spark, table_dir, "documents"), token_alignment.read_tokenizers())
