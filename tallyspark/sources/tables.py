"""Batch readers for the Parquet tables, always with the declared schema.

Reading with an explicit schema skips inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_source_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` for a streaming file source.

    A file source must be rooted at a folder; the one-character class makes the
    path a glob whose root is ``base_dir`` while still matching only this table
    (a single file or a folder of part files).
    """
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).analytics_events``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
