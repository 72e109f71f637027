"""Readers for the stored tables and the landing streams."""

from tallyspark.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
