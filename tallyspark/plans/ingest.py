"""Runnable ingest stages over a folder holding ingest_requests, api_keys and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.operators import ingest as ops, quota
from tallyspark.sources import Tables


def parse_wire_events(spark, table_dir) -> DataFrame:
    return ops.parse_wire_events(Tables(spark, table_dir).ingest_requests)


def validate_wire_events(spark, table_dir) -> DataFrame:
    return ops.validate_wire_events(Tables(spark, table_dir).ingest_requests)


def normalise_wire_events(spark, table_dir) -> DataFrame:
    return ops.normalise_wire_events(Tables(spark, table_dir).ingest_requests)


def fold_custom_properties(spark, table_dir) -> DataFrame:
    return ops.fold_custom_properties(Tables(spark, table_dir).ingest_requests)


def authorize_requests(spark, table_dir) -> DataFrame:
    t = Tables(spark, table_dir)
    return ops.authorize_requests(t.ingest_requests, t.api_keys, t.accounts)


def _ingest(spark, table_dir) -> dict[str, DataFrame]:
    t = Tables(spark, table_dir)
    return ops.ingest(t.ingest_requests, t.api_keys, t.accounts)


def quota_decisions(spark, table_dir) -> DataFrame:
    return _ingest(spark, table_dir)["quota"]


def _with_peaks(spark, table_dir) -> dict[str, DataFrame]:
    t = Tables(spark, table_dir)
    return ops.ingest(t.ingest_requests.unionByName(t.ingest_peaks), t.api_keys, t.accounts)


def quota_usage_by_key(spark, table_dir) -> DataFrame:
    out = _with_peaks(spark, table_dir)
    plans = out["decided"].filter("pre_status IS NULL").select("api_key", "plan", "hourly_limit")
    return quota.quota_usage_by_key(out["quota"], plans)


def ingest_rejections_daily(spark, table_dir) -> DataFrame:
    return ops.ingest_rejections_daily(_with_peaks(spark, table_dir)["refusals"])


def accepted_events(spark, table_dir) -> DataFrame:
    """The stored rows the ingest would append, without writing them."""
    return _ingest(spark, table_dir)["stored"]
