"""Cleaning of repeated uploads and white space in identities, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tallyspark.operators.events import deduplicate_events, resolve_user_identity
from tallyspark.operators.rollups import approx_unique_users_by_package
from tallyspark.sources import Tables


def test_first_arrival_stands_for_its_copies(spark):
    at = [dt.datetime(2025, 5, 1, 12, m) for m in range(5)]
    rows = [("b", "k", None, at[1]), ("a", "k", None, at[1]), ("c", "k", None, at[2]), ("d", "k", "", at[0]), ("e", "l", None, at[0])]
    events = spark.createDataFrame(rows, "id string, api_key string, extra_data string, received_at timestamp")
    once = deduplicate_events(events)
    assert sorted((r.id, r.copies) for r in once.collect()) == [("a", 3), ("d", 1), ("e", 1)]
    assert deduplicate_events(once.drop("copies")).where("copies > 1").count() == 0


def test_all_events_are_accounted_for(spark, sf001):
    events = Tables(spark, sf001).analytics_events
    assert deduplicate_events(events).agg(F.sum("copies")).first()[0] == events.count()


def test_white_space_is_no_identity(spark):
    rows = [("1", "\t \n", " u ", "f"), ("2", None, "", "f"), ("3", "\t", " ", None)]
    events = spark.createDataFrame(rows, "id string, user_identifier string, installation_id string, fingerprint_hash string")
    got = {r.id: (r.user_key, r.source) for r in resolve_user_identity(events).collect()}
    assert got == {"1": (" u ", "installation_id"), "2": ("f", "fingerprint_hash"), "3": (None, None)}


def test_packages_without_known_users_are_listed(spark):
    events = spark.createDataFrame([("a", None), ("b", "u"), ("b", "v")], "package_name string, user_identifier string")
    assert dict(approx_unique_users_by_package(events).collect()) == {"a": 0, "b": 2}


def _times_computed(rows, what: str) -> int:
    return rows._jdf.queryExecution().optimizedPlan().toString().count(what)
