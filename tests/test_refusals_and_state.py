"""Refused events, quota windows across runs, and jobs that hand tables on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.custom_events import custom_property_values
from tallyspark.plans import ingest, jobs
from tallyspark.sources import Tables

PLACE = ["request_id", "event_index"]


def all_requests(t: Tables):
    return t.ingest_requests.unionByName(t.ingest_peaks)


@pytest.fixture(scope="module")
def whole(spark, sf0001, tmp_path_factory):
    t = Tables(spark, sf0001)
    return jobs.run_ingest(spark, all_requests(t), t.api_keys, t.accounts, str(tmp_path_factory.mktemp("whole")))


def test_slices_in_order_of_arrival_decide_as_the_whole(spark, sf0001, whole, tmp_path):
    t = Tables(spark, sf0001)
    requests, at = all_requests(t), F.unix_micros("received_at")
    first, second = (int(x) for x in requests.select(F.percentile_approx(at, [0.4, 0.7])).first()[0])
    for part in (at < first, (at >= first) & (at < second), at >= second, at >= second):
        paths = jobs.run_ingest(spark, requests.where(part), t.api_keys, t.accounts, str(tmp_path))
    for name in ("quota", "quarantine", "reports"):
        sliced, at_once = (spark.read.parquet(p[name]) for p in (paths, whole))
        assert sliced.count() == at_once.count() > 0
        assert sliced.exceptAll(at_once).count() == 0


def test_missed_requests_are_caught_up(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    jobs.run_ingest(spark, t.ingest_requests.where("request_id % 10 > 0"), t.api_keys, t.accounts, str(tmp_path))
    paths = jobs.ingest_missed(spark, t.ingest_requests, t.api_keys, t.accounts, str(tmp_path))
    reports = spark.read.parquet(paths["reports"])
    assert reports.count() == t.ingest_requests.select("request_id").distinct().count()


def test_usage_agrees_with_decisions_and_state(spark, sf0001, whole):
    usage = ingest.quota_usage_by_key(spark, sf0001)
    assert usage.where("admitted < 1 OR admitted > hourly_limit OR refused > 0 AND admitted < hourly_limit").count() == 0
    assert usage.agg(F.sum(F.col("admitted") + F.col("refused"))).first()[0] == spark.read.parquet(whole["quota"]).count()
    state = jobs.quota_state(spark, sf0001)
    assert state.where("remaining < 0 OR (resets_at IS NULL AND remaining <> hourly_limit)").count() == 0
    assert state.count() == state.select("api_key").distinct().count() > 0


def test_rejections_count_events_of_unread_requests(spark, sf0001, whole):
    rows = spark.read.parquet(whole["quarantine"]).select("n_events", F.explode("reasons"))
    daily = ingest.ingest_rejections_daily(spark, sf0001)
    assert daily.agg(F.sum("events")).first()[0] == rows.agg(F.sum("n_events")).first()[0]


def test_values_of_custom_properties(spark):
    # events made up for this test
    texts = ['{"a": "x", "b": 1, "api_key": "k"}', '{"a": "y", "a": "x", "b": 2.5, "c": null, "d": [1]}', '{"b": true}', "[1]", None]
    events = spark.createDataFrame([("k", "t", f"u{i % 2}", x) for i, x in enumerate(texts)],
                                   "api_key string, entry_point string, user_identifier string, extra_data string")
    keys = spark.createDataFrame([(1, "k", 7, "p")] * 2, "id long, key string, user_id long, package_name string")
    got = {tuple(r)[2:] for r in custom_property_values(events, keys).collect()}
    assert got == {("a", "string", "x", 2, 2, None, None, None), ("b", "number", None, 2, 2, 1.0, 2.5, 1.75),
                   ("b", "boolean", "true", 1, 1, None, None, None)}


def test_hand_offs_are_written(spark, sf0001, tmp_path):
    accounts = Tables(spark, sf0001).accounts
    assert jobs.run_subscription_sync(spark, sf0001, str(tmp_path / "s")).count() == accounts.count()
    records = jobs.run_package_sync(spark, sf0001, str(tmp_path / "m"))
    assert spark.read.json(str(tmp_path / "m")).count() == records.count() > 0
    chosen = jobs.run_welcome_selection(spark, sf0001, str(tmp_path / "w"))
    assert spark.read.schema(chosen.schema).json(str(tmp_path / "w")).count() == chosen.count()
