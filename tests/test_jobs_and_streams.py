"""Writing jobs and streams: idempotent re-runs, stream = batch, incremental = full, sketch accuracy."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallyspark.functions.exprs import utc_date
from tallyspark.operators import  retention, rollups, usage
from tallyspark.plans import jobs
from tallyspark.sources import Tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_retention_purge_keeps_the_rest_and_reruns_cleanly(spark, sf001):
    t = Tables(spark, sf001)
    run = tempfile.mkdtemp(prefix="retention-")
    events_path = os.path.join(run, "events")
    t.analytics_events.withColumn("event_date", utc_date("event_timestamp")) \
        .write.partitionBy("event_date").parquet(events_path)
    as_of = datetime(2025, 6, 1, tzinfo=timezone.utc)
    expired = retention.expired_events(t.analytics_events, t.api_keys, t.accounts, as_of).count()
    assert expired > 0
    jobs.run_retention_cleanup(spark, events_path, t.api_keys, t.accounts, os.path.join(run, "reports"), as_of)
    after = spark.read.parquet(events_path)
    assert after.count() + expired == t.analytics_events.count()
    assert retention.expired_events(after, t.api_keys, t.accounts, as_of).count() == 0
    report = jobs.run_retention_cleanup(spark, events_path, t.api_keys, t.accounts,
                                        os.path.join(run, "reports"), as_of)
    assert sorted(r["total_deleted"] for r in report.collect()) == [0, expired]


def test_events_appended_during_a_purge_survive_it(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    run = tempfile.mkdtemp(prefix="retention-")
    path, as_of = os.path.join(run, "events"), datetime(2025, 6, 1, tzinfo=timezone.utc)
    events = t.analytics_events.withColumn("event_date", utc_date("event_timestamp"))
    early, late = events.filter("pmod(hash(id), 3) > 0"), events.filter("pmod(hash(id), 3) = 0")
    arrived = events.agg(F.min("received_at"), F.max("received_at")).first()
    jobs.append_events(spark, early, path, arrived)
    overwrite = jobs._dynamic_overwrite

    def append_then_overwrite(*args):
        jobs.append_events(spark, late, path, arrived)
        overwrite(*args)

    monkeypatch.setattr(jobs, "_dynamic_overwrite", append_then_overwrite)
    jobs.run_retention_cleanup(spark, path, t.api_keys, t.accounts, os.path.join(run, "reports"), as_of)
    expected = retention.retention_keep(early, t.api_keys, t.accounts, as_of).union(late)
    assert _rows(jobs.read_events(spark, path), ["id"]) == _rows(expected, ["id"])
    monkeypatch.undo()
    jobs.run_retention_cleanup(spark, path, t.api_keys, t.accounts, os.path.join(run, "reports"), as_of)
    expected = retention.retention_keep(events, t.api_keys, t.accounts, as_of)
    assert _rows(jobs.read_events(spark, path), ["id"]) == _rows(expected, ["id"])


def _files(path: str) -> dict[str, set[str]]:
    """Data files by date partition: a date that is computed again gets new ones."""
    return {d: {f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")}
            for d in os.listdir(path) if d.startswith("date=")}


def test_rollup_refresh_computes_only_dates_of_new_rows(spark, sf001):
    events = Tables(spark, sf001).analytics_events
    cut = datetime(2025, 5, 15, tzinfo=timezone.utc)
    path = os.path.join(tempfile.mkdtemp(prefix="rollup-"), "daily")
    cols = ["api_key", "package_name", "date", "total_events", "unique_sessions", "unique_users"]
    jobs.refresh_rollup(spark, events.filter(F.col("received_at") <= F.lit(cut)), path)
    before = _files(path)
    refreshed = jobs.refresh_rollup(spark, events, path)
    assert _rows(refreshed, cols) == _rows(rollups.daily_package_rollup(events), cols)
    late = events.filter(F.col("received_at") > F.lit(cut))
    touched = {f"date={r['d']}" for r in late.select(utc_date("event_timestamp").alias("d")).distinct().collect()}
    after = _files(path)
    assert {d for d in after if after[d] != before.get(d)} == touched
    assert touched != set(after)
    again = jobs.refresh_rollup(spark, events, path)
    assert _files(path) == after
    assert _rows(again, cols) == _rows(refreshed, cols)


def test_dimension_rollup_sums_to_daily_events(spark, sf001):
    events = Tables(spark, sf001).analytics_events
    dim = rollups.dimension_daily_rollup(events, "python_version")
    per_day = dim.groupBy("api_key", "date").agg(F.sum("total_events").alias("n"))
    daily = rollups.daily_package_rollup(events).groupBy("api_key", "date").agg(F.sum("total_events").alias("n"))
    assert _rows(per_day, ["api_key", "date", "n"]) == _rows(daily, ["api_key", "date", "n"])


def test_sketches_close_to_exact(spark, sf001):
    events = Tables(spark, sf001).analytics_events
    path = os.path.join(tempfile.mkdtemp(prefix="sketch-"), "s")
    sk = jobs.build_daily_sketches(spark, events, path)
    approx = {r[0]: r[1] for r in rollups.approx_unique_users(sk, "2025-05-02", "2025-06-01").collect()}
    exact_df = events.filter(F.col("user_identifier").isNotNull()
                             & utc_date("event_timestamp").between("2025-05-02", "2025-06-01")) \
        .groupBy("api_key").agg(F.count_distinct("user_identifier").alias("n"))
    exact = {r[0]: r[1] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(50, 0.05 * n)
