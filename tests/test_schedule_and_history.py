"""Missed runs, subscription periods against a replay, and users of two periods against exact counts."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tallyspark.functions.exprs import utc_date
from tallyspark.operators import rollups
from tallyspark.plans import jobs, schedule
from tallyspark.sources import Tables

T0 = datetime(2025, 5, 29, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def entries(ledger) -> list[tuple]:
    return sorted(((r["job"], (r["due_at"].astimezone(timezone.utc) - T0) / HOUR, r["status"], r["rows"])
                   for r in ledger.collect()), key=str)


def test_missed_runs_are_combined_and_failed_ones_stay_due(spark, tmp_path):
    calls, broken = [], [True]

    def hourly(now):
        calls.append(("hourly", now))
        return 5

    def daily(now):
        calls.append(("daily", now))
        if broken[0]:
            raise RuntimeError("made up for the test")
        return 7

    jobs_due = [schedule.ScheduledJob("daily", 24 * HOUR, 2 * HOUR, daily),
                schedule.ScheduledJob("hourly", HOUR, 0 * HOUR, hourly)]
    path = str(tmp_path / "ledger")
    first = [("hourly", 1.0, "combined", None), ("hourly", 2.0, "combined", None), ("hourly", 3.0, "run", 5)]
    assert entries(schedule.catch_up(spark, jobs_due, path, T0, T0 + 3 * HOUR)) == first
    broken[0] = False
    second = sorted([("daily", 2.0, "run", 7), *first], key=str)
    assert entries(schedule.catch_up(spark, jobs_due, path, T0, T0 + 3 * HOUR)) == second
    assert entries(schedule.catch_up(spark, jobs_due, path, T0, T0 + 3 * HOUR)) == second
    assert [name for name, _ in calls] == ["daily", "hourly", "daily"]
    third = entries(schedule.catch_up(spark, jobs_due, path, T0, T0 + 51 * HOUR))
    assert [r for r in third if r[0] == "daily"] == [
        ("daily", 2.0, "run", 7), ("daily", 26.0, "combined", None), ("daily", 50.0, "run", 7)]
    assert len(third) == 3 + 51


def test_three_missed_nights_deliver_once(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    events = str(tmp_path / "events")
    t.analytics_events.withColumn("event_date", utc_date("event_timestamp")).write.partitionBy("event_date").parquet(events)
    ledger = schedule.catch_up_scheduled_jobs(spark, sf0001, events, str(tmp_path / "out")).collect()
    assert len(ledger) == 3 + 3 + 72
    ran = {r["job"]: r["rows"] for r in ledger if r["status"] == "run"}
    assert ran["retention_cleanup"] == t.analytics_events.count() - spark.read.parquet(events).count() > 0
    assert ran["package_sync_metering"] == t.accounts.where("is_active").count()
    assert len(os.listdir(tmp_path / "out" / "welcome")) == 1


def test_returning_users_are_exact_for_small_accounts(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    first, second = (date(2025, 5, 10), date(2025, 5, 20)), (date(2025, 4, 1), date(2025, 5, 12))
    seen: dict[int, list[set]] = {r["user_id"]: [set(), set()] for r in t.api_keys.select("user_id").distinct().collect()}
    days = t.analytics_events.where("user_identifier IS NOT NULL").join(t.api_keys, F.col("api_key") == F.col("key")).select(
        "user_id", "user_identifier", utc_date("event_timestamp").alias("day")).distinct()
    for r in days.collect():
        for users, (a, b) in zip(seen[r["user_id"]], (first, second)):
            if a <= r["day"] <= b:
                users.add(r["user_identifier"])
    found = jobs.returning_users_between(spark, sf001, first, second, str(tmp_path))
    assert any(r["returning_users"] for r in found.collect())
    for r in found.collect():
        a, b = seen.pop(r["user_id"])
        slack = 0 if len(a | b) <= 1000 else 0.05 * len(a | b)
        assert abs(r["first_users"] - len(a)) <= slack and abs(r["second_users"] - len(b)) <= slack
        assert abs(r["returning_users"] - len(a & b)) <= slack
    assert not seen


def test_summaries_take_late_events(spark, sf001, tmp_path):
    events = Tables(spark, sf001).analytics_events
    path = str(tmp_path / "daily_users")
    early = events.filter(F.col("received_at") < F.lit(datetime(2025, 5, 20, tzinfo=timezone.utc)))
    jobs.refresh_dates(spark, early, path, rollups.daily_user_summaries)
    count = lambda s: {(r[0], r[1]): r[2] for r in s.select(
        "api_key", "date", F.theta_sketch_estimate("users")).collect()}
    assert count(jobs.refresh_dates(spark, events, path, rollups.daily_user_summaries)) == count(rollups.daily_user_summaries(events))
