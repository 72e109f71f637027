"""Trailing users over long ranges, months of other time zones, pushed filters, and access of request keys."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from tallyspark.operators import dashboard, users
from tallyspark.schema import ANALYTICS_EVENTS, API_KEYS
from tallyspark.sources import Tables

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def rows_of(spark, schema, rows: list[dict]):
    """Rows with the given columns; all others are null. The values are made up for the tests."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def keys_of(spark, owners: dict[str, int]):
    return rows_of(spark, API_KEYS, [{"id": i, "key": k, "user_id": u, "package_name": "pkg", "is_active": True}
                                     for i, (k, u) in enumerate(owners.items())])


def test_trailing_users_over_several_masks(spark):
    rng = random.Random(5)
    seen = {(rng.choice("ab"), f"user{rng.randrange(12)}", rng.randrange(0, 160)) for _ in range(150)}
    events = rows_of(spark, ANALYTICS_EVENTS, [
        {"api_key": k, "user_identifier": u, "event_timestamp": T0 + timedelta(days=d, hours=rng.randrange(24))}
        for k, u, d in seen] + [{"api_key": "a", "event_timestamp": T0}])
    start, end = date(2025, 2, 1), date(2025, 5, 25)
    active: dict[date, set[str]] = {}
    for _, u, d in seen:  # both keys belong to one account
        active.setdefault(date(2025, 1, 1) + timedelta(days=d), set()).add(u)
    first = {u: min(d for d, us in active.items() if u in us) for us in active.values() for u in us}
    expected = set()
    for day, now in active.items():
        if start <= day <= end:
            trailing = lambda n: len(set().union(*(us for d, us in active.items() if 0 <= (day - d).days < n)))
            new = sum(first[u] == day for u in now)
            expected.add((7, day, len(now), trailing(7), trailing(30), new, len(now) - new))
    found = users.active_users_timeseries(events, keys_of(spark, {"a": 7, "b": 7}), start, end)
    assert {tuple(r) for r in found.collect()} == expected
    assert users.active_users_timeseries(events, keys_of(spark, {"a": 7}), end, start).count() == 0


def test_trailing_users_read_the_events_once(spark, sf001):
    t = Tables(spark, sf001)
    found = users.active_users_timeseries(t.analytics_events, t.api_keys, date(2025, 5, 2), date(2025, 6, 1))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("event_timestamp#") and plan.count("Relation") == 2  # events and keys


def test_cards_read_only_recent_events(spark, sf001):
    t = Tables(spark, sf001)
    cards = dashboard.package_overview(t.analytics_events, t.api_keys, datetime(2025, 6, 1, tzinfo=timezone.utc))
    assert "GreaterThanOrEqual(event_timestamp,2025-03-03" in cards._jdf.queryExecution().toString()
