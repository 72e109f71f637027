"""Event counting primitives per API key and per account.

Each function computes its figure for every key (or account) in one pass over
the events. Distinct counts are exact: Spark plans them as a partial
aggregation on (group, value) followed by a shuffle on both columns, so a key
holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exprs import in_days, in_instants, minor_version, utc_date
from tallyspark.operators.scope import owned_events, owners


def _zero_fill(base: DataFrame, result: DataFrame, on: list[str], cols: list[str]) -> DataFrame:
    joined = base.join(result, on, "left")
    return joined.select(*on, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def key_stats(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per api_key in range: events, distinct sessions, distinct UTC days."""
    ev = events.filter(in_days("event_timestamp", start_date, end_date))
    return ev.groupBy("api_key").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct(utc_date("event_timestamp")).alias("active_days"))


def _by_key_dimension(events: DataFrame, start_date: date, end_date: date,
                      dim, name: str) -> DataFrame:
    ev = events.filter(in_days("event_timestamp", start_date, end_date))
    return ev.groupBy("api_key", dim.alias(name)).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"))


def python_version_events(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (api_key, Python minor version) in range: events and distinct sessions."""
    return _by_key_dimension(events, start_date, end_date,
                             minor_version("python_version"), "minor_version")


def os_events(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (api_key, os_type) in range: events and distinct sessions."""
    return _by_key_dimension(events, start_date, end_date, F.col("os_type"), "os_type")


def package_version_events(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (api_key, package_version) in range: events and distinct sessions."""
    return _by_key_dimension(events, start_date, end_date,
                             F.col("package_version"), "package_version")


def daily_events(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, UTC day, package_name) in range: events and distinct sessions."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    return ev.groupBy("user_id", utc_date("event_timestamp").alias("date"), "package_name").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"))


def total_events(events: DataFrame, keys: DataFrame) -> DataFrame:
    """All-time events per account owning a key (0 when none)."""
    counts = owned_events(events, keys).groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"))
    return _zero_fill(owners(keys), counts, ["user_id"], ["total_events"])


def events_in_range(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Events in range per account owning a key (0 when none)."""
    ev = events.filter(in_days("event_timestamp", start_date, end_date))
    counts = owned_events(ev, keys).groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"))
    return _zero_fill(owners(keys), counts, ["user_id"], ["total_events"])


def unique_python_versions(events: DataFrame, start_date: date) -> DataFrame:
    """Distinct Python minor versions per api_key since start_date (no upper bound)."""
    ev = events.filter(in_days("event_timestamp", start_date, None))
    return ev.groupBy("api_key").agg(
        F.count_distinct(minor_version("python_version")).alias("unique_python_versions"))


def unique_os(events: DataFrame, start_date: date) -> DataFrame:
    """Distinct os_type per api_key since start_date (no upper bound)."""
    ev = events.filter(in_days("event_timestamp", start_date, None))
    return ev.groupBy("api_key").agg(F.count_distinct("os_type").alias("unique_os"))


def unique_users(events: DataFrame, keys: DataFrame, start_date: date | None = None,
                 end_date: date | None = None) -> DataFrame:
    """Distinct non-null user_identifier per account, optionally within a day range."""
    ev = events.filter(F.col("user_identifier").isNotNull())
    if start_date is not None or end_date is not None:
        ev = ev.filter(in_days("event_timestamp", start_date, end_date))
    counts = owned_events(ev, keys).groupBy("user_id").agg(
        F.count_distinct("user_identifier").alias("unique_users"))
    return _zero_fill(owners(keys), counts, ["user_id"], ["unique_users"])


def active_users(events: DataFrame, keys: DataFrame, period_start: datetime,
                 period_end: datetime) -> DataFrame:
    """Distinct users per account with an event in the closed period [start, end]."""
    ev = events.filter(F.col("user_identifier").isNotNull()
                       & in_instants("event_timestamp", period_start, period_end))
    counts = owned_events(ev, keys).groupBy("user_id").agg(
        F.count_distinct("user_identifier").alias("active_users"))
    return _zero_fill(owners(keys), counts, ["user_id"], ["active_users"])


def first_seen(events: DataFrame, keys: DataFrame) -> DataFrame:
    """(user_id, user_identifier, first_seen): each user's first event within an account."""
    ev = owned_events(events.filter(F.col("user_identifier").isNotNull()), keys)
    return ev.groupBy("user_id", "user_identifier").agg(F.min("event_timestamp").alias("first_seen"))


def new_users(events: DataFrame, keys: DataFrame, period_start: datetime,
              period_end: datetime) -> DataFrame:
    """Users per account whose first event ever falls in the closed period."""
    fs = first_seen(events, keys)
    counts = fs.filter(in_instants("first_seen", period_start, period_end)) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("new_users"))
    return _zero_fill(owners(keys), counts, ["user_id"], ["new_users"])


def daily_active_users(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Distinct users per (account, UTC day) for days with at least one user."""
    ev = events.filter(F.col("user_identifier").isNotNull()
                       & in_days("event_timestamp", start_date, end_date))
    return owned_events(ev, keys).groupBy("user_id", utc_date("event_timestamp").alias("date")).agg(
        F.count_distinct("user_identifier").alias("active_users"))


def sessions_per_user(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """(user_id, user_identifier, sessions): distinct sessions of each user in range."""
    ev = events.filter(F.col("user_identifier").isNotNull()
                       & in_days("event_timestamp", start_date, end_date))
    return owned_events(ev, keys).groupBy("user_id", "user_identifier").agg(
        F.count_distinct("session_id").alias("sessions"))


def _session_buckets(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("sessions") == 1).alias("single_session_users"),
        F.count_if(F.col("sessions") > 1).alias("multi_session_users"),
        F.count_if(F.col("sessions") >= 10).alias("power_users"),
        F.avg("sessions").alias("avg_sessions_per_user"))


def user_session_buckets(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per account: users by number of distinct sessions in range (1, >1, >=10) and the mean."""
    b = _session_buckets(sessions_per_user(events, keys, start_date, end_date))
    counts = ["total_users", "single_session_users", "multi_session_users", "power_users"]
    out = owners(keys).join(b, "user_id", "left")
    return out.select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("avg_sessions_per_user"), F.lit(0.0)).alias("avg_sessions_per_user"))
