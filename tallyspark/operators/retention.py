"""Free-plan data retention: which events expire, the purge and its report.

The purge is an anti-join of the events against the expired set of free-plan
keys; the key list is a small dimension and the event side is never shuffled
when Spark broadcasts it. Only the partitions that hold expired rows need
rewriting (see ``plans.jobs.run_retention_cleanup``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exprs import utc_instant
from tallyspark.schema import FREE_PLAN_RETENTION_DAYS


def retention_cutoff(as_of: datetime, days: int = FREE_PLAN_RETENTION_DAYS) -> datetime:
    return utc_instant(as_of) - timedelta(days=days)


def free_plan_keys(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keys whose owner's tier is exactly 'free' (any status, active or not)."""
    free = accounts.filter(F.col("subscription_tier") == F.lit("free")).select(F.col("id").alias("user_id"))
    return keys.join(free, "user_id", "inner").select(
        F.col("id").alias("key_id"), "key", "package_name", "user_id")


def _expired(cutoff: datetime) -> Column:
    return F.col("event_timestamp") < F.lit(cutoff)


def free_plan_event_stats(events: DataFrame, keys: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    cutoff = retention_cutoff(as_of)
    free = free_plan_keys(keys, accounts).select(F.col("key").alias("api_key"))
    ev = events.join(free, "api_key", "left_semi")
    return ev.agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_expired(cutoff)).alias("old_events"))


def expired_events(events: DataFrame, keys: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Events of free-plan keys strictly older than the cutoff."""
    free = free_plan_keys(keys, accounts).select(F.col("key").alias("api_key"))
    return events.filter(_expired(retention_cutoff(as_of))).join(free, "api_key", "left_semi")


def retention_keep(events: DataFrame, keys: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """The events table after the purge: every row except expired free-plan events."""
    cutoff = retention_cutoff(as_of)
    free = free_plan_keys(keys, accounts).select(F.col("key").alias("api_key"), F.lit(True).alias("_free"))
    tagged = events.join(free, "api_key", "left")
    keep = tagged.filter(~(F.coalesce(F.col("_free"), F.lit(False)) & _expired(cutoff)))
    return keep.select(*events.columns)


def retention_cleanup_report(events: DataFrame, keys: DataFrame, accounts: DataFrame,
                             as_of: datetime) -> DataFrame:
    """One row: rows removed, free-plan keys (also under its historical name), cutoff."""
    cutoff = retention_cutoff(as_of)
    n_keys = free_plan_keys(keys, accounts).agg(F.count(F.lit(1)).alias("keys_affected"))
    deleted = expired_events(events, keys, accounts, as_of).agg(F.count(F.lit(1)).alias("total_deleted"))
    stacked = deleted.unionByName(n_keys, allowMissingColumns=True)
    return stacked.agg(F.max("total_deleted").alias("total_deleted"),
                       F.max("keys_affected").alias("keys_affected")).select(
        F.coalesce("total_deleted", F.lit(0)).cast("bigint").alias("total_deleted"),
        F.coalesce("keys_affected", F.lit(0)).cast("bigint").alias("keys_affected"),
        F.coalesce("keys_affected", F.lit(0)).cast("bigint").alias("users_affected"),
        F.lit(cutoff).alias("cutoff"))


def retention_forecast(events: DataFrame, keys: DataFrame, accounts: DataFrame, next_run: datetime) -> DataFrame:
    """Per free-plan key: events that the retention run at ``next_run`` will remove, and those that stay."""
    cutoff = retention_cutoff(next_run)
    counts = events.groupBy(F.col("api_key").alias("key")).agg(
        F.count_if(_expired(cutoff)).alias("expiring"), F.count(F.lit(1)).alias("total"))
    free = free_plan_keys(keys, accounts).join(accounts.select(F.col("id").alias("user_id"), "email"), "user_id")
    expiring = F.coalesce("expiring", F.lit(0))
    return free.join(counts, "key", "left").select(
        "key_id", F.col("key").alias("api_key"), "package_name", "user_id", "email",
        expiring.alias("expiring_events"), (F.coalesce("total", F.lit(0)) - expiring).alias("remaining_events"))
