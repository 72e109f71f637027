"""Dashboard metrics: package cards, zero-filled time series and distributions.

Zero-filling uses a per-account calendar generated with ``explode(sequence)``
and a left join on (account, bucket): the calendar grows with accounts x days,
never with events, and no cross join is involved.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import (
    as_date, bucket_spine, bucket_start, in_days, minor_version, pct, utc_date, utc_instant)
from tallyspark.operators.scope import key_owners, owned_events, owners


def _daily_owner_stats(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, day): events, sessions (distinct per package, summed), unique users."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    return ev.groupBy("user_id", utc_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        # distinct (package, session) pairs == sum over packages of distinct sessions
        F.count_distinct("package_name", "session_id").alias("sessions"),
        F.count_distinct("user_identifier").alias("unique_users"))


def timeseries(events: DataFrame, keys: DataFrame, start_date: date, end_date: date,
               granularity: str = "day") -> DataFrame:
    """Per account and bucket: events, sessions, unique users; every bucket present.

    Weekly and monthly buckets sum the daily events and sessions and take the
    largest daily unique-user count.
    """
    daily = _daily_owner_stats(events, keys, start_date, end_date)
    if granularity == "day":
        per_bucket = daily.withColumnRenamed("day", "bucket_start")
    else:
        per_bucket = daily.groupBy("user_id", bucket_start("day", granularity).alias("bucket_start")).agg(
            F.sum("events").alias("events"), F.sum("sessions").alias("sessions"),
            F.max("unique_users").alias("unique_users"))
    spine = owners(keys).select(
        "user_id", F.explode(bucket_spine(start_date, end_date, granularity)).alias("bucket_start"))
    joined = spine.join(per_bucket, ["user_id", "bucket_start"], "left")
    return joined.select(
        "user_id", "bucket_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "sessions", "unique_users")])


def timeseries_by_package(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, day, package_name) with events: events, sessions, and the account's package list."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    rows = ev.groupBy("user_id", utc_date("event_timestamp").alias("date"), "package_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))
    w = Window.partitionBy("user_id")
    # the package list is built from the aggregated rows, which are few per account
    return rows.withColumn("packages", F.array_sort(F.collect_set("package_name").over(w)))


def _distribution(ev: DataFrame, group_cols: list, share_by: list[str]) -> DataFrame:
    agg = ev.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"))
    w = Window.partitionBy(*share_by)
    return agg.select(
        "*",
        pct("total_events", F.sum("total_events").over(w)).alias("percentage_events"),
        pct("unique_sessions", F.sum("unique_sessions").over(w)).alias("percentage_sessions"))


def python_version_distribution(events: DataFrame, keys: DataFrame, start_date: date,
                                end_date: date) -> DataFrame:
    """Per (account, Python minor version): events, sessions and their shares."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    return _distribution(ev, ["user_id", minor_version("python_version").alias("python_version")],
                         ["user_id"])


def os_distribution(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, os_type): events, sessions and their shares of the account's sums."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    return _distribution(ev, ["user_id", "os_type"], ["user_id"])


def package_version_adoption(events: DataFrame, keys: DataFrame, start_date: date,
                             end_date: date) -> DataFrame:
    """Per (account, key package, package_version): events, sessions and shares within the package."""
    ev = owned_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys, with_key=True)
    out = _distribution(ev, ["user_id", F.col("key_package").alias("package_name"), "package_version"],
                        ["user_id", "package_name"])
    return out.withColumn("is_latest_version", F.lit(None).cast("boolean"))


def analytics_summary(events: DataFrame, keys: DataFrame, as_of: datetime) -> DataFrame:
    """Per account with active keys: key count, all-time events, 30-day sessions summed per key."""
    active = keys.filter(F.col("is_active"))
    d = as_date(as_of)
    in30 = in_days("event_timestamp", d - timedelta(days=30), d)
    per_key = owned_events(events, active, with_key=True).groupBy("user_id", "key_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(in30, F.col("session_id"))).alias("s30"))
    key_counts = active.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_packages"))
    sums = per_key.groupBy("user_id").agg(F.sum("n").alias("e"), F.sum("s30").alias("s"))
    out = key_counts.join(sums, "user_id", "left")
    return out.select(
        "user_id", "total_packages",
        F.coalesce("e", F.lit(0)).cast("bigint").alias("total_events_all_time"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("total_sessions_30d"))


def package_overview(events: DataFrame, keys: DataFrame, as_of: datetime) -> DataFrame:
    """One card per key over the last 30 days, or 90 when the account's 30 are empty.

    The 30/90 choice is made per account in a first aggregate and joined back as
    a column, so no value travels through the driver.
    """
    end = as_date(as_of)
    s30, s90 = end - timedelta(days=30), end - timedelta(days=90)
    end_excl = utc_instant(end + timedelta(days=1))
    ev = owned_events(events, keys, with_key=True)
    choice = ev.groupBy("user_id").agg(
        F.count_if(in_days("event_timestamp", s30, end)).alias("n30"),
        F.count(F.lit(1)).alias("n_all"))
    choice = choice.select(
        "user_id",
        F.when((F.col("n30") == 0) & (F.col("n_all") > 0), F.lit(s90)).otherwise(F.lit(s30)).alias("range_start"))
    # the longer range is known beforehand, so its start reaches the scan
    recent = owned_events(events.filter(F.col("event_timestamp") >= F.lit(utc_instant(s90))), keys, with_key=True)
    scoped = recent.join(choice, "user_id").filter(utc_date("event_timestamp") >= F.col("range_start"))
    in_rng = F.col("event_timestamp") < F.lit(end_excl)
    # pre-aggregate to one row per distinct combination, then count distincts over it
    pre = scoped.groupBy(
        "key_id", in_rng.alias("in_rng"), utc_date("event_timestamp").alias("day"), "session_id",
        "user_identifier", minor_version("python_version").alias("minor"), "os_type",
    ).agg(F.count(F.lit(1)).alias("n"))
    r = F.col("in_rng")
    per_key = pre.groupBy("key_id").agg(
        F.sum(F.when(r, F.col("n")).otherwise(0)).alias("total_events"),
        F.count_distinct(F.when(r, F.col("session_id"))).alias("total_sessions"),
        F.count_distinct(F.when(r, F.col("user_identifier"))).alias("unique_users"),
        F.count_distinct(F.when(r, F.col("day"))).alias("active_days"),
        F.count_distinct("minor").alias("python_versions"),
        F.count_distinct("os_type").alias("operating_systems"))
    base = key_owners(keys).join(choice, "user_id", "left")
    out = base.join(per_key, "key_id", "left")
    counts = ["total_events", "total_sessions", "unique_users", "active_days"]
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
              counts + ["python_versions", "operating_systems"]}
    return out.select(
        "key_id", F.col("key_package").alias("package_name"), "api_key",
        *[filled[c].alias(c) for c in counts],
        F.round(filled["total_events"] / F.greatest(F.lit(1), filled["active_days"]), 2).alias("avg_daily_events"),
        filled["python_versions"].alias("python_versions"),
        filled["operating_systems"].alias("operating_systems"),
        F.coalesce(F.col("range_start"), F.lit(s30)).alias("range_start"),
        F.lit(end).alias("range_end"))


def dashboard_totals(overview: DataFrame, keys: DataFrame) -> DataFrame:
    """Per account: sums of its package cards (users summed, not de-duplicated)."""
    cards = overview.join(keys.select(F.col("id").alias("key_id"), "user_id"), "key_id")
    return cards.groupBy("user_id").agg(
        F.sum("total_events").cast("bigint").alias("total_events"),
        F.sum("total_sessions").cast("bigint").alias("total_sessions"),
        F.sum("unique_users").cast("bigint").alias("total_unique_users"),
        F.count(F.lit(1)).alias("total_packages"),
        F.round(F.coalesce(F.avg("avg_daily_events"), F.lit(0.0)), 2).alias("avg_daily_events"))
