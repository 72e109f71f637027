"""User metrics: active users, new and returning users, retention, breakdowns.

Users are distinct non-null ``user_identifier`` values within an account. Most
figures reduce the events once to one row per (account, user) and then count
those rows, which replaces many separate distinct counts with one grouping.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import (
    as_date, growth, in_days, in_instants, minor_version, pct, utc_date, utc_instant, week_start)
from tallyspark.operators.scope import owned_events, owners
from tallyspark.schema import USER_DIMENSIONS


def _user_events(events: DataFrame, keys: DataFrame) -> DataFrame:
    return owned_events(events.filter(F.col("user_identifier").isNotNull()), keys)


def unique_users_overview(events: DataFrame, keys: DataFrame, as_of: datetime) -> DataFrame:
    """Per account: total, DAU/WAU/MAU, new users today/7/30 days and period growth."""
    now = utc_instant(as_of)
    midnight = utc_instant(as_date(now))
    periods = {
        "dau": (now - timedelta(hours=24), now), "dau_prev": (now - timedelta(hours=48), now - timedelta(hours=24)),
        "wau": (now - timedelta(days=7), now), "wau_prev": (now - timedelta(days=14), now - timedelta(days=7)),
        "mau": (now - timedelta(days=30), now), "mau_prev": (now - timedelta(days=60), now - timedelta(days=30)),
    }
    new_periods = {
        "new_today": (midnight, now),
        "new_week": (midnight - timedelta(days=7), now),
        "new_month": (midnight - timedelta(days=30), now),
    }
    per_user = _user_events(events, keys).groupBy("user_id", "user_identifier").agg(
        F.min("event_timestamp").alias("first_seen"),
        *[F.max(in_instants("event_timestamp", a, b).cast("int")).alias(name)
          for name, (a, b) in periods.items()])
    per_owner = per_user.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_users"),
        *[F.sum(name).alias(name) for name in periods],
        *[F.count_if(in_instants("first_seen", a, b)).alias(name) for name, (a, b) in new_periods.items()])
    out = owners(keys).join(per_owner, "user_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
         for c in ["total_users", *periods, *new_periods]}
    return out.select(
        "user_id", z["total_users"].alias("total_users"),
        z["dau"].alias("dau"), z["wau"].alias("wau"), z["mau"].alias("mau"),
        z["new_today"].alias("new_today"), z["new_week"].alias("new_week"), z["new_month"].alias("new_month"),
        growth(z["dau"], z["dau_prev"]).alias("dau_growth"),
        growth(z["wau"], z["wau_prev"]).alias("wau_growth"),
        growth(z["mau"], z["mau_prev"]).alias("mau_growth"))


#: Days of the series that one 64-bit mask answers for: each needs the 29 days before it too.
MASK_DAYS = 34


def active_users_timeseries(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, day with users): DAU, trailing 7/30-day users, new and returning users.

    One pass over the events leaves a row per user with the first day and a bit for each active day, in masks
    of 63 days that overlap by 29. A trailing count is then a test of the 7 or 30 bits up to a day.
    """
    start_date, end_date = as_date(start_date), as_date(end_date)
    days = (end_date - start_date).days + 1
    day = F.date_diff(utc_date("event_timestamp"), F.lit(start_date))
    masks = [F.struct(F.lit(first).alias("first"), F.expr(f"bit_or(if(day BETWEEN {first - 29} AND {first + MASK_DAYS - 1}, "
                                                          f"shiftleft(1L, day - {first - 29}), 0L))").alias("bits"))
             for first in range(0, max(days, 1), MASK_DAYS)]
    per_user = _user_events(events, keys).withColumn("day", day).groupBy("user_id", "user_identifier").agg(
        F.min("day").alias("first_day"), F.array(*masks).alias("masks"))
    active = per_user.select("user_id", "first_day", F.explode("masks").alias("mask")).where("mask.bits != 0").select(
        "user_id", "first_day", "mask.*", F.explode(F.sequence(F.lit(0), F.lit(MASK_DAYS - 1))).alias("at"))

    def within(trailing: int) -> Column:
        """Users with an active day among the last ``trailing`` ones."""
        return F.count_if(F.expr(f"shiftrightunsigned(bits, at + {30 - trailing}) & {(1 << trailing) - 1}L != 0"))

    counts = active.groupBy("user_id", (F.col("first") + F.col("at")).alias("day")).agg(
        within(1).alias("dau"), within(7).alias("wau"), within(30).alias("mau"),
        F.count_if(F.col("first_day") == F.col("first") + F.col("at")).alias("new_users"))
    return counts.where((F.col("dau") > 0) & (F.col("day") < days)).select(
        "user_id", F.date_add(F.lit(start_date), F.col("day")).alias("date"), "dau", "wau", "mau", "new_users",
        F.greatest(F.lit(0).cast("bigint"), F.col("dau") - F.col("new_users")).alias("returning_users"))


def user_retention(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per account over a range: users, new and returning, retention rate, session buckets."""
    rng = in_days("event_timestamp", start_date, end_date)
    per_user = _user_events(events, keys).groupBy("user_id", "user_identifier").agg(
        F.max(rng.cast("int")).alias("active"),
        F.min("event_timestamp").alias("first_seen"),
        F.count_distinct(F.when(rng, F.col("session_id"))).alias("sessions"))
    per_user = per_user.filter(F.col("active") == 1)
    first_in = in_days("first_seen", start_date, end_date)
    per_owner = per_user.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(first_in).alias("new_users"),
        F.avg("sessions").alias("avg_s"),
        F.count_if(F.col("sessions") == 1).alias("single_session_users"),
        F.count_if(F.col("sessions") > 1).alias("multi_session_users"),
        F.count_if(F.col("sessions") >= 10).alias("power_users"))
    out = owners(keys).join(per_owner, "user_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ["total_users", "new_users", "single_session_users", "multi_session_users", "power_users"]}
    total, new = z["total_users"], z["new_users"]
    return out.select(
        "user_id", total.alias("total_users"), new.alias("new_users"),
        F.greatest(F.lit(0).cast("bigint"), total - new).alias("returning_users"),
        F.round((total - new).cast("double") * 100.0 / F.greatest(F.lit(1).cast("bigint"), total), 2)
        .alias("retention_rate"),
        F.round(F.coalesce(F.col("avg_s"), F.lit(0.0)), 2).alias("avg_sessions_per_user"),
        z["single_session_users"].alias("single_session_users"),
        z["multi_session_users"].alias("multi_session_users"),
        z["power_users"].alias("power_users"))


def dimension_column(dimension: str):
    """The column a user breakdown groups by; python_version is grouped to its minor version."""
    if dimension not in USER_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; allowed: {', '.join(USER_DIMENSIONS)}")
    if dimension == "python_version":
        return minor_version("python_version")
    return F.col(dimension)


def unique_users_by_dimension(events: DataFrame, keys: DataFrame, start_date: date, end_date: date,
                              dimension: str) -> DataFrame:
    """Per (account, dimension value): unique users, distinct sessions, sessions per user."""
    dim = dimension_column(dimension)
    ev = _user_events(events.filter(in_days("event_timestamp", start_date, end_date)), keys)
    agg = ev.groupBy("user_id", dim.alias("dimension_value")).agg(
        F.count_distinct("user_identifier").alias("unique_users"),
        F.count_distinct("session_id").alias("total_sessions"))
    return agg.withColumn("sessions_per_user", F.col("total_sessions") / F.col("unique_users"))


def _users_share(by_dim: DataFrame, name: str) -> DataFrame:
    w = Window.partitionBy("user_id")
    return by_dim.select(
        "user_id", F.coalesce(F.col("dimension_value"), F.lit("None")).alias(name),
        "unique_users", "total_sessions",
        pct("unique_users", F.sum("unique_users").over(w)).alias("percentage"),
        F.round("sessions_per_user", 2).alias("avg_sessions_per_user"))


def unique_users_by_os(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, os_type): unique users, sessions, share of the summed user counts."""
    return _users_share(unique_users_by_dimension(events, keys, start_date, end_date, "os_type"), "os_type")


def unique_users_by_python_version(events: DataFrame, keys: DataFrame, start_date: date,
                                   end_date: date) -> DataFrame:
    """Per (account, Python minor version): unique users, sessions, share of the summed user counts."""
    by_dim = unique_users_by_dimension(events, keys, start_date, end_date, "python_version")
    return _users_share(by_dim, "python_version")


def user_cohorts_weekly(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Per account and week of first use: how many of those users come back in each later week."""
    weeks = _user_events(events, keys).filter(F.col("event_timestamp").isNotNull()).select(
        "user_id", "user_identifier", week_start(utc_date("event_timestamp")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id", "user_identifier"))
    active = weeks.withColumn("cohort_week", first).groupBy(
        "user_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # every user of a cohort is active in its first week
    size = F.max("active_users").over(Window.partitionBy("user_id", "cohort_week"))
    return active.select("user_id", "cohort_week", "weeks_since", size.alias("cohort_size"), "active_users",
                         (F.col("active_users") * 100 / size).alias("retention_percent"))


def python_support_impact(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per key and Python version: users whose latest event has it, and those on it or an older one.

    Versions are compared by number however many digits they have: shorter numbers are smaller.
    """
    number = lambda i: F.regexp_replace(F.regexp_extract("python_version", r"^([0-9]+)\.([0-9]+)", i), "^0+(?=.)", "")
    version = F.struct(F.length(number(1)).alias("l1"), number(1).alias("major"),
                       F.length(number(2)).alias("l2"), number(2).alias("minor"))
    ev = events.filter(in_days("event_timestamp", start_date, end_date) & F.col("user_identifier").isNotNull()
                       & F.col("python_version").rlike(r"^[0-9]+\.[0-9]"))
    latest = ev.groupBy("api_key", "user_identifier").agg(
        F.max(F.struct("event_timestamp", version.alias("version"))).alias("latest"))
    users = latest.groupBy("api_key", F.col("latest.version").alias("version")).agg(F.count(F.lit(1)).alias("users"))
    by_key = Window.partitionBy("api_key")
    up_to = by_key.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    behind = F.sum("users").over(up_to)
    return users.select("api_key", F.concat_ws(".", "version.major", "version.minor").alias("python_version"), "users",
                        behind.alias("users_left_behind"), (behind * 100 / F.sum("users").over(by_key)).alias("percent_left_behind"))
