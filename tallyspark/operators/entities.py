"""Back-office reports over accounts, keys, badges, e-mails and sign-ups.

Headline rows that combine several tables are built by stacking one-row
aggregates with ``unionByName`` and folding them, so no join (and no cross
join) is needed to put them side by side. Newest-first listings use
``orderBy().limit()`` (a distributed top-k) and number the few kept rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import as_date, in_instants, mask_key, utc_date, utc_instant
from tallyspark.schema import EMAIL_TYPES, WELCOME_DELAY_HOURS


def _since(c: str, instant: datetime) -> Column:
    return F.col(c) >= F.lit(utc_instant(instant))


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into a single row."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    cols = [c for f in one_row_frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The k first rows by ``order`` with their rank (1-based)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- admin counts

def admin_user_stats(accounts: DataFrame) -> DataFrame:
    a, v = F.col("is_active"), F.col("is_verified")
    return accounts.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(a & v).alias("active_verified"),
        F.count_if(v).alias("verified"),
        F.count_if(F.col("is_admin")).alias("admins"))


def admin_key_stats(keys: DataFrame, as_of: datetime) -> DataFrame:
    now = utc_instant(as_of)
    return keys.agg(
        F.count(F.lit(1)).alias("total_keys"),
        F.count_distinct("package_name").alias("distinct_packages"),
        F.count_if(_since("created_at", now - timedelta(days=30))).alias("created_30d"),
        F.count_if(_since("created_at", now - timedelta(days=7))).alias("created_7d"))


def admin_event_stats(events: DataFrame, as_of: datetime) -> DataFrame:
    """Event counts by arrival time (received_at)."""
    now = utc_instant(as_of)
    midnight = utc_instant(as_date(now))
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_since("received_at", midnight)).alias("events_today"),
        F.count_if(_since("received_at", now - timedelta(days=7))).alias("events_7d"),
        F.count_if(_since("received_at", now - timedelta(days=30))).alias("events_30d"),
        F.count_distinct("package_name").alias("distinct_packages"),
        F.lit(0).cast("bigint").alias("processed"), F.lit(0).cast("bigint").alias("pending"))


def admin_overview(accounts: DataFrame, keys: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    week_ago = utc_instant(as_of) - timedelta(days=7)
    users = accounts.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active") & F.col("is_verified")).alias("active_verified_users"),
        F.count_if(_since("created_at", week_ago)).alias("new_users_7d"))
    key_row = keys.agg(
        F.count(F.lit(1)).alias("total_api_keys"),
        F.count_distinct("package_name").alias("distinct_packages"),
        F.count_if(_since("created_at", week_ago)).alias("new_keys_7d"))
    ev = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_since("received_at", week_ago)).alias("new_events_7d"))
    row = side_by_side(users, key_row, ev)
    return row.select("total_users", "active_verified_users", "total_api_keys", "distinct_packages",
                      "total_events", "new_users_7d", "new_keys_7d", "new_events_7d")


# ---------------------------------------------------------------- keys per account

def user_key_stats(keys: DataFrame) -> DataFrame:
    return keys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_keys"),
        F.count_if(F.col("is_active")).alias("active_keys"),
        F.count_if(~F.col("is_active")).alias("inactive_keys"),
        F.count_distinct("package_name").alias("distinct_packages"))


def key_counts(keys: DataFrame) -> DataFrame:
    return keys.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_keys"),
                                       F.count_distinct("package_name").alias("n_packages"))


def user_key_counts(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Every account with its number of keys, newest accounts first."""
    out = accounts.select(F.col("id").alias("user_id"), "email", "created_at") \
        .join(key_counts(keys), "user_id", "left")
    return out.select("user_id", "email", "created_at",
                      F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("key_count")) \
        .orderBy(F.col("created_at").desc(), F.col("user_id").asc())


def active_user_package_counts(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Active accounts with their number of keys (0 included)."""
    out = accounts.filter(F.col("is_active")).select(F.col("id").alias("user_id"), "email") \
        .join(key_counts(keys), "user_id", "left")
    return out.select("user_id", "email", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("package_count"))


def package_sync_metering(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """One metering record per active account: {"packagesCount": n} for the billing provider."""
    counts = active_user_package_counts(accounts, keys)
    return counts.select(
        "user_id", F.lit("packages").alias("name"),
        F.col("user_id").cast("string").alias("external_customer_id"),
        F.to_json(F.struct(F.col("package_count").alias("packagesCount"))).alias("metadata"),
        F.col("package_count").alias("packages_count"))


def user_segments(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    holders = keys.filter(F.col("is_active")).select("user_id").distinct() \
        .withColumn("has_active_key", F.lit(True))
    out = accounts.select(F.col("id").alias("user_id"), "is_active", "is_verified", "is_admin",
                          "subscription_status").join(holders, "user_id", "left")
    return out.select(
        "user_id", "is_active", "is_verified", "is_admin",
        F.coalesce(F.col("subscription_status") == F.lit("active"), F.lit(False)).alias("active_subscription"),
        F.coalesce("has_active_key", F.lit(False)).alias("has_active_key"))


# ---------------------------------------------------------------- listings

def recent_users(accounts: DataFrame, k: int = 5) -> DataFrame:
    top = ranked_top(accounts.select(F.col("id").alias("user_id"), "email", "created_at"),
                     [F.col("created_at").desc(), F.col("user_id").desc()], k)
    return top.select("rank", "user_id", "email", "created_at")


def recent_api_keys(keys: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    top = ranked_top(keys.select(F.col("id").alias("key_id"), "package_name", "user_id", "created_at"),
                     [F.col("created_at").desc(), F.col("key_id").desc()], k)
    owners = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("owner_email"))
    return top.join(owners, "user_id", "left").select("rank", "key_id", "package_name", "owner_email",
                                                      "created_at")


def recent_events(events: DataFrame, k: int = 100) -> DataFrame:
    top = ranked_top(events.select("id", "api_key", "package_name", "event_timestamp", "received_at"),
                     [F.col("received_at").desc(), F.col("id").desc()], k)
    return top.select("rank", "id", "api_key", "package_name", "event_timestamp", "received_at")


def keys_with_owner(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("owner_email"),
                             F.col("subscription_tier").alias("owner_tier"))
    out = keys.join(owners, "user_id", "left")
    return out.select(F.col("id").alias("key_id"), "package_name", mask_key("key").alias("key_masked"),
                      "is_active", "user_id", "owner_email", "owner_tier")


def keys_with_badge(keys: DataFrame, badges: DataFrame) -> DataFrame:
    b = badges.select(F.col("api_key_id").alias("key_id"), "badge_uuid", "is_public")
    return keys.select(F.col("id").alias("key_id"), "package_name").join(b, "key_id", "left")


def recent_registrations(accounts: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    since = utc_instant(as_of) - timedelta(days=days)
    return accounts.filter(_since("created_at", since)) \
        .select(F.col("id").alias("user_id"), "email", "created_at") \
        .orderBy(F.col("created_at").desc(), F.col("user_id").asc())


def list_page(df: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of a table ordered by its first column; row_number counts from offset + 1."""
    first = df.columns[0]
    page = df.orderBy(F.col(first).asc()).offset(offset).limit(limit)
    rn = (F.row_number().over(Window.orderBy(F.col(first).asc())) + F.lit(offset)).cast("bigint")
    return page.select(rn.alias("row_number"), *df.columns)


# ---------------------------------------------------------------- e-mail log

def key_has_email_type(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """Per (account, e-mail type): was such a mail ever recorded, was one sent."""
    seen = emails.filter(F.col("user_id").isNotNull()).groupBy("user_id", "email_type").agg(
        F.lit(True).alias("has_any"), F.max(F.col("status") == F.lit("sent")).alias("has_sent"))
    grid = accounts.select(F.col("id").alias("user_id"),
                           F.explode(F.array(*[F.lit(t) for t in EMAIL_TYPES])).alias("email_type"))
    out = grid.join(seen, ["user_id", "email_type"], "left")
    return out.select("user_id", "email_type", F.coalesce("has_any", F.lit(False)).alias("has_any"),
                      F.coalesce("has_sent", F.lit(False)).alias("has_sent"))


def _newest_mail(partition: list[str]):
    return Window.partitionBy(*partition).orderBy(F.col("sent_at").desc_nulls_last(), F.col("id").desc())


def emails_by_user(emails: DataFrame, k: int = 50) -> DataFrame:
    ranked = emails.filter(F.col("user_id").isNotNull()).withColumn(
        "rank", F.row_number().over(_newest_mail(["user_id"])).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("user_id", "rank", "id", "email_type", "status", "sent_at")


def emails_by_type(emails: DataFrame, k: int = 100) -> DataFrame:
    ranked = emails.withColumn("rank", F.row_number().over(_newest_mail(["email_type", "status"])).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("email_type", "status", "rank", "id", "user_id", "sent_at")


def failed_emails(emails: DataFrame, k: int = 100) -> DataFrame:
    failed = emails.filter(F.col("status") == F.lit("failed")) \
        .select("id", "email_address", "email_type", "error_message", "sent_at")
    top = ranked_top(failed, [F.col("sent_at").desc_nulls_last(), F.col("id").desc()], k)
    return top.select("rank", "id", "email_address", "email_type", "error_message", "sent_at")


def welcome_eligible_users(accounts: DataFrame, emails: DataFrame, as_of: datetime,
                           delay_hours: int = WELCOME_DELAY_HOURS) -> DataFrame:
    """Verified, active accounts older than the delay with no successfully sent welcome mail."""
    cutoff = utc_instant(as_of) - timedelta(hours=delay_hours)
    welcomed = emails.filter((F.col("email_type") == "welcome") & (F.col("status") == "sent")
                             & F.col("user_id").isNotNull()).select("user_id")
    eligible = accounts.filter(F.col("is_verified") & F.col("is_active")
                               & (F.col("created_at") <= F.lit(cutoff)))
    return eligible.select(F.col("id").alias("user_id"), "email", "created_at") \
        .join(welcomed, "user_id", "left_anti")


# ---------------------------------------------------------------- sign-ups

def _signup_cols(df: DataFrame) -> DataFrame:
    return df.select("id", "email", "created_at")


def latest_signups(signups: DataFrame, n: int = 10) -> DataFrame:
    top = ranked_top(_signup_cols(signups), [F.col("created_at").desc(), F.col("id").desc()], n)
    return top.select("rank", "id", "email", "created_at")


def recent_signups(signups: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    since = utc_instant(as_of) - timedelta(days=days)
    return _signup_cols(signups.filter(_since("created_at", since))) \
        .orderBy(F.col("created_at").desc(), F.col("id").desc())


def signups_in_range(signups: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return _signup_cols(signups.filter(in_instants("created_at", start, end))) \
        .orderBy(F.col("created_at").desc(), F.col("id").desc())


def signup_search(signups: DataFrame, pattern: str) -> DataFrame:
    """E-mails containing ``pattern``; '%' and '_' in it act as LIKE wildcards."""
    return _signup_cols(signups.filter(F.col("email").like(f"%{pattern}%"))) \
        .orderBy(F.col("created_at").desc(), F.col("id").desc())


def signups_daily(signups: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    since = utc_instant(as_of) - timedelta(days=days)
    return signups.filter(_since("created_at", since)).groupBy(utc_date("created_at").alias("date")) \
        .agg(F.count(F.lit(1)).alias("signups"))


def signup_stats(signups: DataFrame, as_of: datetime) -> DataFrame:
    now = utc_instant(as_of)
    return signups.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_since("created_at", utc_instant(as_date(now)))).alias("today"),
        F.count_if(_since("created_at", now - timedelta(days=7))).alias("last_7_days"),
        F.count_if(_since("created_at", now - timedelta(days=30))).alias("last_30_days"))


def signups_on_date(signups: DataFrame, day: date) -> DataFrame:
    return signups.agg(F.count_if(utc_date("created_at") == F.lit(as_date(day))).alias("signups"))
