"""Runnable reports: each takes (spark, table_dir, **parameters) and returns a DataFrame.

``table_dir`` holds one Parquet table per name (analytics_events.parquet, ...).
Parameters default to the standard reporting window: the 30 UTC days ending on
the as_of date.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.exprs import as_date
from tallyspark.operators import (
    billing, custom_events, dashboard, entities, events as event_ops, retention, usage, users)
from tallyspark.operators.scope import scope_events as scope_op
from tallyspark.schema import DEFAULT_AS_OF, DEFAULT_END_DATE, DEFAULT_START_DATE
from tallyspark.sources import Tables

AS_OF = DEFAULT_AS_OF
START = DEFAULT_START_DATE
END = DEFAULT_END_DATE
# Custom event names a report is asked about when none are given; one name is
# expected to be unseen so its series shows as zeros.
DEFAULT_EVENT_TYPES = ["user_login", "feature_used", "export_csv", "plugin.loaded", "User_Login", "never_sent", "user_login"]
DEFAULT_EVENT_TYPE = "user_login"


def _t(spark: SparkSession, table_dir: str) -> Tables:
    return Tables(spark, table_dir)


# ---------------------------------------------------------------- per-key primitives

def key_stats(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    return usage.key_stats(_t(spark, table_dir).analytics_events, start_date, end_date)


def python_version_events(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    return usage.python_version_events(_t(spark, table_dir).analytics_events, start_date, end_date)


def os_events(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    return usage.os_events(_t(spark, table_dir).analytics_events, start_date, end_date)


def package_version_events(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    return usage.package_version_events(_t(spark, table_dir).analytics_events, start_date, end_date)


def unique_python_versions(spark, table_dir, start_date=START) -> DataFrame:
    return usage.unique_python_versions(_t(spark, table_dir).analytics_events, start_date)


def unique_os(spark, table_dir, start_date=START) -> DataFrame:
    return usage.unique_os(_t(spark, table_dir).analytics_events, start_date)


def sample_events(spark, table_dir, k=5) -> DataFrame:
    return event_ops.sample_events(_t(spark, table_dir).analytics_events, k)


def _first_key(t: Tables) -> DataFrame:
    """The api_key of the lowest key id, chosen by Spark (no driver round trip)."""
    return t.api_keys.orderBy("id").limit(1).select(F.col("key").alias("api_key"))


def events_by_key(spark, table_dir, api_key: str | None = None, limit: int | None = None) -> DataFrame:
    t = _t(spark, table_dir)
    return event_ops.events_by_key(t.analytics_events, api_key if api_key is not None else _first_key(t), limit)


def public_badge_counts(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return event_ops.public_badge_counts(t.badges, t.api_keys, t.analytics_events)


def resolve_user_identity(spark, table_dir) -> DataFrame:
    return event_ops.resolve_user_identity(_t(spark, table_dir).analytics_events)


# ---------------------------------------------------------------- per-account counts

def scope_events(spark, table_dir, user_id: int | None = None, package_name: str | None = None,
                 start_date: date | None = None, end_date: date | None = None) -> DataFrame:
    """One account's events; without ``user_id`` the owner of the lowest key id."""
    t = _t(spark, table_dir)
    owner = user_id if user_id is not None else t.api_keys.orderBy("id").limit(1).select("user_id")
    ev = scope_op(t.analytics_events, t.api_keys, owner, package_name, start_date, end_date)
    first = ["id", "api_key", "package_name", "event_timestamp"]
    return ev.select(*first, *[c for c in ev.columns if c not in first])


def daily_events(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.daily_events(t.analytics_events, t.api_keys, start_date, end_date)


def total_events(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.total_events(t.analytics_events, t.api_keys)


def events_in_range(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.events_in_range(t.analytics_events, t.api_keys, start_date, end_date)


def unique_users(spark, table_dir, start_date=None, end_date=None) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.unique_users(t.analytics_events, t.api_keys, start_date, end_date)


def active_users(spark, table_dir, period_start: datetime | None = None,
                 period_end: datetime | None = None) -> DataFrame:
    t = _t(spark, table_dir)
    end = period_end or AS_OF
    start = period_start or end - timedelta(days=7)
    return usage.active_users(t.analytics_events, t.api_keys, start, end)


def new_users(spark, table_dir, period_start: datetime | None = None,
              period_end: datetime | None = None) -> DataFrame:
    t = _t(spark, table_dir)
    end = period_end or AS_OF
    start = period_start or end - timedelta(days=30)
    return usage.new_users(t.analytics_events, t.api_keys, start, end)


def daily_active_users(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.daily_active_users(t.analytics_events, t.api_keys, start_date, end_date)


def user_session_buckets(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return usage.user_session_buckets(t.analytics_events, t.api_keys, start_date, end_date)


# ---------------------------------------------------------------- dashboard

def package_overview(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.package_overview(t.analytics_events, t.api_keys, as_of)


def dashboard_totals(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.dashboard_totals(dashboard.package_overview(t.analytics_events, t.api_keys, as_of), t.api_keys)


def timeseries_day(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.timeseries(t.analytics_events, t.api_keys, start_date, end_date, "day")


def timeseries_week(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.timeseries(t.analytics_events, t.api_keys, start_date, end_date, "week")


def timeseries_month(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.timeseries(t.analytics_events, t.api_keys, start_date, end_date, "month")


def timeseries_by_package(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.timeseries_by_package(t.analytics_events, t.api_keys, start_date, end_date)


def python_version_distribution(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.python_version_distribution(t.analytics_events, t.api_keys, start_date, end_date)


def os_distribution(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.os_distribution(t.analytics_events, t.api_keys, start_date, end_date)


def package_version_adoption(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.package_version_adoption(t.analytics_events, t.api_keys, start_date, end_date)


def analytics_summary(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return dashboard.analytics_summary(t.analytics_events, t.api_keys, as_of)


# ---------------------------------------------------------------- users

def unique_users_overview(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return users.unique_users_overview(t.analytics_events, t.api_keys, as_of)


def active_users_timeseries(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return users.active_users_timeseries(t.analytics_events, t.api_keys, start_date, end_date)


def user_retention(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return users.user_retention(t.analytics_events, t.api_keys, start_date, end_date)


def unique_users_by_dimension(spark, table_dir, start_date=START, end_date=END,
                              dimension: str = "os_type") -> DataFrame:
    t = _t(spark, table_dir)
    return users.unique_users_by_dimension(t.analytics_events, t.api_keys, start_date, end_date, dimension)


def unique_users_by_os(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return users.unique_users_by_os(t.analytics_events, t.api_keys, start_date, end_date)


def unique_users_by_python_version(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return users.unique_users_by_python_version(t.analytics_events, t.api_keys, start_date, end_date)


# ---------------------------------------------------------------- custom events

def custom_event_counts(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    return custom_events.custom_event_counts(_t(spark, table_dir).analytics_events, start_date, end_date)


def custom_event_types(spark, table_dir, start_date=START, end_date=END) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_event_types(t.analytics_events, t.api_keys, start_date, end_date)


def custom_event_daily(spark, table_dir, start_date=START, end_date=END, event_types=None) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_event_daily(t.analytics_events, t.api_keys, start_date, end_date,
                                            event_types or DEFAULT_EVENT_TYPES)


def _custom_series(spark, table_dir, start_date, end_date, event_types, granularity) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_event_timeseries(t.analytics_events, t.api_keys, start_date, end_date,
                                                 event_types or DEFAULT_EVENT_TYPES, granularity)


def custom_event_timeseries_day(spark, table_dir, start_date=START, end_date=END, event_types=None):
    return _custom_series(spark, table_dir, start_date, end_date, event_types, "day")


def custom_event_timeseries_week(spark, table_dir, start_date=START, end_date=END, event_types=None):
    return _custom_series(spark, table_dir, start_date, end_date, event_types, "week")


def custom_event_timeseries_month(spark, table_dir, start_date=START, end_date=END, event_types=None):
    return _custom_series(spark, table_dir, start_date, end_date, event_types, "month")


def custom_event_details(spark, table_dir, start_date=START, end_date=END,
                         event_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_event_details(t.analytics_events, t.api_keys, start_date, end_date, event_type)


def custom_event_samples(spark, table_dir, k: int = 10) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_event_samples(t.analytics_events, t.api_keys, k)


# ---------------------------------------------------------------- back office

def admin_overview(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.admin_overview(t.accounts, t.api_keys, t.analytics_events, as_of)


def admin_user_stats(spark, table_dir) -> DataFrame:
    return entities.admin_user_stats(_t(spark, table_dir).accounts)


def admin_key_stats(spark, table_dir, as_of=AS_OF) -> DataFrame:
    return entities.admin_key_stats(_t(spark, table_dir).api_keys, as_of)


def admin_event_stats(spark, table_dir, as_of=AS_OF) -> DataFrame:
    return entities.admin_event_stats(_t(spark, table_dir).analytics_events, as_of)


def user_key_stats(spark, table_dir) -> DataFrame:
    return entities.user_key_stats(_t(spark, table_dir).api_keys)


def user_key_counts(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.user_key_counts(t.accounts, t.api_keys)


def active_user_package_counts(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.active_user_package_counts(t.accounts, t.api_keys)


def user_segments(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.user_segments(t.accounts, t.api_keys)


def recent_users(spark, table_dir, k: int = 5) -> DataFrame:
    return entities.recent_users(_t(spark, table_dir).accounts, k)


def recent_api_keys(spark, table_dir, k: int = 5) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.recent_api_keys(t.api_keys, t.accounts, k)


def recent_events(spark, table_dir, k: int = 100) -> DataFrame:
    return entities.recent_events(_t(spark, table_dir).analytics_events, k)


def keys_with_owner(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.keys_with_owner(t.api_keys, t.accounts)


def keys_with_badge(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.keys_with_badge(t.api_keys, t.badges)


def recent_registrations(spark, table_dir, as_of=AS_OF, days: int = 7) -> DataFrame:
    return entities.recent_registrations(_t(spark, table_dir).accounts, as_of, days)


def list_page(spark, table_dir, table: str = "accounts", offset: int = 0, limit: int = 100) -> DataFrame:
    allowed = ["accounts", "api_keys", "badges", "emails", "email_signups"]
    if table not in allowed:
        raise ValueError(f"list_page serves {', '.join(allowed)}; got {table!r}")
    return entities.list_page(getattr(_t(spark, table_dir), table), offset, limit)


def key_has_email_type(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.key_has_email_type(t.accounts, t.emails)


def emails_by_user(spark, table_dir, k: int = 50) -> DataFrame:
    return entities.emails_by_user(_t(spark, table_dir).emails, k)


def emails_by_type(spark, table_dir, k: int = 100) -> DataFrame:
    return entities.emails_by_type(_t(spark, table_dir).emails, k)


def failed_emails(spark, table_dir, k: int = 100) -> DataFrame:
    return entities.failed_emails(_t(spark, table_dir).emails, k)


def welcome_eligible_users(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.welcome_eligible_users(t.accounts, t.emails, as_of)


def latest_signups(spark, table_dir, n: int = 10) -> DataFrame:
    return entities.latest_signups(_t(spark, table_dir).email_signups, n)


def recent_signups(spark, table_dir, as_of=AS_OF, days: int = 7) -> DataFrame:
    return entities.recent_signups(_t(spark, table_dir).email_signups, as_of, days)


def signups_in_range(spark, table_dir, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    end = end or AS_OF
    start = start or end - timedelta(days=30)
    return entities.signups_in_range(_t(spark, table_dir).email_signups, start, end)


def signup_search(spark, table_dir, pattern: str = "0_0%@") -> DataFrame:
    return entities.signup_search(_t(spark, table_dir).email_signups, pattern)


def signups_daily(spark, table_dir, as_of=AS_OF, days: int = 30) -> DataFrame:
    return entities.signups_daily(_t(spark, table_dir).email_signups, as_of, days)


def signup_stats(spark, table_dir, as_of=AS_OF) -> DataFrame:
    return entities.signup_stats(_t(spark, table_dir).email_signups, as_of)


def signups_on_date(spark, table_dir, day: date | None = None) -> DataFrame:
    return entities.signups_on_date(_t(spark, table_dir).email_signups, day or as_date(AS_OF) - timedelta(days=1))


# ---------------------------------------------------------------- plans and billing

def plan_limits(spark, table_dir) -> DataFrame:
    return billing.plan_limits(_t(spark, table_dir).accounts)


def plan_usage(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return billing.plan_usage(t.accounts, t.api_keys)


def package_quota(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return billing.package_quota(t.accounts, t.api_keys)


def subscription_flags(spark, table_dir) -> DataFrame:
    return billing.subscription_flags(_t(spark, table_dir).accounts)


def subscription_state(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return billing.subscription_state(t.billing_webhooks, t.accounts)


def package_sync_metering(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return entities.package_sync_metering(t.accounts, t.api_keys)


# ---------------------------------------------------------------- retention

def free_plan_keys(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return retention.free_plan_keys(t.api_keys, t.accounts)


def free_plan_event_stats(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return retention.free_plan_event_stats(t.analytics_events, t.api_keys, t.accounts, as_of)


def retention_cleanup_report(spark, table_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, table_dir)
    return retention.retention_cleanup_report(t.analytics_events, t.api_keys, t.accounts, as_of)


# ---------------------------------------------------------------- allowances, expiry and names to mend

def retention_forecast(spark, table_dir, next_run: datetime = AS_OF + timedelta(hours=3)) -> DataFrame:
    t = _t(spark, table_dir)
    return retention.retention_forecast(t.analytics_events, t.api_keys, t.accounts, next_run)


def monthly_event_usage(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return billing.monthly_event_usage(t.analytics_events, t.api_keys, t.accounts)


def unchartable_event_types(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.unchartable_event_types(t.analytics_events, t.api_keys)


# ---------------------------------------------------------------- take-up of versions and features

def user_cohorts_weekly(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return users.user_cohorts_weekly(t.analytics_events, t.api_keys)


def version_changes(spark, table_dir) -> DataFrame:
    return event_ops.version_changes(_t(spark, table_dir).analytics_events)


def custom_property_values(spark, table_dir) -> DataFrame:
    t = _t(spark, table_dir)
    return custom_events.custom_property_values(t.analytics_events, t.api_keys)


def python_support_impact(spark, table_dir, start_date=DEFAULT_START_DATE, end_date=DEFAULT_END_DATE) -> DataFrame:
    return users.python_support_impact(_t(spark, table_dir).analytics_events, start_date, end_date)
