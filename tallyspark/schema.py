"""Table schemas, fixed vocabularies and default parameters.

Schemas are declared, never inferred. Stored timestamps are instants (UTC).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ANALYTICS_EVENTS = _struct(
    ("id", S), ("api_key", S), ("session_id", S), ("installation_id", S),
    ("fingerprint_hash", S), ("user_identifier", S), ("package_name", S),
    ("package_version", S), ("python_version", S), ("python_implementation", S),
    ("os_type", S), ("os_version", S), ("os_release", S), ("architecture", S),
    ("installation_method", S), ("virtual_env", B), ("virtual_env_type", S),
    ("cpu_count", I), ("total_memory_gb", I), ("entry_point", S), ("extra_data", S),
    ("event_timestamp", TS), ("received_at", TS))

INGEST_REQUESTS = _struct(
    ("request_id", L), ("endpoint", S), ("api_key", S), ("received_at", TS), ("body", S))

ACCOUNTS = _struct(
    ("id", L), ("email", S), ("is_verified", B), ("is_active", B), ("is_admin", B),
    ("subscription_tier", S), ("subscription_status", S),
    ("subscription_updated_at", TS), ("created_at", TS), ("updated_at", TS))

API_KEYS = _struct(
    ("id", L), ("package_name", S), ("key", S), ("user_id", L), ("is_active", B),
    ("description", S), ("created_at", TS), ("updated_at", TS))

BADGES = _struct(
    ("id", L), ("api_key_id", L), ("badge_uuid", S), ("is_public", B),
    ("created_at", TS), ("updated_at", TS))

EMAILS = _struct(
    ("id", L), ("user_id", L), ("email_address", S), ("email_type", S), ("subject", S),
    ("sent_at", TS), ("status", S), ("error_message", S), ("email_metadata", S),
    ("created_at", TS), ("updated_at", TS))

EMAIL_SIGNUPS = _struct(("id", L), ("email", S), ("created_at", TS), ("updated_at", TS))

BILLING_WEBHOOKS = _struct(
    ("webhook_id", S), ("event_type", S), ("received_at", TS), ("payload", S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "analytics_events": ANALYTICS_EVENTS,
    "ingest_requests": INGEST_REQUESTS, "ingest_peaks": INGEST_REQUESTS,
    "accounts": ACCOUNTS,
    "api_keys": API_KEYS,
    "badges": BADGES,
    "emails": EMAILS,
    "email_signups": EMAIL_SIGNUPS,
    "billing_webhooks": BILLING_WEBHOOKS,
}

# Stored event columns in table order (the ingest job writes exactly these plus event_date).
EVENT_COLUMNS = [f.name for f in ANALYTICS_EVENTS.fields]

# Operating systems kept as sent; anything else is stored as 'Other'.
KNOWN_OS_TYPES = ["Linux", "Windows", "Darwin", "FreeBSD", "OpenBSD", "Other"]

# The 20 schema fields of a wire event; every other root key is a custom property.
WIRE_FIELDS = [
    "session_id", "package_name", "package_version", "python_version",
    "os_type", "event_timestamp", "installation_id", "fingerprint_hash",
    "user_identifier", "python_implementation", "os_version", "os_release",
    "architecture", "installation_method", "virtual_env", "virtual_env_type",
    "cpu_count", "total_memory_gb", "entry_point", "extra_data",
]
REQUIRED_WIRE_FIELDS = WIRE_FIELDS[:6]

# Length bounds (min, max characters) of wire string fields.
WIRE_LENGTHS = {
    "package_name": (1, 100), "package_version": (1, 50),
    "fingerprint_hash": (0, 64), "user_identifier": (0, 100),
    "python_implementation": (0, 50), "os_version": (0, 100), "os_release": (0, 100),
    "architecture": (0, 20), "installation_method": (0, 50),
    "virtual_env_type": (0, 50), "entry_point": (0, 200),
}
WIRE_INT_FIELDS = {"cpu_count": (1, 1000), "total_memory_gb": (1, 1000)}

# Custom property limits.
MAX_CUSTOM_PROPERTIES = 50
PROPERTY_NAME_PATTERN = r"^[A-Za-z0-9_]{1,64}\z"
MAX_PROPERTIES_CHARS = 10 * 1024
MAX_PROPERTIES_DEPTH = 5

MAX_BATCH_EVENTS = 100
API_KEY_PREFIX = "ak_"

# Hourly request quota per key by plan, and the window length in seconds.
HOURLY_LIMIT_FREE = 100
HOURLY_LIMIT_PAID = 1000
QUOTA_WINDOW_SECONDS = 3600

# Environment dimensions a user breakdown may be grouped by.
USER_DIMENSIONS = [
    "os_type", "python_version", "architecture", "os_release",
    "python_implementation", "virtual_env_type", "installation_method",
]
ROLLUP_DIMENSIONS = ["python_version", "os_type", "package_version"]

# Plan limits by subscription tier: max_api_keys, max_events_per_month,
# max_packages, data_retention_days (-1 = unlimited). Other tiers get zeros.
PLAN_LIMITS = {
    "free": (1, 3000, 1, 7),
    "starter": (1, 10000, 1, -1),
    "pro": (10, 100000, 10, -1),
}
# Package registration limit by tier for accounts with an active subscription
# (-1 = unlimited); any other tier or status gets 0.
PACKAGE_LIMITS = {"free": 1, "starter": 1, "pro": -1, "enterprise": -1}

# Billing product ids of the two paid plans.
STARTER_PRODUCT_IDS = ["5b0e2c1a-7d41-4f6e-9a83-1c2d3e4f5a61", "5b0e2c1a-7d41-4f6e-9a83-1c2d3e4f5a62"]
PRO_PRODUCT_IDS = ["9e7d6c5b-4a39-4281-8f7e-6d5c4b3a2f11", "9e7d6c5b-4a39-4281-8f7e-6d5c4b3a2f12"]

FREE_PLAN_RETENTION_DAYS = 7
WELCOME_DELAY_HOURS = 48
EMAIL_TYPES = ["verification", "welcome", "password_reset"]

# Default parameters: the reporting instant and the 30-day reporting window.
DEFAULT_AS_OF = datetime(2025, 6, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_START_DATE = date(2025, 5, 2)
DEFAULT_END_DATE = date(2025, 6, 1)
