"""Tenant scoping: which events belong to which account.

An event belongs to account U when its api_key equals the ``key`` of an
api_keys row whose user_id is U (active or not). Events of keys without a row
belong to nobody. The key table is a dimension joined by equality; Spark
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join (with adaptive skew splitting) when it is not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exprs import in_days


def key_owners(keys: DataFrame) -> DataFrame:
    """(api_key, key_id, user_id, key_package) for every key row."""
    return keys.select(
        F.col("key").alias("api_key"), F.col("id").alias("key_id"),
        "user_id", F.col("package_name").alias("key_package"))


def owners(keys: DataFrame) -> DataFrame:
    """Every account id that owns at least one key."""
    return keys.select("user_id").distinct()


def owned_events(events: DataFrame, keys: DataFrame, with_key: bool = False) -> DataFrame:
    """Events tagged with their owner's user_id (and key columns when asked)."""
    cols = ["api_key", "user_id"] + (["key_id", "key_package"] if with_key else [])
    return events.join(key_owners(keys).select(*cols), "api_key", "inner")


def scope_events(events: DataFrame, keys: DataFrame, user_id: int | DataFrame,
                 package_name: str | None = None, start_date: date | None = None,
                 end_date: date | None = None) -> DataFrame:
    """One account's events, optionally one package and a range of UTC days.

    ``user_id`` may be a one-column DataFrame of account ids (a semi-join), so the
    scope can be chosen by a Spark query rather than a value on the driver.
    """
    k = keys
    if isinstance(user_id, DataFrame):
        k = k.join(user_id.select("user_id"), "user_id", "left_semi")
    else:
        k = k.filter(F.col("user_id") == F.lit(user_id))
    if package_name is not None:
        k = k.filter(F.col("package_name") == F.lit(package_name))
    scoped = events.join(k.select(F.col("key").alias("api_key")), "api_key", "left_semi")
    if start_date is not None or end_date is not None:
        scoped = scoped.filter(in_days("event_timestamp", start_date, end_date))
    return scoped
