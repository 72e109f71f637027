"""Daily rollups per key (and per key and dimension), and mergeable distinct-user sketches.

Rollups are refreshed incrementally: the dates touched by rows received after
the last refresh are found from ``received_at``, only those dates are
recomputed from the events, and they replace the same dates in the rollup
table. Distinct counts are per day, so a day's row depends only on that day's
events and a refresh equals a full recomputation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exprs import as_date, minor_version, utc_date, utc_instant
from tallyspark.schema import ROLLUP_DIMENSIONS

# log2 of the number of HyperLogLog buckets: 2^12 buckets, about 1.6% standard error.
SKETCH_LG_K = 12


def dimension_value(dimension: str):
    if dimension not in ROLLUP_DIMENSIONS:
        raise ValueError(f"unknown rollup dimension {dimension!r}; allowed: {', '.join(ROLLUP_DIMENSIONS)}")
    return minor_version("python_version") if dimension == "python_version" else F.col(dimension)


def touched_dates(events: DataFrame, received_after: datetime | None) -> DataFrame:
    """UTC event dates of rows received after the given instant (all dates when None)."""
    ev = events if received_after is None else events.filter(F.col("received_at") > F.lit(utc_instant(received_after)))
    return ev.select(utc_date("event_timestamp").alias("date")).distinct()


def daily_package_rollup(events: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per (api_key, package_name, date): events, distinct sessions, distinct non-null users."""
    ev = events.withColumn("date", utc_date("event_timestamp"))
    if dates is not None:
        ev = ev.join(dates, "date", "left_semi")
    return ev.groupBy("api_key", "package_name", "date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count_distinct("user_identifier").alias("unique_users"))


def dimension_daily_rollup(events: DataFrame, dimension: str, dates: DataFrame | None = None) -> DataFrame:
    """Per (api_key, package_name, dimension value, date): events, sessions, users."""
    ev = events.withColumn("date", utc_date("event_timestamp")).withColumn("dimension_value", dimension_value(dimension))
    if dates is not None:
        ev = ev.join(dates, "date", "left_semi")
    return ev.groupBy("api_key", "package_name", "dimension_value", "date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count_distinct("user_identifier").alias("unique_users"))


def daily_user_sketches(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (api_key, date): a HyperLogLog sketch of the non-null user identifiers."""
    return events.groupBy("api_key", utc_date("event_timestamp").alias("date")).agg(
        F.hll_sketch_agg("user_identifier", lg_k).alias("users_sketch"))


def approx_unique_users(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimated distinct users per api_key over a range of days, merging the stored daily sketches."""
    rng = sketches.filter(F.col("date").between(F.lit(as_date(start_date)), F.lit(as_date(end_date))))
    merged = rng.groupBy("api_key").agg(F.hll_union_agg("users_sketch", True).alias("s"))
    return merged.select("api_key", F.hll_sketch_estimate("s").alias("approx_unique_users"))


def approx_unique_users_by_package(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null users per package name over all keys and time."""
    agg = events.groupBy("package_name").agg(F.hll_sketch_agg("user_identifier", lg_k).alias("s"))
    return agg.select("package_name", F.hll_sketch_estimate("s").alias("approx_unique_users"))


def daily_user_summaries(events: DataFrame, dates: DataFrame | None = None, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (api_key, date): a theta sketch of the non-null user identifiers.

    Unlike HyperLogLog, theta sketches can be intersected. Up to 2^lg_k users all counts are exact.
    """
    ev = events.filter(F.col("user_identifier").isNotNull()).withColumn("date", utc_date("event_timestamp"))
    if dates is not None:
        ev = ev.join(dates, "date", "left_semi")
    # a sketch takes no empty texts, but their hashes
    return ev.groupBy("api_key", "date").agg(F.theta_sketch_agg(F.xxhash64("user_identifier"), lg_k).alias("users"))


def returning_users_between(summaries: DataFrame, keys: DataFrame, first: tuple[date, date], second: tuple[date, date],
                            lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per owner: users of each of two periods (first and last UTC day) and those of both, from daily summaries."""
    in_first, in_second = (F.col("date").between(*(F.lit(as_date(d)) for d in period)) for period in (first, second))
    owned = summaries.filter(in_first | in_second).join(keys.select(F.col("key").alias("api_key"), "user_id"), "api_key")

    def users(during: Column) -> Column:
        return F.theta_union_agg(F.when(during, F.col("users")), lg_k)

    merged = owned.groupBy("user_id").agg(users(in_first).alias("a"), users(in_second).alias("b"))
    counts = merged.select("user_id", F.theta_sketch_estimate("a").alias("first_users"),
                           F.theta_sketch_estimate("b").alias("second_users"),
                           F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning_users"))
    return keys.select("user_id").distinct().join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]])
