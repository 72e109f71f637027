"""Jobs that write tables: ingest, retention purge, rollup refresh, sketches, billing sync.

Every job writes under an output folder it is given (or a fresh run folder in
the session's shared work folder) and is safe to re-run:
  * ingest appends only events whose id is not stored yet (ids are derived
    from request id and position, so a re-run produces the same ids);
  * the retention purge rewrites only the partitions holding expired rows
    (dynamic partition overwrite from a staged copy), and no other run's;
  * rollup refreshes replace the dates of newly arrived events, recomputed from all of theirs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tallyspark.operators import billing, entities, events as event_ops, ingest as ingest_ops, quota as quota_ops, retention, rollups
from tallyspark.schema import DEFAULT_AS_OF, DEFAULT_END_DATE, DEFAULT_START_DATE, QUOTA_WINDOW_SECONDS
from tallyspark.session import new_run_dir
from tallyspark.sources import Tables


#: Stored events lie by day and, within a day, by the run that appended them. A purge thus replaces only
#: what it has read, while further runs append.
EVENT_PARTITIONS = ["event_date", "arrival"]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _dynamic_overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


# ---------------------------------------------------------------- ingest

def run_ingest(spark: SparkSession, requests: DataFrame, keys: DataFrame, accounts: DataFrame,
               out_dir: str) -> dict[str, str]:
    """Ingest a batch of raw requests into ``out_dir``.

    Writes ``events`` (by day and run, appended without duplicates; see ``read_events``),
    ``reports`` (one row per request, appended once), ``quota`` decisions and
    ``quarantine`` (all that was refused, with reasons). Quota windows that earlier
    runs opened are continued, so runs should follow the order of arrival.
    """
    paths = {n: os.path.join(out_dir, n) for n in ["events", "reports", "quota", "quarantine"]}
    # Stage distinct requests with their checks once; every output below reads the staged copy.
    staged = os.path.join(out_dir, "_staging", "checked_requests")
    ingest_ops.checked_requests(ingest_ops.distinct_requests(requests), keys, accounts, keep_body=True) \
        .write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    arrived = checked.agg(F.min("received_at"), F.max("received_at")).first()
    earlier = read_if_exists(spark, paths["quota"])
    if earlier is not None:
        since = F.lit(arrived[0]) - F.expr(f"INTERVAL {QUOTA_WINDOW_SECONDS} SECONDS")
        earlier = quota_ops.latest_windows(earlier.filter((F.col("received_at") >= since)
                                                & (F.col("received_at") < F.lit(arrived[0]))))
    quota = ingest_ops.decide_quota(checked.filter(F.col("pre_status").isNull()).select(
        "request_id", "api_key", "received_at", "hourly_limit"), state=earlier)
    quota_path = os.path.join(out_dir, "_staging", "quota")
    quota.write.mode("overwrite").parquet(quota_path)
    quota = spark.read.parquet(quota_path)
    decided = checked.join(quota.select("request_id", "allowed"), "request_id", "left") \
        .withColumn("status", ingest_ops.final_status())

    def keep(events: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, "_staging", "accepted_events")
        events.write.mode("overwrite").parquet(path)
        return spark.read.schema(events.schema).parquet(path)

    out = ingest_ops.finish_ingest(decided, checked, keep)
    out["quota"] = quota
    for name in ["quota", "quarantine"]:
        _append_new(spark, out[name], paths[name], ["request_id"], arrived=arrived)
    append_events(spark, out["stored"], paths["events"], arrived)
    # last, as a request with a report counts as done
    _append_new(spark, out["report"], paths["reports"], ["request_id"], arrived=arrived)
    return paths


def ingest_missed(spark: SparkSession, requests: DataFrame, keys: DataFrame, accounts: DataFrame,
                  out_dir: str) -> dict[str, str]:
    """Ingest the landed requests that have no report in ``out_dir`` yet.

    Continuous ingest forgets requests that land over an hour behind the newest one. Run this now
    and then, while no stream writes to ``out_dir``.
    """
    reports = read_if_exists(spark, os.path.join(out_dir, "reports"))
    if reports is not None:
        requests = requests.join(reports.select("request_id"), "request_id", "left_anti")
    return run_ingest(spark, requests, keys, accounts, out_dir)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored events that ingest has appended to ``path``."""
    return spark.read.parquet(path).drop("arrival")


def append_events(spark: SparkSession, stored: DataFrame, path: str, arrived: tuple) -> None:
    """Append accepted events that are not stored yet, in folders of this run's own."""
    _append_new(spark, stored.withColumn("arrival", F.lit(f"run-{uuid4().hex}")), path, ["id"],
                partition_by=EVENT_PARTITIONS, arrived=arrived)


def _append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str],
                partition_by: list[str] | None = None, arrived: tuple | None = None) -> None:
    """Append rows whose key is not in the table yet (idempotent re-runs).

    ``arrived`` is the range of ``received_at`` in ``df``; copies share it, so only stored rows in
    that range are read.
    """
    existing = read_if_exists(spark, path)
    if existing is not None:
        if arrived:
            existing = existing.filter(F.col("received_at").between(*arrived))
        df = df.join(existing.select(*key), key, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_events(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest over the folder's ingest_requests and return the stored events."""
    t = Tables(spark, table_dir)
    out_dir = out_dir or new_run_dir(spark, "ingest")
    paths = run_ingest(spark, t.ingest_requests, t.api_keys, t.accounts, out_dir)
    return read_events(spark, paths["events"])


def _all_requests(t: Tables) -> DataFrame:
    return t.ingest_requests.unionByName(t.ingest_peaks)


def ingest_batch_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest and return the report it wrote, one row per request."""
    t = Tables(spark, table_dir)
    paths = run_ingest(spark, t.ingest_requests, t.api_keys, t.accounts, out_dir or new_run_dir(spark, "ingest"))
    return spark.read.parquet(paths["reports"]).drop("received_at")


def ingest_quarantine(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest, traffic peaks included, and return what it refused, with reasons."""
    t = Tables(spark, table_dir)
    paths = run_ingest(spark, _all_requests(t), t.api_keys, t.accounts, out_dir or new_run_dir(spark, "ingest"))
    return spark.read.parquet(paths["quarantine"]).drop("n_events")


def quota_state(spark: SparkSession, table_dir: str, as_of: datetime = DEFAULT_AS_OF,
                out_dir: str | None = None) -> DataFrame:
    """Save each key's quota window at ``as_of`` and what remains in it."""
    t = Tables(spark, table_dir)
    before = _all_requests(t).filter(F.col("received_at") < F.lit(as_of))
    out = ingest_ops.ingest(before, t.api_keys, t.accounts)
    path = os.path.join(out_dir or new_run_dir(spark, "quota"), "quota_state")
    limits = out["decided"].filter("pre_status IS NULL").select("api_key", "hourly_limit")
    quota_ops.quota_state(out["quota"], limits, as_of).write.parquet(path)
    return spark.read.parquet(path)


def deduplicate_events(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the events table without repeated uploads and return it."""
    path = os.path.join(out_dir or new_run_dir(spark, "deduplicate"), "events")
    event_ops.deduplicate_events(Tables(spark, table_dir).analytics_events).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- retention

def run_retention_cleanup(spark: SparkSession, events_path: str, keys: DataFrame, accounts: DataFrame,
                          report_path: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Purge expired free-plan events from an events table partitioned by day, and by run if ingest wrote it.

    Only partitions that hold expired rows are rewritten; their kept rows are
    staged first because a table cannot be overwritten while it is read. Runs that
    append meanwhile write partitions of their own, so their events stay. The
    run's report row is appended to ``report_path``.
    """
    events = spark.read.parquet(events_path)
    partitions = [c for c in EVENT_PARTITIONS if c in events.columns]
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), c) for c in partitions])

    def folders(rows: DataFrame) -> set[str]:
        """Partitions of some rows: no more than the folders that Spark lists for every read."""
        return {r["folder"] for r in rows.select(folder.alias("folder")).distinct().collect()}

    expired = retention.expired_events(events, keys, accounts, as_of)
    report = retention.retention_cleanup_report(events, keys, accounts, as_of) \
        .withColumn("run_at", F.current_timestamp())
    report.write.mode("append").parquet(report_path)
    affected = folders(expired)
    if not affected:
        return spark.read.parquet(report_path)
    keep = retention.retention_keep(events.filter(folder.isin(affected)), keys, accounts, as_of)
    staged = new_run_dir(spark, "retention-staging")
    keep.write.partitionBy(*partitions).parquet(staged)
    kept = read_if_exists(spark, staged)
    if kept is not None:
        _dynamic_overwrite(kept, events_path, *partitions)
    # Dynamic overwrite only replaces partitions that receive rows; one whose
    # rows all expired is overwritten with an empty file instead.
    empty = spark.createDataFrame([], events.drop(*partitions).schema)
    for emptied in sorted(affected - (set() if kept is None else folders(kept))):
        empty.write.mode("overwrite").parquet(os.path.join(events_path, emptied))
    return spark.read.parquet(report_path)


# ---------------------------------------------------------------- rollups

def refresh_dates(spark: SparkSession, events: DataFrame, path: str,
                  daily: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Replace the dates touched by rows that arrived since the last refresh with ``daily(events, dates)``.

    The table keeps a mark beside its partitions: the arrival time up to which events are in it. It is written
    after the dates, so a refresh that fails half-way is repeated by the next one.
    """
    marks = os.path.join(path, "_refreshed")
    saved = read_if_exists(spark, marks)
    done = None if saved is None else saved.agg(F.max("received_until")).first()[0].astimezone(timezone.utc)
    until = events.agg(F.max("received_at")).first()[0]
    until = until and until.astimezone(timezone.utc)
    if until is None or done is None or until > done:
        _dynamic_overwrite(daily(events, rollups.touched_dates(events, done)), path, "date")
        if until is not None:
            spark.createDataFrame([(until,)], "received_until timestamp").write.mode("append").parquet(marks)
    return spark.read.parquet(path)


def refresh_rollup(spark: SparkSession, events: DataFrame, rollup_path: str, dimension: str | None = None) -> DataFrame:
    """Bring a daily rollup up to date, by package or by one dimension."""
    if dimension is None:
        return refresh_dates(spark, events, rollup_path, rollups.daily_package_rollup)
    return refresh_dates(spark, events, rollup_path,
                         lambda ev, dates: rollups.dimension_daily_rollup(ev, dimension, dates))


def rollup_daily_package(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    out = os.path.join(out_dir or new_run_dir(spark, "rollup"), "daily_package")
    return refresh_rollup(spark, Tables(spark, table_dir).analytics_events, out)


def rollup_dimension_daily(spark: SparkSession, table_dir: str, dimension: str = "python_version",
                           out_dir: str | None = None) -> DataFrame:
    out = os.path.join(out_dir or new_run_dir(spark, "rollup"), f"daily_{dimension}")
    return refresh_rollup(spark, Tables(spark, table_dir).analytics_events, out, dimension=dimension)


# ---------------------------------------------------------------- sketches

def build_daily_sketches(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    rollups.daily_user_sketches(events).write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.parquet(path)


def approx_unique_users_daily(spark: SparkSession, table_dir: str, start_date: date = DEFAULT_START_DATE,
                              end_date: date = DEFAULT_END_DATE, out_dir: str | None = None) -> DataFrame:
    """Store daily per-key user sketches, then answer a range by merging them."""
    path = os.path.join(out_dir or new_run_dir(spark, "sketches"), "daily_user_sketches")
    sketches = build_daily_sketches(spark, Tables(spark, table_dir).analytics_events, path)
    return rollups.approx_unique_users(sketches, start_date, end_date)


def returning_users_between(spark: SparkSession, table_dir: str, first: tuple[date, date] = (date(2025, 4, 1), date(2025, 4, 30)),
                            second: tuple[date, date] = (date(2025, 5, 1), date(2025, 5, 31)),
                            out_dir: str | None = None) -> DataFrame:
    """Bring the daily user summaries up to date, then compare two periods from them alone."""
    t = Tables(spark, table_dir)
    path = os.path.join(out_dir or new_run_dir(spark, "summaries"), "daily_users")
    summaries = refresh_dates(spark, t.analytics_events, path, rollups.daily_user_summaries)
    return rollups.returning_users_between(summaries, t.api_keys, first, second)


def approx_unique_users_by_package(spark: SparkSession, table_dir: str) -> DataFrame:
    return rollups.approx_unique_users_by_package(Tables(spark, table_dir).analytics_events)


# ---------------------------------------------------------------- billing and mail hand-offs

def run_subscription_sync(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the accounts table with webhook state merged in, and quarantine rejected deliveries."""
    t = Tables(spark, table_dir)
    state = billing.subscription_state(t.billing_webhooks, t.accounts)
    merged = t.accounts.drop("subscription_tier", "subscription_status", "subscription_updated_at") \
        .join(state, "id", "left")
    merged.write.mode("overwrite").parquet(os.path.join(out_dir, "accounts"))
    billing.webhook_rejections(t.billing_webhooks, t.accounts) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_webhooks"))
    return spark.read.parquet(os.path.join(out_dir, "accounts"))


def run_package_sync(spark: SparkSession, table_dir: str, outbound_dir: str) -> DataFrame:
    """Write one metering record per active account as JSON lines for the billing provider."""
    t = Tables(spark, table_dir)
    records = entities.package_sync_metering(t.accounts, t.api_keys)
    records.select("name", "external_customer_id", F.from_json("metadata", "packagesCount bigint").alias("metadata")) \
        .write.mode("overwrite").json(outbound_dir)
    return records


def run_welcome_selection(spark: SparkSession, table_dir: str, outbound_dir: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hand the accounts due a welcome mail to the mail sender as JSON lines."""
    t = Tables(spark, table_dir)
    selection = entities.welcome_eligible_users(t.accounts, t.emails, as_of)
    selection.write.mode("overwrite").json(outbound_dir)
    return selection


def subscription_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the webhook log into the accounts table and return each account's subscription."""
    accounts = run_subscription_sync(spark, table_dir, new_run_dir(spark, "subscriptions"))
    return accounts.select("id", "subscription_tier", "subscription_status", "subscription_updated_at")


def subscription_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write each account's periods of one plan and status and return them."""
    t = Tables(spark, table_dir)
    path = os.path.join(new_run_dir(spark, "subscriptions"), "history")
    billing.subscription_history(t.billing_webhooks, t.accounts).write.parquet(path)
    return spark.read.parquet(path)


def package_sync_metering(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the metering records for the billing provider and return them."""
    return run_package_sync(spark, table_dir, new_run_dir(spark, "metering"))


def welcome_eligible_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hand the accounts due a welcome mail to the mail sender and return them."""
    return run_welcome_selection(spark, table_dir, new_run_dir(spark, "welcome"))
