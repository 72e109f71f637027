"""Event listings, badge counters and user identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.wire import environment_fingerprint, has_text
from tallyspark.schema import EVENT_COLUMNS


def sample_events(events: DataFrame, k: int = 5) -> DataFrame:
    """Per api_key: the k most recently received events (ties by id), rank 1 newest."""
    w = Window.partitionBy("api_key").orderBy(F.col("received_at").desc(), F.col("id").asc())
    ranked = events.select("api_key", "id", "received_at", "event_timestamp", "package_version",
                           "python_version").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "api_key", "rank", "event_timestamp", "package_version", "python_version")


def events_by_key(events: DataFrame, api_key: str | DataFrame, limit: int | None = None) -> DataFrame:
    """Stored events of one key, newest event_timestamp first (ties by id), optionally the first n.

    ``api_key`` may be a one-column DataFrame (column ``api_key``) naming the key.
    """
    if isinstance(api_key, DataFrame):
        ev = events.join(api_key.select("api_key"), "api_key", "left_semi")
    else:
        ev = events.filter(F.col("api_key") == F.lit(api_key))
    first = ["id", "api_key", "session_id", "event_timestamp", "received_at"]
    ordered = ev.select(*first, *[c for c in EVENT_COLUMNS if c not in first]) \
        .orderBy(F.col("event_timestamp").desc(), F.col("id").asc())
    return ordered.limit(limit) if limit is not None else ordered


def public_badge_counts(badges: DataFrame, keys: DataFrame, events: DataFrame) -> DataFrame:
    """All-time unique users behind every public badge (0 when the key has no events)."""
    public = badges.filter(F.col("is_public")).join(
        keys.select(F.col("id").alias("api_key_id"), F.col("key").alias("api_key")), "api_key_id")
    ev = events.filter(F.col("user_identifier").isNotNull()) \
        .join(public.select("api_key"), "api_key", "left_semi")
    users = ev.groupBy("api_key").agg(F.count_distinct("user_identifier").alias("unique_users"))
    out = public.join(users, "api_key", "left")
    return out.select("badge_uuid", F.col("api_key_id").alias("key_id"),
                      F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"))


def resolve_user_identity(events: DataFrame) -> DataFrame:
    """Pseudonymous user key per event: user_identifier, else installation_id, else fingerprint_hash.

    Blank values (empty after trimming white space) are skipped; ``source`` names
    the column that supplied the key.
    """
    order = ["user_identifier", "installation_id", "fingerprint_hash"]

    def usable(c: str):
        return F.col(c).isNotNull() & has_text(F.col(c))

    key, source = F.lit(None).cast("string"), F.lit(None).cast("string")
    for c in reversed(order):
        key = F.when(usable(c), F.col(c)).otherwise(key)
        source = F.when(usable(c), F.lit(c)).otherwise(source)
    return events.select("id", key.alias("user_key"), source.alias("source"))


def backfill_user_identifier(events: DataFrame) -> DataFrame:
    """Events with user_identifier filled when missing.

    Order: the stored identifier, the installation id, the fingerprint hash,
    and last the hash of the event's own environment (what client libraries
    send as fingerprint when they cannot keep an installation id).
    """
    def usable(c: str):
        return F.when(has_text(F.col(c)), F.col(c))

    env = environment_fingerprint(F.col("package_name"), F.col("os_type"), F.col("os_version"),
                                  F.col("architecture"), F.col("python_version"), F.col("cpu_count"))
    return events.withColumn("user_identifier", F.coalesce(
        usable("user_identifier"), usable("installation_id"), usable("fingerprint_hash"), env))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per distinct event, with all its columns and ``copies``, the rows it stands for.

    Clients without an answer send an event again, which is then stored under a new id. Rows that agree in
    everything but ``id`` and ``received_at`` are copies; the first to arrive stays, ties by smallest id.
    """
    same = [c for c in events.columns if c not in ("id", "received_at")]
    first = F.min(F.struct("received_at", "id")).alias("first")
    return events.groupBy(*same).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *[F.col(f"first.{c}").alias(c) if c in ("id", "received_at") else F.col(c) for c in events.columns], "copies")


def version_changes(events: DataFrame) -> DataFrame:
    """Per key, how often users went from one package version to another, in order of event time."""
    order = Window.partitionBy("api_key", "user_identifier").orderBy("event_timestamp", "received_at", "id")
    moves = events.filter(F.col("user_identifier").isNotNull()).select(
        "api_key", "user_identifier", "event_timestamp", F.lag("package_version").over(order).alias("from_version"),
        F.col("package_version").alias("to_version"), F.row_number().over(order).alias("place"))
    changed = (F.col("place") > 1) & ~F.col("from_version").eqNullSafe(F.col("to_version"))
    return moves.filter(changed).groupBy("api_key", "from_version", "to_version").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("user_identifier").alias("users"),
        F.max("event_timestamp").alias("last_change"))
