"""Custom events: named actions with a property document.

A custom event has a non-null entry_point and a non-null extra_data (the JSON
text 'null' is a value, not SQL NULL). Newest-first samples use
``row_number() <= k`` per group, which Spark executes as a partial per-partition
limit before the shuffle followed by the final limit, so a large group never
travels whole to one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import bucket_spine, bucket_start, in_days, utc_date
from tallyspark.operators.scope import owned_events, owners


def custom_only(events: DataFrame) -> DataFrame:
    return events.filter(F.col("entry_point").isNotNull() & F.col("extra_data").isNotNull())


def requested_types(event_types: list[str]) -> list[str]:
    """De-duplicate requested type names, keeping first-seen order."""
    return list(dict.fromkeys(event_types))


def custom_event_counts(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (api_key, entry_point) in range: number of custom events."""
    ev = custom_only(events).filter(in_days("event_timestamp", start_date, end_date))
    return ev.groupBy("api_key", "entry_point").agg(F.count(F.lit(1)).alias("count"))


def custom_event_types(events: DataFrame, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Per (account, event type) in range: number of custom events."""
    ev = owned_events(custom_only(events).filter(in_days("event_timestamp", start_date, end_date)), keys)
    return ev.groupBy("user_id", F.col("entry_point").alias("event_type")).agg(F.count(F.lit(1)).alias("count"))


def custom_event_daily(events: DataFrame, keys: DataFrame, start_date: date, end_date: date,
                       event_types: list[str]) -> DataFrame:
    """Per (account, day, listed type) with events: count."""
    types = requested_types(event_types)
    ev = custom_only(events).filter(in_days("event_timestamp", start_date, end_date)
                                    & F.col("entry_point").isin(types))
    return owned_events(ev, keys).groupBy(
        "user_id", utc_date("event_timestamp").alias("date"), F.col("entry_point").alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("count"))


def custom_event_timeseries(events: DataFrame, keys: DataFrame, start_date: date, end_date: date,
                            event_types: list[str], granularity: str = "day") -> DataFrame:
    """Per (account, requested type, bucket): count, zero-filled; unseen types get zeros."""
    types = requested_types(event_types)
    daily = custom_event_daily(events, keys, start_date, end_date, types)
    per_bucket = daily.groupBy(
        "user_id", "event_type", bucket_start("date", granularity).alias("bucket_start"),
    ).agg(F.sum("count").alias("count"))
    type_array = F.array(*[F.lit(t) for t in types]) if types else F.array().cast("array<string>")
    spine = owners(keys).select("user_id", F.explode(type_array).alias("event_type")).select(
        "user_id", "event_type", F.explode(bucket_spine(start_date, end_date, granularity)).alias("bucket_start"))
    out = spine.join(per_bucket, ["user_id", "event_type", "bucket_start"], "left")
    return out.select("user_id", "event_type", "bucket_start",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def _newest(df: DataFrame, partition: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("event_timestamp").desc(), F.col("id").asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def custom_event_samples(events: DataFrame, keys: DataFrame, k: int = 10) -> DataFrame:
    """Per (account, event type), all time: the k newest custom events (ties by id)."""
    ev = owned_events(custom_only(events), keys)
    top = _newest(ev.select("user_id", "entry_point", "id", "event_timestamp", "extra_data"),
                  ["user_id", "entry_point"], k)
    return top.select("user_id", "entry_point", F.col("rank").cast("int").alias("rank"),
                      "id", "event_timestamp", "extra_data")


def custom_event_details(events: DataFrame, keys: DataFrame, start_date: date, end_date: date,
                         event_type: str, k: int = 10) -> DataFrame:
    """Per account: total custom events of one type in range and the k newest property documents."""
    ev = owned_events(custom_only(events).filter(
        in_days("event_timestamp", start_date, end_date) & (F.col("entry_point") == F.lit(event_type))), keys)
    totals = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    top = _newest(ev.select("user_id", "id", "event_timestamp", "extra_data"), ["user_id"], k)
    samples = top.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "extra_data"))).alias("s"))
    out = owners(keys).join(totals, "user_id", "left").join(samples, "user_id", "left")
    return out.select(
        "user_id", F.lit(event_type).alias("event_type"),
        F.coalesce(F.col("total_count"), F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce(F.transform("s", lambda x: x["extra_data"]), F.array().cast("array<string>")).alias("samples"))


# Event types that a time series can be requested for.
CHARTABLE_EVENT_TYPE = r"^[A-Za-z0-9_.-]{1,200}\z"


def unchartable_event_types(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Per owner: custom event types whose names no time series accepts, with their number of events."""
    custom = events.filter(F.col("entry_point").isNotNull() & F.col("extra_data").isNotNull()
                           & ~F.col("entry_point").rlike(CHARTABLE_EVENT_TYPE))
    per_key = custom.groupBy(F.col("api_key").alias("key"), F.col("entry_point").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_key.join(keys.select("key", "user_id"), "key").groupBy("user_id", "event_type").agg(
        F.sum("n").alias("count"))


def custom_property_values(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Per owner and custom event type, how often each property value was sent.

    Numbers share one row per property with their least, greatest and mean value. Nulls, lists and objects are
    left out, as is ``api_key``, which older clients add.
    """
    # of equal names in one object the last counts
    events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    properties = F.try_variant_get(F.try_parse_json("extra_data"), "$", "map<string,variant>")
    sent = owned_events(events.filter(F.col("entry_point").isNotNull()), keys.dropDuplicates(["key", "user_id"])).select(
        "user_id", F.col("entry_point").alias("event_type"), "user_identifier",
        F.explode(properties).alias("property", "sent")).filter(F.col("property") != "api_key")
    kind, number = F.schema_of_variant("sent"), F.try_variant_get("sent", "$", "double")
    value_type = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                  .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number"))
    typed = sent.withColumn("value_type", value_type).filter(F.col("value_type").isNotNull())
    is_number = F.col("value_type") == "number"
    return typed.select(
        "user_id", "event_type", "property", "value_type", "user_identifier", F.when(is_number, number).alias("number"),
        F.when(~is_number, F.try_variant_get("sent", "$", "string")).alias("value")) \
        .groupBy("user_id", "event_type", "property", "value_type", "value").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_identifier").alias("unique_users"),
            F.min("number").alias("number_min"), F.max("number").alias("number_max"), F.avg("number").alias("number_avg"))
