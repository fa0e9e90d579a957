"""Data quality checks for issues the permissive decoder hides: invalid messages, schema drift and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.events import all_not_null
from footfall.functions.payloads import (
    entry_name,
    entry_type,
    json_entries,
    json_fields,
)
from footfall.functions.times import HOUR, elapsed, floor_time, parse_time
from footfall.model import EVENT_FIELDS, EVENT_TYPES


def validate(messages: DataFrame) -> DataFrame:
    """Add the event fields and `reason`: the first validation rule a message fails, or null if it is valid."""
    parsed = messages.withColumn("sent", json_fields(col("value"), EVENT_FIELDS))
    events = parsed.select("*", "sent.*").withColumn(
        "event_time", parse_time(col("event_time"))
    )
    reason = (
        when(col("value").isNull() | (octet_length("value") == 0), "empty")
        .when(col("sent").isNull(), "not_object")
        .when(col("sent.event_time").isNull(), "missing_time")
        .when(col("event_time").isNull(), "bad_time")
        .when(col("user_id").isNull(), "missing_user")
        .when(col("page_url").isNull(), "missing_url")
        .when(
            col("event_type").isNull() | ~col("event_type").isin(*EVENT_TYPES),
            "unknown_type",
        )
    )
    return events.withColumn("reason", reason).drop("sent")


def build_field_inventory(messages: DataFrame) -> DataFrame:
    """Compute the message count and first and last seen times for each top-level key and JSON type."""
    entries = col("entries")

    def add_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("index"),
            entry["value"].alias("value"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["key"].eqNullSafe(get(entries, index + 1)["key"])

    sorted_entries = sort_array(transform(json_entries(col("value")), add_index))
    return (
        messages.select("broker_time", sorted_entries.alias("entries"))
        .select(
            "broker_time", explode(F.filter(entries, is_last_occurrence)).alias("entry")
        )
        .withColumns(
            {
                "field_name": entry_name(col("entry")),
                "json_type": entry_type(col("entry")),
            }
        )
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(*EVENT_FIELDS).alias("in_schema"),
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def compute_hourly_duplicate_stats(events: DataFrame) -> DataFrame:
    """Compute event counts, duplicate counts and the maximum resend delay per hour of first arrival.

    Events have no id, so messages that match on all four event fields are treated as duplicates. Events with
    a null event time are excluded.
    """
    copies = col("copies")
    return (
        events.where(all_not_null("event_time"))
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
        .groupBy(floor_time("first", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(copies > 1).alias("resent_events"),
            F.sum(copies - 1).alias("extra_messages"),
            F.max(when(copies > 1, elapsed("first", "last"))).alias(
                "max_resend_seconds"
            ),
        )
    )
