"""Data quality checks, cleanup and reconciliation for the event lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    nullif,
    unix_micros,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import all_not_null, is_blank
from footfall.functions.times import SECOND, bucket, date_key, timestamp_literal
from footfall.model import EVENT_FIELDS

# Maximum number of one-second buckets to broadcast as a semi-join filter: 16 MB of longs.
MAX_BROADCAST_SECONDS = 2_000_000


def partition_summary(lake: DataFrame) -> DataFrame:
    """Return the time range and the total, mispartitioned and blank row counts of each `event_date` partition."""
    return lake.groupBy("event_date").agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_if(~col("event_date").eqNullSafe(date_key("event_time"))).alias(
            "misfiled_count"
        ),
        count_if(is_blank()).alias("blank_count"),
    )


def partition_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts per `event_date` between two lake snapshots. An empty date is treated as null."""
    snapshot_dates = [
        lake.select(
            nullif("event_date", lit("")).alias("event_date"),
            lit(is_after).alias("is_after"),
        )
        for lake, is_after in ((before, False), (after, True))
    ]
    rows_before = count_if(~col("is_after"))
    rows_after = count_if("is_after")
    return (
        snapshot_dates[0]
        .union(snapshot_dates[1])
        .groupBy("event_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )


def clean_lake(lake: DataFrame) -> DataFrame:
    """Drop blank rows, deduplicate events and recompute `event_date` as each event's UTC date."""
    events = lake.where(~is_blank()).select(*EVENT_FIELDS).distinct()
    return events.withColumn("event_date", date_key("event_time"))


def reconcile(lake: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return timestamped events whose counts differ between the lake and the decoded enriched topic.

    Events older than the topic's earliest `broker_time` are past its retention and are not reported as missing.
    """
    observation = Observation()
    min_broker_time = unix_micros(F.min("broker_time")).alias("oldest")
    topic = materialize(
        enriched.observe(observation, min_broker_time).select(*EVENT_FIELDS),
        "decoded-topic",
    )
    retained_since = observation.get["oldest"]
    is_old = (
        lit(True)
        if retained_since is None
        else col("event_time") < timestamp_literal(retained_since)
    )

    # The lake retains years of data and the topic only days. Old lake rows matter only if they arrived late
    # enough to still be in the topic, so most of them can be filtered out before the shuffle.
    old_events = _filter_to_matching_seconds(
        topic.where(is_old), lake.where(is_old & all_not_null("event_time"))
    )
    lake_events = (
        lake.where(~is_old)
        .unionByName(old_events)
        .select(*EVENT_FIELDS, lit(1).alias("in_lake"))
    )
    topic_events = topic.where(all_not_null("event_time")).select(
        *EVENT_FIELDS, lit(1).alias("in_topic")
    )
    lake_count = col("lake_count")
    topic_count = col("topic_count")
    status = (
        when(topic_count == 0, "missing_in_topic")
        .when(lake_count == 0, "missing_in_lake")
        .otherwise("count_differs")
    )
    return (
        lake_events.unionByName(topic_events, allowMissingColumns=True)
        .groupBy(*EVENT_FIELDS)
        .agg(
            sum_or_zero("in_lake").alias("lake_count"),
            sum_or_zero("in_topic").alias("topic_count"),
        )
        .where((lake_count != topic_count) & ~(is_old & (topic_count == 0)))
        .withColumn("status", status)
    )


def _filter_to_matching_seconds(late_events: DataFrame, events: DataFrame) -> DataFrame:
    """Return events in the same second as a late event, or all events if there are too many seconds to broadcast."""
    second_bucket = bucket("event_time", SECOND)
    late_seconds = materialize(
        late_events.select(second_bucket.alias("second")).distinct(),
        "straggler-seconds",
    )
    if late_seconds.count() > MAX_BROADCAST_SECONDS:
        return events
    return events.join(
        broadcast(late_seconds), second_bucket == col("second"), "left_semi"
    )
