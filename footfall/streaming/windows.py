"""Streaming queries that upsert windowed activity metrics into keyed tables.

Each batch upserts the aggregates it changed, and a window's state is evicted once the watermark passes
its end. Each metric filters its events before defining the watermark, so only those events advance it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import all_not_null, is_view
from footfall.functions.times import bucket, format_interval, shift, window_bounds
from footfall.model import (
    ACTIVE_SLIDE,
    ACTIVE_WINDOW,
    COUNT,
    ALLOWED_LATENESS,
    PAGE_VIEW,
    TEXT,
    TIME,
    TableSpec,
    schema,
)
from footfall.operators.audience import active_users
from footfall.operators.codec import decode_events, prefilter_messages
from footfall.operators.traffic import page_view_counts
from footfall.operators.users import MIN_BURST_EVENTS, detect_bursts
from footfall.sinks.upsert import KeyedTable
from footfall.streaming.distinct import deduplicate_within_partitions
from footfall.streaming.runner import QueryRunner

USER_BURSTS = TableSpec(
    "user_bursts",
    schema(user_id=TEXT, window_start=TIME, event_count=COUNT, view_count=COUNT),
    key=("user_id", "window_start"),
    update=("event_count", "view_count"),
)

# Spark's watermark starts at the Unix epoch, so pre-1970 events would be late from the first batch. This offset
# shifts even year 0 past the epoch, and using whole days preserves window alignment.
_EVENT_TIME_OFFSET = timedelta(days=800_000)


def with_shifted_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop events with a null `event_time` and apply a watermark with a delay of `lateness`.

    `event_time` is shifted far into the future, so anything derived from it must go through `restore_timestamps`.
    """
    shifted = events.where(all_not_null("event_time")).withColumn(
        "event_time", shift("event_time", _EVENT_TIME_OFFSET)
    )
    return shifted.withWatermark("event_time", format_interval(lateness))


def restore_timestamps(df: DataFrame) -> DataFrame:
    """Subtract the offset added by `with_shifted_watermark` from every timestamp column."""
    return df.withColumns(
        {
            f.name: shift(f.name, -_EVENT_TIME_OFFSET)
            for f in df.schema
            if f.dataType == TIME
        }
    )


def get_watermarked_views(messages: DataFrame, lateness: timedelta) -> DataFrame:
    """Return decoded page views with a shifted watermark that only page views advance."""
    return with_shifted_watermark(
        decode_events(prefilter_messages(messages, PAGE_VIEW)).where(is_view()),
        lateness,
    )


def start_page_views(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert view counts per minute and URL into a `PAGE_VIEW_COUNTS` table."""
    return runner.upsert(
        restore_timestamps(page_view_counts(get_watermarked_views(messages, lateness))),
        table,
    )


def start_active_users(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert approximate user counts into an `ACTIVE_USERS` table, using a few KB of state per sliding window."""
    return runner.upsert(
        restore_timestamps(
            active_users(with_shifted_watermark(decode_events(messages), lateness))
        ),
        table,
    )


def start_exact_active_users(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert exact distinct user counts per sliding window into an `ACTIVE_USERS` table.

    Instead of collecting a window's users into a set, each (window, user) pair gets its own state row.
    This distributes the state across all executors, and each pair is counted when it first appears.
    """
    events = decode_events(messages).withColumn(
        "slide", bucket("event_time", ACTIVE_SLIDE)
    )
    user_activity = with_shifted_watermark(
        deduplicate_within_partitions(
            events, ["user_id", "slide"], greatest=["event_time"]
        ),
        lateness,
    )
    counts = (
        user_activity.select(
            window(
                "event_time",
                format_interval(ACTIVE_WINDOW),
                format_interval(ACTIVE_SLIDE),
            ),
            "user_id",
        )
        .dropDuplicates()
        .groupBy("window")
        .agg(count("user_id").alias("active_user_count"))
        .select(*window_bounds(), "active_user_count")
    )
    return runner.upsert(restore_timestamps(counts), table)


def start_user_bursts(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
    min_events: int = MIN_BURST_EVENTS,
) -> StreamingQuery:
    """Upsert an alert into a `USER_BURSTS` table for every user and minute with at least `min_events` events."""
    events = with_shifted_watermark(
        decode_events(messages).where(all_not_null("user_id")), lateness
    )
    return runner.upsert(restore_timestamps(detect_bursts(events, min_events)), table)
