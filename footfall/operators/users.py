"""Per-user summaries, burst detection and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    window,
)

from footfall.functions.aggregates import most_frequent
from footfall.functions.events import all_not_null, is_click, is_session_start, is_view
from footfall.functions.times import MINUTE, format_interval, utc_date
from footfall.operators.sessions import completed_sessions

# Human users rarely send this many events in a minute.
MIN_BURST_EVENTS = 20


def aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Compute each user's first and last event times, active days, and view, click and session start counts."""
    return (
        events.where(all_not_null("user_id", "event_time"))
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_distinct(utc_date("event_time")).alias("active_days"),
            count_if(is_view()).alias("view_count"),
            count_if(is_click()).alias("click_count"),
            count_if(is_session_start()).alias("start_count"),
        )
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build one profile per user with activity metrics, most viewed page and completed session totals."""
    top_pages = (
        events.where(is_view() & all_not_null("user_id", "event_time", "page_url"))
        .groupBy("user_id", "page_url")
        .count()
        .groupBy("user_id")
        .agg(most_frequent("page_url", "count").alias("top_page"))
    )
    session_totals = (
        completed_sessions(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("completed_sessions"),
            F.sum("session_duration_seconds").alias("session_seconds"),
        )
    )
    # All three join inputs have one row per user and are already partitioned by the join key.
    return (
        aggregate_user_activity(events)
        .drop("start_count")
        .join(top_pages, "user_id", "left")
        .join(session_totals, "user_id", "left")
        .fillna(0, ["completed_sessions", "session_seconds"])
    )


def detect_bursts(
    events: DataFrame,
    min_events: int = MIN_BURST_EVENTS,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Find (user, window) pairs with at least `min_events` events, in batch or streaming."""
    return (
        events.where(all_not_null("user_id"))
        .groupBy("user_id", window("event_time", format_interval(window_size)))
        .agg(count("*").alias("event_count"), count_if(is_view()).alias("view_count"))
        .where(col("event_count") >= min_events)
        .select(
            "user_id",
            col("window.start").alias("window_start"),
            "event_count",
            "view_count",
        )
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return exact counts of the values that make up at least `min_share` of each string field's non-null rows."""
    non_null_counts = df.agg(
        struct(*(count(name).alias(name) for name in fields))
    ).scalar()
    field_total = coalesce(
        *(when(col("field_name") == name, non_null_counts[name]) for name in fields)
    )
    return (
        df.unpivot([], list(fields), "field_name", "field_value")
        .where(all_not_null("field_value"))
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("row_count"))
        .where(col("row_count") / field_total >= min_share)
    )
