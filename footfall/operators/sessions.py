"""Sessionization based on start and end markers.

Each user's markers are ordered by time, with starts first on ties. A start immediately followed by an end
is a completed session. A start followed by another start is dropped, as is an end without a start. A
trailing start times out once the watermark passes its deadline.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from footfall.functions.events import (
    all_not_null,
    is_end,
    is_marker,
    is_session_start,
    is_view,
)
from footfall.functions.times import (
    MILLISECOND,
    SECOND,
    elapsed,
    floor_time,
    shift,
    utc_date,
    watermark,
)
from footfall.model import EVENT_FIELDS, ALLOWED_LATENESS, SESSION_TIMEOUT
from footfall.operators.timeline import (
    RunningAggregate,
    with_lag_and_lead,
    with_running_aggregates,
)

MARKER_FIELDS = ("user_id", "event_time", "is_end")
SESSION_KEY = ("user_id", "session_start_time")


def markers(events: DataFrame) -> DataFrame:
    """Return the markers with a non-null user and event time as (user_id, event_time, is_end)."""
    valid_markers = events.where(is_marker() & all_not_null("user_id", "event_time"))
    return valid_markers.select("user_id", "event_time", is_end().alias("is_end"))


def pair_markers(distinct_markers: DataFrame) -> DataFrame:
    """Pair markers into sessions, keeping each start's extra columns. Open sessions have a null end and duration."""
    passthrough_cols = [
        name for name in distinct_markers.columns if name not in MARKER_FIELDS
    ]
    return (
        with_lag_and_lead(distinct_markers, *MARKER_FIELDS)
        .where(~col("is_end") & coalesce("next_is_end", lit(True)))
        .select(
            "user_id",
            col("event_time").alias("session_start_time"),
            col("next_event_time").alias("session_end_time"),
            elapsed("event_time", "next_event_time").alias("session_duration_seconds"),
            *passthrough_cols,
        )
    )


def get_timeout_deadline(timeout: timedelta) -> Column:
    """The watermark beyond which an open session times out. Views and clicks do not extend it."""
    return shift(floor_time("session_start_time", MILLISECOND), timeout)


def fill_timeouts(sessions: DataFrame, timeout: timedelta) -> DataFrame:
    """Set the duration of sessions without an end to the timeout."""
    return sessions.fillna({"session_duration_seconds": timeout // SECOND})


def completed_sessions(events: DataFrame) -> DataFrame:
    """Return one row per completed session, with its duration in whole seconds."""
    return pair_markers(markers(events).distinct()).where(
        all_not_null("session_end_time")
    )


def sessionize(
    events: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return completed and timed-out sessions, as the streaming job would if all events arrived in one batch."""
    final_watermark = (
        markers(events).agg(watermark(F.max("event_time"), lateness)).scalar()
    )
    sessions = pair_markers(markers(events).distinct())
    is_closed = all_not_null("session_end_time") | (
        get_timeout_deadline(timeout) < final_watermark
    )
    return fill_timeouts(sessions.where(is_closed), timeout)


def count_marker_outcomes(events: DataFrame) -> DataFrame:
    """Count all markers, including duplicates, by event date and pairing outcome."""
    linked_markers = with_lag_and_lead(
        markers(events).groupBy(*MARKER_FIELDS).count(), *MARKER_FIELDS
    )
    unpaired_outcome = when(col("is_end"), "orphan_end").otherwise("overwritten_start")
    outcome = (
        when(col("is_end") & ~col("previous_is_end"), "paired_end")
        .when(~col("is_end") & col("next_is_end"), "paired_start")
        .when(~col("is_end") & ~all_not_null("next_is_end"), "open_start")
        .otherwise(unpaired_outcome)
    )
    # Only one copy of a duplicated marker can belong to a session; the rest count as unpaired.
    outcomes = stack(
        lit(2), outcome, lit(1).cast("long"), unpaired_outcome, col("count") - 1
    )
    valid_markers = linked_markers.select(
        "event_time", outcomes.alias("outcome", "count")
    ).where(col("count") > 0)
    invalid_markers = events.where(
        is_marker() & ~all_not_null("user_id", "event_time")
    ).select("event_time", lit("unusable").alias("outcome"), lit(1).alias("count"))
    return (
        valid_markers.unionByName(invalid_markers)
        .groupBy(utc_date("event_time").alias("activity_date"), "outcome")
        .agg(F.sum("count").alias("marker_count"))
    )


def assign_events_to_sessions(
    events: DataFrame,
    event_filter: Column,
    history_aggs: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Label markers and events matching `event_filter` with the `session_start_time` of their session.

    This is a range join of events to sessions, implemented as one ordered scan of each user's timeline, so
    its cost is linear however many sessions a user has. Both session bounds are inclusive. Only views and
    starts keep their URL, and duplicates collapse into one row with their count in `copies`. `history_aggs`
    adds running aggregates over the user's preceding rows.

    The result includes rows for starts without a matching end; `aggregate_completed_sessions` drops them.
    """
    filtered_events = events.where(
        all_not_null("user_id", "event_time") & (is_marker() | event_filter)
    )
    deduplicated_events = (
        filtered_events.withColumn(
            "page_url", when(is_view() | is_session_start(), col("page_url"))
        )
        .groupBy(*EVENT_FIELDS)
        .agg(count("*").alias("copies"))
    )
    aggregates = {
        "last_start": RunningAggregate(
            F.max, when(is_session_start(), col("event_time"))
        ),
        "last_end": RunningAggregate(F.max, when(is_end(), col("event_time"))),
        **(history_aggs or {}),
    }
    tie_rank = when(is_session_start(), 0).when(is_end(), 2).otherwise(1)
    is_open = col("last_end").isNull() | (col("last_end") < col("last_start"))
    session_start = when(is_session_start(), col("event_time")).when(
        is_open, col("last_start")
    )
    # Duplicates do not affect the latest marker times, but they may affect the history aggregates.
    carry_from = deduplicated_events if history_aggs else filtered_events
    return (
        with_running_aggregates(
            deduplicated_events,
            ["user_id"],
            "event_time",
            aggregates,
            tie_rank=tie_rank,
            carry_from=carry_from,
        )
        .withColumn("session_start_time", session_start)
        .withColumn("session_end_time", when(is_end(), col("event_time")))
        .where(all_not_null("session_start_time"))
        .drop("last_start", "last_end")
    )


def aggregate_completed_sessions(
    session_events: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate `assign_events_to_sessions` output to one row per completed session, with its start and end times."""
    return (
        session_events.groupBy(*SESSION_KEY)
        .agg(F.max("session_end_time").alias("session_end_time"), *aggregates)
        .where(all_not_null("session_end_time"))
    )
