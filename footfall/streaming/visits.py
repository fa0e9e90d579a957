"""Streaming version of `footfall.operators.visits`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window

from footfall.functions.events import all_not_null
from footfall.functions.times import format_interval
from footfall.model import ALLOWED_LATENESS, VISIT_GAP
from footfall.operators.visits import with_duration
from footfall.streaming.windows import with_shifted_watermark, restore_timestamps


def aggregate_visits(
    events: DataFrame,
    gap: timedelta = VISIT_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate the stream into visits using per-user session windows.

    An event at most `gap` after the user's previous one extends the visit. In append mode, a visit is
    emitted once no on-time event can still extend it.
    """
    return (
        with_shifted_watermark(events.where(all_not_null("user_id")), lateness)
        .groupBy("user_id", session_window("event_time", format_interval(gap)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("event_count"),
        )
    )


def visit_report(totals: DataFrame) -> DataFrame:
    """Restore the original timestamps in the output of `aggregate_visits` and add each visit's duration."""
    return with_duration(restore_timestamps(totals))
