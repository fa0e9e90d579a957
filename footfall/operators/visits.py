"""Visits delimited by an inactivity gap, for clients with unreliable session markers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from footfall.functions.events import all_not_null
from footfall.functions.times import bucket, elapsed, shift
from footfall.model import VISIT_GAP


def visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit. An event at most `gap` after the user's previous event extends the visit.

    Events in the same time bucket of width `gap` always belong to the same visit, so they are pre-aggregated
    before the shuffle. Even the most active user then has only one row per bucket.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    is_new_visit = col("first_time") > shift(lag("last_time").over(user_window), gap)
    return with_duration(
        events.where(all_not_null("user_id", "event_time"))
        .groupBy("user_id", bucket("event_time", gap))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("event_count"),
        )
        .withColumn("visit", count_if(is_new_visit).over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
        )
    )


def with_duration(visit_totals: DataFrame) -> DataFrame:
    """Add each visit's duration in whole seconds and select the output columns."""
    duration = elapsed("first_time", "last_time").alias("duration_seconds")
    return visit_totals.select(
        "user_id", "first_time", "last_time", duration, "event_count"
    )
