"""Measure the late data dropped by a watermark delay, using recorded arrival times instead of running a stream.

Events are grouped into micro-batches by `broker_time`. As in Structured Streaming, batch N drops rows using
the watermark from batches up to N-2, and each output's watermark tracks only the events it consumes. Any
message triggers a batch for its interval, even if no output can use it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import percentiles, sum_or_zero
from footfall.functions.events import all_not_null, is_marker, is_view
from footfall.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    bucket,
    elapsed,
    floor_time,
    shift,
    watermark,
)
from footfall.model import (
    ACTIVE_SLIDE,
    ACTIVE_WINDOW,
    ALLOWED_LATENESS,
    PAGE_VIEW_WINDOW,
)
from footfall.operators.groups import NUM_SALT_BUCKETS
from footfall.operators.timeline import RunningAggregate, with_running_aggregates

TRIGGER_INTERVAL = timedelta(seconds=10)
CANDIDATE_DELAYS = tuple(
    seconds * SECOND for seconds in (0, 30, 60, 120, 180, 300, 900, 3600)
)


def _view_window_end(event_time: Column) -> Column:
    return shift(floor_time(event_time, PAGE_VIEW_WINDOW), PAGE_VIEW_WINDOW)


def _with_lagged_max_times(df: DataFrame, time_cols: Mapping[str, Column]) -> DataFrame:
    """Add the running maximum of each of `time_cols`, lagged two batches behind the row's `batch`.

    Rows are salted by input partition id. This spreads a large batch's join across many tasks, while a
    typical batch spans only one or two partitions and so adds few rows to the other side of the join.
    """
    salted = materialize(
        df.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS), "arrivals"
    )
    batch_max = salted.groupBy("batch", "salt").agg(
        *(F.max(time).alias(name) for name, time in time_cols.items())
    )
    running_max = {name: RunningAggregate(F.max, col(name)) for name in time_cols}
    lagged_once = with_running_aggregates(
        batch_max, [], "batch", running_max, width=DAY
    )
    lagged_twice = with_running_aggregates(
        lagged_once, [], "batch", running_max, width=DAY
    )
    return salted.join(
        materialize(lagged_twice.drop("time_slice"), "newest-seen"), ["batch", "salt"]
    )


def late_events(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    trigger: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Return the messages that would be dropped as late from page views, sessions or any active-user window."""
    arrivals = events.select(
        "message_id",
        "event_time",
        floor_time("broker_time", trigger).alias("batch"),
        is_view().alias("is_view"),
        (is_marker() & all_not_null("user_id")).alias("is_marker"),
    )
    time = col("event_time")
    view_flag = col("is_view")
    marker_flag = col("is_marker")
    time_cols = {
        "newest_view": when(view_flag, time),
        "newest_marker": when(marker_flag, time),
        "newest": time,
    }
    slides_behind = bucket(watermark("newest", lateness), ACTIVE_SLIDE) - bucket(
        time, ACTIVE_SLIDE
    )
    windows_lost = least(
        greatest(slides_behind, lit(0)), lit(ACTIVE_WINDOW // ACTIVE_SLIDE)
    )
    return (
        _with_lagged_max_times(arrivals, time_cols)
        .select(
            "message_id",
            "event_time",
            (
                view_flag
                & (_view_window_end(time) <= watermark("newest_view", lateness))
            ).alias("view_dropped"),
            (marker_flag & (time <= watermark("newest_marker", lateness))).alias(
                "marker_dropped"
            ),
            windows_lost.cast("int").alias("windows_lost"),
        )
        .fillna(False)
        .where(col("view_dropped") | col("marker_dropped") | (col("windows_lost") > 0))
    )


def views_lost_by_delay(
    events: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    trigger: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count the dropped page views and undercounted one-minute windows for each candidate watermark delay."""
    view_time = when(is_view(), col("event_time"))
    batch_window_counts = events.groupBy(
        floor_time("broker_time", trigger).alias("batch"),
        _view_window_end(view_time).alias("window_end"),
    ).agg(count(view_time).alias("views"), F.max(view_time).alias("latest"))
    dropped_views = {
        f"dropped_{index}": when(
            col("window_end") <= watermark("newest", delay), col("views")
        )
        for index, delay in enumerate(delays)
    }
    window_counts = (
        _with_lagged_max_times(batch_window_counts, {"newest": col("latest")})
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("views"),
            *(F.sum(views).alias(name) for name, views in dropped_views.items()),
        )
    )
    # Keep one column per delay and unpivot last, so every delay gets a row even if there are no views.
    delay_metrics = [
        struct(
            lit(delay // SECOND).alias("delay_seconds"),
            sum_or_zero("views").alias("total_views"),
            sum_or_zero(name).alias("dropped_views"),
            try_divide(sum_or_zero(name), F.sum("views")).alias("dropped_share"),
            count(name).alias("affected_minutes"),
        )
        for delay, name in zip(delays, dropped_views)
    ]
    return window_counts.agg(array(*delay_metrics).alias("outcomes")).select(
        inline_outer("outcomes")
    )


def detect_clock_skew(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find user ids, including null, with events whose `event_time` is later than their `broker_time`.

    A single event more than `lateness` ahead advances the watermark past the current time, causing other
    users' on-time events to be dropped. `harmful_count` counts the events that are this far ahead.
    """
    return (
        events.where(all_not_null("event_time"))
        .withColumn("lead", elapsed("broker_time", "event_time", MILLISECOND))
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_if(col("lead") > 0).alias("ahead_count"),
            count_if(col("lead") > lateness // MILLISECOND).alias("harmful_count"),
            F.max("lead").alias("max_lead_ms"),
        )
        .where(col("ahead_count") > 0)
    )


def hourly_processing_lag(
    enriched: DataFrame, limit: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarize event-to-processing lag per processing hour, including the number of events exceeding `limit`."""
    return (
        enriched.where(all_not_null("event_time", "processing_time"))
        .withColumn("lag", elapsed("event_time", "processing_time", MILLISECOND))
        .groupBy(floor_time("processing_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            count_if(col("lag") > limit // MILLISECOND).alias("over_limit_count"),
            F.max("lag").alias("max_lag_ms"),
            *percentiles("lag", (50, 95, 99), "lag_ms"),
        )
    )
