"""Session duration and concurrency statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    inline_outer,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import percentiles, sum_or_zero
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    shift,
    utc_date,
    utc_hour,
)
from footfall.operators.timeline import RunningAggregate, with_running_aggregates

CANDIDATE_TIMEOUTS = tuple(minutes * MINUTE for minutes in (1, 5, 10, 15, 30, 60, 240))


def compute_daily_stats(sessions: DataFrame) -> DataFrame:
    """Compute completed and timed-out session counts, distinct users and duration statistics per start date.

    Durations cover completed sessions only. The median is exact and is computed from a daily histogram of
    whole seconds to avoid sorting the sessions.
    """
    dated_sessions = sessions.select(
        utc_date("session_start_time").alias("activity_date"),
        "user_id",
        when(
            col("session_end_time").isNotNull(), col("session_duration_seconds")
        ).alias("seconds"),
    )
    # Compute the histogram and distinct users in one pass; the user groups collapse to one row per day.
    by_user = ["activity_date", "user_id"]
    by_duration = ["activity_date", "seconds"]
    histogram = (
        dated_sessions.groupingSets([by_user, by_duration], *dated_sessions.columns)
        .agg(count("*").alias("sessions"), (grouping("user_id") == 0).alias("is_user"))
        .groupBy(*by_duration)
        .agg(
            count_if("is_user").alias("users"),
            F.sum(when(~col("is_user"), col("sessions"))).alias("sessions"),
        )
    )
    seconds = col("seconds")
    completed_count = when(seconds.isNotNull(), col("sessions"))
    day_window = Window.partitionBy("activity_date")
    midpoint_offset = 2 * F.sum(completed_count).over(
        day_window.orderBy("seconds")
    ) - F.sum(completed_count).over(day_window)
    lower_median = F.min(when(col("beyond_half") >= 0, seconds))
    upper_median = F.min(when(col("beyond_half") > 0, seconds))
    return (
        histogram.withColumn("beyond_half", midpoint_offset)
        .groupBy("activity_date")
        .agg(
            sum_or_zero(completed_count).alias("completed_sessions"),
            sum_or_zero(when(seconds.isNull(), col("sessions"))).alias(
                "timed_out_sessions"
            ),
            F.sum("users").alias("session_users"),
            (F.sum(seconds * completed_count) / F.sum(completed_count)).alias(
                "mean_seconds"
            ),
            ((lower_median + upper_median) / 2).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def estimate_duration_quantiles(completed_sessions: DataFrame) -> DataFrame:
    """Compute the session count and approximate duration percentiles by start hour of day."""
    return completed_sessions.groupBy(
        utc_hour("session_start_time").alias("hour_of_day")
    ).agg(
        count("*").alias("session_count"),
        *percentiles("session_duration_seconds", (50, 90, 99), "seconds"),
    )


def count_sessions_exceeding_timeouts(
    completed_sessions: DataFrame, timeouts: Sequence[timedelta] = CANDIDATE_TIMEOUTS
) -> DataFrame:
    """Count the completed sessions that exceed each candidate timeout and would time out on a busy stream."""

    def build_timeout_stats(timeout: timedelta) -> Column:
        exceeded_count = count_if(
            col("session_end_time") > shift("session_start_time", timeout)
        )
        return struct(
            lit(timeout // SECOND).alias("timeout_seconds"),
            count("*").alias("completed_sessions"),
            exceeded_count.alias("cut_sessions"),
            try_divide(exceeded_count, count("*")).alias("cut_share"),
        )

    return completed_sessions.agg(
        array(*map(build_timeout_stats, timeouts)).alias("outcomes")
    ).select(inline_outer("outcomes"))


def compute_hourly_peak_concurrency(completed_sessions: DataFrame) -> DataFrame:
    """Compute sessions started and peak concurrent sessions for each hour with at least one start.

    Concurrency is a running sum over all starts and ends. To avoid a single-partition sort, the deltas are
    rolled up from timestamps to seconds to hours, and the global running sum covers only the hourly rows.
    """
    deltas = stack(lit(2), "session_start_time", lit(1), "session_end_time", lit(-1))
    timestamp_deltas = (
        completed_sessions.select(deltas.alias("time", "change"))
        .groupBy("time")
        .agg(
            count_if(col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
        .withColumn("peak", col("change"))
    )
    hourly_deltas = materialize(
        _merge_spans(_merge_spans(timestamp_deltas, SECOND), HOUR),
        "hourly-session-changes",
    )
    return (
        with_running_aggregates(
            hourly_deltas,
            [],
            "time",
            {"open_before": RunningAggregate(F.sum, col("change"))},
            width=DAY,
        )
        .where(col("started") > 0)
        .select(
            col("time").alias("hour_start"),
            col("started").alias("sessions_started"),
            (coalesce("open_before", lit(0)) + col("peak")).alias("peak_sessions"),
        )
    )


def _merge_spans(spans: DataFrame, width: timedelta) -> DataFrame:
    """Roll spans up into buckets of `width`. `change` and `peak` are relative to the concurrency just before a span."""
    preceding_window = (
        Window.partitionBy("wider")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The carried-over concurrency counts toward the peak unless the first span starts on the bucket boundary.
    carryover_peak = when(F.min("time") > col("wider"), 0)
    return (
        spans.withColumn("wider", floor_time("time", width))
        .withColumn(
            "peak",
            coalesce(F.sum("change").over(preceding_window), lit(0)) + col("peak"),
        )
        .groupBy("wider")
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            greatest(F.max("peak"), carryover_peak).alias("peak"),
        )
        .withColumnRenamed("wider", "time")
    )
