"""Exact and approximate distinct user counts over time."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    datediff,
    explode,
    getbit,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    window,
    xxhash64,
)

from footfall.functions.events import all_not_null, is_view
from footfall.functions.times import (
    bucket,
    bucket_start,
    floor_time,
    format_interval,
    to_micros,
    shift,
    utc_date,
    window_bounds,
)
from footfall.model import ACTIVE_SLIDE, ACTIVE_WINDOW

# The sketch keeps the 2**9 smallest user hashes. It is exact up to that many users, with a 4.4% error beyond that.
_ESTIMATE_LG_K = 9

# A daily summary keeps the 2**12 smallest user hashes: at most 32 KB, with a standard error of 1.6%.
_SUMMARY_LG_K = 12


def _user_sketch() -> Column:
    """Build a theta sketch of user ids, hashing them first because the sketch skips empty strings."""
    return theta_sketch_agg(
        when(all_not_null("user_id"), xxhash64("user_id")), _ESTIMATE_LG_K
    )


def active_users(
    events: DataFrame, size: timedelta = ACTIVE_WINDOW, slide: timedelta = ACTIVE_SLIDE
) -> DataFrame:
    """Estimate distinct users per sliding window across all event types, for batch or streaming input.

    Batch input is pre-aggregated into one sketch per pane, and the sketches are merged per window. Streaming
    input is sketched directly per window, since only a single aggregation can update its results.
    """
    sketch = _user_sketch()
    if not events.isStreaming:
        pane_size = timedelta(microseconds=math.gcd(to_micros(size), to_micros(slide)))
        events = events.groupBy(
            floor_time("event_time", pane_size).alias("event_time")
        ).agg(sketch.alias("users"))
        sketch = theta_union_agg("users", _ESTIMATE_LG_K)
    return (
        events.groupBy(
            window("event_time", format_interval(size), format_interval(slide))
        )
        .agg(theta_sketch_estimate(sketch).alias("active_user_count"))
        .select(*window_bounds(), "active_user_count")
    )


def exact_active_users(
    events: DataFrame, size: timedelta = ACTIVE_WINDOW, slide: timedelta = ACTIVE_SLIDE
) -> DataFrame:
    """Return the exact distinct user count per non-empty sliding window, or 0 if all its user ids are null.

    Each user's active windows are stored in a bitmap of 64-bit words, so only one row per user and word
    is shuffled, instead of one per user and window.
    """
    if slide > size:
        raise ValueError("A window cannot slide by more than its size")
    first_window = col("first")
    last_window = col("last")
    word_start = col("word") * 64
    all_ones = lit(-1).cast("long")
    start_mask = call_function(
        "shiftleft", all_ones, greatest(first_window - word_start, lit(0)).cast("int")
    )
    end_shift = greatest(word_start + 63 - last_window, lit(0)).cast("int")
    window_mask = start_mask.bitwiseAND(
        call_function("shiftrightunsigned", all_ones, end_shift)
    )
    window_start = bucket_start(col("number"), slide)
    return (
        events.where(all_not_null("event_time"))
        .select(
            "user_id",
            (bucket(shift("event_time", -size), slide) + 1).alias("first"),
            bucket("event_time", slide).alias("last"),
        )
        .withColumn(
            "word",
            explode(sequence(shiftright(first_window, 6), shiftright(last_window, 6))),
        )
        .groupBy("user_id", "word")
        .agg(bit_or(window_mask).alias("windows"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .where(getbit("windows", "bit") == 1)
        .groupBy((word_start + col("bit")).alias("number"))
        .agg(count("user_id").alias("active_user_count"))
        .select(
            window_start.alias("window_start"),
            shift(window_start, size).alias("window_end"),
            "active_user_count",
        )
    )


def page_visitors(events: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct visitor count per day and page."""
    return (
        events.where(is_view() & all_not_null("event_time", "page_url"))
        .groupBy(utc_date("event_time").alias("activity_date"), "page_url")
        .agg(
            count("*").alias("view_count"),
            theta_sketch_estimate(_user_sketch()).alias("visitor_count"),
        )
    )


def _user_activity_dates(events: DataFrame) -> DataFrame:
    valid_events = events.where(all_not_null("user_id", "event_time"))
    return valid_events.select("user_id", utc_date("event_time").alias("activity_date"))


def daily_and_weekly_users(events: DataFrame) -> DataFrame:
    """Count daily active users, new users and trailing seven-day active users for each date with activity.

    An active day adds a user to the next seven trailing windows, excluding those already covered by the user's
    previous active day. All three metrics can therefore be derived from user-day counts grouped by that gap.
    """
    previous_active_date = lag("activity_date").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    gap_counts = (
        _user_activity_dates(events)
        .distinct()
        .withColumn("gap", datediff("activity_date", previous_active_date))
        .groupBy(
            "activity_date",
            col("gap").isNull().alias("is_new"),
            least("gap", lit(7)).alias("gap"),
        )
        .count()
    )
    is_same_day = col("ahead") == 0
    user_count = col("count")
    return (
        gap_counts.withColumn("ahead", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("activity_date", "ahead").alias("activity_date"))
        .agg(
            F.sum(when(is_same_day, user_count)).alias("daily_users"),
            F.sum(when(is_same_day & col("is_new"), user_count).otherwise(0)).alias(
                "new_users"
            ),
            F.sum(when(col("ahead") + col("gap") >= 7, user_count)).alias(
                "weekly_users"
            ),
        )
        .where(all_not_null("daily_users"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for each cohort of users first seen in the same week."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        _user_activity_dates(events)
        .select("user_id", trunc("activity_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def daily_summaries(events: DataFrame) -> DataFrame:
    """Return the daily count of events with a user id and a mergeable sketch of those users.

    A theta sketch depends only on the set of users, not on the order or the number of their events.
    """
    # Hash the ids first: the sketch skips the empty string, which is a valid user id.
    sketch = theta_sketch_agg(xxhash64("user_id"), _SUMMARY_LG_K)
    per_day = _user_activity_dates(events).groupBy("activity_date")
    return per_day.agg(count("*").alias("event_count"), sketch.alias("users"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up `daily_summaries` into event counts and approximate user counts per day, week and month."""
    period_starts = {
        grain: trunc("activity_date", grain) for grain in ("week", "month")
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in {"day": col("activity_date"), **period_starts}.items()
    ]
    return (
        summaries.select(inline(array(*periods)), "event_count", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            theta_sketch_estimate(theta_union_agg("users", _SUMMARY_LG_K)).alias(
                "active_user_count"
            ),
        )
    )
