"""Page views over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    inline,
    lit,
    struct,
    when,
    window,
)

from footfall.files import materialize
from footfall.functions.aggregates import most_frequent
from footfall.functions.events import all_not_null, is_view
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket,
    floor_time,
    format_interval,
    shift,
    utc_date,
    window_bounds,
)
from footfall.model import ACTIVE_WINDOW, PAGE_VIEW_WINDOW
from footfall.operators.audience import exact_active_users
from footfall.operators.groups import top_per_group
from footfall.operators.sessions import completed_sessions
from footfall.operators.timeline import with_range_window_columns


def page_view_counts(
    events: DataFrame,
    window_size: timedelta = PAGE_VIEW_WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Count views per window and URL, in batch or streaming. Duplicates count, and null URLs form their own group."""
    return (
        events.where(is_view())
        .groupBy(
            window(
                "event_time",
                format_interval(window_size),
                format_interval(slide or window_size),
            ),
            "page_url",
        )
        .agg(count("*").alias("view_count"))
        .select(*window_bounds(), "page_url", "view_count")
    )


def roll_up_view_counts(minute_counts: DataFrame) -> DataFrame:
    """Roll per-minute view counts up to hourly and daily totals, with active minutes and peak views per minute."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", width).alias("window_start"),
            shift(floor_time("window_start", width), width).alias("window_end"),
        )
        for grain, width in (("hour", HOUR), ("day", DAY))
    ]
    return (
        minute_counts.select(inline(array(*periods)), "page_url", "view_count")
        .groupBy("grain", "window_start", "window_end", "page_url")
        .agg(
            F.sum("view_count").alias("view_count"),
            count("*").alias("active_minutes"),
            F.max("view_count").alias("peak_minute_views"),
        )
    )


def rank_pages(view_counts: DataFrame, period_col: str, places: int) -> DataFrame:
    """Return the most viewed pages in each period, breaking ties by ascending URL."""
    return top_per_group(
        view_counts, period_col, [desc("view_count"), "page_url"], places
    )


def get_daily_top_pages(events: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's most viewed pages, with their share of daily views and previous-day view count."""
    view_counts = materialize(
        events.where(is_view() & all_not_null("event_time", "page_url"))
        .groupBy(utc_date("event_time").alias("activity_date"), "page_url")
        .agg(count("*").alias("view_count")),
        "daily-page-views",
    )
    daily_totals = view_counts.groupBy("activity_date").agg(
        F.sum("view_count").alias("day_views")
    )
    previous_day_counts = view_counts.select(
        date_add("activity_date", 1).alias("activity_date"),
        "page_url",
        col("view_count").alias("previous_views"),
    )
    return (
        rank_pages(view_counts, "activity_date", places)
        .join(daily_totals, "activity_date")
        .join(previous_day_counts, ["activity_date", "page_url"], "left")
        .select(
            "activity_date",
            "place",
            "page_url",
            "view_count",
            (col("view_count") / col("day_views")).alias("view_share"),
            coalesce("previous_views", lit(0)).alias("previous_views"),
        )
    )


def detect_spikes(
    minute_counts: DataFrame,
    lookback: timedelta = HOUR,
    factor: int = 5,
    min_views: int = 3,
) -> DataFrame:
    """Find minutes in which a page's views reach `factor` times its per-minute mean over the preceding `lookback`."""
    lookback_minutes = lookback // MINUTE
    views = col("view_count")
    past_views = col("past_views")

    def sum_past_views(page_window: WindowSpec) -> dict[str, Column]:
        lookback_window = page_window.orderBy(
            bucket("window_start", MINUTE)
        ).rangeBetween(-lookback_minutes, -1)
        return {"past_views": coalesce(F.sum(views).over(lookback_window), lit(0))}

    return (
        with_range_window_columns(
            minute_counts.where(all_not_null("page_url")),
            ["page_url"],
            "window_start",
            -lookback,
            sum_past_views,
        )
        .where((views >= min_views) & (views * lookback_minutes >= past_views * factor))
        .select(
            "page_url",
            "window_start",
            "view_count",
            (past_views / lookback_minutes).alias("baseline_views"),
        )
    )


def build_minute_dashboard(events: DataFrame) -> DataFrame:
    """Compute views, top page, trailing five-minute active users and ended sessions for each minute with events."""
    views = (
        events.where(all_not_null("event_time"))
        .groupBy(
            floor_time("event_time", MINUTE).alias("minute_start"),
            when(is_view(), col("page_url")).alias("page"),
        )
        .agg(count_if(is_view()).alias("views"))
        .groupBy("minute_start")
        .agg(
            F.sum("views").alias("view_count"),
            most_frequent("page", "views").alias("top_page"),
        )
    )
    active_users = exact_active_users(events, ACTIVE_WINDOW, MINUTE).select(
        shift("window_end", -MINUTE).alias("minute_start"), "active_user_count"
    )
    ended_sessions = (
        completed_sessions(events)
        .groupBy(floor_time("session_end_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("sessions_ended"),
            avg("session_duration_seconds").alias("mean_session_seconds"),
        )
    )
    combined = views.join(active_users, "minute_start", "left").join(
        ended_sessions, "minute_start", "left"
    )
    return combined.fillna({"sessions_ended": 0})
