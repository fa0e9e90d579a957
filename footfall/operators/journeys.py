"""Activity, bounce rate and funnel metrics for completed sessions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import (
    all_not_null,
    is_click,
    is_end,
    is_view,
    is_view_of,
)
from footfall.functions.times import utc_date
from footfall.model import CHECKOUT_PATH
from footfall.operators.sessions import (
    SESSION_KEY,
    aggregate_completed_sessions,
    assign_events_to_sessions,
)


def session_activity(events: DataFrame) -> DataFrame:
    """Return the view, click and distinct page counts and the entry and exit pages of each completed session."""
    view_time = when(is_view(), col("event_time"))
    page_stats = (
        assign_events_to_sessions(
            events, (is_view() & all_not_null("page_url")) | is_click()
        )
        .groupBy(*SESSION_KEY, when(is_view(), col("page_url")).alias("page"))
        .agg(
            F.max("session_end_time").alias("session_end_time"),
            F.sum(when(is_view(), col("copies"))).alias("views"),
            F.sum(when(is_click(), col("copies"))).alias("clicks"),
            F.min(view_time).alias("first_view"),
            F.max(view_time).alias("last_view"),
        )
    )
    return aggregate_completed_sessions(
        page_stats,
        sum_or_zero("views").alias("view_count"),
        sum_or_zero("clicks").alias("click_count"),
        count("page").alias("distinct_pages"),
        F.min(when(all_not_null("page"), struct("first_view", "page")))["page"].alias(
            "entry_page"
        ),
        F.max(when(all_not_null("page"), struct("last_view", "page")))["page"].alias(
            "exit_page"
        ),
    )


def bounce_rates(events: DataFrame) -> DataFrame:
    """Compute the bounce rate per entry page. A bounce is a completed session with exactly one distinct view."""
    sessions = aggregate_completed_sessions(
        assign_events_to_sessions(events, is_view() & all_not_null("page_url")),
        count_if(is_view()).alias("views"),
        F.min(when(is_view(), struct("event_time", "page_url")))["page_url"].alias(
            "entry_page"
        ),
    )
    return (
        sessions.where(col("views") > 0)
        .groupBy("entry_page")
        .agg(
            count("*").alias("session_count"),
            count_if(col("views") == 1).alias("bounce_count"),
        )
        .withColumn("bounce_rate", col("bounce_count") / col("session_count"))
    )


def daily_funnel(events: DataFrame, path: Sequence[str] = CHECKOUT_PATH) -> DataFrame:
    """Count completed sessions per start date, and how many reached each funnel stage in `path`.

    The pages must be viewed in order at strictly increasing times; other views may occur between them. The
    count column for `/pay/done` is named `reached_pay_done`.
    """
    stages = range(len(path))
    # Sessions can be arbitrarily long. For each stage at which a session could enter a time slice, only the
    # earliest progression matters, so each slice is pruned to a few rows before shuffling by session.
    sliced = _with_stage_times(
        assign_events_to_sessions(events, is_view_of(*path)),
        [*SESSION_KEY, "time_slice"],
        path,
        stages,
    )
    stage_times = [
        col(_stage_column_name(entry, stage))
        for entry in stages
        for stage in stages[entry:]
    ]
    pruned = sliced.where(is_end() | col("event_time").isin(*stage_times)).select(
        *SESSION_KEY, "session_end_time", "event_time", "event_type", "page_url"
    )
    count_cols = ["reached_" + re.sub(r"\W+", "_", page).strip("_") for page in path]
    sessions = aggregate_completed_sessions(
        _with_stage_times(pruned, SESSION_KEY, path, [0]),
        *(
            F.min(_stage_column_name(0, stage)).alias(_stage_column_name(0, stage))
            for stage in stages
        ),
    )
    return sessions.groupBy(utc_date("session_start_time").alias("activity_date")).agg(
        count("*").alias("session_count"),
        *(
            count(_stage_column_name(0, stage)).alias(count_cols[stage])
            for stage in stages
        ),
    )


def _stage_column_name(entry: int, stage: int) -> str:
    return f"from_{entry}_to_{stage}"


def _with_stage_times(
    df: DataFrame,
    group_cols: Sequence[str],
    path: Sequence[str],
    entry_stages: Sequence[int],
) -> DataFrame:
    """Add the earliest time at which the group reaches each funnel stage, starting from each of `entry_stages`."""
    group_window = Window.partitionBy(*group_cols)
    for stage, page in enumerate(path):
        stage_times = {}
        for entry in entry_stages[: stage + 1]:
            in_order = (
                col("event_time") > col(_stage_column_name(entry, stage - 1))
                if stage > entry
                else True
            )
            reached_at = when(is_view_of(page) & in_order, col("event_time"))
            stage_times[_stage_column_name(entry, stage)] = F.min(reached_at).over(
                group_window
            )
        df = df.withColumns(stage_times)
    return df
