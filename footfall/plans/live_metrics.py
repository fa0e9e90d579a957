"""Jobs that maintain windowed metrics from the activity stream. Each returns its table once the stream is idle."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.model import ACTIVE_USERS, PAGE_VIEW_COUNTS, TableSpec
from footfall.plans.shared_sql import (
    ACTIVITY_CTE,
    newest_seen,
    build_sliding_windows_sql,
    build_view_counts_sql,
    watermark,
)
from footfall.plans.workspace import RESTART_AT, StartOutput, Workspace
from footfall.sources.exports import ExportReader
from footfall.streaming import windows
from footfall.streaming.leaderboard import TOP_PAGES, start_leaderboard


def _replay_hourly(
    spark: SparkSession, data_dir: str, start_query: StartOutput, spec: TableSpec
) -> DataFrame:
    """Replay the recorded messages in one micro-batch per arrival hour, so that some arrive as late data."""
    workspace = Workspace(spark)
    table = workspace.table(spec)
    replayer = workspace.replay_hourly(
        ExportReader(spark, data_dir).activity_messages()
    )
    replayer.feed(
        start_query(workspace.replay_runner(), replayer.topic.stream(spark), table)
    )
    return table.read()


def stream_page_views(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert page view counts per URL and minute."""
    topic = ExportReader(spark, data_dir).activity_topic()
    return (
        Workspace(spark, home)
        .catch_up(windows.start_page_views, PAGE_VIEW_COUNTS, topic)
        .read()
    )


BACKLOG_PAGE_VIEWS_SQL = f"WITH {ACTIVITY_CTE} {build_view_counts_sql('clicks')}"


def stream_late_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views in hourly micro-batches, dropping views whose one-minute window is behind the watermark."""
    return _replay_hourly(spark, data_dir, windows.start_page_views, PAGE_VIEW_COUNTS)


_ARRIVAL_HOUR_EXPR = "date_trunc('hour', broker_time)"
_MINUTE_IS_OPEN = f"""(date_trunc('minute', event_time) + INTERVAL 1 MINUTE > {watermark("newest")}) IS NOT FALSE"""

ON_TIME_PAGE_VIEWS_SQL = f"""WITH {ACTIVITY_CTE},
timely AS (SELECT * FROM {newest_seen("clicks", _ARRIVAL_HOUR_EXPR, "event_type = 'page_view'")} WHERE {_MINUTE_IS_OPEN})
{build_view_counts_sql("timely")}"""


def stream_page_views_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the page view stream and resume it from its checkpoint, updating only windows that are still open."""
    workspace = Workspace(spark)
    run_query = partial(workspace.catch_up, windows.start_page_views, PAGE_VIEW_COUNTS)
    return workspace.with_restart(
        ExportReader(spark, data_dir).activity_messages(), stop_at, run_query
    ).read()


RESUMED_PAGE_VIEWS_SQL = f"""WITH {ACTIVITY_CTE},
timely AS (
    SELECT *, max(event_time) FILTER (event_type = 'page_view' AND broker_time < '2025-03-04') OVER () AS newest
    FROM clicks QUALIFY broker_time < '2025-03-04' OR {_MINUTE_IS_OPEN})
{build_view_counts_sql("timely")}"""


def stream_active_users(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert approximate distinct user counts per five-minute window, sliding by one minute."""
    topic = ExportReader(spark, data_dir).activity_topic()
    return (
        Workspace(spark, home)
        .catch_up(windows.start_active_users, ACTIVE_USERS, topic)
        .read()
    )


def stream_late_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts in hourly micro-batches. Late events still count toward open windows."""
    return _replay_hourly(
        spark, data_dir, windows.start_exact_active_users, ACTIVE_USERS
    )


ON_TIME_ACTIVE_USERS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT window_start, window_end, count(DISTINCT user_id) AS active_user_count
FROM {build_sliding_windows_sql(newest_seen("clicks", _ARRIVAL_HOUR_EXPR))}
WHERE (window_end > {watermark("newest")}) IS NOT FALSE GROUP BY ALL"""


def stream_user_bursts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert an alert for every user and minute with 20 or more events, which may indicate bot traffic."""
    topic = ExportReader(spark, data_dir).activity_topic()
    return (
        Workspace(spark, home)
        .catch_up(windows.start_user_bursts, windows.USER_BURSTS, topic)
        .read()
    )


USER_BURSTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT user_id, date_trunc('minute', event_time) AS window_start, count(*) AS event_count,
       count(*) FILTER (event_type = 'page_view') AS view_count
FROM clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL HAVING event_count >= 20"""


def stream_top_pages(
    spark: SparkSession, data_dir: str, places: int = 5, home: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the most viewed pages per sliding five-minute window."""
    topic = ExportReader(spark, data_dir).activity_topic()
    return (
        Workspace(spark, home)
        .catch_up(partial(start_leaderboard, places=places), TOP_PAGES, topic)
        .read()
    )


SLIDING_TOP_PAGES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, page_url))::INTEGER AS place,
       page_url, count(*) AS view_count
FROM {build_sliding_windows_sql("clicks")} WHERE event_type = 'page_view' AND page_url IS NOT NULL
GROUP BY window_start, window_end, page_url QUALIFY place <= 5"""
