"""Jobs that run the whole application and return a summary of its five outputs."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.live_metrics import BACKLOG_PAGE_VIEWS_SQL, RESUMED_PAGE_VIEWS_SQL
from footfall.plans.live_sessions import (
    BACKLOG_LATEST_SESSIONS_SQL,
    RESUMED_LATEST_SESSIONS_SQL,
)
from footfall.plans.shared_sql import ACTIVITY_CTE, build_sliding_windows_sql, watermark
from footfall.plans.workspace import RESTART_AT, Workspace
from footfall.sources.exports import ExportReader
from footfall.sources.topics import Topic
from footfall.streaming.app import POLL_INTERVAL, ActivityApp, AppConfig


def _process_backlog(workspace: Workspace, topic: Topic) -> ActivityApp:
    app = ActivityApp(workspace.spark, AppConfig(workspace.home, topic))
    app.run()
    return app


def activity_stream_app(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Process the activity backlog into the three serving tables, the lake and the enriched topic."""
    return _process_backlog(
        Workspace(spark, home), ExportReader(spark, data_dir).activity_topic()
    ).summary()


def _build_summary_sql(
    page_views_sql: str, accepted_windows_sql: str, sessions_sql: str
) -> str:
    return f"""WITH {ACTIVITY_CTE}
    SELECT 'page_view_counts' AS output_name, count(*) AS row_count,
           coalesce(sum(view_count), 0)::BIGINT AS total,
           min(window_start) AS first_time, max(window_start) AS last_time FROM ({page_views_sql})
    UNION ALL
    SELECT 'active_users', count(DISTINCT window_start),
           count(DISTINCT window_start) FILTER (user_id IS NOT NULL), min(window_start), max(window_start)
    FROM {accepted_windows_sql}
    UNION ALL
    SELECT 'user_sessions', count(*), coalesce(sum(session_duration_seconds), 0)::BIGINT,
           min(session_start_time), max(session_start_time) FROM ({sessions_sql})
    UNION ALL
    SELECT 'event_lake', count(*), count(DISTINCT event_time::DATE), min(event_time), max(event_time) FROM clicks
    UNION ALL
    SELECT 'enriched_activity', count(*), count(user_id), min(event_time), max(event_time) FROM clicks"""


OUTPUT_SUMMARY_SQL = _build_summary_sql(
    BACKLOG_PAGE_VIEWS_SQL,
    build_sliding_windows_sql("clicks"),
    BACKLOG_LATEST_SESSIONS_SQL,
)


def activity_stream_app_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the application and restart it on new messages, resuming every output from its checkpoint."""
    workspace = Workspace(spark)
    messages = ExportReader(spark, data_dir).activity_messages()
    return workspace.with_restart(
        messages, stop_at, partial(_process_backlog, workspace)
    ).summary()


_WINDOWS_AFTER_RESTART = f"""(
    SELECT *, max(event_time) FILTER (broker_time < '2025-03-04') OVER () AS newest FROM {build_sliding_windows_sql("clicks")}
    QUALIFY broker_time < '2025-03-04' OR (window_end > {watermark("newest")}) IS NOT FALSE)"""

RESUMED_OUTPUT_SUMMARY_SQL = _build_summary_sql(
    RESUMED_PAGE_VIEWS_SQL, _WINDOWS_AFTER_RESTART, RESUMED_LATEST_SESSIONS_SQL
)


def activity_stream_app_live(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the application continuously against the broker and database configured in the environment.

    If no broker is configured, the job processes the recorded backlog and exits.
    If no database is configured, the serving tables are stored as Parquet.

    Checkpoints are stored in `home`, falling back to `FOOTFALL_HOME`, and every run resumes from them.
    One of the two is required when a broker, database or lake is configured, as these persist across runs.
    """
    recorded_topic = ExportReader(spark, data_dir).activity_topic()
    home = home or os.environ.get("FOOTFALL_HOME")
    config = AppConfig.from_environment(
        os.environ, Workspace(spark, home).home, recorded_topic
    )
    if not home and (
        config.source is not recorded_topic or config.database or config.lake
    ):
        raise ValueError(
            "Set FOOTFALL_HOME to a lasting folder, or every launch would process all messages again"
        )
    app = ActivityApp(spark, config)
    app.run(every=None if config.source is recorded_topic else POLL_INTERVAL)
    return app.summary()
