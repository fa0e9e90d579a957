"""Streaming jobs that track sessions, visits and baskets per user. Each returns its table once the stream is idle."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.files import staged
from footfall.model import BASKET_PAGE, PAYMENT_PAGE, USER_SESSIONS
from footfall.operators.codec import decode_enriched, decode_events, prefilter_messages
from footfall.plans.shared_sql import (
    ACTIVITY_CTE,
    ENRICHED_CTE,
    MARKERS_CTE,
    SESSIONS_CTE,
    VISITS_CTE,
    watermark,
)
from footfall.plans.workspace import RESTART_AT, Workspace
from footfall.sinks.upsert import Batch
from footfall.sources.exports import ExportReader
from footfall.streaming.baskets import abandoned_baskets, aggregate_baskets_and_payments
from footfall.streaming.runner import await_all
from footfall.streaming.sessions import start_latest_sessions, track_sessions
from footfall.streaming.visits import visit_report, aggregate_visits


def stream_user_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Pair start and end markers into sessions, time out open sessions, and upsert each user's latest session."""
    topic = ExportReader(spark, data_dir).activity_topic()
    return (
        Workspace(spark, home)
        .catch_up(start_latest_sessions, USER_SESSIONS, topic)
        .read()
    )


BACKLOG_LATEST_SESSIONS_SQL = (
    f"WITH {ACTIVITY_CTE}, {SESSIONS_CTE} SELECT * FROM latest_sessions"
)


def stream_user_sessions_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the session stream and resume it from its checkpoint, so open sessions can still end or time out."""
    workspace = Workspace(spark)
    run_query = partial(workspace.catch_up, start_latest_sessions, USER_SESSIONS)
    return workspace.with_restart(
        ExportReader(spark, data_dir).activity_messages(), stop_at, run_query
    ).read()


RESUMED_LATEST_SESSIONS_SQL = f"""WITH {ACTIVITY_CTE}, {MARKERS_CTE},
runs AS (
    SELECT user_id, event_time, event_type = 'session_end' AS is_end, broker_time < '2025-03-04' AS is_first,
           {watermark("max(event_time) FILTER (broker_time < '2025-03-04') OVER ()")} AS first_watermark,
           {watermark("max(event_time) OVER ()")} AS last_watermark,
           date_trunc('millisecond', event_time) + INTERVAL 15 MINUTE AS deadline
    FROM markers),
first_run AS (
    SELECT *, lead(runs) OVER (PARTITION BY user_id ORDER BY event_time, is_end) AS next
    FROM runs WHERE is_first),
timely AS (SELECT * FROM runs WHERE NOT is_first AND (event_time > first_watermark) IS NOT FALSE),
resumed AS (
    SELECT * FROM timely
    UNION ALL
    SELECT * EXCLUDE (next) FROM first_run
    WHERE NOT is_end AND next IS NULL AND deadline >= first_watermark AND NOT EXISTS (
        FROM timely WHERE timely.user_id = first_run.user_id AND NOT timely.is_end
                      AND timely.event_time <= first_run.event_time)),
both_runs AS (
    SELECT *, 1 AS run, first_watermark AS final_watermark FROM first_run
    UNION ALL
    SELECT *, lead(resumed) OVER (PARTITION BY user_id ORDER BY event_time, is_end), 2, last_watermark
    FROM resumed)
SELECT user_id, event_time AS session_start_time, next.event_time AS session_end_time,
       coalesce((epoch_us(next.event_time) - epoch_us(event_time)) // 1000000, 900) AS session_duration_seconds
FROM both_runs WHERE NOT is_end AND (next.is_end OR next IS NULL AND deadline < final_watermark)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run DESC, event_time DESC) = 1"""


def stream_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sessions in hourly micro-batches, with late markers and timeouts, and append every emitted session."""
    workspace = Workspace(spark)
    name = "session_history"
    history_table = workspace.log(name, USER_SESSIONS.schema)
    replayer = workspace.replay_hourly(
        ExportReader(spark, data_dir).activity_messages()
    )
    query = track_sessions(
        workspace.replay_runner(),
        name,
        replayer.topic.stream(spark),
        history_table.append,
    )
    replayer.feed(query, then_empty_batch=True)
    return history_table.read()


def _run_streaming_aggregation(
    workspace: Workspace,
    name: str,
    aggregates: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drain a streaming aggregation and apply `build_report` to both its finalized and its pending groups.

    Finalized groups are appended to one table as the watermark passes them. Pending groups are snapshotted to
    another table. They remain in the state store, so a later run in the same workspace can still update them.
    """
    runner = workspace.runner()
    report_schema = build_report(aggregates).schema
    finalized_table = workspace.log(name, report_schema)
    pending_table = workspace.log(f"{name}_pending", report_schema)

    def append_finalized(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df) as staged_df:
            finalized_table.append(build_report(staged_df), batch)

    await_all([runner.each_batch(name, aggregates, append_finalized, "append")])
    if not finalized_table.is_new:
        pending_table.replace(build_report(runner.unfinished(name, aggregates)))
    return finalized_table.read().union(pending_table.read())


def stream_inactivity_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits with a 15-minute inactivity gap, including open visits."""
    events = decode_events(ExportReader(spark, data_dir).activity_topic().stream(spark))
    return _run_streaming_aggregation(
        Workspace(spark, home), "visits", aggregate_visits(events), visit_report
    )


BACKLOG_VISITS_SQL = f"WITH {ACTIVITY_CTE}, {VISITS_CTE} SELECT * FROM visits"


def stream_abandoned_baskets(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Report basket views in the enriched topic that are not followed by a payment view within 15 minutes."""
    messages = ExportReader(spark, data_dir).enriched_topic().stream(spark)
    events = decode_enriched(prefilter_messages(messages, BASKET_PAGE, PAYMENT_PAGE))
    return _run_streaming_aggregation(
        Workspace(spark, home),
        "baskets",
        aggregate_baskets_and_payments(events),
        abandoned_baskets,
    )


ABANDONED_BASKETS_SQL = f"""WITH {ENRICHED_CTE},
views AS (SELECT * FROM clicks WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT DISTINCT user_id, event_time AS basket_time FROM views basket
WHERE page_url = '/basket' AND NOT EXISTS (
    FROM views WHERE page_url = '/pay' AND user_id = basket.user_id
                 AND event_time BETWEEN basket.event_time AND basket.event_time + INTERVAL 15 MINUTE)"""
