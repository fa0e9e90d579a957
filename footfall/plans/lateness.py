"""Jobs that measure event lateness and the resulting data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import lateness
from footfall.operators.codec import decode_enriched, decode_events
from footfall.plans.shared_sql import (
    ACTIVITY_CTE,
    newest_seen,
    build_sliding_windows_sql,
    watermark,
)
from footfall.sources.exports import ExportReader


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late messages that a stream with ten-second micro-batches would drop, and the affected outputs."""
    messages = ExportReader(spark, data_dir).activity_messages()
    return lateness.late_events(
        decode_events(messages, keep=["message_id", "broker_time"])
    )


_BATCH_EXPR = "time_bucket(INTERVAL 10 SECOND, broker_time)"
_IS_VIEW = "event_type = 'page_view'"
_IS_MARKER = "event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL"
_MINUTE_END_EXPR = "date_trunc('minute', event_time) + INTERVAL 1 MINUTE"
_WITH_MAX_VIEW_TIME = newest_seen("clicks", _BATCH_EXPR, _IS_VIEW, "newest_view")
_WITH_MAX_EVENT_TIMES = newest_seen(
    newest_seen(_WITH_MAX_VIEW_TIME, _BATCH_EXPR, _IS_MARKER, "newest_marker"),
    _BATCH_EXPR,
)

LATE_EVENTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT message_id, event_time,
       coalesce({_IS_VIEW} AND {_MINUTE_END_EXPR} <= {watermark("newest_view")}, false) AS view_dropped,
       coalesce({_IS_MARKER} AND event_time <= {watermark("newest_marker")}, false) AS marker_dropped,
       (count(*) FILTER (window_end <= {watermark("newest")}))::INTEGER AS windows_lost
FROM {build_sliding_windows_sql(_WITH_MAX_EVENT_TIMES)}
GROUP BY ALL HAVING view_dropped OR marker_dropped OR windows_lost > 0"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page views that each candidate watermark delay would drop, to help tune the delay."""
    messages = ExportReader(spark, data_dir).activity_messages()
    return lateness.views_lost_by_delay(decode_events(messages, keep=["broker_time"]))


DROPPED_VIEWS_BY_DELAY_SQL = f"""WITH {ACTIVITY_CTE},
views AS (SELECT *, {_MINUTE_END_EXPR} AS window_end FROM {_WITH_MAX_VIEW_TIME} WHERE {_IS_VIEW} AND event_time IS NOT NULL)
SELECT delay_seconds, (SELECT count(*) FROM views) AS total_views, count(window_end) AS dropped_views,
       count(window_end) / (SELECT nullif(count(*), 0) FROM views) AS dropped_share,
       count(DISTINCT window_end) AS affected_minutes
FROM (SELECT unnest([0, 30, 60, 120, 180, 300, 900, 3600]) AS delay_seconds)
LEFT JOIN views ON window_end <= {watermark("newest_view", "to_seconds(delay_seconds)")}
GROUP BY delay_seconds"""


def fast_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose clocks run ahead, since they advance the watermark and make other users' events late."""
    messages = ExportReader(spark, data_dir).activity_messages()
    return lateness.detect_clock_skew(decode_events(messages, keep=["broker_time"]))


CLOCK_SKEW_SQL = f"""WITH {ACTIVITY_CTE}
SELECT user_id, count(*) AS event_count, count(*) FILTER (lead_ms > 0) AS ahead_count,
       count(*) FILTER (lead_ms > 120000) AS harmful_count, max(lead_ms) AS max_lead_ms
FROM (SELECT user_id, (epoch_us(event_time) - epoch_us(broker_time)) // 1000 AS lead_ms
      FROM clicks WHERE event_time IS NOT NULL)
GROUP BY user_id HAVING ahead_count > 0"""


def processing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the lag between event time and processing time in the enriched topic."""
    return lateness.hourly_processing_lag(
        decode_enriched(ExportReader(spark, data_dir).enriched_messages())
    )
