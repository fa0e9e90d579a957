"""Session analytics jobs over historical events in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import journeys, session_stats
from footfall.operators.groups import latest_per_key
from footfall.operators.sessions import (
    completed_sessions,
    count_marker_outcomes,
    sessionize,
)
from footfall.operators.visits import visits
from footfall.plans.shared_sql import LAKE_CTE, MARKERS_CTE, SESSIONS_CTE, VISITS_CTE
from footfall.sources.exports import ExportReader


def sessions_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the lake's start and end markers into completed sessions."""
    return completed_sessions(ExportReader(spark, data_dir).lake())


COMPLETED_SESSIONS_SQL = f"WITH {LAKE_CTE}, {SESSIONS_CTE} SELECT * FROM completed"


def sessions_with_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full session history from the lake's markers, including timed-out sessions."""
    return sessionize(ExportReader(spark, data_dir).lake())


ALL_SESSIONS_SQL = f"WITH {LAKE_CTE}, {SESSIONS_CTE} SELECT * FROM sessions"


def latest_session_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest session in the lake, i.e. the expected contents of the session table."""
    return latest_per_key(
        sessions_with_timeouts(spark, data_dir), ["user_id"], ["session_start_time"]
    )


LATEST_SESSIONS_SQL = f"WITH {LAKE_CTE}, {SESSIONS_CTE} SELECT * FROM latest_sessions"


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's archived events into visits using a 15-minute inactivity gap instead of markers."""
    return visits(ExportReader(spark, data_dir).lake())


LAKE_VISITS_SQL = f"WITH {LAKE_CTE}, {VISITS_CTE} SELECT * FROM visits"


def session_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session markers by day and outcome: paired, overwritten, open, orphaned or unusable."""
    return count_marker_outcomes(ExportReader(spark, data_dir).lake())


MARKER_OUTCOMES_SQL = f"""WITH {LAKE_CTE}, {MARKERS_CTE}
SELECT event_time::DATE AS activity_date, outcome, count(*) AS marker_count
FROM (SELECT event_time,
             CASE WHEN event_type = 'session_end' AND previous_type = 'session_start' THEN 'paired_end'
                  WHEN event_type = 'session_end' THEN 'orphan_end'
                  WHEN next_type = 'session_end' THEN 'paired_start'
                  WHEN next_type = 'session_start' THEN 'overwritten_start'
                  ELSE 'open_start' END AS outcome
      FROM markers
      UNION ALL
      SELECT event_time, 'unusable' FROM clicks
      WHERE event_type IN ('session_start', 'session_end') AND (user_id IS NULL OR event_time IS NULL))
GROUP BY ALL"""


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily completed and timed-out session counts, distinct users and duration statistics."""
    return session_stats.compute_daily_stats(sessions_with_timeouts(spark, data_dir))


DAILY_SESSION_STATS_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}
SELECT session_start_time::DATE AS activity_date, count(seconds) AS completed_sessions,
       count(*) - count(seconds) AS timed_out_sessions, count(DISTINCT user_id) AS session_users,
       avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT *, CASE WHEN session_end_time IS NOT NULL THEN session_duration_seconds END AS seconds
      FROM sessions)
GROUP BY activity_date"""


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration for each hour of the day."""
    return session_stats.estimate_duration_quantiles(
        sessions_completed(spark, data_dir)
    )


def session_timeout_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed sessions that exceed each candidate timeout, to help tune the session timeout."""
    return session_stats.count_sessions_exceeding_timeouts(
        sessions_completed(spark, data_dir)
    )


SESSIONS_EXCEEDING_TIMEOUTS_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}
SELECT timeout_seconds, (SELECT count(*) FROM completed) AS completed_sessions, count(user_id) AS cut_sessions,
       count(user_id) / (SELECT nullif(count(*), 0) FROM completed) AS cut_share
FROM (SELECT unnest([60, 300, 600, 900, 1800, 3600, 14400]) AS timeout_seconds)
LEFT JOIN completed ON session_end_time - session_start_time > to_seconds(timeout_seconds)
GROUP BY timeout_seconds"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour, to help size the session state."""
    return session_stats.compute_hourly_peak_concurrency(
        sessions_completed(spark, data_dir)
    )


HOURLY_PEAK_CONCURRENCY_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE},
changes AS (
    SELECT session_start_time AS instant, 1 AS change FROM completed
    UNION ALL SELECT session_end_time, -1 FROM completed
    UNION ALL SELECT date_trunc('hour', session_start_time), 0 FROM completed),
levels AS (
    SELECT instant, count(*) FILTER (change = 1) AS started, sum(sum(change)) OVER (ORDER BY instant) AS level
    FROM changes GROUP BY instant)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(level)::BIGINT AS peak_sessions
FROM levels GROUP BY hour_start HAVING sessions_started > 0"""


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each completed session with its view and click counts and its entry and exit pages."""
    return journeys.session_activity(ExportReader(spark, data_dir).lake())


_SESSION_EVENTS_CTE = """inside AS (
    SELECT completed.*, event_time, event_type, CASE WHEN event_type = 'page_view' THEN page_url END AS page
    FROM completed LEFT JOIN clicks
    ON clicks.user_id = completed.user_id AND event_time BETWEEN session_start_time AND session_end_time)"""

SESSION_ACTIVITY_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}, {_SESSION_EVENTS_CTE}
SELECT user_id, session_start_time, session_end_time, count(page) AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count, count(DISTINCT page) AS distinct_pages,
       first(page ORDER BY event_time, page) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY event_time, page) FILTER (page IS NOT NULL) AS exit_page
FROM inside GROUP BY ALL"""


def entry_page_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and bounce rate for each entry page."""
    return journeys.bounce_rates(ExportReader(spark, data_dir).lake())


BOUNCE_RATES_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}, {_SESSION_EVENTS_CTE}
SELECT entry_page, count(*) AS session_count, count(*) FILTER (views = 1) AS bounce_count,
       bounce_count / session_count AS bounce_rate
FROM (SELECT first(page ORDER BY event_time, page) AS entry_page, count(DISTINCT (event_time, page)) AS views
      FROM inside WHERE page IS NOT NULL GROUP BY user_id, session_start_time)
GROUP BY entry_page"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach each checkout funnel step: start, catalog, basket and payment."""
    return journeys.daily_funnel(ExportReader(spark, data_dir).lake())


CHECKOUT_FUNNEL_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}, {_SESSION_EVENTS_CTE},
trails AS (
    SELECT session_start_time, min(event_time) FILTER (page = '/start') AS at_start,
           list(event_time) FILTER (page = '/catalog') AS catalogs,
           list(event_time) FILTER (page = '/basket') AS baskets,
           list(event_time) FILTER (page = '/pay') AS payments
    FROM inside GROUP BY user_id, session_start_time),
to_catalog AS (SELECT *, list_min([t FOR t IN catalogs IF t > at_start]) AS at_catalog FROM trails),
to_basket AS (SELECT *, list_min([t FOR t IN baskets IF t > at_catalog]) AS at_basket FROM to_catalog),
to_pay AS (SELECT *, list_min([t FOR t IN payments IF t > at_basket]) AS at_pay FROM to_basket)
SELECT session_start_time::DATE AS activity_date, count(*) AS session_count, count(at_start) AS reached_start,
       count(at_catalog) AS reached_catalog, count(at_basket) AS reached_basket, count(at_pay) AS reached_pay
FROM to_pay GROUP BY activity_date"""
