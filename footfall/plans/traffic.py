"""Page view analytics jobs over historical events in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import DAY, MINUTE
from footfall.operators import traffic
from footfall.plans.shared_sql import (
    LAKE_CTE,
    SESSIONS_CTE,
    build_sliding_windows_sql,
    build_view_counts_sql,
)
from footfall.sources.exports import ExportReader

_VIEWS_CTE = "views AS (SELECT * FROM clicks WHERE event_type = 'page_view' AND event_time IS NOT NULL)"


def _build_views_per_period_sql(unit: str) -> str:
    return f"""WITH {LAKE_CTE}, {_VIEWS_CTE}
    SELECT date_trunc('{unit}', event_time)::TIMESTAMP AS window_start,
           window_start + INTERVAL 1 {unit} AS window_end, page_url, count(*) AS view_count
    FROM views GROUP BY window_start, page_url"""


def page_views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's page views per URL and minute. Null URLs form a separate group."""
    return traffic.page_view_counts(ExportReader(spark, data_dir).lake(), MINUTE)


VIEWS_PER_MINUTE_SQL = _build_views_per_period_sql("minute")


def page_views_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's page views per URL and UTC day. Null URLs form a separate group."""
    return traffic.page_view_counts(ExportReader(spark, data_dir).lake(), DAY)


VIEWS_PER_DAY_SQL = _build_views_per_period_sql("day")


def page_view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute page views to hourly and daily totals for charts, including peak views per minute."""
    return traffic.roll_up_view_counts(page_views_per_minute(spark, data_dir))


VIEW_ROLLUP_SQL = f"""
SELECT grain, date_trunc(grain, minute_start) AS window_start,
       window_start + ('1 ' || grain)::INTERVAL AS window_end, page_url, sum(views)::BIGINT AS view_count,
       count(*) AS active_minutes, max(views) AS peak_minute_views
FROM (SELECT unnest(['hour', 'day']) AS grain, window_start AS minute_start, page_url, view_count AS views
      FROM ({VIEWS_PER_MINUTE_SQL}))
GROUP BY grain, window_start, page_url"""


def top_pages_per_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's most viewed pages, with their share of daily views and previous-day view count."""
    return traffic.get_daily_top_pages(ExportReader(spark, data_dir).lake(), places)


DAILY_TOP_PAGES_SQL = f"""WITH {LAKE_CTE}, {_VIEWS_CTE},
daily AS (
    SELECT event_time::DATE AS activity_date, page_url, count(*) AS view_count
    FROM views WHERE page_url IS NOT NULL GROUP BY ALL)
SELECT activity_date,
       (row_number() OVER (PARTITION BY activity_date ORDER BY view_count DESC, page_url))::INTEGER AS place,
       page_url, view_count, view_count / sum(view_count) OVER (PARTITION BY activity_date) AS view_share,
       coalesce((SELECT view_count FROM daily earlier
                 WHERE earlier.page_url = daily.page_url AND earlier.activity_date = daily.activity_date - 1),
                0) AS previous_views
FROM daily QUALIFY place <= 10"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a page's views spike well above its average over the preceding hour."""
    return traffic.detect_spikes(page_views_per_minute(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""WITH {LAKE_CTE}
SELECT page_url, window_start, view_count, hour_before / 60 AS baseline_views
FROM (SELECT *, coalesce(sum(view_count) OVER (PARTITION BY page_url ORDER BY window_start
                RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS hour_before
      FROM ({build_view_counts_sql("clicks")}))
WHERE view_count >= 3 AND view_count * 60 >= 5 * hour_before"""


def minute_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine page views, active users and ended sessions into one dashboard row per minute."""
    return traffic.build_minute_dashboard(ExportReader(spark, data_dir).lake())


MINUTE_DASHBOARD_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE},
minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start,
           count(*) FILTER (event_type = 'page_view') AS view_count
    FROM clicks WHERE event_time IS NOT NULL GROUP BY minute_start),
leaders AS (
    SELECT window_start AS minute_start, first(page_url ORDER BY view_count DESC, page_url) AS top_page
    FROM ({build_view_counts_sql("clicks")}) GROUP BY minute_start),
audience AS (
    SELECT window_end - INTERVAL 1 MINUTE AS minute_start, count(DISTINCT user_id) AS active_user_count
    FROM {build_sliding_windows_sql("clicks")} GROUP BY minute_start),
endings AS (
    SELECT date_trunc('minute', session_end_time) AS minute_start, count(*) AS ended,
           avg(session_duration_seconds) AS mean_session_seconds
    FROM completed GROUP BY minute_start)
SELECT minute_start, view_count, top_page, active_user_count, coalesce(ended, 0) AS sessions_ended,
       mean_session_seconds
FROM minutes LEFT JOIN leaders USING (minute_start) LEFT JOIN audience USING (minute_start)
LEFT JOIN endings USING (minute_start)"""
