"""Jobs that compute user metrics from historical events in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType

from footfall.model import COUNT, TableSpec, schema
from footfall.operators import audience, users
from footfall.plans.shared_sql import LAKE_CTE, SESSIONS_CTE, build_sliding_windows_sql
from footfall.plans.workspace import Workspace
from footfall.sources.exports import ExportReader

DAILY_USER_SUMMARIES = TableSpec(
    "daily_user_summaries",
    schema(activity_date=DateType(), event_count=COUNT, users=BinaryType()),
    key=("activity_date",),
    update=("event_count", "users"),
)

_VALID_USER_EVENTS_CTE = """known AS (
    SELECT *, event_time::DATE AS activity_date FROM clicks
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per sliding five-minute window over the whole lake."""
    return audience.active_users(ExportReader(spark, data_dir).lake())


def active_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users exactly per sliding five-minute window, as a baseline for the streaming estimate."""
    return audience.exact_active_users(ExportReader(spark, data_dir).lake())


EXACT_ACTIVE_USERS_SQL = f"""WITH {LAKE_CTE}
SELECT window_start, window_end, count(DISTINCT user_id) AS active_user_count
FROM {build_sliding_windows_sql("clicks")} GROUP BY ALL"""


def page_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct visitors and exact view counts per page and day."""
    return audience.page_visitors(ExportReader(spark, data_dir).lake())


def active_user_summaries_merge(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert daily user sketches and merge them into daily, weekly and monthly active user estimates."""
    summary_table = Workspace(spark, home).table(DAILY_USER_SUMMARIES)
    summary_table.upsert(audience.daily_summaries(ExportReader(spark, data_dir).lake()))
    return audience.merge_summaries(summary_table.read())


def daily_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, new and trailing seven-day active users."""
    return audience.daily_and_weekly_users(ExportReader(spark, data_dir).lake())


DAILY_AND_WEEKLY_USERS_SQL = f"""WITH {LAKE_CTE}, {_VALID_USER_EVENTS_CTE}
SELECT activity_date, count(DISTINCT user_id) AS daily_users,
       count(DISTINCT user_id) FILTER (activity_date = first_date) AS new_users,
       (SELECT count(DISTINCT user_id) FROM known
        WHERE known.activity_date BETWEEN days.activity_date - 6 AND days.activity_date) AS weekly_users
FROM (SELECT *, min(activity_date) OVER (PARTITION BY user_id) AS first_date FROM known) days
GROUP BY activity_date"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by first-seen week."""
    return audience.weekly_retention(ExportReader(spark, data_dir).lake())


WEEKLY_RETENTION_SQL = f"""WITH {LAKE_CTE}, {_VALID_USER_EVENTS_CTE},
members AS (
    SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week FROM known GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((activity_date - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM known JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users"""


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user: first and last seen times, activity counts, top page and session totals."""
    return users.build_user_profiles(ExportReader(spark, data_dir).lake())


USER_PROFILES_SQL = f"""WITH {LAKE_CTE}, {SESSIONS_CTE}, {_VALID_USER_EVENTS_CTE}
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT activity_date) AS active_days, count(*) FILTER (event_type = 'page_view') AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       (SELECT page_url FROM known views
        WHERE views.user_id = known.user_id AND event_type = 'page_view' AND page_url IS NOT NULL
        GROUP BY page_url ORDER BY count(*) DESC, page_url LIMIT 1) AS top_page,
       (SELECT count(*) FROM completed WHERE completed.user_id = known.user_id) AS completed_sessions,
       (SELECT coalesce(sum(session_duration_seconds), 0)::BIGINT FROM completed
        WHERE completed.user_id = known.user_id) AS session_seconds
FROM known GROUP BY user_id"""


def heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the users and pages with a large share of all events, which are the hot keys in other jobs."""
    hot_keys = users.find_heavy_hitters(
        ExportReader(spark, data_dir).lake(), ["user_id", "page_url"], min_share
    )
    return hot_keys.withColumnRenamed("row_count", "estimated_count")


HEAVY_HITTERS_SQL = """
SELECT field_name, field_value, count(*) AS estimated_count
FROM (UNPIVOT (SELECT user_id, page_url FROM lake_events) ON user_id, page_url
      INTO NAME field_name VALUE field_value)
GROUP BY field_name, field_value
QUALIFY estimated_count * 200 >= sum(count(*)) OVER (PARTITION BY field_name)"""
