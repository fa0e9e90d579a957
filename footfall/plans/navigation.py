"""Jobs that analyze user navigation paths through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.model import PAYMENT_PAGE
from footfall.operators import navigation, walks
from footfall.plans.shared_sql import LAKE_CTE
from footfall.sources.exports import ExportReader


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions to build the site's navigation graph."""
    return navigation.compute_page_transitions(
        navigation.page_flows(ExportReader(spark, data_dir).lake())
    )


_VIEWS_CTE = """views AS (
    SELECT DISTINCT user_id, event_time, page_url FROM clicks
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL AND page_url IS NOT NULL)"""

_STEPS_CTE = f"""{_VIEWS_CTE},
steps AS (
    SELECT page_url AS from_page,
           CASE WHEN lead(event_time) OVER timeline <= event_time + INTERVAL 15 MINUTE
                THEN lead(page_url) OVER timeline END AS to_page
    FROM views WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, page_url))"""

PAGE_FLOWS_SQL = f"WITH {LAKE_CTE}, {_STEPS_CTE} SELECT from_page, to_page, count(*) AS move_count FROM steps GROUP BY ALL"

PAGE_TRANSITIONS_SQL = f"""
SELECT *, move_count / sum(move_count) OVER (PARTITION BY from_page) AS move_share
FROM ({PAGE_FLOWS_SQL}) WHERE to_page IS NOT NULL"""


def common_page_paths(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """List the most frequent three-page navigation paths."""
    return navigation.get_top_paths(ExportReader(spark, data_dir).lake(), places)


TOP_PATHS_SQL = f"""WITH {LAKE_CTE}, {_VIEWS_CTE},
runs AS (
    SELECT lag(page_url) OVER timeline AS first_page, page_url AS second_page,
           lead(page_url) OVER timeline AS third_page
    FROM views WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, page_url)
    QUALIFY lag(event_time) OVER timeline >= event_time - INTERVAL 15 MINUTE
        AND lead(event_time) OVER timeline <= event_time + INTERVAL 15 MINUTE)
SELECT *, count(*) AS path_count FROM runs GROUP BY ALL
ORDER BY path_count DESC, first_page, second_page, third_page LIMIT 100"""


def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment view to the last item, search or offer page the user viewed before it (last touch)."""
    return navigation.attribute_payments_to_last_touch(
        ExportReader(spark, data_dir).lake()
    )


LAST_TOUCH_PAYMENTS_SQL = f"""WITH {LAKE_CTE}, {_VIEWS_CTE},
touches AS (
    SELECT user_id, event_time AS touch_time, max(page_url) AS touch_page FROM views
    WHERE page_url NOT IN ('/start', '/catalog', '/basket', '/pay') AND NOT starts_with(page_url, '/pay/')
    GROUP BY ALL),
payments AS (
    SELECT *, event_time <= touch_time + INTERVAL 7 DAY AS is_credited
    FROM (FROM views WHERE page_url = '/pay') paid
    ASOF LEFT JOIN touches ON paid.user_id = touches.user_id AND event_time > touch_time)
SELECT CASE WHEN is_credited THEN touch_page END AS source_page, count(*) AS payment_count,
       avg((epoch_us(event_time) - epoch_us(touch_time)) // 1000000) FILTER (is_credited) AS mean_seconds_to_payment
FROM payments GROUP BY source_page"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's centrality in the navigation graph using PageRank."""
    return walks.compute_page_rank(
        navigation.page_flows(ExportReader(spark, data_dir).lake())
    )


def checkout_reach_probability(
    spark: SparkSession, data_dir: str, goal: str = PAYMENT_PAGE, moves: int = 10
) -> DataFrame:
    """Compute the probability of reaching the `goal` page from each page within `moves` transitions."""
    return walks.reach_probability(
        navigation.page_flows(ExportReader(spark, data_dir).lake()), goal, moves
    )


REACH_PROBABILITY_SQL = f"""WITH RECURSIVE flows AS ({PAGE_FLOWS_SQL}),
chances AS (
    SELECT DISTINCT 0 AS moves, from_page AS page_url, (from_page = '/pay')::DOUBLE AS chance FROM flows
    UNION ALL
    SELECT here.moves + 1, from_page,
           CASE WHEN from_page = '/pay' THEN 1
                ELSE sum(move_count * coalesce(onward.chance, 0)) / sum(move_count) END
    FROM chances here JOIN flows ON from_page = here.page_url
    LEFT JOIN chances onward ON to_page = onward.page_url
    WHERE here.moves < 10 GROUP BY here.moves, from_page)
SELECT page_url, chance AS reach_probability FROM chances WHERE moves = 10"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure views, clicks per view and dwell time for every URL."""
    return navigation.engagement(ExportReader(spark, data_dir).lake())


PAGE_ENGAGEMENT_SQL = f"""WITH {LAKE_CTE},
dwells AS (
    SELECT *, CASE WHEN event_type = 'page_view' AND user_id IS NOT NULL THEN
        epoch_us(min(event_time) FILTER (event_type IN ('page_view', 'session_end')) OVER (
            PARTITION BY user_id ORDER BY event_time
            RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 15 MINUTE FOLLOWING))
        - epoch_us(event_time) END AS dwell
    FROM clicks WHERE event_time IS NOT NULL)
SELECT page_url, count(*) FILTER (event_type = 'page_view') AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count, click_count / view_count AS clicks_per_view,
       count(dwell) AS timed_views, avg(dwell) / 1e6 AS mean_dwell_seconds
FROM dwells WHERE page_url IS NOT NULL GROUP BY page_url HAVING view_count > 0"""
