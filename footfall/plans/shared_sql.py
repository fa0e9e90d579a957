"""Shared SQL fragments for the `*_SQL` reference queries defined alongside the jobs.

Each reference query expresses its job's expected result in simple, unoptimized DuckDB SQL, and the tests
compare the two. Exported tables are exposed as views of the same name. Output timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from footfall.model import ENRICHED_FIELDS, EVENT_FIELDS


def to_utc_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def watermark(max_event_time: str, delay: str = "INTERVAL 2 MINUTE") -> str:
    return f"date_trunc('millisecond', {max_event_time}) - {delay}"


def to_json_sql(**fields: str) -> str:
    """Build SQL that serializes string fields as a compact JSON object, omitting null fields."""
    members = ", ".join(
        f"""'"{name}":' || to_json({value})""" for name, value in fields.items()
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def build_sliding_windows_sql(relation: str) -> str:
    """Build SQL that expands each row with a non-null `event_time` into its five sliding windows."""
    return f"""(
    SELECT *, date_trunc('minute', event_time) - back * INTERVAL 1 MINUTE AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS back FROM {relation} WHERE event_time IS NOT NULL))"""


def build_view_counts_sql(relation: str) -> str:
    """Build SQL that counts page views per minute and non-null URL."""
    return f"""
    SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           page_url, count(*) AS view_count
    FROM {relation}
    WHERE event_type = 'page_view' AND event_time IS NOT NULL AND page_url IS NOT NULL
    GROUP BY window_start, page_url"""


def _build_decode_sql(relation: str, fields: Sequence[str]) -> str:
    def build_field_sql(name: str) -> str:
        raw_expr = f"json_extract_string(body, '$.{name}')"
        if not name.endswith("_time"):
            return f"{raw_expr} AS {name}"
        tz_aware_expr = rf"""CASE
            WHEN regexp_full_match({raw_expr}, '\d{{4}}-\d\d-\d\d') THEN {raw_expr} || 'T00:00:00Z'
            WHEN regexp_full_match({raw_expr}, '\d{{4}}-\d\d-\d\d[T ][\d:.]+') THEN {raw_expr} || 'Z'
            WHEN regexp_full_match({raw_expr}, '\d{{4}}-\d\d-\d\d[T ][\d:.]+[Z+-].*') THEN {raw_expr} END"""
        return f"{to_utc_sql(f'try_cast({tz_aware_expr} AS TIMESTAMPTZ)')} AS {name}"

    return f"""(
    SELECT message_id, {to_utc_sql("broker_time")} AS broker_time, value, body, {", ".join(map(build_field_sql, fields))}
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM {relation}))"""


# Each of these three CTEs defines `clicks`, the input events for the rest of the query.
LAKE_CTE = f"clicks AS (SELECT * REPLACE ({to_utc_sql('event_time')} AS event_time) FROM lake_events)"
ACTIVITY_CTE = "clicks AS " + _build_decode_sql(
    "(SELECT *, try(decode(value)) AS text FROM activity_messages)", EVENT_FIELDS
)
ENRICHED_CTE = "clicks AS " + _build_decode_sql(
    "(SELECT *, value AS text FROM enriched_messages)", ENRICHED_FIELDS
)

MARKERS_CTE = """markers AS (
    SELECT *, lag(event_type) OVER timeline AS previous_type, lead(event_type) OVER timeline AS next_type,
           lead(event_time) OVER timeline AS next_time
    FROM clicks
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, event_type DESC))"""

SESSIONS_CTE = f"""{MARKERS_CTE},
completed AS (
    SELECT user_id, event_time AS session_start_time, next_time AS session_end_time,
           (epoch_us(next_time) - epoch_us(event_time)) // 1000000 AS session_duration_seconds
    FROM markers WHERE event_type = 'session_start' AND next_type = 'session_end'),
sessions AS (
    SELECT * FROM completed
    UNION ALL
    SELECT user_id, event_time, NULL, 900 FROM markers
    WHERE event_type = 'session_start' AND next_type IS NULL
      AND date_trunc('millisecond', event_time) + INTERVAL 15 MINUTE
          < (SELECT {watermark("max(event_time)")} FROM markers)),
latest_sessions AS (
    SELECT * FROM sessions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_time DESC) = 1)"""

VISITS_CTE = """gaps AS (
    SELECT user_id, event_time, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps),
visits AS (
    SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
           (epoch_us(last_time) - epoch_us(first_time)) // 1000000 AS duration_seconds, count(*) AS event_count
    FROM numbered GROUP BY user_id, visit)"""


def newest_seen(
    relation: str, batch_expr: str, condition: str = "true", alias: str = "newest"
) -> str:
    """Build SQL that adds column `alias`: the max event time matching `condition`, at least two batches earlier."""
    return f"""(
    SELECT * EXCLUDE (batch) FROM (SELECT *, {batch_expr} AS batch FROM {relation}) JOIN (
        SELECT {batch_expr} AS batch, max(max(event_time) FILTER ({condition})) OVER (
            ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS {alias}
        FROM clicks GROUP BY batch) USING (batch))"""
