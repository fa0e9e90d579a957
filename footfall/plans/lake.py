"""Jobs that load, validate and maintain the event lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.files import Folder
from footfall.model import EVENT_FIELDS
from footfall.operators import archive
from footfall.operators.codec import decode_enriched, encode_events
from footfall.plans.shared_sql import (
    ACTIVITY_CTE,
    ENRICHED_CTE,
    LAKE_CTE,
    to_json_sql,
    to_utc_sql,
)
from footfall.plans.workspace import Workspace
from footfall.sinks.lake import write_compact_lake, write_lake
from footfall.sources.exports import ExportReader
from footfall.sources.lake import read_lake
from footfall.sources.topics import FolderTopic
from footfall.streaming.relay import LAKE_OUTPUT, start_lake_sink
from footfall.streaming.runner import await_all

_UTC_DATE_EXPR = "strftime(event_time, '%Y-%m-%d')"


def stream_event_lake(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Decode every message in the activity stream, append it to the lake, and return the lake."""
    workspace = Workspace(spark, home)
    messages = ExportReader(spark, data_dir).activity_topic().stream(spark)
    await_all(
        [start_lake_sink(workspace.runner(), messages, workspace.path(LAKE_OUTPUT))]
    )
    return read_lake(spark, workspace.path(LAKE_OUTPUT))


ARCHIVED_BACKLOG_SQL = f"""WITH {ACTIVITY_CTE}
SELECT event_time, user_id, page_url, event_type, {_UTC_DATE_EXPR} AS event_date FROM clicks"""


def lake_append_backlog(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append the topic's backlog to an existing lake and report row count growth per date partition."""
    workspace = Workspace(spark, home)
    existing_events = ExportReader(spark, data_dir).lake()
    _ensure_partitioned_lake(existing_events, workspace)
    return archive.partition_growth(
        existing_events, stream_event_lake(spark, data_dir, workspace.home)
    )


PARTITION_GROWTH_SQL = f"""WITH {ACTIVITY_CTE}
SELECT event_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after
FROM (SELECT nullif(event_date, '') AS event_date, false AS is_new FROM lake_events
      UNION ALL SELECT {_UTC_DATE_EXPR}, true FROM clicks)
GROUP BY event_date"""


def lake_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2025-02-12",
    last_date: str = "2025-02-18",
    home: str | None = None,
) -> DataFrame:
    """Read a date range from the lake using partition pruning."""
    path = _ensure_partitioned_lake(
        ExportReader(spark, data_dir).lake(), Workspace(spark, home)
    )
    return read_lake(spark, path, first_date, last_date)


DATE_RANGE_SQL = f"WITH {LAKE_CTE} SELECT * FROM clicks WHERE event_date BETWEEN '2025-02-12' AND '2025-02-18'"


def _ensure_partitioned_lake(events: DataFrame, workspace: Workspace) -> str:
    """Write `events` to the workspace's partitioned lake unless an earlier run did, and return its path."""
    lake_dir = Folder(events.sparkSession, workspace.path(LAKE_OUTPUT))
    if not lake_dir.exists("_SUCCESS"):
        write_lake(events, lake_dir.path)
    return lake_dir.path


def lake_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date partition's row count, time range, and counts of mispartitioned and all-null rows."""
    return archive.partition_summary(ExportReader(spark, data_dir).lake())


PARTITION_SUMMARY_SQL = f"""WITH {LAKE_CTE}
SELECT event_date, count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) FILTER (event_date IS DISTINCT FROM {_UTC_DATE_EXPR}) AS misfiled_count,
       count(*) FILTER (event_time IS NULL AND coalesce(user_id, page_url, event_type) IS NULL) AS blank_count
FROM clicks GROUP BY event_date"""


def lake_clean_and_compact(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write a compacted copy of the lake without duplicates or all-null rows. The source is not modified."""
    path = Workspace(spark, home).path("clean_lake")
    write_compact_lake(archive.clean_lake(ExportReader(spark, data_dir).lake()), path)
    return read_lake(spark, path)


CLEAN_LAKE_SQL = f"""WITH {LAKE_CTE}
SELECT DISTINCT event_time, user_id, page_url, event_type, {_UTC_DATE_EXPR} AS event_date
FROM clicks WHERE event_time IS NOT NULL OR coalesce(user_id, page_url, event_type) IS NOT NULL"""


def lake_replay_to_topic(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish archived events as input messages so that the application can reprocess them."""
    topic = FolderTopic(Workspace(spark, home).path("replayed_activity"))
    topic.publish(encode_events(ExportReader(spark, data_dir).lake()))
    return topic.read(spark).select(col("value").cast("string"))


_PAYLOAD_FIELD_EXPRS = {name: name for name in EVENT_FIELDS} | {
    "event_time": "strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ')"
}
REPLAYED_MESSAGES_SQL = (
    f"WITH {LAKE_CTE} SELECT {to_json_sql(**_PAYLOAD_FIELD_EXPRS)} AS value FROM clicks"
)


def reconcile_lake_with_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose counts differ between the lake and the enriched topic, which are written independently."""
    reader = ExportReader(spark, data_dir)
    return archive.reconcile(
        reader.lake(), decode_enriched(reader.enriched_messages(), keep=["broker_time"])
    )


LAKE_TOPIC_DIFFERENCES_SQL = f"""WITH {ENRICHED_CTE}
SELECT event_time, user_id, page_url, event_type,
       count(*) FILTER (in_lake) AS lake_count, count(*) FILTER (NOT in_lake) AS topic_count,
       CASE WHEN topic_count = 0 THEN 'missing_in_topic' WHEN lake_count = 0 THEN 'missing_in_lake'
            ELSE 'count_differs' END AS status
FROM (SELECT {to_utc_sql("event_time")} AS event_time, user_id, page_url, event_type, true AS in_lake FROM lake_events
      UNION ALL SELECT event_time, user_id, page_url, event_type, false FROM clicks)
WHERE event_time IS NOT NULL
GROUP BY event_time, user_id, page_url, event_type
HAVING lake_count <> topic_count AND (topic_count > 0 OR event_time >= (SELECT min(broker_time) FROM clicks))"""
