"""Jobs that read, validate and republish topic messages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from footfall.functions.payloads import json_fields
from footfall.model import ENRICHED_FIELDS
from footfall.operators import codec, validation
from footfall.plans.shared_sql import ACTIVITY_CTE, ENRICHED_CTE, to_json_sql
from footfall.plans.workspace import Workspace
from footfall.sinks.quarantine import write_validated_messages
from footfall.sources.exports import ExportReader
from footfall.sources.topics import FolderTopic
from footfall.streaming.distinct import read_deduplicated_events, start_deduplication
from footfall.streaming.relay import (
    ENRICHED_OUTPUT,
    start_enriched_topic,
    start_publishing,
)
from footfall.streaming.runner import await_all

BACKLOG_END = datetime(2025, 3, 4, 3, tzinfo=UTC)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw message into a typed event. Unparseable values become null instead of raising errors."""
    return codec.decode_events(
        ExportReader(spark, data_dir).activity_messages(), keep=["message_id"]
    )


DECODED_EVENTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT message_id, event_time, user_id, page_url, event_type, strftime(event_time, '%Y-%m-%d') AS event_date
FROM clicks"""


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Quarantine invalid messages that the outputs would silently drop, and list them with a rejection reason."""
    validated_messages = validation.validate(
        ExportReader(spark, data_dir).activity_messages()
    )
    outputs = write_validated_messages(
        validated_messages, Workspace(spark, home).path("triage")
    )
    return outputs.quarantined.select(
        "message_id", "reason", octet_length("value").alias("value_bytes")
    )


QUARANTINED_MESSAGES_SQL = f"""WITH {ACTIVITY_CTE}
SELECT message_id,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN json_extract_string(body, '$.event_time') IS NULL THEN 'missing_time'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN page_url IS NULL THEN 'missing_url'
            WHEN coalesce(event_type, '') NOT IN ('page_view', 'click', 'session_start', 'session_end')
            THEN 'unknown_type' END AS reason,
       octet_length(value)::INTEGER AS value_bytes
FROM clicks WHERE reason IS NOT NULL"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that clients send, and whether each field is in the expected schema."""
    return validation.build_field_inventory(
        ExportReader(spark, data_dir).activity_messages()
    )


FIELD_INVENTORY_SQL = f"""WITH {ACTIVITY_CTE}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       field.key IN ('event_time', 'user_id', 'page_url', 'event_type') AS in_schema,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM clicks, json_each(body) AS field GROUP BY ALL"""


def resent_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts and the maximum resend delay per hour, to help size the deduplication window."""
    messages = ExportReader(spark, data_dir).activity_messages()
    return validation.compute_hourly_duplicate_stats(
        codec.decode_events(messages, keep=["broker_time"])
    )


HOURLY_DUPLICATE_STATS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT date_trunc('hour', first_arrival) AS hour_start, count(*) AS event_count,
       count(*) FILTER (copies > 1) AS resent_events, sum(copies - 1)::BIGINT AS extra_messages,
       max((epoch_us(last_arrival) - epoch_us(first_arrival)) // 1000000) FILTER (copies > 1) AS max_resend_seconds
FROM (SELECT count(*) AS copies, min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
      FROM clicks WHERE event_time IS NOT NULL GROUP BY event_time, user_id, page_url, event_type)
GROUP BY hour_start"""


def enrich_events(
    spark: SparkSession, data_dir: str, processing_time: datetime = BACKLOG_END
) -> DataFrame:
    """Serialize every message in the enriched topic's format, using the given processing time."""
    return codec.enrich(
        decode_events(spark, data_dir), lit(processing_time), keep=["message_id"]
    )


_ENRICHED_JSON = to_json_sql(
    event_time="event_time::VARCHAR",
    user_id="user_id",
    page_url="page_url",
    event_type="event_type",
    processing_time="'2025-03-04 03:00:00'",
)
ENRICHED_MESSAGES_SQL = (
    f"WITH {ACTIVITY_CTE} SELECT message_id, {_ENRICHED_JSON} AS value FROM clicks"
)


def stream_enriched_topic(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Republish the activity stream with its processing time, and return the published fields as strings."""
    workspace = Workspace(spark, home)
    messages = ExportReader(spark, data_dir).activity_topic().stream(spark)
    topic = FolderTopic(workspace.path(ENRICHED_OUTPUT))
    await_all([start_enriched_topic(workspace.runner(), messages, topic)])
    return (
        topic.read(spark)
        .select(json_fields(col("value"), ENRICHED_FIELDS).alias("sent"))
        .select("sent.*")
    )


def read_enriched_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Consume the enriched topic from the earliest offset into a table of typed rows, one per message."""
    messages = ExportReader(spark, data_dir).enriched_topic().stream(spark)
    return _drain_to_parquet(
        codec.decode_enriched(messages, keep=["message_id"]),
        Workspace(spark, home),
        "enriched_events",
    )


DECODED_ENRICHED_SQL = f"""WITH {ENRICHED_CTE}
SELECT message_id, event_time, user_id, page_url, event_type, processing_time FROM clicks"""


def stream_dedupe_enriched(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once enriched topic into a table with one row per event."""
    events = codec.decode_enriched(
        ExportReader(spark, data_dir).enriched_topic().stream(spark)
    )
    workspace = Workspace(spark, home)
    name = "distinct_events"
    await_all(
        [start_deduplication(workspace.runner(), name, events, workspace.path(name))]
    )
    return read_deduplicated_events(spark, workspace.path(name))


def _drain_to_parquet(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append all available rows in `stream` to a Parquet directory and return its contents."""
    sink = FolderTopic(workspace.path(name), stream.schema)
    await_all([start_publishing(workspace.runner(), name, stream, sink)])
    return sink.read(stream.sparkSession)
