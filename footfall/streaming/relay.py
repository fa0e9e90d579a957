"""Pass-through outputs that keep every event, even late or malformed ones: the lake and the enriched topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.files import Folder
from footfall.operators.codec import decode_events, enrich
from footfall.sinks.lake import append_to_lake
from footfall.sources.topics import FolderTopic, Topic
from footfall.streaming.runner import QueryRunner

LAKE_OUTPUT = "event_lake"
ENRICHED_OUTPUT = "enriched_activity"


def start_lake_sink(
    runner: QueryRunner, messages: DataFrame, path: str
) -> StreamingQuery:
    """Decode every message and append it to the lake at `path` exactly once.

    A new lake uses Spark's file sink, whose metadata log hides uncommitted batches from readers. The log would
    also hide pre-existing files, so a lake that has files but no log is appended to directly.
    """
    lake = Folder(runner.spark, path)
    events = decode_events(messages)
    if lake.children() and not lake.has_stream_log:
        return runner.each_batch(
            LAKE_OUTPUT,
            events,
            lambda df, batch: append_to_lake(df, path, batch),
            "append",
        )
    return runner.start_files(
        LAKE_OUTPUT,
        events.writeStream.format("parquet").partitionBy("event_date"),
        path,
    )


def start_publishing(
    runner: QueryRunner, name: str, messages: DataFrame, topic: Topic
) -> StreamingQuery:
    """Start a query that publishes a stream to a topic."""
    writer = topic.stream_writer(messages)
    if isinstance(topic, FolderTopic):
        return runner.start_files(name, writer, topic.path)
    return runner.start(name, writer)


def start_enriched_topic(
    runner: QueryRunner, messages: DataFrame, topic: Topic
) -> StreamingQuery:
    """Decode every message, add its batch's processing time and republish it with at-least-once delivery."""
    return start_publishing(
        runner, ENRICHED_OUTPUT, enrich(decode_events(messages)), topic
    )
