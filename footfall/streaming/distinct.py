"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.files import Folder, staged
from footfall.functions.events import all_not_null
from footfall.functions.times import date_key
from footfall.model import EVENT_FIELDS, LAKE_SCHEMA, TIME, schema
from footfall.sinks.lake import append_to_lake
from footfall.sinks.upsert import Batch
from footfall.sources.lake import read_by_date
from footfall.streaming.runner import QueryRunner

_DEDUPLICATED_SCHEMA = StructType([*LAKE_SCHEMA, *schema(processing_time=TIME)])


def deduplicate_within_partitions(
    stream: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys` within each Arrow batch of a partition, keeping the maximum of each `greatest` column.

    Unlike aggregations, Spark's other stateful operators shuffle their input without a map-side combine, so a
    heavily duplicated message would overload one task. This function adds that combine step.
    """
    columns = [*keys, *greatest]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            aggregated = groups.aggregate([(name, "max") for name in greatest])
            yield from aggregated.select(
                [*keys, *(f"{name}_max" for name in greatest)]
            ).rename_columns(columns).to_batches()

    selected = stream.select(*columns)
    return selected.mapInArrow(deduplicate_batches, selected.schema)


def start_deduplication(
    runner: QueryRunner, name: str, enriched: DataFrame, path: str
) -> StreamingQuery:
    """Deduplicate the decoded enriched stream and write its timestamped events to `path`, partitioned by date.

    Each batch is checked against the existing output, so the query is stateless and duplicates are detected
    however late they arrive.
    """
    Folder(runner.spark, path).create()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df) as staged_df:
            append_to_lake(get_new_events(staged_df, path), path, batch)

    return runner.each_batch(name, enriched, write_batch, "append")


def get_new_events(enriched: DataFrame, path: str) -> DataFrame:
    """Return distinct timestamped events not yet in `path`, with their latest `processing_time` and `event_date`.

    Only the input's date partitions are read. Its distinct dates are collected to the driver, which is safe
    because their cardinality is bounded.
    """
    dated_df = enriched.where(all_not_null("event_time")).withColumn(
        "event_date", date_key("event_time")
    )
    dates = {date for (date,) in dated_df.select("event_date").distinct().collect()}
    existing = read_by_date(enriched.sparkSession, path, _DEDUPLICATED_SCHEMA, dates)
    events = dated_df.groupBy(*EVENT_FIELDS, "event_date").agg(
        F.max("processing_time").alias("processing_time")
    )
    return events.join(
        existing,
        [events[field].eqNullSafe(existing[field]) for field in EVENT_FIELDS],
        "anti",
    )


def read_deduplicated_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events written by `start_deduplication`."""
    return read_by_date(spark, path, _DEDUPLICATED_SCHEMA).drop("event_date")
