"""Writers for the event lake: Parquet partitioned by `event_date`, with a default partition for null dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.files import Folder
from footfall.model import EVENT_FIELDS, LAKE_SCHEMA
from footfall.sinks.upsert import Batch
from footfall.sources.lake import (
    APPENDED_FILE_PREFIX,
    DATE_PARTITION_PREFIX,
    AppendState,
)

MAX_ROWS_PER_FILE = 5_000_000


def write_lake(
    events_df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write a new lake without a shuffle: each task writes files for its own dates. `path` must not exist."""
    writer = events_df.select(*LAKE_SCHEMA.fieldNames()).write.option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.partitionBy("event_date").parquet(path)


def write_compact_lake(
    events_df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write a new lake as a few large files, each covering a contiguous time range.

    Range partitioning gives a low-volume date a single file and spreads a high-volume date across many tasks.
    """
    sort_cols = ("event_date", *EVENT_FIELDS)
    write_lake(
        events_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols[:2]),
        path,
        max_rows_per_file,
    )


def append_to_lake(events_df: DataFrame, path: str, batch: Batch) -> None:
    """Append a batch exactly once to the date partitions of a plain Parquet lake, leaving other files unchanged.

    Rows are rebalanced by date first, so a low-volume date gets one file and a high-volume date is split by size.
    Tasks write files in place, using names that `read_lake` filters out until the append commits.
    """
    lake_dir = Folder(events_df.sparkSession, path)
    previous = AppendState.of(lake_dir)
    if batch.number <= previous.last_batches.get(batch.stream, -1):
        return
    abandoned_versions = (
        [*previous.abandoned, previous.number]
        if previous.is_open
        else previous.abandoned
    )
    pending = previous.advance(lake_dir, is_open=True, abandoned=abandoned_versions)
    options = {
        "mapreduce.output.basename": f"{APPENDED_FILE_PREFIX}-{pending.number}",
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    }
    events_df.hint("rebalance", "event_date").write.options(**options).parquet(
        path, "append", "event_date"
    )
    if previous.is_open:
        # Move files left by failed attempts so that readers scanning the partitions directly don't see them.
        for version in abandoned_versions:
            for file in lake_dir.matching(
                f"{DATE_PARTITION_PREFIX}*/{APPENDED_FILE_PREFIX}-{version}-*"
            ):
                lake_dir.move(file, f"_abandoned/{file}")
    pending.advance(
        lake_dir,
        is_open=False,
        last_batches={**pending.last_batches, batch.stream: batch.number},
    )
