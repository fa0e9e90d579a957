"""Start streaming queries under a shared checkpoint directory and await their termination."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.files import STREAM_METADATA_DIR, Folder
from footfall.functions.times import format_interval
from footfall.session import is_local, scheduler_pool, settings, get_unset_defaults
from footfall.sinks.upsert import Batch, KeyedTable

# A backlog can produce more state than fits on the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every store preallocates megabytes of disk on each executor that opens it, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge a high-volume user's events into visits within each partition, before the shuffle by user.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted disk a plain rename is atomic, while the default manager spawns several processes per file.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# A query copies the session config at startup, so queries with different configs must not start concurrently.
_QUERY_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class QueryRunner:
    """Starts named queries, each resuming from its own checkpoint under `checkpoints`.

    If `every` is None, a query processes the available input and terminates. Otherwise it triggers at that
    interval until stopped. `idle_batches` enables no-data micro-batches whenever the watermark advances,
    so that timeouts fire and state is evicted on an idle stream.
    """

    spark: SparkSession
    checkpoints: str
    every: timedelta | None = None
    idle_batches: bool = True

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer` using the checkpoint for `name`."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        named_writer = writer.queryName(f"{name}-{self._identity(name)[:8]}")
        with _QUERY_START_LOCK, settings(self.spark, self._settings()), scheduler_pool(
            self.spark, name
        ):
            return (
                named_writer.option("checkpointLocation", self.checkpoint(name))
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, Batch], object],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call `handler` on every micro-batch. If it raises, the query stops and a restart retries the batch."""
        checkpoint_id = self._identity(name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, Batch(checkpoint_id, batch_id))

        return self.start(
            name, stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def upsert(self, updates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation into `table` on every micro-batch."""
        return self.each_batch(
            table.spec.name, updates, lambda df, batch: table.upsert(df, batch=batch)
        )

    def start_files(
        self, name: str, writer: DataStreamWriter, path: str
    ) -> StreamingQuery:
        """Start a query on Spark's file sink, whose metadata log in `path` exposes only committed batches."""
        is_new_checkpoint = not Folder(self.spark, self.checkpoint(name)).children(
            "offsets"
        )
        if is_new_checkpoint and Folder(self.spark, path).children(STREAM_METADATA_DIR):
            # The sink would treat the new batches as already committed and silently skip them.
            raise ValueError(
                f"{path} was written under another checkpoint; restore it or use a new folder"
            )
        return self.start(name, writer.option("path", path))

    def unfinished(self, name: str, agg_df: DataFrame) -> DataFrame:
        """Read from the state store the groups that the append-mode aggregation `agg_df` has not emitted yet.

        Only supports aggregates whose state equals their result, such as `min`, `max` and `count`.
        """
        state = self.spark.read.format("statestore").load(self.checkpoint(name))
        key_cols, value_cols = (
            state.select(f"{struct_col}.*").columns for struct_col in ("key", "value")
        )
        group_cols = [
            f"key.{column}"
            for column in key_cols
            if column in agg_df.columns and column not in value_cols
        ]
        return state.select(*group_cols, "value.*").toDF(*agg_df.columns)

    def _settings(self) -> dict[str, str]:
        defaults = dict(_STATE_DEFAULTS)
        if Folder(self.spark, self.checkpoints).is_mounted_disk:
            defaults |= _MOUNTED_DISK_DEFAULTS
        if is_local(self.spark):
            # Spark never coalesces state partitions, so a single machine would open 200 state stores per batch.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        idle_batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.idle_batches
            ).lower()
        }
        return get_unset_defaults(self.spark, defaults) | idle_batch_conf

    def _identity(self, name: str) -> str:
        """Get or create an ID that is stable for the lifetime of the query's checkpoint."""
        checkpoint = Folder(self.spark, self.checkpoint(name))
        if not checkpoint.exists("identity"):
            checkpoint.write_text("identity", uuid.uuid4().hex)
        return checkpoint.read_text("identity")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
