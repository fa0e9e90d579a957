"""Replay recorded rows as a stream with controlled micro-batches, to reproduce a live run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.files import Folder
from footfall.sources.topics import FolderTopic


class Replay:
    """Replays `df` into a new folder topic one batch at a time, ordered by the numeric `batch` column.

    All batches are written up front and in parallel, with any number of files each. Releasing a batch
    renames its directory into the topic, so it becomes visible to the stream atomically.
    """

    def __init__(self, df: DataFrame, batch: Column, path: str):
        self._rows = df
        self._folder = Folder(df.sparkSession, path)
        df.withColumn("replay_batch", batch.cast("long")).write.parquet(
            self._folder / "waiting", partitionBy="replay_batch"
        )
        self._folder.create("topic")
        self.topic = FolderTopic(self._folder / "topic", df.schema)

    def waiting(self) -> list[int]:
        """Return the sorted IDs of the non-empty batches that have not been released yet."""
        return sorted(
            int(name.partition("=")[2]) for name in self._folder.children("waiting")
        )

    def release(self, batch: int) -> None:
        """Move a batch into the topic, if it has rows."""
        if self._folder.exists(f"waiting/replay_batch={batch}"):
            self._folder.move(f"waiting/replay_batch={batch}", f"topic/batch-{batch}")

    def feed(self, query: StreamingQuery, then_empty_batch: bool = False) -> None:
        """Replay each pending batch as one micro-batch of a running query, then stop the query."""
        try:
            for batch_id in self.waiting():
                self.release(batch_id)
                catch_up(query)
            if then_empty_batch:
                self.topic.publish(self._rows.limit(0))
                catch_up(query)
        finally:
            query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all files currently in its topic."""
    # The first call can return early if its directory listing started just before the new files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
