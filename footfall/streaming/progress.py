"""Progress logging for streaming queries, including counts of late rows that Spark otherwise drops silently."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

logger = logging.getLogger(__name__)


class _ProgressListener(listener.StreamingQueryListener):
    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        logger.info("%s started as %s", event.name, event.id)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        logger.info(
            "%s, batch %d: %d messages in %d ms, %d groups dropped as late, %d kept in state",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsDroppedByWatermark for operator in state_operators),
            sum(operator.numRowsTotal for operator in state_operators),
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        logger.info("%s %s", event.id, "failed" if event.exception else "ended")


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log one line per micro-batch of the session's queries while the context is active."""
    progress_listener = _ProgressListener()
    spark.streams.addListener(progress_listener)
    try:
        yield
    finally:
        spark.streams.removeListener(progress_listener)
