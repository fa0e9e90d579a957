"""A drill that proves a streaming upsert survives a crash at the worst moment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from footfall.model import USER_SESSIONS
from footfall.operators.serving import UPDATE_ORDER
from footfall.plans.serving import last_updates_sql
from footfall.plans.workspace import Workspace
from footfall.sinks.upsert import Batch
from footfall.sources.exports import ExportReader
from footfall.streaming.replay import Replay
from footfall.streaming.runner import await_all


class PlannedCrash(RuntimeError):
    """Raised by the drill after a batch is written and before its progress is recorded."""


def stream_upsert_recovery(
    spark: SparkSession, data_dir: str, batches: int = 3, crash_in: int = 1
) -> DataFrame:
    """Stream the session updates into a new table, crash once in between, restart, and return the table.

    The recorded `batch_id` range is cut evenly into `batches` micro-batches. The crash comes in number
    `crash_in`, counted from 0, or in the last one if there are fewer.
    """
    workspace = Workspace(spark)
    updates = ExportReader(spark, data_dir).updates(USER_SESSIONS)
    table = workspace.table(USER_SESSIONS)
    replay = Replay(
        updates, _assign_micro_batch(updates, batches), workspace.path("replay")
    )

    def upsert(rows: DataFrame, batch: Batch) -> None:
        table.upsert(rows, UPDATE_ORDER, batch)

    def upsert_then_crash(rows: DataFrame, batch: Batch) -> None:
        upsert(rows, batch)
        raise PlannedCrash(f"batch {batch.number} is written but not recorded")

    def run(handle: Callable[[DataFrame, Batch], None]) -> None:
        await_all(
            [
                workspace.runner().each_batch(
                    USER_SESSIONS.name, replay.topic.stream(spark), handle, "append"
                )
            ]
        )

    waiting = replay.waiting()
    for position, number in enumerate(waiting):
        replay.release(number)
        if position == min(crash_in, len(waiting) - 1):
            try:
                run(upsert_then_crash)
            except StreamingQueryException as error:
                if PlannedCrash.__name__ not in str(error):
                    raise
        run(upsert)
    return table.read()


def _assign_micro_batch(updates: DataFrame, batches: int) -> Column:
    first, last = updates.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first == last:
        return lit(0)
    return least(
        floor((col("batch_id") - first) / (last - first) * batches), lit(batches - 1)
    )


LAST_SESSION_UPDATES_SQL = last_updates_sql(USER_SESSIONS, "session_updates")
