"""Working directory for a job's output tables and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.files import new_work_dir
from footfall.functions.times import HOUR, bucket
from footfall.model import TableSpec
from footfall.sinks.parquet import ParquetLog, ParquetTable
from footfall.sinks.upsert import KeyedTable
from footfall.sources.topics import Topic
from footfall.streaming.replay import Replay
from footfall.streaming.runner import QueryRunner, await_all

# Arrival time at which the restart jobs split the recorded backlog.
RESTART_AT = datetime(2025, 3, 4, tzinfo=UTC)

# Starts a streaming query that updates a table from a message stream, e.g. `start_page_views`.
StartOutput = Callable[[QueryRunner, DataFrame, KeyedTable], StreamingQuery]
T = TypeVar("T")


class Workspace:
    """A job's tables and checkpoints, stored under `home` or, by default, a new shared working directory.

    A job rerun with the same `home` resumes from the existing state.
    """

    def __init__(self, spark: SparkSession, home: str | None = None):
        self.spark = spark
        self.home = home or new_work_dir(spark, "job")

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.path(spec.name), spec)

    def log(self, name: str, schema: StructType) -> ParquetLog:
        return ParquetLog(self.spark, self.path(name), schema)

    def runner(self) -> QueryRunner:
        """Create a runner for queries that process the available backlog and then stop."""
        return QueryRunner(self.spark, self.path("checkpoints"))

    def replay_runner(self) -> QueryRunner:
        """Create a runner for a query fed by a `Replay`, with no-data micro-batches disabled."""
        return QueryRunner(
            self.spark, self.path("checkpoints"), every=timedelta(0), idle_batches=False
        )

    def replay_hourly(self, messages_df: DataFrame) -> Replay:
        """Create a replayer that emits one batch per hour of arrival time."""
        return Replay(messages_df, bucket("broker_time", HOUR), self.path("replay"))

    def catch_up(
        self, start_query: StartOutput, spec: TableSpec, topic: Topic
    ) -> ParquetTable:
        """Process the backlog in `topic` as a single micro-batch, then stop and return the output table."""
        table = self.table(spec)
        await_all([start_query(self.runner(), topic.stream(self.spark), table)])
        return table

    def with_restart(
        self, messages_df: DataFrame, restart_time: datetime, run: Callable[[Topic], T]
    ) -> T:
        """Call `run` on a topic of the messages received before `restart_time`, then add the rest and rerun it."""
        replayer = Replay(
            messages_df, col("broker_time") >= restart_time, self.path("replay")
        )
        replayer.release(0)
        run(replayer.topic)
        replayer.release(1)
        return run(replayer.topic)
