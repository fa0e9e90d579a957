"""Streaming application that reads the activity topic into three serving tables, the lake and the enriched topic."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import date_key
from footfall.model import (
    ACTIVE_USERS,
    ALLOWED_LATENESS,
    PAGE_VIEW_COUNTS,
    SESSION_TIMEOUT,
    USER_SESSIONS,
    TableSpec,
)
from footfall.operators.audience import active_users
from footfall.operators.codec import decode_enriched
from footfall.operators.serving import preview
from footfall.operators.sessions import sessionize
from footfall.operators.traffic import page_view_counts
from footfall.sinks.database import Database, DatabaseTable
from footfall.sinks.parquet import ParquetTable
from footfall.sinks.upsert import KeyedTable
from footfall.sources.lake import read_lake
from footfall.sources.topics import FolderTopic, KafkaTopic, Source, Topic
from footfall.streaming.relay import (
    ENRICHED_OUTPUT,
    LAKE_OUTPUT,
    start_enriched_topic,
    start_lake_sink,
)
from footfall.streaming.runner import QueryRunner, await_all
from footfall.streaming.sessions import get_session_state_log, start_latest_sessions
from footfall.streaming.windows import start_active_users, start_page_views

POLL_INTERVAL = timedelta(seconds=10)

# Maps environment variables to Spark Kafka connector options.
_BROKER_OPTIONS = {
    "KAFKA_SECURITY_PROTOCOL": "kafka.security.protocol",
    "KAFKA_SASL_MECHANISM": "kafka.sasl.mechanism",
    "KAFKA_SASL_JAAS_CONFIG": "kafka.sasl.jaas.config",
}


@dataclass(frozen=True)
class AppConfig:
    """Source and sink configuration. Unconfigured sinks default to Parquet under `home`."""

    home: str
    source: Source | None = None
    database: Database | None = None
    enriched: Topic | None = None
    lake: str | None = None
    lateness: timedelta = ALLOWED_LATENESS
    session_timeout: timedelta = SESSION_TIMEOUT

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str], home: str, source: Source | None = None
    ) -> AppConfig:
        """Load connection settings and credentials from the environment variables listed in the README.

        Falls back to `source` if `KAFKA_BOOTSTRAP_SERVERS` is unset or empty.
        """
        getenv, enriched_topic = environment.get, None
        if servers := getenv("KAFKA_BOOTSTRAP_SERVERS"):
            rate_limit = (
                {"maxOffsetsPerTrigger": getenv("MAX_BATCH_MESSAGES")}
                if getenv("MAX_BATCH_MESSAGES")
                else {}
            )
            options = {
                option: getenv(env_var)
                for env_var, option in _BROKER_OPTIONS.items()
                if getenv(env_var)
            }
            source = KafkaTopic(
                servers, getenv("ACTIVITY_TOPIC", "user_activity"), options | rate_limit
            )
            enriched_topic = KafkaTopic(
                servers, getenv("ENRICHED_TOPIC", ENRICHED_OUTPUT), options
            )
        return cls(
            home,
            source,
            Database.from_environment(environment),
            enriched_topic,
            getenv("LAKE_PATH"),
        )


class ActivityApp:
    """Runs the five outputs as separately checkpointed queries, so a slow one does not delay the others."""

    def __init__(self, spark: SparkSession, config: AppConfig):
        self._spark, self._config = spark, config
        self.page_views = self._table(PAGE_VIEW_COUNTS)
        self.active_users = self._table(ACTIVE_USERS)
        self.sessions = self._table(USER_SESSIONS)
        self.lake = config.lake or f"{config.home}/{LAKE_OUTPUT}"
        self.enriched = config.enriched or FolderTopic(
            f"{config.home}/{ENRICHED_OUTPUT}"
        )

    def run(self, every: timedelta | None = None) -> None:
        """Resume from the checkpoints and process the backlog. If `every` is set, keep polling at that interval.

        If any query fails, the others are stopped and its error is raised.
        """
        await_all(self.start(every))

    def start(self, every: timedelta | None = None) -> list[StreamingQuery]:
        """Start all five queries. If one fails to start, stop those already running."""
        config = self._config
        lateness = self._config.lateness
        if config.source is None:
            raise ValueError(
                "Set KAFKA_BOOTSTRAP_SERVERS, or name a folder of messages to read instead"
            )
        runner = self._runner(every)
        messages = config.source.stream(self._spark)
        query_starters = (
            lambda: start_latest_sessions(
                runner, messages, self.sessions, lateness, config.session_timeout
            ),
            lambda: start_active_users(runner, messages, self.active_users, lateness),
            lambda: start_page_views(runner, messages, self.page_views, lateness),
            lambda: start_lake_sink(runner, messages, self.lake),
            lambda: start_enriched_topic(runner, messages, self.enriched),
        )
        queries = []
        with ExitStack() as on_failure:
            for start_query in query_starters:
                queries.append(start_query())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def backfill(self, since: date = date.min) -> None:
        """Backfill the serving tables from the lake, which includes the late events that their queries dropped.

        Only windows and sessions that start on or after `since` are recomputed; earlier dates are not read.
        The application must not be running during a backfill.
        """
        start_date = since.isoformat()
        config = self._config
        events = read_lake(self._spark, self.lake, start_date).where(
            date_key("event_time") >= start_date
        )
        self.page_views.upsert(page_view_counts(events))
        self.active_users.upsert(
            active_users(events).where(date_key("window_start") >= start_date)
        )
        self.sessions.upsert(
            sessionize(events, config.session_timeout, config.lateness),
            ["session_start_time"],
        )

    def preview(self) -> DataFrame:
        """Return the first rows of the three serving tables."""
        return preview(
            (table.spec, table.read())
            for table in (self.page_views, self.active_users, self.sessions)
        )

    def summary(self) -> DataFrame:
        """Read back each output and return one row with its row count, control total and time range."""
        active_windows = count_if(col("active_user_count") > 0)
        total_duration = F.sum("session_duration_seconds")
        outputs = (
            (
                PAGE_VIEW_COUNTS.name,
                self.page_views.read(),
                F.sum("view_count"),
                "window_start",
            ),
            (
                ACTIVE_USERS.name,
                self.active_users.read(),
                active_windows,
                "window_start",
            ),
            (
                USER_SESSIONS.name,
                self.sessions.read(),
                total_duration,
                "session_start_time",
            ),
            (
                LAKE_OUTPUT,
                read_lake(self._spark, self.lake),
                count_distinct("event_date"),
                "event_time",
            ),
            (
                ENRICHED_OUTPUT,
                decode_enriched(self.enriched.read(self._spark)),
                count("user_id"),
                "event_time",
            ),
        )
        summaries = [
            df.agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                coalesce(control_total, lit(0)).alias("total"),
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            )
            for name, df, control_total, time_col in outputs
        ]
        return reduce(DataFrame.union, summaries)

    def expired(self) -> list[str]:
        """Return the paths written by previous runs that are no longer needed."""
        tables = (
            ()
            if self._config.database
            else (self.page_views, self.active_users, self.sessions)
        )
        return [
            path
            for log in (
                *tables,
                get_session_state_log(self._runner(), USER_SESSIONS.name),
            )
            for path in log.expired()
        ]

    def _runner(self, every: timedelta | None = None) -> QueryRunner:
        return QueryRunner(self._spark, f"{self._config.home}/checkpoints", every)

    def _table(self, spec: TableSpec) -> KeyedTable:
        if self._config.database:
            return DatabaseTable(self._spark, self._config.database, spec)
        return ParquetTable(self._spark, f"{self._config.home}/{spec.name}", spec)
