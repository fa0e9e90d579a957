"""Streaming sessionization from start and end markers, with event-time timeouts.

Keyed state would send all of a user's markers in a batch to one task, and the guest ID is a hot key that can
make up a third of a backlog. The stream therefore only drops late and duplicate markers. Each batch is then
combined with the previous batch's open starts and paired by the same time-bucketed operator used for the lake.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.files import staged
from footfall.functions.events import all_not_null
from footfall.functions.times import timestamp_literal, watermark
from footfall.model import (
    ALLOWED_LATENESS,
    MARKER_TYPES,
    SESSION_TIMEOUT,
    TIME,
    USER_SESSIONS,
    schema,
)
from footfall.operators.codec import decode_events, prefilter_messages
from footfall.operators.sessions import (
    MARKER_FIELDS,
    get_timeout_deadline,
    fill_timeouts,
    markers,
    pair_markers,
)
from footfall.sinks.parquet import ParquetLog
from footfall.sinks.upsert import Batch, KeyedTable
from footfall.streaming.runner import QueryRunner
from footfall.streaming.windows import with_shifted_watermark, restore_timestamps

# State saved after each batch: the sessions it closed, plus the open ones, which have a non-null `open_until`.
_SESSION_STATE_SCHEMA = StructType([*USER_SESSIONS.schema, *schema(open_until=TIME)])


def get_session_state_log(runner: QueryRunner, name: str) -> ParquetLog:
    """Return a query's session state log. The query is its only reader, so old versions are not retained."""
    return ParquetLog(
        runner.spark,
        f"{runner.checkpoint(name)}/ledger",
        _SESSION_STATE_SCHEMA,
        retention=timedelta(0),
    )


def track_sessions(
    runner: QueryRunner,
    name: str,
    messages: DataFrame,
    handler: Callable[[DataFrame, Batch], object],
    lateness: timedelta = ALLOWED_LATENESS,
    timeout: timedelta = SESSION_TIMEOUT,
) -> StreamingQuery:
    """Start a query that passes each batch's completed and timed-out sessions to `handler`.

    Open sessions are stored in the query's checkpoint; no state is carried over for other users. After a
    failure, the batch is redelivered with the same sessions.
    """
    state_log = get_session_state_log(runner, name)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Spark does not expose the watermark to sinks, so the state log's note tracks the max marker time so far.
        prev_max_time = timestamp_literal(state_log.note)
        observation = Observation()
        max_time = unix_micros(greatest(F.max("event_time"), prev_max_time))
        state = state_log.read().where(all_not_null("open_until"))
        watermark_time = watermark(prev_max_time, lateness)
        with staged(
            batch_df.observe(
                observation, max_time.alias("newest"), count("*").alias("markers")
            )
        ) as new_markers:
            if observation.get["markers"]:
                state = apply_markers(state, new_markers, watermark_time, timeout)
            elif (
                not state_log.has_taken(batch)
                and state.where(_is_timed_out(watermark_time)).isEmpty()
            ):
                return
            open_until = when(_is_timed_out(watermark_time), None).otherwise(
                col("open_until")
            )
            state_log.replace(
                state.withColumn("open_until", open_until),
                batch,
                note=observation.get["newest"],
            )
        closed_sessions = (
            state_log.read().where(~all_not_null("open_until")).drop("open_until")
        )
        handler(fill_timeouts(closed_sessions, timeout), batch)

    events = decode_events(prefilter_messages(messages, *MARKER_TYPES))
    # In update mode this emits each distinct marker of a batch once, unless it is behind the watermark.
    on_time_markers = (
        with_shifted_watermark(markers(events), lateness)
        .groupBy(*MARKER_FIELDS)
        .count()
    )
    return runner.each_batch(
        name, restore_timestamps(on_time_markers.drop("count")), process_batch
    )


def _is_timed_out(watermark_time: Column) -> Column:
    return watermark_time > col("open_until")


def apply_markers(
    open_sessions: DataFrame,
    new_markers: DataFrame,
    watermark_time: Column,
    timeout: timedelta,
) -> DataFrame:
    """Apply a batch of distinct markers to the open sessions and return the updated session state.

    Only users with new markers have their timeline sorted. All other open sessions pass through unchanged.
    """
    first_start = F.min(when(~col("is_end"), col("event_time")))
    batch_users = new_markers.groupBy(col("user_id").alias("sender")).agg(
        first_start.alias("first_start")
    )
    # A new start replaces the open one even if its timestamp is earlier. Otherwise the open start is merged
    # into the new markers, where it pairs with the first end at or after its timestamp.
    is_replaced = coalesce(col("first_start") <= col("session_start_time"), lit(False))
    # Both uses of this join need the same columns of `batch_users`, so Spark scans and shuffles them only once.
    remaining = open_sessions.join(
        batch_users, col("user_id") == col("sender"), "left"
    ).where(~is_replaced)
    open_starts = remaining.where(all_not_null("sender")).select(
        "user_id",
        col("session_start_time").alias("event_time"),
        lit(False).alias("is_end"),
    )
    # Any marker resets the user's timeout. The deadline is clamped to the watermark so it cannot fire in this batch.
    open_until = when(
        ~all_not_null("session_end_time"),
        greatest(get_timeout_deadline(timeout), watermark_time),
    )
    updated_sessions = pair_markers(new_markers.unionByName(open_starts)).withColumn(
        "open_until", open_until
    )
    return updated_sessions.unionByName(
        remaining.where(~all_not_null("sender")).select(*open_sessions.columns)
    )


def start_latest_sessions(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
    timeout: timedelta = SESSION_TIMEOUT,
) -> StreamingQuery:
    """Upsert each user's latest closed session into `table`. Timed-out sessions have a null end time."""

    def upsert_latest(sessions: DataFrame, batch: Batch) -> None:
        table.upsert(sessions, ["session_start_time"], batch)

    return track_sessions(
        runner, table.spec.name, messages, upsert_latest, lateness, timeout
    )
