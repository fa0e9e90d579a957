"""Helpers to build small inputs and to compare results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.model import EVENT_FIELDS, LAKE_SCHEMA
from footfall.plans.workspace import Workspace
from footfall.sources.topics import MESSAGE_SCHEMA, FolderTopic
from footfall.streaming.replay import catch_up

Event = tuple[datetime | None, str | None, str | None, str | None]


def at(clock: str, day: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=UTC)


def view(clock: str, page: str | None = "/a", user: str | None = "u") -> Event:
    return at(clock), user, page, "page_view"


def click(clock: str, page: str | None = "/a", user: str | None = "u") -> Event:
    return at(clock), user, page, "click"


def start(clock: str, user: str | None = "u") -> Event:
    return at(clock), user, None, "session_start"


def end(clock: str, user: str | None = "u") -> Event:
    return at(clock), user, None, "session_end"


def make_watermark_event(clock: str) -> Event:
    """Return a session end event for an unrelated user, used only to advance the watermark."""
    return end(clock, "bystander")


def session(start_time: str, end_time: str | None, duration_seconds: int) -> tuple:
    return "u", at(start_time), end_time and at(end_time), duration_seconds


def encode_payload(event: Event) -> bytes:
    return json.dumps(
        dict(zip(EVENT_FIELDS, event)), default=datetime.isoformat
    ).encode()


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def create_events_df(spark: SparkSession, *events: Event) -> DataFrame:
    return create_df(spark, events, LAKE_SCHEMA)


def messages(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    return create_df(
        spark,
        [
            (message_id, at("12:00"), payload)
            for message_id, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )


def _order(row: tuple) -> list:
    """Return a nulls-first sort key that ignores float values, since they may be inexact."""
    return [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_order)


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `result` has exactly the expected rows, in any order. Floats may differ by a relative `tolerance`."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_order)

    def values_match(left: object, right: object) -> bool:
        are_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance)
            if are_floats
            else left == right
        )

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_export_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_exchanges(df: DataFrame) -> list[str]:
    """Return each shuffle Exchange node in the physical plan, including its columns and partitioning keys."""
    return [node for node in get_query_plan(df).split("\n\n") if ") Exchange\n" in node]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the exports in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


class StreamHarness(Workspace):
    """A workspace with a file-backed topic that tests publish batches to. `data_dir` exposes it as both input topics."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        super().__init__(spark, str(base_dir / "home"))
        self._folder, self._sent = base_dir / "topic", 0
        self._folder.mkdir()
        for name in ("activity_messages", "enriched_messages"):
            (base_dir / f"{name}.parquet").symlink_to(self._folder)
        self.topic = FolderTopic(str(self._folder))
        self.data_dir = str(base_dir)

    def stream(self) -> DataFrame:
        return self.topic.stream(self.spark)

    def send(self, *records: Event | bytes | None) -> None:
        """Publish the records to the topic as a single Parquet file."""
        self._sent += 1
        payloads = (
            encode_payload(record) if isinstance(record, tuple) else record
            for record in records
        )
        broker_time = at("12:00") + timedelta(seconds=self._sent)
        rows = [
            (self._sent * 10**6 + offset, broker_time, payload)
            for offset, payload in enumerate(payloads)
        ]
        pq.write_table(create_arrow_table(rows, MESSAGE_SCHEMA), self._folder / "_next")
        (self._folder / "_next").rename(self._folder / f"{self._sent}.parquet")

    def process(self, query: StreamingQuery, *batches: Iterable[Event | bytes]) -> None:
        """Publish each batch and wait for the running query to process it as one micro-batch."""
        for batch in batches:
            self.send(*batch)
            catch_up(query)
