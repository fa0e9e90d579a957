"""Readers for the event lake: Parquet partitioned by `event_date`."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from footfall.files import Folder
from footfall.model import LAKE_SCHEMA
from footfall.versions import VersionLog

DATE_PARTITION_PREFIX = "event_date="
APPENDED_FILE_PREFIX = "appended"

_APPEND_LOG_DIR = "_appends"


@dataclass(frozen=True)
class AppendState:
    """The state of a lake's append log. Each append writes one version when it begins and one when it commits.

    An append's file names include its starting version. `abandoned` lists the appends that never committed.
    """

    number: int = -1
    is_open: bool = False
    abandoned: list[int] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, lake_dir: Folder) -> AppendState:
        version_log = VersionLog(lake_dir, _APPEND_LOG_DIR)
        return (
            cls(**version_log.read(latest_version))
            if (latest_version := version_log.newest()) >= 0
            else cls()
        )

    def advance(self, lake_dir: Folder, **changes: object) -> AppendState:
        """Write the next version with `changes` applied and return the new state."""
        next_state = replace(self, number=self.number + 1, **changes)
        VersionLog(lake_dir, _APPEND_LOG_DIR).write(
            next_state.number, asdict(next_state)
        )
        return next_state

    def is_finished_file(self) -> Column:
        """Return a predicate that excludes uncommitted files. Spark applies it before opening any listed file."""
        start_version = regexp_extract(
            "_metadata.file_name", rf"^{APPENDED_FILE_PREFIX}-(\d+)-", 1
        ).try_cast("long")
        return start_version.isNull() | (
            (start_version < self.number) & ~start_version.isin(self.abandoned)
        )


def read_lake(
    spark: SparkSession,
    path: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Read the lake's events, optionally pruning partitions to an inclusive date range."""
    if first_date is None and last_date is None:
        return read_by_date(spark, path, LAKE_SCHEMA)
    first_date, last_date = first_date or "0000-01-01", last_date or "9999-12-31"
    events_df = _scan(
        spark, path, LAKE_SCHEMA, lambda date: first_date <= date <= last_date
    )
    return events_df.where(col("event_date").between(first_date, last_date))


def read_by_date(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Read any table with the lake's partition layout, optionally limited to the partitions for `dates`."""
    if dates is None:
        return _scan(spark, path, schema)
    return _scan(spark, path, schema, dates.__contains__).where(
        col("event_date").isin(list(dates))
    )


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_filter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read committed rows for the dates matching `date_filter`. The result may also include other dates.

    Explicit partition paths keep Spark from listing all files before pruning; a streaming sink's metadata log
    needs no listing. The explicit schema keeps `event_date` a string, where partition discovery would infer a date.
    """
    lake_dir = Folder(spark, path)
    reader = spark.read.schema(schema)
    append_state = AppendState.of(lake_dir)
    child_names = (
        lake_dir.children() if date_filter and not lake_dir.has_stream_log else []
    )
    partitions = (
        name for name in child_names if name.startswith(DATE_PARTITION_PREFIX)
    )
    paths = [
        lake_dir / name
        for name in partitions
        if date_filter(unquote(name.removeprefix(DATE_PARTITION_PREFIX)))
    ]
    df = (
        reader.option("basePath", path).parquet(*paths)
        if paths
        else reader.parquet(path)
    )
    return df.where(append_state.is_finished_file()) if append_state.number >= 0 else df
