"""Plain Parquet tables with atomic, idempotent batch writes.

Each batch is written to its own directory, called a part, and committed through a small versioned JSON
manifest that lists the table's parts. Failed writes are therefore invisible to readers, and write cost scales
with the batch size rather than the table size. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import time
from collections import deque
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from footfall.files import Folder
from footfall.model import TableSpec
from footfall.operators.groups import latest_per_key
from footfall.sinks.upsert import Batch, KeyedTable
from footfall.versions import VersionLog

# Number of similarly sized parts that triggers a compaction.
MERGE_WIDTH = 10
# How long a compacted or replaced part is retained, so that in-flight queries can still read it.
RETENTION = timedelta(hours=6)


@dataclass(frozen=True)
class _TableSnapshot:
    """The table's parts with their row counts, oldest first, and the last committed batch for each stream.

    `retired` lists the parts removed in this version. `written_at` is the commit time in Unix epoch seconds.
    """

    number: int = -1
    parts: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    note: int | None = None
    retired: list[str] = field(default_factory=list)
    written_at: float = 0.0


class ParquetLog:
    """A versioned Parquet dataset that supports batch appends and overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        retention: timedelta = RETENTION,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._retention = retention
        self._versions = VersionLog(self._folder, "_versions")
        self._version = _TableSnapshot()
        self._unexpired: deque[_TableSnapshot] = deque()
        self._groups_with_leftovers: set[str] = set()

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(list(self._current().parts))

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return self._current().number < 0

    @property
    def note(self) -> int | None:
        """The integer metadata committed by the most recent `replace`."""
        return self._current().note

    def has_taken(self, batch: Batch) -> bool:
        return batch.number <= self._current().last_batches.get(batch.stream, -1)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless `batch` has already been committed."""
        if self._is_repeat(df, batch):
            return
        part = self._write(df)
        self._commit({**self._current().parts, **part}, batch, self.note)
        # Compact the newest parts once their combined row count reaches that of the preceding part. This keeps
        # both the number of parts and the write amplification logarithmic.
        sizes = list(self._current().parts.values())
        candidate_indices = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        ]
        if candidate_indices and len(sizes) - candidate_indices[0] >= MERGE_WIDTH:
            self.compact(keep=candidate_indices[0])

    def replace(
        self, df: DataFrame, batch: Batch | None = None, note: int | None = None
    ) -> None:
        """Overwrite all rows, unless `batch` has already been committed."""
        if not self._is_repeat(df, batch):
            self._commit(self._write(df), batch, note)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest `keep` parts into one, without changing the table's contents."""
        parts = list(self._current().parts.items())
        if len(parts) - keep > 1:
            compacted_part = self._write(self._scan([name for name, _ in parts[keep:]]))
            self._commit({**dict(parts[:keep]), **compacted_part}, None, self.note)

    def expired(self) -> list[str]:
        """Return the paths of obsolete parts and version directories that are past the retention period.

        A writer only deletes files that it wrote itself, so these are left over from previous writers.
        """
        expired_names, latest_group = {}, self._versions.group_of(
            self._current().number
        )
        for version in self._versions.numbers():
            snapshot = _TableSnapshot(**self._versions.read(version))
            group = self._versions.group_of(version)
            if not self._has_expired(snapshot):
                expired_names.pop(group, None)
                break
            expired_names |= dict.fromkeys([*snapshot.retired, group])
        return [
            self._folder / name
            for name in expired_names
            if name != latest_group and self._folder.exists(name)
        ]

    def _combine(self, part_dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, part_dfs)

    def _scan(self, part_names: list[str]) -> DataFrame:
        if not part_names:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self._schema
            ]
            return self._spark.range(0).where(lit(False)).select(*null_cols)
        part_dfs = [
            self._spark.read.schema(self._schema).parquet(self._folder / name)
            for name in part_names
        ]
        return part_dfs[0] if len(part_dfs) == 1 else self._combine(part_dfs)

    def _is_repeat(self, df: DataFrame, batch: Batch | None) -> bool:
        if batch is None or not self.has_taken(batch):
            return False
        # A replayed batch must still be evaluated, because the stream commits its state as a side effect.
        df.write.format("noop").mode("append").save()
        return True

    def _write(self, df: DataFrame) -> dict[str, int]:
        part_name = self._folder.reserve("part")
        observation = Observation()
        observed_df = df.select(*self._schema.fieldNames()).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.parquet(self._folder / part_name)
        if observation.get["rows"] == 0:
            self._folder.discard(part_name)
            return {}
        return {part_name: observation.get["rows"]}

    def _commit(
        self, parts: dict[str, int], batch: Batch | None, note: int | None
    ) -> None:
        previous = self._version if self._version.number >= 0 else self._current()
        last_batches = {**previous.last_batches, **dict([batch] if batch else [])}
        removed_parts = [name for name in previous.parts if name not in parts]
        snapshot = _TableSnapshot(
            previous.number + 1, parts, last_batches, note, removed_parts, time.time()
        )
        self._versions.write(snapshot.number, asdict(snapshot))
        self._version = snapshot
        self._unexpired.append(snapshot)
        while self._unexpired and self._has_expired(self._unexpired[0]):
            self._expire(self._unexpired.popleft())

    def _has_expired(self, snapshot: _TableSnapshot) -> bool:
        return time.time() - snapshot.written_at >= self._retention.total_seconds()

    def _expire(self, snapshot: _TableSnapshot) -> None:
        """Delete the parts removed in `snapshot` and any version group it supersedes, if this writer created them."""
        group, previous_group = (
            self._versions.group_of(snapshot.number - offset) for offset in (0, 1)
        )
        for part in snapshot.retired:
            self._folder.discard(part)
            if self._folder.exists(part):
                self._groups_with_leftovers.add(group)
        if (
            previous_group != group
            and previous_group not in self._groups_with_leftovers
        ):
            self._folder.discard(previous_group)

    def _current(self) -> _TableSnapshot:
        if (latest_version := self._versions.newest()) != self._version.number:
            self._version = _TableSnapshot(**self._versions.read(latest_version))
        return self._version


class ParquetTable(ParquetLog, KeyedTable):
    """A merge-on-read keyed table. Upserts are appended, and reads take each key's row from the latest part."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec.schema)
        self.spec = spec

    def _apply(self, df: DataFrame, batch: Batch | None) -> None:
        self.append(df, batch)

    def _combine(self, part_dfs: list[DataFrame]) -> DataFrame:
        if self.spec.insert_only:
            return self._latest(part_dfs)
        # The oldest part is usually by far the largest. The anti join avoids shuffling it while the others are small.
        updates_df = self._latest(part_dfs[1:])
        return updates_df.unionByName(
            part_dfs[0].join(updates_df, list(self.spec.key), "left_anti")
        )

    def _latest(self, part_dfs: list[DataFrame]) -> DataFrame:
        if len(part_dfs) == 1:
            return part_dfs[0]
        indexed_df = super()._combine(
            [df.withColumn("_part", lit(index)) for index, df in enumerate(part_dfs)]
        )
        return latest_per_key(
            indexed_df, self.spec.key, ["_part"], self.spec.insert_only
        ).drop("_part")
