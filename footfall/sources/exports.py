"""Reader for the input data directory, which holds one `<name>.parquet` file or directory per exported table.

Set `spark.footfall.path.<name>` to override a table's path, e.g. to point `lake_events` at the live lake.
`spark.footfall.firstDate` and `spark.footfall.lastDate` restrict jobs to a range of the lake's date partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.model import (
    ACTIVE_USERS,
    COUNT,
    PAGE_VIEW_COUNTS,
    USER_SESSIONS,
    TableSpec,
    schema,
)
from footfall.sources.lake import read_lake
from footfall.sources.topics import FolderTopic

# Maps each serving table to the export names of its snapshot and its update log.
_SERVING_EXPORTS = {
    PAGE_VIEW_COUNTS.name: ("stored_page_views", "page_view_updates"),
    ACTIVE_USERS.name: ("stored_active_users", "active_user_updates"),
    USER_SESSIONS.name: ("stored_sessions", "session_updates"),
}


@dataclass(frozen=True)
class ExportReader:
    """Typed reader for a data directory. Explicit schemas avoid opening files for schema inference."""

    spark: SparkSession
    data_dir: str

    def activity_topic(self) -> FolderTopic:
        return FolderTopic(self._path("activity_messages"))

    def enriched_topic(self) -> FolderTopic:
        return FolderTopic(self._path("enriched_messages"))

    def activity_messages(self) -> DataFrame:
        return self.activity_topic().read(self.spark)

    def enriched_messages(self) -> DataFrame:
        return self.enriched_topic().read(self.spark)

    def lake(self) -> DataFrame:
        first_date, last_date = (
            self.spark.conf.get(f"spark.footfall.{key}", None)
            for key in ("firstDate", "lastDate")
        )
        return read_lake(self.spark, self._path("lake_events"), first_date, last_date)

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the exported snapshot of a serving table."""
        name, _ = _SERVING_EXPORTS[spec.name]
        return self.spark.read.schema(spec.schema).parquet(self._path(name))

    def updates(self, spec: TableSpec) -> DataFrame:
        """Read the updates sent to a serving table, each with its `update_id` and `batch_id`."""
        _, name = _SERVING_EXPORTS[spec.name]
        updates_schema = StructType(
            [*schema(update_id=COUNT, batch_id=COUNT), *spec.schema]
        )
        return self.spark.read.schema(updates_schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return self.spark.conf.get(
            f"spark.footfall.path.{name}", f"{self.data_dir.rstrip('/')}/{name}.parquet"
        )
