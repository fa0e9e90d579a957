"""Intermediate tables stored in the cluster's shared directory, so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Folder, shared_dir
from footfall.llm.tasks import batch_limits, shard_count
from footfall.session import settings

# Upstream shuffle files are never read again once a table is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be megabytes in size, so Parquet must not wait for the default 100 rows before checking the page size.
_WRITER_OPTIONS = {"parquet.page.size.row.check.min": "1"}


class ScratchSpace:
    """Manages temporary tables, which are deleted when released or when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, shared_dir(spark))
        self._names: dict[DataFrame, str] = {}
        self._catalog_names: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._names)

    def table(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` to Parquet and read it back, to truncate its lineage and give Spark accurate size statistics."""
        name = self._folder.reserve(label)
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF | batch_limits(self._spark)):
            df.write.options(**_WRITER_OPTIONS).parquet(
                self._folder / name, partitionBy=partition_by
            )
        table = self._spark.read.schema(df.schema).parquet(self._folder / name)
        self._names[table] = name
        return table

    def bucketed(
        self,
        df: DataFrame,
        label: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write a temporary table bucketed by `keys`. Neither the write nor grouping by `keys` needs a shuffle.

        Spark tracks bucketing only in its catalog, so the table is registered there until it is released. Each
        task writes one file per bucket that it has rows for, so use this for a small number of large rows.
        """
        name = self._folder.reserve(label)
        catalog_name = f"footfall_{name.replace('-', '_')}"
        n_buckets = shard_count(
            self._spark,
            0,
            least=int(self._spark.conf.get("spark.sql.shuffle.partitions")),
        )
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF | batch_limits(self._spark)):
            writer = df.write.options(
                **_WRITER_OPTIONS, path=unquote(self._folder.uri(name))
            )
            writer.bucketBy(n_buckets, *keys).saveAsTable(
                catalog_name, "parquet", partitionBy=partition_by
            )
        table = self._spark.table(catalog_name)
        self._names[table], self._catalog_names[table] = name, catalog_name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by this scratch space."""
        for table in tables:
            if catalog_name := self._catalog_names.pop(table, None):
                self._spark.sql(f"DROP TABLE {catalog_name}")
            self._folder.discard(self._names.pop(table))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table that is not released, because a result returned to the caller reads from it."""
    return ScratchSpace(df.sparkSession).table(df, label)
