"""Directory helpers for any file system Spark is configured to use, and the cluster's shared working directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_local

STREAM_METADATA_DIR = "_spark_metadata"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession) -> str:
    """This library's part of `spark.checkpoint.dir`, which every executor sees and which outlives them."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{(checkpoint_dir or _local_dir()).rstrip('/')}/footfall"


@cache
def _local_dir() -> str:
    """Return a temporary directory to use as the shared directory in local mode."""
    return f"file:{tempfile.mkdtemp(prefix='footfall-')}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so the result is broadcast in a join only if it really is small.
    """
    return _write_and_read(df, new_work_dir(df.sparkSession, prefix))


@contextmanager
def staged(batch_rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch for the duration of a `with` block, so that reusing it does not recompute it.

    Caching is not enough: Spark misses the cache when a micro-batch appears more than once in the same plan.
    """
    staging_dir = Folder(batch_rows.sparkSession, shared_dir(batch_rows.sparkSession))
    name = staging_dir.reserve("batch")
    try:
        yield _write_and_read(batch_rows, staging_dir / name)
    finally:
        staging_dir.discard(name)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """Hadoop file system operations under a base path. Names are relative; an empty name means the base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._at(name)).toUri().toString()

    @property
    def is_mounted_disk(self) -> bool:
        """Whether the path is on a local or mounted file system rather than HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def has_stream_log(self) -> bool:
        """Whether the directory has a streaming file sink metadata log. If so, readers see only the logged files."""
        return self.exists(STREAM_METADATA_DIR)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List a directory's entries in sorted order, excluding the hidden ones that Spark's readers skip."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as `*/part-*`."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name that can be written to and later deleted with `discard`."""
        name = unique_name(prefix)
        self._reserved.add(name)
        return name

    def create_reserved(self, name: str) -> None:
        """Create and reserve a directory so that `discard` can delete it. An existing directory is not reserved."""
        if not self.exists(name):
            self.create(name)
            self._reserved.add(name)

    def discard(self, name: str) -> None:
        """Recursively delete `name` if this instance reserved it; otherwise do nothing."""
        if name in self._reserved:
            self._reserved.remove(name)
            self._fs.delete(self._at(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(self / target)
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Fails if the file already exists."""
        temp_name = unique_name("_draft")
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)
