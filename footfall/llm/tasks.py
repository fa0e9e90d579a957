"""Helpers for running this package's Python code in Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from itertools import count, pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from footfall.files import Folder, shared_dir, unique_name
from footfall.llm.arrays import run_starts

# Target number of keys per shard. A task needs about 150 bytes per key; higher values give fewer, larger packets.
KEYS_PER_TASK = 1_000_000
KEYS_PER_TASK_SETTING = "spark.footfall.keysPerTask"

_BLOCK_BYTES_PER_KEY = 4
_BYTES_PER_WORD = 6
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, so that it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    pending = [("footfall", resources.files("footfall"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += (
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                )
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    shared_folder = Folder(spark, shared_dir(spark))
    name = f"{unique_name('code')}.zip"
    shared_folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(shared_folder.uri(name))
    _shipped_contexts.add(spark.sparkContext)


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the byte length of `text`. Only used to size shards."""
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def keys_per_task(spark: SparkSession | None = None) -> int:
    """Read the keys-per-task setting from the session. Tasks have no session and read it from a local property."""
    if spark:
        return int(spark.conf.get(KEYS_PER_TASK_SETTING, str(KEYS_PER_TASK)))
    context = TaskContext.get()
    return int(
        (context and context.getLocalProperty(KEYS_PER_TASK_SETTING)) or KEYS_PER_TASK
    )


def batch_limits(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that limit Arrow batches to one block, which bounds Python worker memory."""
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(
            _BLOCK_BYTES_PER_KEY * keys_per_task(spark)
        ),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(
            1 + keys_per_task(spark) // 10
        ),
    }


def shard_count(spark: SparkSession, n_keys: int, least: int | None = None) -> int:
    """Return a shard count at which each shard fits in a task, by default at least the number of cores.

    The count is prime, so that modulo partitioning distributes keys evenly.
    """
    least = max(
        3,
        least or spark.sparkContext.defaultParallelism,
        math.ceil(n_keys / keys_per_task(spark)),
    )
    return next(
        n
        for n in count(least)
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice `texts` into evenly sized blocks, about 4 MB by default. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    total_bytes = int(end_offsets.max(initial=0))
    n_blocks = max(1, round(total_bytes / (_BLOCK_BYTES_PER_KEY * keys_per_task())))
    starts = run_starts(end_offsets * n_blocks // (total_bytes + 1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds one block of `text`."""
    return (
        batch[block_slice]
        for batch in batches
        for block_slice in block_slices(batch["text"])
    )


def apply_in_blocks(
    function: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply `function` to a text column as an Arrow UDF, one block at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(batch[block_slice])
            for batch in batches
            for block_slice in block_slices(batch)
        )

    return arrow_udf(apply, result_type)(texts)
