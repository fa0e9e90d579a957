"""Exact counts of 64-bit keys whose cardinality is too high to shuffle one row per key.

Tasks pre-aggregate counts map-side and send one compressed packet to each shard, which then merges its packets. A key
appears at most once per packet regardless of its frequency, so hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    KEY_COUNT_DTYPE,
    partition_by_shard,
    pack,
    sum_by_key,
    count_by_key,
    unpack,
)
from footfall.llm.tasks import keys_per_task, ship_package, text_blocks


def build_count_packets(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], n_shards: int
) -> DataFrame:
    """Return (`shard`, `packet`) rows with partial counts of the keys that `extract_keys` finds in the texts."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.empty(0, KEY_COUNT_DTYPE)
        pending_keys = []
        for block in text_blocks(batches):
            pending_keys.append(extract_keys(block["text"]))
            # Buffer counts until the task's memory budget is reached. A (key, count) record is the size of two keys.
            if 2 * len(counts) + sum(map(len, pending_keys)) >= keys_per_task():
                counts = _add_key_counts(counts, pending_keys)
                pending_keys = []
            if 2 * len(counts) >= keys_per_task():
                yield to_packets(counts, n_shards)
                counts = np.empty(0, KEY_COUNT_DTYPE)
        if pending_keys or len(counts):
            yield to_packets(_add_key_counts(counts, pending_keys), n_shards)

    return docs.select("text").mapInArrow(count_partition, "shard long, packet binary")


def _add_key_counts(records: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Count `keys` and merge the result with the existing (`key`, `count`) records."""
    if not keys:
        return records
    new_counts = count_by_key(np.concatenate(keys))
    return (
        sum_by_key(np.concatenate([records, new_counts]))
        if len(records)
        else new_counts
    )


def to_packets(records: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Partition (`key`, `count`) records into one serialised `packet` per `shard`."""
    packets = {
        shard: pack(records.take(indices))
        for shard, indices in partition_by_shard(records, n_shards)
    }
    return pa.record_batch(
        {
            "shard": pa.array(packets, pa.int64()),
            "packet": pa.array(packets.values(), pa.binary()),
        }
    )


def merge_count_packets(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Sum the counts in one shard's packets by key. Memory scales with the number of distinct keys, not packets."""
    parts = [np.empty(0, KEY_COUNT_DTYPE)]
    n_pending = 0
    for packet in (packet for batch in batches for packet in batch["packet"]):
        parts.append(unpack(packet.as_py(), KEY_COUNT_DTYPE))
        n_pending += len(parts[-1])
        if n_pending > max(keys_per_task(), len(parts[0])):
            parts = [sum_by_key(np.concatenate(parts))]
            n_pending = 0
    return sum_by_key(np.concatenate(parts)) if n_pending else parts[0]


def counts_as_rows(packets: DataFrame, min_count: int = 1) -> DataFrame:
    """Aggregate packets into one (`key`, `count`) row per key with a total count of at least `min_count`."""

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = merge_count_packets(batches)
        is_frequent = records["count"] >= min_count
        yield pa.record_batch(
            {name: records[name][is_frequent] for name in KEY_COUNT_DTYPE.names}
        )

    return (
        packets.select("shard", "packet")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, "key long, count long")
    )
