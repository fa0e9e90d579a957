"""Exact n-gram counts, shuffled in packets as in `key_counts`.

An n-gram's context and suffix cannot be recovered from its hash, so packets hold symbols, which also compress better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import partition_by_shard, pack, run_starts, unpack
from footfall.llm.symbols import EMPTY, START, extended, lag_values
from footfall.llm.tasks import keys_per_task, ship_package, text_blocks

# Maps each row of symbols to the partition key that determines its shard.
Partitioner = Callable[[np.ndarray], np.ndarray]


class Ngrams(NamedTuple):
    """N-grams and their counts, with one row of `symbols` per n-gram."""

    symbols: np.ndarray
    counts: np.ndarray

    def summed(self) -> Ngrams:
        """Group by n-gram and sum the counts."""
        keys = keys_of(self.symbols)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        counts = np.add.reduceat(
            self.counts[order].astype(np.int64, copy=False), starts
        )
        return Ngrams(self.symbols.take(order[starts], axis=0), counts)

    def where(self, mask: np.ndarray) -> Ngrams:
        return Ngrams(self.symbols.compress(mask, axis=0), self.counts[mask])

    def to_packets(
        self, n_shards: int, partitioner: Partitioner | None = None
    ) -> pa.RecordBatch:
        """Build one `packet` per `shard`, partitioning by n-gram key or by `partitioner` if given.

        Rows with the same prefix are kept adjacent to improve compression.
        """
        rows = np.column_stack([_downcast(self.symbols), _downcast(self.counts)])
        rows = rows.take(
            np.argsort(rows[:, 0].astype(np.uint64) << 32 | rows[:, 1]), axis=0
        )
        idx_by_shard = dict(
            partition_by_shard((partitioner or keys_of)(rows[:, :-1]), n_shards)
        )
        packets = [
            bytes([rows.itemsize]) + pack(rows.take(idx, axis=0))
            for idx in idx_by_shard.values()
        ]
        return pa.record_batch(
            {
                "shard": pa.array(idx_by_shard, pa.int64()),
                "packet": pa.array(packets, pa.binary()),
            }
        )

    @classmethod
    def from_packets(cls, batches: Iterable[pa.RecordBatch], length: int) -> Ngrams:
        """Merge the counts in one shard's packets. Memory scales with distinct n-grams, not with packet count."""
        parts = [cls(np.empty((0, length), np.uint8), np.empty(0, np.int64))]
        n_pending = 0
        for packet in (
            packet.as_py() for batch in batches for packet in batch["packet"]
        ):
            rows = unpack(packet[1:], np.dtype(f"V{packet[0] * (length + 1)}")).view(
                f"u{packet[0]}"
            )
            rows = rows.reshape(-1, length + 1)
            parts.append(cls(rows[:, :-1], rows[:, -1].astype(np.int64)))
            n_pending += len(rows)
            if n_pending > max(keys_per_task(), len(parts[0].counts)):
                parts, n_pending = [_drain_and_merge(parts)], 0
        return _drain_and_merge(parts) if n_pending else parts[0]


def windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the sliding window of `length` symbols ending at each symbol, padded with `EMPTY` before `START`."""
    columns = [_downcast(symbols)]
    while len(columns) < length:
        columns.append(
            lag_values(columns[-1], symbols, START if len(columns) == 1 else EMPTY)
        )
    return np.column_stack(columns[::-1])


def keys_of(rows: np.ndarray) -> np.ndarray:
    """Compute the key for each row of symbols."""
    columns = (column.astype(np.int64) for column in rows.T)
    return reduce(extended, columns) if rows.shape[1] else np.full(len(rows), EMPTY)


def all_common(rows: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that contain only `common` symbols."""
    return reduce(np.logical_and, (np.isin(column, common) for column in rows.T))


def keys_by_suffix(rows: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate rows with the same suffix (all but the first symbol) in one shard.

    A suffix's row count is bounded by the frequency of its rarest word. A suffix of only `common` symbols can follow
    any number of words, so to avoid skew its rows use their full n-gram keys and are spread across all shards.
    """
    keys = keys_of(rows[:, 1:])
    is_hot_suffix = all_common(rows[:, 1:], common)
    keys[is_hot_suffix] = keys_of(rows.compress(is_hot_suffix, axis=0))
    return keys


def build_ngram_packets(
    docs: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], np.ndarray],
    n_shards: int,
    partitioner: Partitioner = keys_of,
) -> DataFrame:
    """Apply `extract_ngrams` to every block and return the partial counts as (`shard`, `packet`) rows."""
    ship_package(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for rows in map(extract_ngrams, text_blocks(batches)):
            pending.append(Ngrams(rows, np.ones(len(rows), np.uint8)))
            if sum(len(part.counts) for part in pending) >= keys_per_task():
                yield _drain_and_merge(pending).to_packets(n_shards, partitioner)
        if pending:
            yield _drain_and_merge(pending).to_packets(n_shards, partitioner)

    return docs.mapInArrow(count_ngrams, "shard long, packet binary")


def _drain_and_merge(parts: list[Ngrams]) -> Ngrams:
    """Merge the counts in `parts`, clearing the list in place to free memory before sorting."""
    combined = Ngrams(*map(np.concatenate, zip(*parts)))
    parts.clear()
    return combined.summed()


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
