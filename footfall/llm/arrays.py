"""NumPy helpers for Spark tasks: word hashing, aggregation by key, and compact serialization for shuffles."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

ASCII_SPACE = " \t\n\v\f\r"
KEY_COUNT_DTYPE = np.dtype([("key", np.int64), ("count", np.int64)])

_LONG_WORD_BYTES = 48
_MIN_COMPRESS_BYTES = 256
# The first byte of a serialized array identifies its format.
_PLAIN, _COMPRESSED, _SPARSE = b"\0", b"\1", b"\2"
_SPARSE_HEADER = struct.Struct("<cI")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys. Sorting is several times faster than the hash table `np.unique` would use."""
    sorted_keys = np.sort(keys)
    return sorted_keys[run_starts(sorted_keys)]


def counted(keys: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Build a structured array with `key` and `count` fields."""
    records = np.empty(len(keys), KEY_COUNT_DTYPE)
    records["key"], records["count"] = keys, counts
    return records


def count_by_key(keys: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key and return (key, count) records sorted by key."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return counted(sorted_keys[starts], np.diff(starts, append=len(keys)))


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the counts for each key and return (key, count) records sorted by key."""
    order = np.argsort(np.ascontiguousarray(records["key"]))
    sorted_keys = records["key"][order]
    starts = run_starts(sorted_keys)
    return counted(
        sorted_keys[starts], np.add.reduceat(records["count"][order], starts)
    )


def partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition keys, or records with a `key` field, into (shard, ascending indices) pairs, omitting empty shards.

    Shard assignment matches Spark's `pmod(key, n_shards)`.
    """
    shards = ((keys["key"] if keys.dtype.names else keys) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    starts = run_starts(shards[order])
    return zip(shards[order[starts]].tolist(), np.split(order, starts[1:]))


def pack(records: np.ndarray) -> bytes:
    """Serialize an array to bytes. Byte planes are compressed separately because most have low entropy."""
    if len(records) < _MIN_COMPRESS_BYTES:
        return _PLAIN + records.tobytes()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(records.nbytes)
    chunks = [_COMPRESSED]
    for plane in (
        np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T
    ):
        chunks += compressor.compress(plane.tobytes()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join((*chunks, compressor.flush()))


def pack_sparse(records: np.ndarray) -> bytes:
    """Serialize a sparse array as a bitmap of nonzero positions followed by the packed nonzero records."""
    nonzero = records != np.zeros(1, records.dtype)
    return (
        _SPARSE_HEADER.pack(_SPARSE, len(records))
        + np.packbits(nonzero).tobytes()
        + pack(records.compress(nonzero))
    )


def unpack(payload: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize an array written by `pack` or `pack_sparse`."""
    if payload.startswith(_PLAIN):
        return np.frombuffer(payload[1:], dtype)
    if payload.startswith(_SPARSE):
        return _unpack_sparse(payload, dtype)
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _unpack_sparse(payload: bytes, dtype: np.dtype | type) -> np.ndarray:
    (_, n_records), body = (
        _SPARSE_HEADER.unpack_from(payload),
        payload[_SPARSE_HEADER.size :],
    )
    records = np.zeros(n_records, dtype)
    bitmap = np.frombuffer(body, np.uint8, -(-n_records // 8))
    records.put(
        np.flatnonzero(np.unpackbits(bitmap).view(bool)),
        unpack(body[len(bitmap) :], dtype),
    )
    return records


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space after each. Return the bytes and the start offsets plus the final end offset."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and each line's parent text index. Null text yields one empty line."""
    lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


@dataclass(frozen=True)
class HashedWords:
    """Flattened 64-bit word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Split texts on ASCII whitespace and hash each word. Null text yields no words."""
        data, offsets = concat_text_bytes(texts)
        boundaries = np.flatnonzero(np.diff(~is_space(data), prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            _hash_spans(data, starts, lengths),
            np.diff(np.searchsorted(starts, offsets)),
        )

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.hashes)
        )

    def windows(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams are truncated at the end of their text."""
        hashes = self.hashes.copy()
        remaining = self.remaining()
        for step in range(1, min(ngram_size, len(hashes))):
            np.copyto(
                hashes[:-step],
                mix64(hashes[:-step]) + self.hashes[step:],
                where=remaining[:-step] > step,
            )
        return hashes


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans, using vectorized eight-byte steps for short spans and one xxHash call per long span."""
    int64_view = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
        np.int64
    )
    hashes = mix64(mix64(lengths) ^ int64_view[starts] & masks[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        n_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ int64_view[starts[pending] + offset] & masks[np.minimum(n_left, 8)]
        )
        pending = pending[n_left > 8]
    spans = zip(starts[pending], lengths[pending])
    hashes.view(np.uint64)[pending] = [
        xxhash.xxh3_64_intdigest(data[start : start + size]) for start, size in spans
    ]
    return hashes
