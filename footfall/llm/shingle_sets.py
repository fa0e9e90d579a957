"""Represent documents as sets of word shingles, ordered by ascending document frequency in the corpus."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from footfall.llm.arrays import HashedWords, distinct, group_indices
from footfall.llm.key_counts import build_count_packets, counts_as_rows
from footfall.llm.lookup import (
    HashIndexShard,
    LookupRequest,
    ShardedTable,
    shuffle_lookup_join,
)
from footfall.llm.scratch import ScratchSpace
from footfall.llm.tasks import estimate_word_count, shard_count

# Similar sets are guaranteed to share at least this many prefix elements.
PREFIX_OVERLAP = 2
PARITY_COLUMNS = tuple(f"parity_{i}" for i in range(4))

_FREQUENCY_DTYPE = np.dtype([("count", np.int64)])
_NUM_SKETCHES = 16
_SKETCH_STARTS = np.arange(-_NUM_SKETCHES // 2, _NUM_SKETCHES // 2) * (
    2**64 // _NUM_SKETCHES
)
_PADDING = 0
_SET_COLUMNS = {
    "set_key": "binary",
    "shingles": "array<long>",
    "n_shared": "long",
    "prefix": "array<long>",
    "sketches": "array<long>",
    "commonness": "double",
    **dict.fromkeys(PARITY_COLUMNS, "long"),
}


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Replace `text` with `n_shingles` and set features, which are null if too few shingles are shared for a match.

    `set_key` is equal for equal sets, and `shingles` holds the 64-bit shingle hashes. `n_shared` of them also occur
    in another document; each of those flips one bit of the `PARITY_COLUMNS`, and `prefix` holds the rarest.
    Near-duplicates tend to share some of their `sketches`, and `commonness` (mean log document frequency) is highest
    for the document that the others are variants of.

    Document frequencies are computed once over the whole corpus, so every block uses the same shingle order.
    Only frequencies above 1 are stored: a shingle missing from the table occurs only in the current document.
    """
    n_shards = shard_count(docs.sparkSession, estimate_word_count(docs))
    result_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"n_shingles": "long", **_SET_COLUMNS}.items()
    )

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        keys, _, key_indices = _memberships(texts, width)
        return keys[key_indices]

    with ScratchSpace(docs.sparkSession) as local_scratch:
        shared_counts = local_scratch.table(
            counts_as_rows(
                build_count_packets(docs, extract_shingles, n_shards), min_count=2
            ),
            "shingles",
        )
        frequencies = ShardedTable.build(
            shared_counts, _FREQUENCY_DTYPE, local_scratch, HashIndexShard
        )
        local_scratch.release(shared_counts)
        return shuffle_lookup_join(
            docs,
            [frequencies],
            partial(_build_shingle_request, width, threshold),
            result_schema,
            scratch,
        )


def _memberships(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle keys, and the row and key index of each distinct (text, shingle) pair."""
    words = HashedWords.of(pc.ascii_lower(texts))
    is_shingle = words.remaining() >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    keys, key_indices = np.unique(words.windows(width)[is_shingle], return_inverse=True)
    row_key_pairs = distinct(
        group_indices(words.counts)[is_shingle] << 32 | key_indices
    )
    return keys, row_key_pairs >> 32, row_key_pairs & 0xFFFFFFFF


def _build_shingle_request(
    width: int, threshold: Fraction, block: pa.RecordBatch
) -> LookupRequest:
    keys, row_indices, key_indices = _memberships(block["text"], width)

    def build_columns(entries: np.ndarray) -> dict:
        frequencies = np.maximum(entries["count"], 1)
        sizes = np.bincount(row_indices, minlength=len(block))
        n_shared = np.bincount(
            row_indices[frequencies[key_indices] > 1], minlength=len(block)
        )
        can_match = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        columns = {name: [None] * len(block) for name in _SET_COLUMNS}
        ends = np.cumsum(sizes)
        for row in np.flatnonzero(can_match):
            indices = key_indices[ends[row] - sizes[row] : ends[row]]
            for name, value in _compute_set_features(
                keys[indices], frequencies[indices], threshold
            ).items():
                columns[name][row] = value
        return {"n_shingles": sizes, **columns}

    return LookupRequest([keys], build_columns)


def _compute_set_features(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    """Compute one set's features. `shingles` must be ascending, so that frequency ties break alike in every set."""
    size = len(shingles)
    n_shared = np.count_nonzero(frequencies > 1)
    min_overlap = math.ceil(threshold * size)
    # If two sets need only one common shingle, both prefixes include the padding as a second shared element.
    by_frequency = np.append(shingles[np.argsort(frequencies, kind="stable")], _PADDING)
    bit_flips = np.bincount(
        shingles[frequencies > 1] % (64 * len(PARITY_COLUMNS)),
        minlength=64 * len(PARITY_COLUMNS),
    )
    return {
        "set_key": xxhash.xxh3_128_digest(shingles),
        "shingles": shingles,
        "n_shared": n_shared,
        "prefix": by_frequency[size - n_shared : size - min_overlap + PREFIX_OVERLAP],
        "sketches": _compute_sketches(shingles, threshold),
        "commonness": float(np.log(frequencies).mean()),
        **dict(zip(PARITY_COLUMNS, np.packbits(bit_flips & 1).view(np.int64).tolist())),
    }


def _compute_sketches(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Sum the k smallest hashes in each hash range, choosing k so that sets at the threshold collide half the time."""
    k = max(1, round(math.log(0.5, min(threshold, 0.95))))
    starts = np.searchsorted(shingles, _SKETCH_STARTS)
    ends = np.minimum(starts + k, np.append(starts[1:], len(shingles)))
    sums = np.append(0, np.cumsum(shingles))
    return (sums[ends] - sums[starts])[ends > starts]
