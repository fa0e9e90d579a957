"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and notices.

Spark computes the document frequency of each distinct line hash. Each shard of those hashes is stored as a minimal
perfect hash indexing a fingerprint array and a count array, under six bytes per line in total. Documents look their
lines up in these arrays and are rewritten locally, so individual lines are never joined, shuffled or regrouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.llm.arrays import ASCII_SPACE, distinct, split_lines
from footfall.llm.columns import PassthroughColumns
from footfall.llm.lookup import LookupRequest, ShardedTable, lookup_join
from footfall.llm.perfect_hash import PerfectHash
from footfall.llm.scratch import ScratchSpace
from footfall.llm.tasks import ship_package, text_blocks

MIN_CHARS = 40
MIN_DOCS = 5

_LINE_DTYPE = np.dtype([("n_docs", np.int64), ("owner", np.int64)])


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is common if it has at least
    `min_chars` code points and appears in at least `min_docs` documents. The one with the largest `doc_id` keeps
    all its lines with that key, and they are removed from the others. Keys are compared by a 64-bit hash.

    A null or empty text counts as one empty line and is left unchanged. A text with all lines removed becomes empty.
    Each row is a document, so duplicate rows count separately. All rows tied for the largest ID keep the line, and
    null IDs sort first. Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs)
    ship_package(spark)
    input_df = passthrough.alongside(
        text=col("text"), owner=coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    )
    line_keys_df = input_df.select("text", "owner").mapInArrow(
        partial(_extract_distinct_lines, min_chars), "key long, owner long"
    )
    counts_df = line_keys_df.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("owner").alias("owner")
    )
    with ScratchSpace(spark) as scratch:
        index = ShardedTable.build(
            scratch.table(counts_df, "lines"),
            _LINE_DTYPE,
            scratch,
            partial(LineShard, min_docs),
        )
        result_ddl = "text string, n_lines long, n_dropped long"
        deduped_df = lookup_join(
            input_df,
            [index],
            partial(_build_dedup_request, min_chars, min_docs),
            result_ddl,
            ScratchSpace(spark),
        )
    return passthrough.restored(deduped_df, "text", "n_lines", "n_dropped")


class LineShard:
    """Per-line document counts indexed by a perfect hash, plus the owning document ID of each common line.

    Counts saturate at their dtype's maximum. Fingerprints reject unseen lines, with a false positive rate of one in
    four billion.
    """

    def __init__(self, min_docs: int, keys: np.ndarray, values: np.ndarray):
        self._hash = PerfectHash(keys)
        order = np.argsort(self._hash.slots(keys))
        count_dtype = np.min_scalar_type(min_docs)
        self._fingerprints = _fingerprints(keys[order])
        self._counts = np.minimum(
            values["n_docs"][order], np.iinfo(count_dtype).max
        ).astype(count_dtype)
        self._common_slots = np.flatnonzero(self._counts >= min_docs).astype(np.uint32)
        self._owners = values["owner"][order[self._common_slots]]
        self._min_docs = min_docs

    def get(self, keys: np.ndarray) -> np.ndarray:
        values = np.zeros(len(keys), _LINE_DTYPE)
        slots = self._hash.slots(keys)
        matched_idx = np.flatnonzero(slots >= 0)
        matched_idx = matched_idx[
            self._fingerprints[slots[matched_idx]] == _fingerprints(keys[matched_idx])
        ]
        values["n_docs"][matched_idx] = self._counts[slots[matched_idx]]
        common_idx = matched_idx[values["n_docs"][matched_idx] >= self._min_docs]
        values["owner"][common_idx] = self._owners[
            np.searchsorted(self._common_slots, slots[common_idx].astype(np.uint32))
        ]
        return values


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.uint32)


def _hash_long_lines(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and key hashes of lines whose key has at least `min_chars` code points."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, ASCII_SPACE))
    positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    hashes = map(
        xxhash.xxh3_64_intdigest,
        keys.take(positions).cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return positions, np.fromiter(hashes, np.uint64, len(positions)).view(np.int64)


def _extract_distinct_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one (`key`, `owner`) row per document and distinct line key of at least `min_chars` code points."""
    for block in text_blocks(batches):
        lines, line_to_row = split_lines(block["text"])
        positions, hashes = _hash_long_lines(lines, min_chars)
        pairs = pa.table({"key": hashes, "row": line_to_row[positions]})
        distinct_pairs = pairs.group_by(["key", "row"], use_threads=False).aggregate([])
        yield from pa.table(
            {
                "key": distinct_pairs["key"],
                "owner": block["owner"].take(distinct_pairs["row"]),
            }
        ).to_batches()


def _build_dedup_request(
    min_chars: int, min_docs: int, block: pa.RecordBatch
) -> LookupRequest:
    lines, line_to_row = split_lines(block["text"])
    positions, hashes = _hash_long_lines(lines, min_chars)
    keys = distinct(hashes)

    def deduplicate_lines(values: np.ndarray) -> dict:
        line_stats = values[np.searchsorted(keys, hashes)]
        keep_mask = np.ones(len(lines), bool)
        is_owner = (
            line_stats["owner"] == block["owner"].to_numpy()[line_to_row[positions]]
        )
        keep_mask[positions] = is_owner | (line_stats["n_docs"] < min_docs)
        n_lines, n_kept = (
            np.bincount(row_idx, minlength=len(block))
            for row_idx in (line_to_row, line_to_row[keep_mask])
        )
        deduped_texts = pc.binary_join(
            pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(n_kept)], lines.filter(keep_mask)
            ),
            "\n",
        )
        texts = pc.if_else(block["text"].is_valid(), deduped_texts, None)
        return {"text": texts, "n_lines": n_lines, "n_dropped": n_lines - n_kept}

    return LookupRequest([keys], deduplicate_lines)
