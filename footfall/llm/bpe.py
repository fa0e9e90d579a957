"""Byte-level BPE encoding and decoding as tree reductions.

Encodings form a monoid: `join(encode(a), encode(b)) == encode(a + b)`. Text is recursively halved into short chunks
that are encoded independently. Adjacent chunks are then joined by re-encoding a window around the split point. The
window grows until each edge meets one of two conditions, which guarantee that no token beyond it can change:

* The edge is followed by whitespace but not preceded by it. No pre-token spans or looks across such a position.
* The edge is well inside a single pre-token, and the window's outermost token is unchanged. A token sequence is
  the encoding of its bytes if and only if the same holds for each adjacent pair, and every pair then occurs in a
  valid encoding: either the original one or the window's.

As a result, the merge loop only runs on leaf chunks and windows, and windows stay small even in text without spaces.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from footfall.llm.columns import text_or_empty
from footfall.llm.tasks import apply_in_blocks, ship_package
from footfall.llm.vocabularies import SPLIT_PATTERN, read_vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1024

# The split pattern special-cases at most two characters at either end of a run, as in "'ll". A margin of this size
# always contains three complete characters.
_MARGIN_BYTES = 15


def encode(
    docs: DataFrame, ranks_file: str = RANKS_FILE, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add a `token_ids` column by encoding the full `text` with a tiktoken rank file, without special tokens.

    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently,
    so duplicates are preserved. Other columns pass through; an existing `token_ids` column is replaced.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    ranks = _broadcast_ranks(docs, ranks_file)

    def encode_block(texts: pa.Array) -> pa.Array:
        codec = _load_codec(ranks.value)
        ids = [
            np.array(codec.encode(text, leaf_chars).ids, np.int32)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return docs.withColumn(
        "token_ids",
        apply_in_blocks(encode_block, make_valid_utf8(text_or_empty()), "array<int>"),
    )


def decode(docs: DataFrame, ranks_file: str = RANKS_FILE) -> DataFrame:
    """Add a binary `decoded` column by decoding each row's `token_ids`.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Other columns pass through;
    an existing `decoded` column is replaced.
    """
    ranks = _broadcast_ranks(docs, ranks_file)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        codec = _load_codec(ranks.value)
        return pa.array(
            [_decode_or_none(codec, ids.values) for ids in id_lists], pa.binary()
        )

    return docs.withColumn("decoded", decode_batch("token_ids"))


class EncodedSpan(NamedTuple):
    """A span of UTF-8 text and its token ids when encoded in isolation."""

    data: bytes
    ids: list[int]


class _WindowEdge(NamedTuple):
    """A window edge's distance from the split point, and whether its outermost token must be verified."""

    n_tokens: int
    n_bytes: int
    inside_pre_token: bool


class TreeCodec:
    """A divide-and-conquer BPE encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        leaf_encoder = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = leaf_encoder.encode_ordinary
        self._bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> EncodedSpan:
        if len(text) <= leaf_chars:
            return EncodedSpan(text.encode(), self._merge(text))
        middle = len(text) // 2
        return self.join(
            self.encode(text[:middle], leaf_chars),
            self.encode(text[middle:], leaf_chars),
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self._bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        """Return the encoding of the concatenation of two spans."""
        data = left.data + right.data
        split_pos = len(left.data)
        min_tokens = 1
        while True:
            before = self._edge(left, min_tokens, backwards=True)
            after = self._edge(right, min_tokens, backwards=False)
            window_ids = self._merge(
                data[split_pos - before.n_bytes : split_pos + after.n_bytes].decode()
            )
            prefix_len = len(left.ids) - before.n_tokens
            is_left_stable = (
                not before.inside_pre_token or window_ids[0] == left.ids[prefix_len]
            )
            is_right_stable = (
                not after.inside_pre_token
                or window_ids[-1] == right.ids[after.n_tokens - 1]
            )
            if is_left_stable and is_right_stable:
                return EncodedSpan(
                    data,
                    left.ids[:prefix_len] + window_ids + right.ids[after.n_tokens :],
                )
            min_tokens = 2 * max(before.n_tokens, after.n_tokens)

    def _edge(self, span: EncodedSpan, min_tokens: int, backwards: bool) -> _WindowEdge:
        """Find the nearest token boundary, at least `min_tokens` from the split point, that can be a window edge.

        See the module docstring for the two conditions under which a boundary qualifies.
        """
        data, n_bytes = span.data, 0
        for n_tokens, token_id in enumerate(
            reversed(span.ids) if backwards else span.ids, 1
        ):
            size = len(self._bytes_of[token_id])
            n_bytes += size
            pos = len(data) - n_bytes if backwards else n_bytes
            if (
                n_tokens < min_tokens
                or n_bytes == len(data)
                or _is_continuation_byte(data[pos])
            ):
                continue
            if _is_word_end(data, pos):
                return _WindowEdge(n_tokens, n_bytes, inside_pre_token=False)
            if _is_inside_run(data, pos if backwards else pos - size, size):
                return _WindowEdge(n_tokens, n_bytes, inside_pre_token=True)
        return _WindowEdge(len(span.ids), len(data), inside_pre_token=False)


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _is_word_end(data: bytes, pos: int) -> bool:
    return (
        data[pos : pos + 1].isspace()
        and not data[max(0, pos - 4) : pos].decode(errors="ignore")[-1].isspace()
    )


def _is_inside_run(data: bytes, start: int, size: int) -> bool:
    """Check whether a token and its margins share one character class: letter, number, whitespace or symbol."""
    context_start = start - _MARGIN_BYTES
    context_end = start + size + _MARGIN_BYTES
    if context_start < 0 or context_end > len(data):
        return False
    return (
        len(
            set(
                map(
                    _character_class,
                    data[context_start:context_end].decode(errors="ignore"),
                )
            )
        )
        == 1
    )


@lru_cache(maxsize=1 << 16)
def _character_class(character: str) -> str:
    """Return the character's class in the split pattern.

    Each unassigned code point gets its own class, because a newer Unicode version may have assigned it.
    """
    category = unicodedata.category(character)
    if category == "Cn":
        return character
    if character in "\t\n\v\f\r\x85":
        return "space"
    return {"L": "letter", "N": "number", "Z": "space"}.get(category[0], "symbol")


def _decode_or_none(codec: TreeCodec, ids: pa.Array | None) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return codec.decode(ids.to_numpy().tolist())
    except KeyError:
        return None


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse the merge ranks from the contents of a tiktoken file."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }


def _broadcast_ranks(docs: DataFrame, ranks_file: str) -> Broadcast[str]:
    ship_package(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_file))


@lru_cache(maxsize=1)
def _load_codec(content: str) -> TreeCodec:
    return TreeCodec(parse_ranks(content))
