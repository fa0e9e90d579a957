"""Count-based statistics for detecting malformed or repetitive text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    ASCII_SPACE,
    HashedWords,
    distinct,
    is_space,
    split_lines,
    mix64,
    group_indices,
    concat_text_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the case-sensitive `STATISTICS` of each text. All values are 0 for a null text."""
    words, (data, offsets) = HashedWords.of(texts), concat_text_bytes(texts)
    is_word_char_start = ~is_space(data) & (data & 0xC0 != 0x80)
    word_chars, n_symbols = (
        np.add.reduceat(mask.view(np.uint8), offsets[:-1], dtype=np.uint32).astype(
            np.int64
        )
        for mask in (is_word_char_start, _IS_SYMBOL[data])
    )
    return dict(
        zip(
            STATISTICS,
            (
                words.counts,
                word_chars,
                n_symbols,
                _count_duplicate_lines(texts),
                _count_repeated_words(words),
            ),
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines, row_indices = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_ltrim(lines, ASCII_SPACE)).to_numpy() > 0
    pairs = (row_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    return np.bincount(pairs >> 32, minlength=len(texts)) - np.bincount(
        distinct(pairs) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    """Count the words covered by a window that repeats within the same text, including its first occurrence."""
    row_indices = group_indices(words.counts)
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_keys = (mix64(words.windows(REPEAT_WINDOW)) + row_indices)[starts]
    sorted_keys = np.sort(window_keys)
    repeat_starts = starts[
        pd.Index(window_keys).isin(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    is_covered = np.zeros(len(row_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return np.bincount(row_indices[is_covered], minlength=len(words.counts))
