"""Language model vocabulary, and encoding of symbol n-grams as 64-bit keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number

from footfall.llm.arrays import HashedWords, mix64
from footfall.llm.lookup import (
    BroadcastTable,
    HashIndexShard,
    LookupRequest,
    ShardedTable,
    can_broadcast,
    shuffle_lookup_join,
)
from footfall.llm.scratch import ScratchSpace
from footfall.llm.tasks import keys_per_task
from footfall.llm.top_keys import most_frequent

EMPTY, START, END, RARE, FIRST_WORD = range(5)
SYMBOL_IDS_COLUMN = "spelling"

_SYMBOL_DTYPE = np.dtype([("symbol", np.int64)])
_EMPTY_HASH = mix64(np.array([EMPTY]))
# A word is common if its count exceeds this fraction of a shard. Results do not depend on which words are common.
_COMMON_SHARE, _MAX_COMMON_WORDS = 0.25, 1 << 16


def lowercase_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters and tokenize the texts into hashed words."""
    return HashedWords.of(pc.ascii_lower(texts))


@dataclass(frozen=True)
class SymbolTable:
    """A sharded vocabulary of any size that maps words to symbol ids. Out-of-vocabulary words map to `RARE`.

    `common` holds the special symbols and the ids of words too frequent for one task to process all their n-grams.
    `words` holds the input rows, each with its assigned `symbol`.
    """

    table: ShardedTable
    common: np.ndarray
    words: DataFrame

    @classmethod
    def of(cls, words: DataFrame, n_groups: int, scratch: ScratchSpace) -> SymbolTable:
        """Assign ids per group to words with a `key` and `count`. Frequent words get small ids, which compress well."""
        rank = (
            row_number()
            .over(Window.partitionBy("group").orderBy(desc("count"), "key"))
            .cast("long")
            - 1
        )
        grouped = words.withColumn("group", pmod("key", lit(n_groups)))
        symbol = FIRST_WORD + rank * n_groups + col("group")
        vocabulary = grouped.withColumn("symbol", symbol)
        table = ShardedTable.build(vocabulary, _SYMBOL_DTYPE, scratch, HashIndexShard)
        # These words rank highest in their groups, so filtering out the others does not change their ids.
        frequent = grouped.where(
            col("count") > int(_COMMON_SHARE * keys_per_task(words.sparkSession))
        )
        top_words = (
            most_frequent(frequent, "count", _MAX_COMMON_WORDS)
            .select(symbol.alias("symbol"))
            .collect()
        )
        return cls(
            table,
            np.array([*range(FIRST_WORD), *(row.symbol for row in top_words)]),
            vocabulary,
        )

    @cached_property
    def _broadcast(self) -> BroadcastTable:
        return BroadcastTable(self.table)

    def speller(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch, HashedWords], np.ndarray]]:
        """Return `docs` and a function that encodes a block and its words as symbol ids, with `END` after each text.

        If the vocabulary is too large to broadcast, ids are looked up first and added to `docs` as `SYMBOL_IDS_COLUMN`.
        """
        if can_broadcast(docs.sparkSession, [self.table]):
            return docs, partial(_encode_from_table, self._broadcast)
        result_schema = f"text string, {SYMBOL_IDS_COLUMN} array<long>"
        return (
            shuffle_lookup_join(
                docs, [self.table], _build_symbol_request, result_schema, scratch
            ),
            _encode_from_column,
        )


def _build_symbol_request(block: pa.RecordBatch) -> LookupRequest:
    words = lowercase_words(block["text"])
    key_indices, keys = pd.factorize(words.hashes)
    offsets = np.append(0, np.cumsum(words.counts))
    return LookupRequest(
        [keys],
        lambda entries: {
            SYMBOL_IDS_COLUMN: pa.ListArray.from_arrays(
                offsets, entries["symbol"][key_indices]
            )
        },
    )


def _encode_from_table(
    table: BroadcastTable, _: pa.RecordBatch, words: HashedWords
) -> np.ndarray:
    key_indices, keys = pd.factorize(words.hashes)
    return _to_symbol_sequence(table.get(keys)["symbol"][key_indices], words)


def _encode_from_column(block: pa.RecordBatch, words: HashedWords) -> np.ndarray:
    return _to_symbol_sequence(block[SYMBOL_IDS_COLUMN].flatten().to_numpy(), words)


def _to_symbol_sequence(symbol_ids: np.ndarray, words: HashedWords) -> np.ndarray:
    return np.insert(
        np.where(symbol_ids == EMPTY, RARE, symbol_ids), np.cumsum(words.counts), END
    )


def extended(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash context keys and final symbols into n-gram keys. With an `EMPTY` context, the key is the symbol itself."""
    return mix64(contexts) - _EMPTY_HASH + symbols


def lag_values(
    values: np.ndarray, symbols: np.ndarray, default: int = START
) -> np.ndarray:
    """Return the value at the previous position for each symbol, or `default` at the start of a text."""
    return np.roll(np.where(symbols == END, default, values), 1)


def ngram_keys(symbols: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the key of the n-gram ending at each symbol, for each n up to `order`. Contexts stop at `START`."""
    ngrams_by_order = [symbols]
    while len(ngrams_by_order) < order:
        ngrams_by_order.append(
            extended(lag_values(ngrams_by_order[-1], symbols), symbols)
        )
    return ngrams_by_order
