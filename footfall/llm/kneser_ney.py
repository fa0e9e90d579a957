"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), trained on Spark.

All n-grams in all texts are counted. Each order's distinct n-grams give the continuation counts of the next lower
order, and its counts of counts give its three discounts. N-grams below a minimum count are then pruned and their
probability mass goes to the lower order, so the model stays normalised. The context and suffix of a retained n-gram
are also retained, regardless of their counts.

The longest n-grams are partitioned by suffix. Most suffixes are too rare to retain, which each shard can determine
locally, so they contribute to the discounts and totals without a separate shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    log10,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import counted, distinct, sum_by_key
from footfall.llm.key_counts import (
    merge_count_packets,
    build_count_packets,
    counts_as_rows,
    to_packets,
)
from footfall.llm.key_index import KeyIndex
from footfall.llm.lookup import Shard, ShardedTable, SortedHashShard
from footfall.llm.ngram_counts import (
    Ngrams,
    all_common,
    keys_by_suffix,
    keys_of,
    build_ngram_packets,
    windows,
)
from footfall.llm.scratch import ScratchSpace
from footfall.llm.symbols import EMPTY, FIRST_WORD, START, SymbolTable, lowercase_words
from footfall.llm.tasks import estimate_word_count, shard_count

# Base-10 logarithms. Every stored `log_prob` is negative, so zeros mean that an n-gram is absent.
NGRAM_DTYPE = np.dtype([("log_prob", np.float32), ("backoff", np.float32)])

# The longest n-grams are nearly all distinct, so their shuffle is the largest. Processing their shards in separate
# passes, and freeing the shuffle files after each pass, costs an extra scan but halves peak shuffle disk usage.
_WORDS_PER_PASS, _MAX_PASSES = 50_000_000, 2
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_LOG_ZERO = -99.0
_KEYS = ("key", "context", "suffix")
_LEVEL_SCHEMA = pa.schema(
    {
        "role": "string",
        **dict.fromkeys(("length", *_KEYS, "count", "shard"), "int64"),
        "packet": "binary",
    }.items()
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model in backoff form: a missing n-gram scores its context's `backoff` plus its suffix's `log_prob`.

    `ngrams` also contains the context and suffix of every n-gram it stores. `word_counts` holds the `key` and `count`
    of every word in the training data. The key is the word's symbol, or its hash if the word is rare.
    """

    order: int
    alphabet: SymbolTable
    ngrams: ShardedTable
    word_counts: DataFrame
    n_words: int
    n_distinct_words: int
    n_rare_words: int
    n_distinct_rare_words: int


def train(
    docs: DataFrame,
    scratch: ScratchSpace,
    order: int,
    min_count: int,
    ignore_copies: bool = False,
    shard_type: type[Shard] = SortedHashShard,
) -> NgramModel:
    """Train a model on the words in `text`, with A-Z lowercased, and store its tables in `scratch`.

    Words below `min_count` share one out-of-vocabulary symbol; all others get their own. With `ignore_copies`, the
    highest order uses continuation counts like the lower orders. Duplicated passages then count only once, so a
    corpus can be scored by a model trained on it. This requires one extra symbol per key. `shard_type` sets the
    n-gram storage format. Words and n-grams are identified by 64-bit hashes.

    Null texts are treated as empty. With no input rows, end-of-text and a rare word are equally likely.
    """
    window_size = order + ignore_copies
    if order < 2 or window_size > 4 or min_count < 1:
        raise ValueError(
            "The order must be at least 2, keys hold 4 symbols at most, and min_count must be positive"
        )
    spark = docs.sparkSession
    n_shards = shard_count(spark, estimate_word_count(docs))
    word_packets = build_count_packets(
        docs, lambda texts: lowercase_words(texts).hashes, n_shards
    )
    words = scratch.table(counts_as_rows(word_packets), "words")
    vocab = words.where(col("count") >= min_count)
    (n_words, n_distinct), (n_in_vocab, vocab_size) = (
        table.agg(zeroifnull(F.sum("count")), F.count("*")).first()
        for table in (words, vocab)
    )
    symbol_table = SymbolTable.of(vocab, n_shards, scratch)
    n_passes = min(_MAX_PASSES, 1 + n_words // _WORDS_PER_PASS)
    # Unigrams are never pruned, so bigrams gain nothing from partitioning by suffix.
    by_suffix = window_size > 2
    partition_key_fn = (
        partial(keys_by_suffix, common=symbol_table.common) if by_suffix else keys_of
    )

    with ScratchSpace(spark) as temp_scratch:
        texts, encode = symbol_table.speller(docs.select("text"), temp_scratch)

        def extract_pass_ngrams(pass_index: int, block: pa.RecordBatch) -> np.ndarray:
            rows = windows(encode(block, lowercase_words(block["text"])), window_size)
            return rows.compress(
                partition_key_fn(rows) % n_shards % n_passes == pass_index, axis=0
            )

        passes = [
            build_ngram_packets(
                texts,
                partial(extract_pass_ngrams, pass_index),
                n_shards,
                partition_key_fn,
            )
            for pass_index in range(n_passes)
        ]
        counts_by_order = _LevelCounter(
            temp_scratch, order, min_count, n_shards, symbol_table.common
        ).shares(passes, window_size, by_suffix)
        entries = _interpolate(counts_by_order, FIRST_WORD + vocab_size, temp_scratch)
        ngrams = ShardedTable.build(
            temp_scratch.table(entries, "ngrams"), NGRAM_DTYPE, scratch, shard_type
        )
    rare_counts = n_words - n_in_vocab, n_distinct - vocab_size
    word_counts = symbol_table.words.selectExpr("symbol AS key", "count").union(
        words.where(col("count") < min_count)
    )
    return NgramModel(
        order, symbol_table, ngrams, word_counts, n_words, n_distinct, *rare_counts
    )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more, using fixed values if the corpus is too small."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


class _DiscountedCounts(NamedTuple):
    """The retained n-grams of one order. Each has an uninterpolated probability of `discounted` / context `total`.

    `ngrams` also has `key`, `context` and `suffix` columns. `contexts` holds the backoff mass in `left_over`.
    """

    ngrams: DataFrame
    contexts: DataFrame


@dataclass(frozen=True)
class _LevelCounter:
    scratch: ScratchSpace
    order: int
    min_count: int
    n_shards: int
    common: np.ndarray

    def shares(
        self, passes: list[DataFrame], window_size: int, by_suffix: bool
    ) -> list[_DiscountedCounts]:
        """Return the discounted counts for each order, starting with unigrams.

        `passes` holds packets of n-grams of length `window_size`, with each pass covering a disjoint set of shards.
        `by_suffix` indicates whether they were partitioned with `keys_by_suffix`.
        """
        counts_by_order, passes = [], [
            packets.withColumn("role", lit("windows")) for packets in passes
        ]
        higher_order_parts = []
        for length in range(window_size, 0, -1):
            parts = [
                self._counted(packets, length, by_suffix and length == window_size)
                for packets in passes
            ]
            if by_suffix and length == window_size - 1:
                # The rare n-grams of this length were already counted with the longest n-grams.
                parts += higher_order_parts
            else:
                self.scratch.release(*higher_order_parts)
            level = reduce(DataFrame.union, parts).where(col("length") == length)
            higher_order_parts = parts
            passes = [level.where("role IN ('suffixes', 'needed')")]
            if length <= self.order:
                counts_by_order.insert(0, self._discounted(level, length))
        return counts_by_order

    def _counted(self, packets: DataFrame, length: int, by_suffix: bool) -> DataFrame:
        """Aggregate the counts of one order, and compute all derived statistics while its n-grams are in memory."""
        processor = _LevelProcessor(length, self.order, self.min_count, self.n_shards)
        common = self.common

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            required = []
            ngrams = Ngrams.from_packets(
                _split_off_role("needed", batches, required), length
            )
            yield from (
                processor.derived_by_suffix(ngrams, common)
                if by_suffix
                else processor.derived(ngrams, required)
            )

        by_shard = packets.select("role", "shard", "packet").groupBy("shard")
        return self.scratch.table(
            by_shard.applyInArrow(process_shard, from_arrow_schema(_LEVEL_SCHEMA)),
            "level",
        )

    def _discounted(self, level: DataFrame, length: int) -> _DiscountedCounts:
        discounts = estimate_discounts(
            dict(level.where("role = 'spectrum'").groupBy("key").sum("count").collect())
        )
        discount = lit(list(discounts))[least("count", lit(3)) - 1]
        min_total = self.min_count if length == self.order else 1
        totals = counts_as_rows(level.where("role = 'contexts'"), min_total).toDF(
            "context", "total"
        )
        ngrams = level.where("role = 'ngrams'").select(
            *_KEYS, (col("count") - discount).alias("discounted")
        )
        ngrams = self.scratch.table(ngrams, "discounted")
        masses = self.scratch.table(
            ngrams.groupBy("context").agg(F.sum("discounted").alias("mass")), "masses"
        )
        contexts = masses.join(totals, "context").selectExpr(
            "context", "total", "1 - mass / total AS left_over"
        )
        return _DiscountedCounts(ngrams, self.scratch.table(contexts, "contexts"))


@dataclass(frozen=True)
class _LevelProcessor:
    """Executor-side processing of one shard's distinct n-grams of a given `length`."""

    length: int
    order: int
    min_count: int
    n_shards: int

    def derived(
        self, ngrams: Ngrams, required: Sequence[pa.RecordBatch] = ()
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffix continuation counts, retained n-grams, counts of counts, and context totals."""
        if self.length > 1:
            yield self._in_role(
                "suffixes", _continuation_counts(ngrams).to_packets(self.n_shards)
            )
        full_ngrams = ngrams.where(_is_full_length(ngrams))
        yield from self._pruned(full_ngrams, required)
        yield self._totals(full_ngrams.symbols[:, :-1], full_ngrams.counts)

    def derived_by_suffix(
        self, ngrams: Ngrams, common: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Like `derived`, but for the longest n-grams partitioned by `keys_by_suffix`, plus their rare suffixes."""
        suffixes = _continuation_counts(ngrams)
        is_modelled = self.length <= self.order
        # If this order is in the model, a suffix with a low continuation count is still retained when it occurs
        # often enough to be part of a retained n-gram.
        suffix_counts = (
            Ngrams(ngrams.symbols[:, 1:], ngrams.counts).summed().counts
            if is_modelled
            else suffixes.counts
        )
        needs_shuffle = (suffix_counts >= self.min_count) | all_common(
            suffixes.symbols, common
        )
        yield self._in_role(
            "suffixes", suffixes.where(needs_shuffle).to_packets(self.n_shards)
        )
        if is_modelled:
            yield from self._pruned(ngrams.where(_is_full_length(ngrams)))
            # Every occurrence of a context is also the suffix of the n-gram that ends one word earlier.
            yield self._totals(
                suffixes.symbols[needs_shuffle], suffix_counts[needs_shuffle]
            )
        suffixes = suffixes.where(~needs_shuffle)
        yield from replace(self, length=self.length - 1).derived(suffixes)

    def _least_count(self) -> int:
        return self.min_count if self.length > 1 else 1

    def _pruned(
        self, ngrams: Ngrams, required: Sequence[pa.RecordBatch] = ()
    ) -> Iterator[pa.RecordBatch]:
        counts_of_counts = np.bincount(ngrams.counts[ngrams.counts <= 4], minlength=5)
        keep_mask = ngrams.counts >= self._least_count()
        if required:
            keep_mask |= (
                KeyIndex(merge_count_packets(required)["key"].copy()).find(
                    keys_of(ngrams.symbols)
                )
                >= 0
            )
        symbols, counts = ngrams.where(keep_mask)
        columns = {
            "key": keys_of(symbols),
            "context": keys_of(symbols[:, :-1]),
            "suffix": keys_of(symbols[:, 1:]),
        }
        if self.length > 2:
            lower_order_keys = distinct(
                np.append(columns["context"], columns["suffix"])
            )
            yield self._in_role(
                "needed", to_packets(counted(lower_order_keys, 1), self.n_shards)
            )
        yield self._in_role("ngrams", pa.record_batch({**columns, "count": counts}))
        yield self._in_role(
            "spectrum",
            pa.record_batch({"key": np.arange(5), "count": counts_of_counts}),
        )

    def _totals(self, contexts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return self._in_role(
            "contexts",
            to_packets(sum_by_key(counted(keys_of(contexts), counts)), self.n_shards),
        )

    def _in_role(self, role: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.column_names, batch.columns))
        columns |= {
            "role": pa.repeat(role, len(batch)),
            "length": pa.repeat(self.length, len(batch)),
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(batch), field.type))
                for field in _LEVEL_SCHEMA
            ],
            _LEVEL_SCHEMA,
        )


def _is_full_length(ngrams: Ngrams) -> np.ndarray:
    return ngrams.symbols[:, 0] != EMPTY


def _continuation_counts(ngrams: Ngrams) -> Ngrams:
    """Return the suffixes of distinct n-grams, each with its number of distinct preceding words."""
    # Nothing can precede an n-gram at the start of a text, so it keeps its raw count.
    return Ngrams(
        ngrams.symbols[:, 1:], np.where(_is_full_length(ngrams), 1, ngrams.counts)
    ).summed()


def _split_off_role(
    role: str, batches: Iterator[pa.RecordBatch], matched: list[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch without the rows that have the given role, appending those rows to `matched`."""
    for batch in batches:
        has_role = pc.equal(batch["role"], role)
        if has_role.true_count:
            matched.append(batch.filter(has_role))
            batch = batch.filter(pc.invert(has_role))
        yield batch


def _interpolate(
    counts_by_order: list[_DiscountedCounts], n_symbols: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `key`, `log_prob` and `backoff` for all orders. Each context's backoff mass weights the lower order."""
    unigrams, empty_context = counts_by_order[0]
    total, backoff_mass = empty_context.select("total", "left_over").first() or (1, 1.0)
    unigram_prob = when(
        col("key") != START,
        zeroifnull("discounted") / total + backoff_mass / (n_symbols - 1 - START),
    )
    special_symbols = unigrams.sparkSession.range(START, FIRST_WORD).toDF("key")
    level = scratch.table(
        special_symbols.join(unigrams, "key", "full").select(
            "key", unigram_prob.alias("probability")
        ),
        "order",
    )
    completed_levels = []
    for ngrams, contexts in counts_by_order[1:]:
        completed_levels.append(
            level.join(
                contexts.selectExpr("context AS key", "left_over"), "key", "left"
            )
        )
        joined = ngrams.join(level.toDF("suffix", "lower"), "suffix")
        with_lower_prob = scratch.table(joined.drop("suffix"), "kept")
        probability = expr("discounted / total + left_over * lower")
        level = scratch.table(
            with_lower_prob.join(contexts, "context").select(
                "key", probability.alias("probability")
            ),
            "order",
        )
        scratch.release(ngrams, with_lower_prob)
    return reduce(
        DataFrame.unionByName, completed_levels, level.withColumn("left_over", lit(1.0))
    ).select(
        "key",
        coalesce(log10("probability"), lit(_LOG_ZERO)).cast("float").alias("log_prob"),
        zeroifnull(log10("left_over")).cast("float").alias("backoff"),
    )
