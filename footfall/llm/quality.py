"""Quality filters: count-based heuristics first, then a per-language range of n-gram perplexity.

A modified Kneser-Ney model of the whole corpus is stored in sorted hash arrays. Text with unusually high perplexity
for its language is garbled or not prose, and text with unusually low perplexity is filler or boilerplate.
Duplicate passages are counted once during training, so that good documents with duplicates stay within the range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from footfall.llm import kneser_ney
from footfall.llm.arrays import distinct, group_indices
from footfall.llm.columns import PassthroughColumns, hash_columns, null_safe_left_join
from footfall.llm.lookup import LookupRequest, lookup_join
from footfall.llm.scratch import ScratchSpace, materialize
from footfall.llm.symbols import (
    RARE,
    SYMBOL_IDS_COLUMN,
    START,
    lowercase_words,
    ngram_keys,
    lag_values,
)
from footfall.llm.text_statistics import STATISTICS, text_statistics

# Medians are computed from a histogram of log10 perplexity, which has a few thousand bins at most.
_BINS_PER_DECADE = 200


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least `min_words`, of which at most `max_repeat_percent` are in repeated five-word windows.
    Its perplexity must lie between `lowest_ratio` and `highest_ratio` times the median of its language. Perplexity
    is noisy for short texts, so the range is widened by `standard_errors` of the mean token surprisal. The model
    stores n-grams of up to `order` words that follow at least `min_count` distinct words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lowest_ratio: float = 0.25
    highest_ratio: float = 2.0
    standard_errors: float = 3.0
    order: int = 2
    min_count: int = 5


def rate_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score the full `text` of each row, returning its `doc_id` and:

    * `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`;
    * `base_failed`, true if it has too few words or too many repeated ones;
    * `kept`, true if it passes those checks and `perplexity` is between `lowest_perplexity` and `highest_perplexity`.

    Each language's median is computed over its documents that pass the base checks; if there are none, its bounds
    are null. A null `lang` is treated as a separate language. A null or empty text has no words. Rows are scored and
    count towards the median regardless of their id. Other columns are ignored.
    """
    return _apply_quality_rules(docs.select("doc_id", "lang", "text"), "doc_id", rules)


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that `rate_quality` marks as `kept`, with all their columns."""
    row_key = hash_columns("doc_id", "lang", "text")
    passthrough = PassthroughColumns(docs)
    scored = _apply_quality_rules(
        docs.select(row_key.alias("row_key"), "lang", "text"), "row_key", rules
    )
    rejected = materialize(
        scored.where("NOT kept").select("row_key").distinct(), "rejected"
    )
    return passthrough.restored(
        passthrough.alongside(row_key=row_key).join(rejected, "row_key", "anti")
    )


def _apply_quality_rules(
    docs: DataFrame, id_column: str, rules: QualityRules
) -> DataFrame:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        metrics = materialize(
            _compute_metrics(docs, rules, scratch).withColumn(
                "base_failed", base_failed
            ),
            "measured",
        )
    language_stats = materialize(
        _language_stats(metrics.where("NOT base_failed")), "languages"
    )

    def perplexity_bound(ratio: float, sign: int) -> Column:
        margin = rules.standard_errors * col("deviation") / sqrt(n_words + 1)
        return ratio * F.pow(10.0, col("median") + sign * margin)

    perplexity = F.pow(10.0, "surprise")
    lower_bound = perplexity_bound(rules.lowest_ratio, -1)
    upper_bound = perplexity_bound(rules.highest_ratio, 1)
    return null_safe_left_join(metrics, language_stats, "lang").select(
        id_column,
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & perplexity.between(lower_bound, upper_bound)).alias(
            "kept"
        ),
        perplexity.alias("perplexity"),
        lower_bound.alias("lowest_perplexity"),
        upper_bound.alias("highest_perplexity"),
    )


def _compute_metrics(
    docs: DataFrame, rules: QualityRules, scratch: ScratchSpace
) -> DataFrame:
    """Replace `text` with its statistics and the mean (`surprise`) and `variance` of its base-10 token surprisal."""
    model = kneser_ney.train(
        docs, scratch, rules.order, rules.min_count, ignore_copies=True
    )
    prepared_docs, encode = model.alphabet.speller(docs, scratch)
    rare_word_surprisal = math.log10(model.n_distinct_rare_words + 1)

    def build_request(block: pa.RecordBatch) -> LookupRequest:
        words = lowercase_words(block["text"])
        ngrams_by_order = ngram_keys(encode(block, words), rules.order)
        keys = distinct(np.concatenate([[START], *ngrams_by_order]))

        def build_columns(entries: np.ndarray) -> dict:
            log_probs = backoff_log_probabilities(ngrams_by_order, keys, entries)
            surprisals = rare_word_surprisal * (ngrams_by_order[0] == RARE) - log_probs
            n_tokens = words.counts + 1
            mean, mean_square = (
                np.bincount(group_indices(n_tokens), surprisals**power) / n_tokens
                for power in (1, 2)
            )
            variance = np.maximum(mean_square - mean**2, 0)
            return {
                **text_statistics(block["text"]),
                "surprise": mean,
                "variance": variance,
            }

        return LookupRequest([keys], build_columns)

    result_schema = (
        ", ".join(f"{name} long" for name in STATISTICS)
        + ", surprise double, variance double"
    )
    return lookup_join(
        prepared_docs,
        [model.ngrams],
        build_request,
        result_schema,
        scratch,
        drop=[SYMBOL_IDS_COLUMN],
    )


def backoff_log_probabilities(
    ngrams_by_order: list[np.ndarray], keys: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Score each symbol as its longest stored n-gram's log probability plus the backoff weights of longer contexts."""
    is_stored = entries["log_prob"] < 0
    get_indices = pd.Index(keys[is_stored]).get_indexer
    log_prob, backoff = (
        np.append(entries[name][is_stored], [0.0]) for name in ("log_prob", "backoff")
    )
    result = log_prob[get_indices(ngrams_by_order[0])]
    for lower_order, ngrams in pairwise(ngrams_by_order):
        ngram_idx = get_indices(ngrams)
        context_idx = get_indices(lag_values(lower_order, ngrams_by_order[0]))
        # At the start of a text an n-gram equals the lower-order one, so there is no extra context to back off from.
        result = np.where(
            ngram_idx >= 0,
            log_prob[ngram_idx],
            result + backoff[context_idx] * (ngrams != lower_order),
        )
    return result


def _language_stats(metrics: DataFrame) -> DataFrame:
    """Compute each language's `median` document surprisal and within-document standard `deviation` across tokens."""
    bins = metrics.groupBy(
        "lang", F.round(col("surprise") * _BINS_PER_DECADE).alias("bin")
    ).agg(count("*").alias("n_docs"), F.sum("variance").alias("variance"))
    histograms = bins.groupBy("lang").agg(
        sort_array(collect_list(struct("bin", "n_docs"))).alias("bins"),
        F.sum("n_docs").alias("all_docs"),
        F.round(sqrt(F.sum("variance") / F.sum("n_docs")), 4).alias("deviation"),
    )

    def accumulate_to_median(acc: Column, next_bin: Column) -> Column:
        cumulative = next_bin.withField("n_docs", acc["n_docs"] + next_bin["n_docs"])
        return when(2 * acc["n_docs"] < col("all_docs"), cumulative).otherwise(acc)

    median_bin = aggregate(
        F.slice("bins", 2, size("bins")), col("bins")[0], accumulate_to_median
    )
    return histograms.select(
        "lang", (median_bin["bin"] / _BINS_PER_DECADE).alias("median"), "deviation"
    )
