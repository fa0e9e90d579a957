"""Document log-probabilities under an n-gram model, computed by traversing its backoff automaton.

The model grows with the corpus, so it always stays sharded. Each block of documents fetches the states and arcs
it can reach, then traverses that part of the automaton in a single left-to-right pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.llm import kneser_ney
from footfall.llm.arrays import distinct, group_indices
from footfall.llm.automaton import BackoffAutomaton
from footfall.llm.lookup import (
    HashIndexShard,
    LookupRequest,
    ShardedTable,
    shuffle_lookup_join,
)
from footfall.llm.scratch import ScratchSpace
from footfall.llm.symbols import (
    END,
    RARE,
    SYMBOL_IDS_COLUMN,
    START,
    lowercase_words,
    ngram_keys,
)

ORDER = 3
MIN_COUNT = 3

_WORD_DTYPE = np.dtype([("count", np.int64)])
_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train a Kneser-Ney model on `train_docs` and score the full `text` of each row in `docs`.

    Tokens are the words, with A-Z lowercased, plus an end-of-text token. Each output row has its `doc_id` and:

    * `n_tokens`, of which `n_known` occur in the training data, and `train_tokens`, the total training token count;
    * `score`, the base-10 log-probability of the text, and the per-token `perplexity`;
    * `base_score`, the baseline log-probability under a unigram model with add-one smoothing.

    The probability of the rare-word symbol is split among the words mapped to it, plus one unseen word, in proportion
    to their add-one counts. Both scores are therefore normalised over the same vocabulary and are comparable.

    A null text is treated as empty and has only the end-of-text token. Every row counts in training and is scored
    independently, regardless of its ID. With no training rows, all tokens are unknown but scores remain finite.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        model = kneser_ney.train(
            train_docs, scratch, order, min_count, shard_type=HashIndexShard
        )
        n_train_docs = train_docs.count()
        train_tokens = model.n_words + n_train_docs
        texts_df, encode = model.alphabet.speller(
            docs.select("doc_id", "text"), scratch
        )
        log_total = np.log10(
            train_tokens + model.n_distinct_words + (n_train_docs > 0) + 1
        )
        log_rare_total = np.log10(model.n_rare_words + model.n_distinct_rare_words + 1)

        def build_request(block: pa.RecordBatch) -> LookupRequest:
            words = lowercase_words(block["text"])
            symbols = encode(block, words)
            keys_by_order = ngram_keys(symbols, order)
            keys = distinct(np.concatenate([[START], *keys_by_order]))
            # Symbols compress far better than hashes, so only rare words are looked up by hash.
            word_symbols = symbols[symbols != END]
            word_ids = np.where(word_symbols == RARE, words.hashes, word_symbols)
            word_keys = distinct(word_ids)

            def compute_scores(
                ngram_entries: np.ndarray, word_entries: np.ndarray
            ) -> dict:
                matched_idx = np.flatnonzero(ngram_entries["log_prob"] < 0)
                n_tokens = words.counts + 1
                automaton = BackoffAutomaton(
                    keys[matched_idx], ngram_entries.take(matched_idx), keys_by_order
                )
                counts = np.full(len(symbols), n_train_docs)
                counts[symbols != END] = word_entries["count"][
                    pd.Index(word_keys).get_indexer(word_ids)
                ]
                log_counts = np.log10(counts + 1)
                token_to_row = group_indices(n_tokens)
                log_probs = automaton.log_probabilities(symbols) + np.where(
                    symbols == RARE, log_counts - log_rare_total, 0
                )
                return {
                    "n_tokens": n_tokens,
                    "n_known": np.bincount(
                        token_to_row[counts > 0], minlength=len(block)
                    ),
                    "train_tokens": np.full(len(block), train_tokens),
                    "base_score": np.bincount(token_to_row, log_counts - log_total),
                    "score": np.bincount(token_to_row, log_probs),
                }

            return LookupRequest([keys, word_keys], compute_scores)

        tables = [
            model.ngrams,
            ShardedTable.build(model.word_counts, _WORD_DTYPE, scratch, HashIndexShard),
        ]
        scored_df = shuffle_lookup_join(
            texts_df,
            tables,
            build_request,
            _RESULT_SCHEMA,
            ScratchSpace(spark),
            drop=[SYMBOL_IDS_COLUMN],
        )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
