"""Compute per-document token counts without materializing each document's token ids.

Byte-level BPE encodes each pre-token independently, so a document's token count is the sum of frequency times token
count over its distinct pre-tokens. The tokenizer runs once per distinct pre-token in the corpus; the rest is SQL.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    exists,
    explode_outer,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from footfall.llm.columns import repeat_rows, term_frequencies, text_or_empty
from footfall.llm.scratch import materialize
from footfall.llm.tasks import apply_in_blocks, ship_package
from footfall.llm.top_keys import most_frequent
from footfall.llm.vocabularies import SPLIT_PATTERN, read_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_HOT_PRE_TOKENS = 500_000

# Splits only at boundaries shared with SPLIT_PATTERN, regardless of which characters are classified as letters.
_SPLIT_AT_SPACES = r" ?\S+|\s+(?!\S)|\s+"
_ROW_KEY = ("doc_id", "text_hash")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    max_hot_pre_tokens: int = MAX_HOT_PRE_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row's full `text`, using a byte-level BPE `tokenizer.json`.

    No special tokens are added, and a special token that appears in the text counts as one token. Up to
    `max_hot_pre_tokens` of the most frequent pre-tokens are treated as hot keys and use a broadcast join; the rest
    use a shuffle join. The join key is a 64-bit hash of the pre-token.

    Null text is treated as empty. Every input row produces an output row, including duplicate rows and rows with
    null or duplicate ids. Other columns are ignored.
    """
    definition = read_vocabulary(tokenizer_file)
    text = make_valid_utf8(text_or_empty())
    pre_tokenized = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        octet_length("text").cast("long").alias("n_bytes"),
        _pre_tokens(col("text"), _special_tokens(json.loads(definition))).alias(
            "pre_tokens"
        ),
    )
    token_counts = materialize(
        _count_tokens_per_pre_token(pre_tokenized, definition), "pre-tokens"
    )
    hot_keys = most_frequent(token_counts, "occurrences", max_hot_pre_tokens).select(
        "term", "pieces"
    )

    # A document's hot pre-tokens are aggregated into one row, whose join key only needs to be evenly distributed.
    is_pending = col("pieces").isNull() & col("term").isNotNull()
    is_first = col("term_index") == 0
    partial_counts = (
        term_frequencies(pre_tokenized, col("pre_tokens"), *_ROW_KEY, "n_bytes")
        .join(broadcast(hot_keys), "term", "left")
        .groupBy(
            *_ROW_KEY,
            when(is_pending, col("term")).otherwise(xxhash64(*_ROW_KEY)).alias("term"),
        )
        .agg(
            F.sum(col("frequency") * col("pieces")).alias("counted"),
            F.sum(when(is_pending, col("frequency"))).alias("pending"),
            F.max(when(is_first, col("n_bytes"))).alias("n_bytes"),
            count_if(is_first).alias("copies"),
        )
    )
    n_tokens = zeroifnull("counted") + zeroifnull(col("pending") * col("pieces"))
    totals = (
        partial_counts.join(token_counts.select("term", "pieces"), "term", "left")
        .groupBy(*_ROW_KEY)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(n_tokens).alias("tokens"),
            F.sum("copies").alias("copies"),
        )
    )
    return repeat_rows(
        totals.selectExpr(
            "doc_id", "n_bytes", "tokens div copies AS n_tokens", "copies"
        ),
        "copies",
    )


def _special_tokens(definition: dict) -> list[str]:
    """Return the special tokens, longest first. Raise ValueError unless pre-tokenization is plain byte-level."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or definition.get("normalizer")
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted pre-token by pre-token"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _pre_tokens(text: Column, special_tokens: list[str]) -> Column:
    """Return the pre-tokens and special tokens in `text`, in no particular order."""
    if not special_tokens:
        return _split(text)
    special_pattern = "|".join(map(re.escape, special_tokens))
    regular_pre_tokens = flatten(transform(split(text, special_pattern), _split))
    all_pre_tokens = concat(
        regular_pre_tokens, regexp_extract_all(text, lit(special_pattern), 0)
    )
    has_special_tokens = exists(lit(special_tokens), lambda token: text.contains(token))
    return when(has_special_tokens, all_pre_tokens).otherwise(_split(text))


def _split(text: Column) -> Column:
    """Split `text` into pre-tokens, or only on whitespace if it contains code points unknown to the JVM.

    The tokenizer may recognize letters missing from the JVM's older Unicode version, so it receives whole words.
    """
    coarse, exact = (
        regexp_extract_all(text, lit(f"(?U){regex}"), 0)
        for regex in (_SPLIT_AT_SPACES, SPLIT_PATTERN)
    )
    return when(text.rlike(r"\p{Cn}"), coarse).otherwise(exact)


def _count_tokens_per_pre_token(df: DataFrame, definition: str) -> DataFrame:
    ship_package(df.sparkSession)
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)

    def get_encoded_lengths(pre_tokens: pa.Array) -> pa.Array:
        tokenizer = _load_tokenizer(broadcast_definition.value)
        counts = [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    return (
        df.select(explode_outer("pre_tokens").alias("pre_token"))
        .where(col("pre_token").isNotNull())
        .groupBy("pre_token")
        .count()
        .withColumn(
            "pieces", apply_in_blocks(get_encoded_lengths, col("pre_token"), "long")
        )
        .groupBy(xxhash64("pre_token").alias("term"))
        .agg(F.max("pieces").alias("pieces"), F.sum("count").alias("occurrences"))
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
