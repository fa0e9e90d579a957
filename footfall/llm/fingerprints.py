"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in DataFrame functions alone.

A document is a bag of words, each weighted by its frequency. Two fingerprints agree in any one sample with a
probability equal to the bags' generalised Jaccard similarity: the sum of the smaller weights over the sum of the
larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from footfall.llm.columns import (
    quoted_col,
    repeat_rows,
    term_frequencies,
    text_or_empty,
    words,
)

NUM_SAMPLES = 64

_SAMPLE_DIGITS = 8
# A document's winning rank is exponential with its total weight as the rate. It exceeds this many times its mean
# once in e ** 24 draws, which is rarer than a chance agreement of two samples' 32 bits.
_MAX_RANK = 24.0


def fingerprint(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """The columns `keep` and the `fingerprint` of every row's whole `text`: eight hex digits for each sample.

    Texts with the same words equally often have the same fingerprint. All texts without words, null included, share
    one that is unlike any other. Null ids and repeated rows each give their own row. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample")
    kept = {
        f"kept_{index}": name
        for index, name in enumerate(keep)
        if name.lower() != "fingerprint"
    }
    bags = docs.select(
        *(quoted_col(name).alias(alias) for alias, name in kept.items()),
        xxhash64("text").alias("text_hash"),
        words(text_or_empty()).alias("words"),
    ).withColumn(
        "last_rank", coalesce(try_divide(lit(_MAX_RANK), size("words")), lit(0.0))
    )
    terms = term_frequencies(
        bags, col("words"), *kept, "text_hash", "last_rank"
    ).fillna({"term": 0})
    # A rank is a function of the sampled word and level alone, so the least rank identifies the sample.
    # The ranks are SQL text, because building their thousands of parts as columns would take many seconds.
    winners = [
        expr(f"min({_rank_sql(seed, sample)}) AS sample_{sample}")
        for sample in range(samples)
    ]
    sampled = terms.groupBy(*kept, "text_hash").agg(
        count_if(col("term_index") == 0).alias("copies"), *winners
    )
    digits = transform(
        array(*(f"sample_{sample}" for sample in range(samples))),
        lambda winner: lpad(
            F.hex(shiftrightunsigned(xxhash64(winner), 32)), _SAMPLE_DIGITS, "0"
        ),
    )
    prints = repeat_rows(
        sampled.select(
            *kept, lower(array_join(digits, "")).alias("fingerprint"), "copies"
        ),
        "copies",
    )
    return prints.toDF(*kept.values(), "fingerprint")


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1. Null if either is null."""
    samples = [
        regexp_extract_all(digits, lit("." * _SAMPLE_DIGITS), 0)
        for digits in (first, second)
    ]
    agreeing = array_remove(zip_with(*samples, lambda one, other: one == other), False)
    return array_size(agreeing) * _SAMPLE_DIGITS / length(first)


def _rank_sql(seed: int, sample: int) -> str:
    """The SQL for a word's rank in one sample; the least rank wins. Null for a word that cannot win.

    The method cuts the logarithm of the weight into levels of a gamma-distributed step, at a uniform offset, and
    divides a second gamma variable by the weight at which the word's level ends. A gamma variable of shape 2 is the
    sum of two exponential ones, `-log(below * above)`, and the first one's share of it is the uniform offset. So
    level 0 spans the weights from `below` to `1 / above`, and each further level is `1 / (below * above)` as high.

    Logarithms are slow, so they are taken only where a lower bound of the rank leaves the word a chance.
    """
    below, above = _uniform_pair(f"{seed}/{sample}/step")
    first, second = _uniform_pair(f"{seed}/{sample}/scale")
    ratio = f"({below} * {above})"
    least_scale = f"(1D - {first} * {second})"
    step = f"-ln{ratio}"
    scale = f"-ln({first} * {second})"
    level = f"floor(ln(frequency / {below}) / {step})"
    on_lowest_level = (
        f"if({least_scale} * {above} < last_rank, {scale} * {above}, NULL)"
    )
    higher_up = f"if({least_scale} * {ratio} < last_rank * frequency, {scale} * {above} * pow({ratio}, {level}), NULL)"
    return f"if(frequency * {above} < 1D, {on_lowest_level}, {higher_up})"


def _uniform_pair(purpose: str) -> tuple[str, str]:
    """Two numbers between 0 and 1 from a hash of the word, so that all documents draw the same ones for it."""
    bits = f"xxhash64(term ^ {xxhash.xxh64_intdigest(purpose.encode()) >> 1}L)"
    high = f"shiftrightunsigned({bits}, 32)"
    low = f"({bits} & {2**32 - 1}L)"
    return f"(({high} + 0.5D) * {2.0**-32}D)", f"(({low} + 0.5D) * {2.0**-32}D)"
