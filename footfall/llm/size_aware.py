"""The size-aware overlap join (Deng, Tao and Li, 2018), applied to set prefixes.

Two sets can only be similar if their prefixes share two elements. Small prefixes are expanded into two-element
subsets and joined on those, so a single frequent element adds no cost. Large prefixes have too many subsets, so
their overlap is counted by scanning the posting lists of their elements. The boundary between small and large is
chosen to minimize the estimated cost on the input data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.llm.scratch import ScratchSpace
from footfall.llm.shingle_sets import PARITY_COLUMNS, PREFIX_OVERLAP

# Long posting lists are split into tiles of about this many entries, to spread the scan across tasks.
_TILE = 512
# Counting and joining one enumerated subset costs about as much as scanning this many postings.
_SUBSET_COST = 8
_SET_COLUMNS = ("set", "group", "size", "n_shared", *PARITY_COLUMNS)


def candidate_pairs(
    sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
    boundary: int | None = None,
) -> DataFrame:
    """Return cross-group candidate pairs `a`, `b`, including every such pair whose similarity reaches `threshold`.

    `sets` must have a `set` id, a `group`, a `size`, and the feature columns produced by `shingle_sets`.
    Prefixes of up to `boundary` elements count as small; this affects the cost, but not the similar pairs found.
    """
    postings = sets.select(
        *_SET_COLUMNS, posexplode("prefix").alias("at", "key")
    ).select(*_SET_COLUMNS, "key", (col("n_shared") - col("at") - 1).alias("rest"))
    tiled = _tile_cross_group_entries(postings, scratch)
    entries = collect_list(
        struct(*(name for name in tiled.columns if name not in _SET_COLUMNS))
    ).alias("entries")
    scan_cost = F.sum(col("to_scan").cast("double")).alias("scanned")
    prefixes = tiled.groupBy(*_SET_COLUMNS).agg(
        entries, count("*").alias("length"), scan_cost
    )
    prefixes = scratch.table(
        prefixes.where(col("length") >= PREFIX_OVERLAP), "prefixes"
    )
    if boundary is None:
        boundary = cheapest_boundary(_estimate_costs(prefixes))

    is_large = col("length") > boundary
    elements = prefixes.select(
        *_SET_COLUMNS, is_large.alias("probes"), inline("entries")
    )
    subsets = _tile_cross_group_entries(
        _subsets(prefixes.where(~is_large)), scratch
    ).withColumn("probes", lit(True))
    matches = _join_candidates(
        elements.withColumn("elements", lit(1)).unionByName(
            subsets.withColumn("elements", lit(PREFIX_OVERLAP))
        ),
        threshold,
    )
    overlaps = matches.groupBy("a", "b").agg(F.sum("elements").alias("elements"))
    return overlaps.where(col("elements") >= PREFIX_OVERLAP).select("a", "b")


class PrefixCost(NamedTuple):
    """Totals for the sets with one prefix `length`: postings to scan, and matches for one sampled subset per set."""

    length: int
    n_sets: int
    scanned: int
    met_per_subset: int


def cheapest_boundary(costs: Iterable[PrefixCost]) -> int:
    """Return the length that minimizes the cost of enumerating prefixes up to it and scanning for longer ones."""
    best_boundary = 0
    min_cost_delta = 0
    cost_delta = 0
    for length, n_sets, scan_cost, matches_per_subset in sorted(costs):
        cost_delta += (
            math.comb(length, PREFIX_OVERLAP)
            * (_SUBSET_COST * n_sets + matches_per_subset)
            - scan_cost
        )
        if cost_delta < min_cost_delta:
            best_boundary, min_cost_delta = length, cost_delta
    return best_boundary


def _estimate_costs(prefixes: DataFrame) -> list[PrefixCost]:
    """Estimate costs for at most a few hundred length buckets, using each set's two smallest keys as its sample."""
    sample_key = xxhash64(F.slice(sort_array("entries.key"), 1, PREFIX_OVERLAP))
    n_sets = col("n_sets")
    costs = (
        prefixes.groupBy(
            ceil(log2("length") * 16).alias("length_class"), sample_key.alias("sample")
        )
        .agg(
            F.max("length").alias("length"),
            count("*").alias("n_sets"),
            F.sum("scanned").alias("scanned"),
        )
        .withColumn(
            "met", n_sets * (F.sum(n_sets).over(Window.partitionBy("sample")) - 1.0)
        )
        .groupBy("length_class")
        .agg(F.max("length"), F.sum(n_sets), F.sum("scanned"), F.sum("met"))
    )
    return [PrefixCost(*map(int, row[1:])) for row in costs.collect()]


def _subsets(prefixes: DataFrame) -> DataFrame:
    """Hash every two-element subset of each prefix into a join key, keeping the `rest` of the later element."""
    sorted_entries = sort_array(arrays_zip("entries.rest", "entries.key"), asc=False)
    return (
        prefixes.select(*_SET_COLUMNS, sorted_entries.alias("entries"))
        .select("*", posexplode("entries").alias("at", "earlier"))
        .select(
            *_SET_COLUMNS,
            "earlier",
            explode(F.slice("entries", col("at") + 2, size("entries"))).alias("later"),
        )
        .select(
            *_SET_COLUMNS,
            xxhash64("earlier.key", "later.key").alias("key"),
            "later.rest",
        )
    )


def _tile_cross_group_entries(entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep entries whose `key` spans multiple groups, adding their `tile`, the `n_tiles` to scan and the scan size.

    Entries in a posting list's largest group are assigned to the last tiles and skip scanning those. A list that is
    skewed by a single group therefore takes linear rather than quadratic time.
    """
    group_counts = entries.groupBy("key", "group").count()
    key_stats = group_counts.groupBy("key").agg(
        max_by("group", "count").alias("largest"),
        F.max("count").alias("n_inside"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    cross_group_keys = scratch.table(key_stats.where("n_outside > 0"), "lists")
    n_largest_tiles, n_other_tiles = (
        ceil(col(name) / _TILE) for name in ("n_inside", "n_outside")
    )

    def choose_by_group(if_largest: Column, otherwise: Column) -> Column:
        return when(col("group") == col("largest"), if_largest).otherwise(otherwise)

    salt = xxhash64("set")
    return entries.join(cross_group_keys, "key").select(
        *entries.columns,
        choose_by_group(
            n_other_tiles + pmod(salt, n_largest_tiles), pmod(salt, n_other_tiles)
        ).alias("tile"),
        choose_by_group(n_other_tiles, n_other_tiles + n_largest_tiles).alias(
            "n_tiles"
        ),
        choose_by_group(col("n_outside"), col("n_outside") + col("n_inside")).alias(
            "to_scan"
        ),
    )


def _join_candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Join entries flagged as `probes` to matching entries of other groups, pruning by upper bounds on the overlap.

    Positional filter: for either of the first two common elements, the overlap is at most two plus the smaller `rest`.
    Parity filter: each differing bit implies a shingle that only one set has, which prunes large groups of near misses.
    """
    probes = entries.where("probes").withColumn(
        "tile", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    hamming_distance = sum(
        bit_count(col(f"x.{name}").bitwiseXOR(col(f"y.{name}")))
        for name in PARITY_COLUMNS
    )
    parity_bound = shiftright(
        col("x.n_shared") + col("y.n_shared") - hamming_distance, 1
    )
    max_overlap = least(PREFIX_OVERLAP + least("x.rest", "y.rest"), parity_bound)
    size_sum = col("x.size") + col("y.size")
    conditions = [
        expr("x.key = y.key AND x.tile = y.tile AND x.elements = y.elements"),
        expr("x.group != y.group AND (x.set < y.set OR NOT y.probes)"),
        meets_threshold(threshold, max_overlap, size_sum),
    ]
    matches = probes.alias("x").join(entries.alias("y"), conditions)
    return matches.select(
        col("x.set").alias("a"), col("y.set").alias("b"), "x.elements"
    )


def meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check whether the Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= size_sum.cast("long") * numerator
    )
