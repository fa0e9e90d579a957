"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Order shingles by document frequency. Most documents have enough unique shingles to be pruned here.
2. Deduplicate identical sets.
3. Where many sets share a sketch, compare each with a few representatives. This clusters large groups of
   near-duplicates in linear time, so the join can skip the pairs within each cluster.
4. Generate the remaining candidate pairs with the size-aware join, and verify them against the full sets.
5. Compute the connected components of the resulting links.

Step 3 is only an optimisation: the final components are the same regardless of which clusters it finds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
)

from footfall.llm.columns import PassthroughColumns, hash_columns
from footfall.llm.components import component_roots, relabel_nodes
from footfall.llm.scratch import ScratchSpace, materialize
from footfall.llm.shingle_sets import shingle_sets
from footfall.llm.size_aware import candidate_pairs, meets_threshold

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_LARGE_BUCKET_SIZE = 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    Each document is a set of shingles of `shingle_words` consecutive words, with A-Z lowercased; a shorter text is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, and `component_id`
    is the smallest id in the connected component. Shingles are identified by a 64-bit hash. `boundary` overrides the
    maximum size for which the join enumerates subsets, and never affects the result.

    Null texts and texts without words have an empty set and no links. Each row is a separate document, even if its
    id or text is duplicated. `component_id` is null only if all ids in the component are null. Other columns are
    ignored.
    """
    return _find_components(docs, shingle_words, threshold, boundary).drop(
        "row_key", "leader_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated to one row.
    """
    representatives = (
        _find_components(docs, shingle_words, threshold)
        .select(col("leader_key").alias("row_key"))
        .distinct()
    )
    passthrough = PassthroughColumns(docs)
    rows = passthrough.alongside(row_key=hash_columns("doc_id", "text")).dropDuplicates(
        ["row_key"]
    )
    return passthrough.restored(rows.join(representatives, "row_key", "semi"))


def near_duplicate_links(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity graph behind `near_duplicate_groups` as (members, pairs).

    Members maps each row's `doc_id` to its `set` id, which is null if its shingles rule out any link. All rows with
    the same set are linked. Pairs lists each pair of distinct sets that meets the threshold once, with `a` < `b`.
    Set ids are valid only within this result. There is no pre-clustering, so the number of pairs is quadratic in
    the cluster size.
    """
    exact_threshold = _exact_threshold(shingle_words, threshold)
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = shingle_sets(
            docs.select("doc_id", "text"), shingle_words, exact_threshold, scratch
        )
        candidates = rows.where(col("set_key").isNotNull())
        sets = _distinct_sets(candidates, scratch)
        pairs = _similar(
            candidate_pairs(
                sets.withColumn("group", col("set")), exact_threshold, scratch
            ),
            sets,
            exact_threshold,
        )
        ordered_pairs = pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        members = (
            candidates.select("doc_id", "set_key")
            .join(sets, "set_key")
            .select("doc_id", "set")
        )
        singletons = rows.where(col("set_key").isNull()).select("doc_id")
        return materialize(
            members.unionByName(singletons, allowMissingColumns=True), "members"
        ), materialize(ordered_pairs, "links")


def _exact_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _distinct_sets(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    unique = (
        candidates.drop("doc_id", "row_key")
        .dropDuplicates(["set_key"])
        .withColumnRenamed("n_shingles", "size")
    )
    return scratch.table(
        unique.withColumn("set", monotonically_increasing_id()), "sets"
    )


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float, boundary: int | None = None
) -> DataFrame:
    exact_threshold = _exact_threshold(shingle_words, threshold)
    with ScratchSpace(docs.sparkSession) as scratch:
        keyed_docs = docs.select(
            "doc_id", hash_columns("doc_id", "text").alias("row_key"), "text"
        )
        rows = shingle_sets(keyed_docs, shingle_words, exact_threshold, scratch)
        candidates = rows.where(col("set_key").isNotNull())
        sets = _distinct_sets(candidates, scratch)

        cluster_roots = component_roots(
            _similar(_large_bucket_pairs(sets, scratch), sets, exact_threshold), scratch
        )
        prefixes = sets.drop("shingles", "sketches").withColumn("group", col("set"))
        clustered = scratch.table(
            relabel_nodes(prefixes, "group", cluster_roots), "grouped"
        )
        links = _similar(
            candidate_pairs(clustered, exact_threshold, scratch, boundary),
            sets,
            exact_threshold,
        )
        roots = component_roots(
            relabel_nodes(relabel_nodes(links, "a", cluster_roots), "b", cluster_roots),
            scratch,
        )

        groups = relabel_nodes(clustered.select("set_key", "group"), "group", roots)
        members = candidates.select("doc_id", "n_shingles", "row_key", "set_key").join(
            groups, "set_key"
        )
        singletons = rows.where(col("set_key").isNull()).selectExpr(
            "doc_id",
            "n_shingles",
            "doc_id AS component_id",
            "1L AS component_size",
            "row_key",
            "row_key AS leader_key",
        )
        return materialize(
            singletons.unionByName(
                _with_representatives(scratch.table(members, "members"), scratch)
            ),
            "components",
        )


def _large_bucket_pairs(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Bucket sets by sketch, and pair each set in a large bucket with the member that has the highest `commonness`."""
    set_sketches = sets.select("set", "commonness", explode("sketches").alias("sketch"))
    buckets = set_sketches.groupBy("sketch").agg(
        max_by("set", "commonness").alias("a"), count("*").alias("n_sets")
    )
    large_buckets = scratch.table(
        buckets.where(col("n_sets") >= _LARGE_BUCKET_SIZE), "crowds"
    )
    return (
        set_sketches.join(large_buckets, "sketch")
        .select("a", col("set").alias("b"))
        .distinct()
    )


def _similar(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    for side in "ab":
        pairs = pairs.join(
            sets.select(col("set").alias(side), col("shingles").alias(f"of_{side}")),
            side,
        )
    overlap = size(array_intersect("of_a", "of_b"))
    return pairs.where(
        meets_threshold(threshold, overlap, size("of_a") + size("of_b"))
    ).select("a", "b")


def _with_representatives(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    min_member = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    )
    representatives = members.groupBy("group").agg(
        min_member["doc_id"].alias("component_id"),
        count("*").alias("component_size"),
        min_member["row_key"].alias("leader_key"),
    )
    return members.join(scratch.table(representatives, "leaders"), "group").drop(
        "group", "set_key"
    )
