from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit

from footfall.llm import jaccard_join, lookup, size_aware
from footfall.llm.components import component_roots
from footfall.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from footfall.llm.scratch import ScratchSpace
from footfall.llm.shingle_sets import PARITY_COLUMNS
from footfall.llm.size_aware import PrefixCost, candidate_pairs, cheapest_boundary
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    Doc,
    create_corpus_df,
    lowercase_ascii,
    make_docs,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df

SETTINGS = [(3, 90, None), (5, 80, 0), (5, 80, 1000), (2, 70, 5), (1, 30, None)]


def cluster_brute_force(docs: list[Doc], width: int, percent: int) -> list[tuple]:
    doc_words = [split_words(lowercase_ascii(doc.text)) for doc in docs]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in doc_words
    ]
    groups = [{i} for i in range(len(docs))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min({docs[i].doc_id for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc.doc_id, len(shingles), group_id, len(group))
        for doc, shingles, group_id, group in zip(docs, shingle_sets, group_ids, groups)
    ]


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + size, size, 300).split()
        for size in (1, 2, 3, 5, 8, 13, 25, 40, 80, 150)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[start : start + rng.randrange(3)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randrange(3)
        texts.append(words)
    return [rng.choice(" \n\t").join(words) for words in texts]


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"n{i}" for i in range(start, stop))


def make_near_duplicate_docs(seed: int) -> list[Doc]:
    return [*make_docs(generate_near_duplicates(seed, 350)), *make_edge_case_docs()]


@pytest.fixture(scope="module")
def joined(side_by_side):
    def run_join(session, params):
        width, percent, boundary = params
        docs_df = create_corpus_df(
            session,
            make_near_duplicate_docs(width),
            "set",
            "row_key",
            "n_shingles",
            "component_id",
        )
        return near_duplicate_groups(docs_df, width, percent / 100, boundary).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(size_aware, "_TILE", 4)
        return side_by_side(run_join, SETTINGS)


@pytest.mark.parametrize(("width", "percent", "boundary"), SETTINGS)
def test_components_match_brute_force(joined, width, percent, boundary):
    assert_rows(
        joined[width, percent, boundary].result(),
        cluster_brute_force(make_near_duplicate_docs(width), width, percent),
    )


def test_finds_duplicates_across_block_batches(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_BLOCKS_PER_WAVE", 1)
    originals = [make_word_sequence(100 * n, 100 * n + 40) for n in range(60)]
    docs = make_docs(
        [*originals, *originals[:30], *(f"{text} more" for text in originals[30:])]
    )
    docs_df = create_corpus_df(spark, docs).repartitionByRange(
        8 * spark.sparkContext.defaultParallelism, "doc_id"
    )
    assert_rows(
        near_duplicate_groups(docs_df, 3, 0.9), cluster_brute_force(docs, 3, 90)
    )


def test_links_match_brute_force_including_dense_clusters(spark):
    clique = [f"{make_word_sequence(0, 40)} edit{n}" for n in range(30)]
    chain = [make_word_sequence(100 + n, 120 + n) for n in range(10)]
    docs = make_docs([*clique, *chain, chain[0], "alone", "", None])
    members_df, pairs_df = near_duplicate_links(
        create_corpus_df(spark, docs, "set"), 1, 0.8
    )
    set_ids = dict(members_df.collect())
    word_sets = [set(split_words(doc.text)) for doc in docs]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(42), 2)
        if 5 * len(word_sets[i] & word_sets[j]) >= 4 * len(word_sets[i] | word_sets[j])
    ]
    expected = {
        tuple(sorted((set_ids[i], set_ids[j])))
        for i, j in similar_pairs
        if word_sets[i] != word_sets[j]
    }
    assert len({set_ids[n] for n in range(40)}) == 40
    assert [set_ids[n] for n in range(40, 44)] == [set_ids[30], None, None, None]
    assert_rows(pairs_df, list(expected))


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    chain = [
        Doc(5, make_word_sequence(0, 12)),
        Doc(3, make_word_sequence(0, 14)),
        Doc(4, make_word_sequence(0, 16)),
        Doc(None, make_word_sequence(0, 16).upper()),
    ]
    below_threshold = [
        Doc(10, make_word_sequence(100, 183)),
        Doc(11, make_word_sequence(100, 204)),
    ]
    empty_docs = [Doc(20, ""), Doc(21, ""), Doc(22, None)]
    duplicate_doc = Doc(30, "the same row")
    result_df = drop_near_duplicates(
        create_corpus_df(
            spark,
            [*chain, *below_threshold, *empty_docs, duplicate_doc, duplicate_doc],
            "row_key",
        )
    )
    assert result_df.columns == [*Doc._fields, "row_key", "odd.name"]
    assert_rows(
        result_df,
        [
            (*doc, EXTRA_COLUMN_VALUE, EXTRA_COLUMN_VALUE)
            for doc in (chain[1], *below_threshold, *empty_docs, duplicate_doc)
        ],
    )


@pytest.mark.parametrize(
    ("n_words", "most_groups"), [(200, 1), (50, 50)], ids=["near copies", "near misses"]
)
def test_avoids_all_pairs_comparison_in_dense_clusters(
    spark, monkeypatch, n_words, most_groups
):
    base_words = generate_text(1, n_words).split()
    pair_counts = []
    original_similar = jaccard_join._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_similar", similar_spy)
    variants = [
        " ".join(
            [*base_words[: n % n_words], f"edit{n}", *base_words[n % n_words + 1 :]]
        )
        for n in range(1000)
    ]
    groups_df = near_duplicate_groups(create_corpus_df(spark, make_docs(variants)))
    assert groups_df.select("component_id").distinct().count() <= most_groups
    assert sum(pair_counts) < 30 * len(variants)


def test_long_posting_list_skips_pairs_within_largest_group(spark):
    sets_df = spark.range(30_000).select(
        col("id").alias("set"),
        (col("id") == 7).cast("long").alias("group"),
        lit(10).alias("size"),
        lit(10).alias("n_shared"),
        array(lit(1), lit(2)).cast("array<long>").alias("prefix"),
        *(lit(0).alias(column) for column in PARITY_COLUMNS),
    )
    with ScratchSpace(spark) as scratch:
        assert candidate_pairs(sets_df, Fraction(9, 10), scratch).count() == 29_999


def test_selects_lowest_cost_size_boundary():
    short_list_costs = [PrefixCost(2, 100, 200, 0), PrefixCost(50, 100, 5000, 0)]
    frequent_element_cost = PrefixCost(4, 100, 40_000, 0)
    assert cheapest_boundary([]) == cheapest_boundary(short_list_costs) == 0
    assert cheapest_boundary([*short_list_costs, frequent_element_cost]) == 4
    assert (
        cheapest_boundary(
            [*short_list_costs, frequent_element_cost._replace(met_per_subset=9900)]
        )
        == 0
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    with ScratchSpace(spark) as scratch:
        expected = [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in (*range(101, 400), 500)),
        ]
        assert_rows(
            component_roots(create_df(spark, edges, "a long, b long"), scratch),
            expected,
        )


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(create_corpus_df(spark, []), width, threshold)
