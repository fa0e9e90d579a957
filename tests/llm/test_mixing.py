from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from footfall.llm.mixing import assign_schedules_round_robin, mix, plan_mix
from footfall.session import settings
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    SCHEMA,
    Doc,
    create_corpus_df,
    make_edge_case_docs,
    uses_python,
    split_words,
)
from tests.support import assert_rows, create_df, get_query_plan, collect_sorted_rows


def create_schedules_df(spark, weights: dict):
    return create_df(spark, weights.items(), "source string, weights array<double>")


def make_ten_word_docs(**docs_per_source: int) -> list[Doc]:
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return [
        Doc(doc_id, "word " * 10, source=source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs_df = create_corpus_df(
        spark, make_ten_word_docs(a=10, b=100, c=70, d=180, idle=20, unlisted=20)
    )
    plan_df = plan_mix(
        docs_df,
        create_schedules_df(
            spark, {"a": [3], "b": [1], "c": [2], "d": [3], "idle": [0], "absent": [9]}
        ),
    )
    expected = {"a": 200, "b": 1100, "c": 1400, "d": 3300, "idle": 0, "unlisted": 0}
    assert_rows(
        plan_df.groupBy("source", "target").sum("taken"),
        [(s, float(n), n) for s, n in expected.items()],
    )
    assert not uses_python(get_query_plan(plan_df))


def test_plan_mix_shuffles_documents_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_nodes = get_query_plan(
            plan_mix(
                create_df(spark, make_ten_word_docs(a=9), SCHEMA),
                create_schedules_df(spark, {"a": [1]}),
            )
        ).split("\n\n")
    assert sum(") Exchange" in node and "_carried" in node for node in plan_nodes) == 1


def test_mix_follows_schedules_and_exhausts_each_source_before_repeating(spark):
    weights = {"rising": [0, 2], "falling": [2, 0], "paused": [3, 0, 0, 3]}
    docs_df = create_corpus_df(
        spark, make_ten_word_docs(rising=400, falling=400, paused=400)
    )
    mixed_rows = mix(docs_df, create_schedules_df(spark, weights)).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    times = np.linspace(0, 1, 30_001)
    for source, knots in weights.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        cum_weights = np.cumsum(np.interp(times, np.linspace(0, 1, len(knots)), knots))
        scheduled_counts = np.interp(
            [row.position for row in source_rows],
            times,
            600 * cum_weights / cum_weights[-1],
        )
        assert scheduled_counts == pytest.approx(np.arange(600) + 0.5, abs=0.1)
        assert len({row.doc_id for row in source_rows[:400]}) == 400


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    sources = ["a", "b", None, ""]
    docs = [
        *(Doc(n, "w " * (n % 40), source=sources[n % 4]) for n in range(600)),
        *make_edge_case_docs(),
    ]
    docs_df = create_corpus_df(spark, docs, "size", "draw", "weights", "stretch")
    schedules_df = assign_schedules_round_robin(docs_df, [(3, 3), (1,)])
    plan_df = plan_mix(docs_df, schedules_df, budget=0.3)
    rows = plan_df.collect()
    sampled_words = Counter()
    max_sizes = Counter()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.size, row.draw, row.weights) == (
            len(split_words(row.text)),
            EXTRA_COLUMN_VALUE,
            EXTRA_COLUMN_VALUE,
        )
        assert row.taken == len(row.positions) * row.size <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
        max_sizes[row.source] = max(max_sizes[row.source], row.size)
    assert all(
        abs(n_words - target) <= max_sizes[source] / 2
        for (source, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        0.3 * sum(row.size for row in rows)
    )
    assert_rows(
        plan_mix(docs_df.repartition(7), schedules_df, budget=0.3),
        collect_sorted_rows(plan_df),
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last_across_partitions(spark):
    sources = ["", "B", *(f"a{n:02}" for n in range(40)), "é", "￿", "😀", None]
    docs_df = create_corpus_df(
        spark, [Doc(n, "word", source=source) for n, source in enumerate(sources * 2)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expected = [
            (source, [(3.0, 1.0, 2.0)[n % 3]]) for n, source in enumerate(sources)
        ]
        assert_rows(assign_schedules_round_robin(docs_df, [[3], [1], [2]]), expected)


@pytest.mark.parametrize("weights", [[], [1, -1], [1, None], [float("nan")], None])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_mix(
            create_corpus_df(spark, make_ten_word_docs(a=1)),
            create_schedules_df(spark, {"a": weights}),
        )
