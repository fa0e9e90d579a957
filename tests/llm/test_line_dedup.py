from __future__ import annotations

import pickle
import random
from collections import defaultdict

import numpy as np

from footfall.llm.line_dedup import LineShard, drop_common_lines
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    Doc,
    create_corpus_df,
    lowercase_ascii,
    make_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows, get_query_plan


def deduplicate_lines_brute_force(docs: list[Doc]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    def get_rank(doc: Doc) -> float:
        return float("-inf") if doc.doc_id is None else doc.doc_id

    ranks_by_line, results = defaultdict(list), []
    for doc in docs:
        for key in set(map(normalize, (doc.text or "").split("\n"))):
            ranks_by_line[key].append(get_rank(doc))
    owner_by_line = {
        key: max(ranks)
        for key, ranks in ranks_by_line.items()
        if len(key) >= 40 and len(ranks) >= 5
    }
    for doc in docs:
        lines = (doc.text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), get_rank(doc)) == get_rank(doc)
        ]
        results.append(
            (
                doc.doc_id,
                doc.text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_matches_brute_force_on_edge_cases(spark, any_table_size):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 8 + seed % 5) for seed in range(150)] + ["", " "]
    formatters = (str, str.upper, " \t{}\r".format, " {}".format)
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(line_pool, k=n % 9)
        )
        for n in range(250)
    ]
    docs = [
        *make_docs(texts),
        *make_edge_case_docs(),
        *[Doc(None, "n" * 50)] * 5,
        *[Doc(9, "r" * 50)] * 4,
        Doc(None, "r" * 50),
    ]
    result_df = drop_common_lines(
        create_corpus_df(spark, docs, "owner", "key", "N_LINES")
    )
    assert result_df.columns == [
        *Doc._fields,
        "owner",
        "key",
        "n_lines",
        "odd.name",
        "n_dropped",
    ]
    expected = [
        (*row, EXTRA_COLUMN_VALUE) for row in deduplicate_lines_brute_force(docs)
    ]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "owner"), expected
    )


def test_default_thresholds_are_forty_code_points_and_five_documents(spark):
    long, short, rare = "é" * 40, "é" * 39, "z" * 40
    texts = [f"{long}\n{short}\n{rare}\n{rare}\n"] * 4 + [f"{long}\n{short}\n {long}"]
    result_df = drop_common_lines(create_corpus_df(spark, make_docs(texts))).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_rows(
        result_df,
        [
            *((n, f"{short}\n{rare}\n{rare}\n", 5, 1) for n in range(4)),
            (4, texts[4], 3, 0),
        ],
    )
    assert "Join" not in get_query_plan(result_df)


def test_shard_is_compact_saturates_counts_and_returns_zero_for_missing_keys():
    keys, missing_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, 100_000)
    )
    values = np.ones(len(keys), [("n_docs", np.int64), ("owner", np.int64)])
    values[:3] = [(4, 11), (5, 12), (10**12, 13)]
    shard = LineShard(5, keys, values)
    assert shard.get(keys[:4]).tolist() == [(4, 0), (5, 12), (255, 13), (1, 0)]
    assert not shard.get(missing_keys)["n_docs"].any()
    assert len(pickle.dumps(shard)) < 6 * len(keys)
