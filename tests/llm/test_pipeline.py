from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    Doc,
    create_corpus_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.llm.libraries import get_reference_token_ids
from tests.support import assert_rows

FOOTER = "w1 w20 w3 w40 w5 w60 w7 w80 w9 w10 w11 w12 w13"


@pytest.fixture
def docs() -> list[Doc]:
    clean_docs = [
        Doc(n, generate_text(n + 100, 200), source=("a", "b", None)[n % 3])
        for n in range(60)
    ]
    footer_docs = [doc._replace(text=f"{doc.text}\n{FOOTER}") for doc in clean_docs[:6]]
    duplicates = [
        Doc(100, clean_docs[10].text),
        Doc(101, f"{clean_docs[11].text} w1 w2"),
    ]
    return [
        *footer_docs,
        *clean_docs[6:],
        *duplicates,
        Doc(200, "w1 w2 w3 w4 w5 " * 20),
        *make_edge_case_docs(),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch, docs):
    conflicting_columns = "row_key", "size", "position", "n_lines", "kept", "n_tokens"
    docs_df = create_corpus_df(spark, docs, *conflicting_columns).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    inputs = []

    def stage_spy(stage, session, input_df, data_dir):
        assert input_df.dtypes == docs_df.dtypes and input_df.inputFiles()
        inputs.append(input_df.collect())
        return stage(session, input_df, data_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    outputs = inputs[1:]

    _, line_deduped_rows, _, mixed_rows = outputs
    filtered_ids, line_deduped_ids, deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in output) for output in outputs
    )
    assert set(filtered_ids) >= {*range(60), 100, 101} and not set(filtered_ids) & {
        200,
        -1,
        -2,
        -3,
        -6,
    }
    assert line_deduped_ids == filtered_ids and [
        row.doc_id for row in line_deduped_rows if FOOTER in row.text
    ] == [5]
    assert all(row.n_chars == len(row.text) for row in line_deduped_rows)
    assert filtered_ids - deduped_ids == {100: 1, 101: 1, -7: 1}
    assert (
        set(mixed_ids) <= set(deduped_ids)
        and max(Counter(row.text for row in mixed_rows).values()) == 2
    )
    assert {row[name] for row in mixed_rows for name in conflicting_columns} == {
        EXTRA_COLUMN_VALUE
    }
    expected = [
        (
            row.doc_id,
            get_reference_token_ids(row.text),
            len(get_reference_token_ids(row.text)),
        )
        for row in mixed_rows
    ]
    assert_rows(encoded_df.select("doc_id", "token_ids", "n_tokens"), expected)


def test_removes_duplicates_across_many_partitions(spark):
    originals = [generate_text(seed, 60) for seed in range(80)]
    docs = make_docs(
        [*originals, *originals[:40], *(f"{text} more" for text in originals[40:])]
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, create_corpus_df(spark, docs).repartitionByRange(72, "doc_id"), ""
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(80))


def test_every_stage_handles_empty_input_and_all_null_rows(side_by_side):
    def count_output_rows(session, case):
        n_rows, (_, stage) = case
        docs_df = create_corpus_df(
            session, [Doc(None, None, None, None)] * n_rows
        ).withColumn("n_chars", lit(None).cast("long"))
        return len(stage(session, docs_df, "").collect())

    futures = side_by_side(count_output_rows, product([0, 2], corpus_pipeline.STAGES))
    assert [future.result() for future in futures.values()] == [
        0,
        0,
        0,
        0,
        0,
        0,
        2,
        1,
        0,
        2,
    ]
