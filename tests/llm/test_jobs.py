from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from footfall.files import materialize
from footfall.llm import jobs
from footfall.llm.__main__ import main
from footfall.plans.catalog import discover_jobs
from tests.llm.corpora import load_sample_docs, split_words
from tests.llm.libraries import get_reference_token_counts, get_reference_token_ids
from tests.support import assert_rows, collect_sorted_rows, run_sql

JOBS = list(discover_jobs(jobs).values())


@pytest.fixture(scope="module")
def on_sample(side_by_side, sample_data):
    futures = side_by_side(
        lambda session, job: materialize(job(session, sample_data), "result"), JOBS
    )
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def on_empty_table(side_by_side, sample_data, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no_documents")
    pq.write_table(
        pq.read_schema(f"{sample_data}/documents.parquet").empty_table(),
        input_dir / "documents.parquet",
    )
    return side_by_side(
        lambda session, job: job(session, str(input_dir)).collect(), JOBS
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(on_empty_table, job):
    assert on_empty_table[job].result() == []


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_document(on_sample, sample_data, job):
    assert_rows(
        on_sample(job).select("doc_id"),
        [(doc.doc_id,) for doc in load_sample_docs(sample_data)],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_components, jobs.SHINGLE_COMPONENTS_SQL),
        (jobs.line_dedup_report, jobs.DROPPED_LINES_SQL),
    ],
    ids=["components", "lines"],
)
def test_output_matches_reference_sql(on_sample, sample_data, job, sql):
    assert_rows(on_sample(job), collect_sorted_rows(run_sql(sample_data, sql)))


def test_bpe_digests_match_reference_token_ids_and_original_text(
    on_sample, sample_data
):
    def compute_digests(text: str) -> tuple:
        token_ids = get_reference_token_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    expected = [
        (doc.doc_id, *compute_digests(doc.text))
        for doc in load_sample_docs(sample_data)
    ]
    assert_rows(on_sample(jobs.bpe_round_trip), expected)


def test_token_counts_match_reference_tokenizer(on_sample, sample_data):
    expected = [
        (*row, row[-1] > 1024)
        for row in get_reference_token_counts(load_sample_docs(sample_data))
    ]
    assert_rows(on_sample(jobs.token_count_report), expected)


def test_produces_sixteen_balanced_shards(on_sample, sample_data):
    result_df = on_sample(jobs.balanced_shards)
    texts = (doc[:2] for doc in load_sample_docs(sample_data))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = dict(collect_sorted_rows(result_df.groupBy("shard").sum("size")))
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )


def test_mix_targets_follow_source_weights(on_sample, sample_data):
    sizes, targets = Counter(), {}
    for doc in load_sample_docs(sample_data):
        sizes[doc.source] += len(split_words(doc.text))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    for source in sorted(sizes, key=lambda name: sizes[name] / weights[name]):
        remaining_weight = sum(
            weight for name, weight in weights.items() if name not in targets
        )
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        targets[source] = min(
            2.0 * sizes[source], remaining_budget * weights[source] / remaining_weight
        )
    result_df = (
        on_sample(jobs.curriculum_mix)
        .select("source", "source_size", "target")
        .distinct()
    )
    assert_rows(
        result_df,
        [(source, sizes[source], target) for source, target in targets.items()],
    )


def test_model_outperforms_unigram_baseline_on_held_out_fold(on_sample, sample_data):
    rows = on_sample(jobs.held_out_scores).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_filter_keep_rates_reflect_labels(on_sample, sample_data):
    scored_df = on_sample(jobs.quality_report).where("NOT base_failed")
    labelled_df = scored_df.join(
        scored_df.sparkSession.read.parquet(f"{sample_data}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        collect_sorted_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.7


def test_cli_lists_jobs_and_forwards_options(sample_data, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
    main(
        [
            "balanced_shards",
            sample_data,
            "--n-shards",
            "3",
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    assert set(pq.read_table(tmp_path / "shards")["shard"].to_pylist()) == {0, 1, 2}
