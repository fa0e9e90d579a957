"""Tests for lake writes, appends, reads and compaction. Corrupt messages and outages are simulated."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from footfall.operators.archive import clean_lake
from footfall.plans.lake import (
    LAKE_TOPIC_DIFFERENCES_SQL,
    lake_append_backlog,
    reconcile_lake_with_enriched,
    stream_event_lake,
)
from footfall.sinks.lake import append_to_lake, write_compact_lake, write_lake
from footfall.sinks.upsert import Batch
from footfall.sources.exports import ExportReader
from footfall.sources.lake import AppendState, read_lake
from footfall.streaming.relay import LAKE_OUTPUT, start_lake_sink
from footfall.streaming.runner import QueryRunner
from tests.support import (
    assert_rows,
    at,
    create_events_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    view,
)


def make_lake_row(day: str) -> tuple:
    return at("10:00", day), "u", "/a", "page_view", day


def test_stream_writes_each_message_exactly_once_to_its_date_partition(spark, feed):
    feed.send(view("23:59:59"), b"oops")
    stream_event_lake(spark, feed.data_dir, feed.home)
    feed.send(view("00:00"))
    for _ in range(2):
        lake_df = stream_event_lake(spark, feed.data_dir, feed.home)
        assert_rows(
            lake_df,
            [
                (*view("23:59:59"), "2024-01-01"),
                (*view("00:00"), "2024-01-01"),
                (None,) * 5,
            ],
        )
    partition_dirs = {
        path.name for path in Path(feed.path(LAKE_OUTPUT)).glob("event_date=*")
    }
    assert partition_dirs == {
        "event_date=2024-01-01",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_lake_sink_rejects_a_different_checkpoint(spark, feed):
    feed.send(view("10:00"))
    stream_event_lake(spark, feed.data_dir, feed.home)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_lake_sink(
            QueryRunner(spark, feed.path("new_checkpoints")),
            feed.stream(),
            feed.path(LAKE_OUTPUT),
        )


def test_date_range_read_prunes_partitions(spark, tmp_path):
    rows = [make_lake_row(f"2024-01-0{day}") for day in range(1, 5)]
    write_lake(create_events_df(spark, *rows), str(tmp_path / "lake"))
    for file in tmp_path.glob("lake/event_date=2024-01-0[14]/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    filtered_df = read_lake(spark, str(tmp_path / "lake"), "2024-01-02", "2024-01-03")
    assert_rows(filtered_df, rows[1:3])
    assert len(filtered_df.inputFiles()) == 2
    assert_rows(read_lake(spark, str(tmp_path / "lake"), first_date="2024-01-05"), [])


def test_read_ignores_uncommitted_files(spark, feed):
    feed.send(view("10:00"))
    stream_event_lake(spark, feed.data_dir, feed.home)
    (committed_file,) = Path(feed.path(LAKE_OUTPUT)).glob("event_date=*/*.parquet")
    committed_file.with_name("unfinished.parquet").write_bytes(
        committed_file.read_bytes()
    )
    for last_date in (None, "2024-01-01"):
        assert_rows(
            read_lake(spark, feed.path(LAKE_OUTPUT), last_date=last_date),
            [make_lake_row("2024-01-01")],
        )


def test_failed_append_is_invisible_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "lake")
    existing_row = make_lake_row("2024-01-01")
    new_rows = [make_lake_row("2024-01-01"), make_lake_row("2024-01-02")]
    write_lake(create_events_df(spark, existing_row), path)
    original_advance = AppendState.advance

    def fail_on_commit(append_state, lake, **changes):
        if not changes["is_open"]:
            raise OSError("made-up outage")
        return original_advance(append_state, lake, **changes)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendState, "advance", fail_on_commit)
        append_to_lake(create_events_df(spark, new_rows[0]), path, Batch("stream", 0))
    assert spark.read.parquet(path).count() == 2
    for last_date in (None, "2024-01-01"):
        assert_rows(read_lake(spark, path, last_date=last_date), [existing_row])
    for _ in range(2):
        append_to_lake(create_events_df(spark, *new_rows), path, Batch("stream", 0))
        assert_rows(read_lake(spark, path), [existing_row, *new_rows])
        assert spark.read.parquet(path).count() == 3


def test_small_batch_with_many_partitions_writes_one_file_per_date(spark, tmp_path):
    events_df = create_events_df(
        spark, *(make_lake_row(f"2024-01-0{1 + i % 3}") for i in range(300))
    )
    append_to_lake(events_df.repartition(20), str(tmp_path), Batch("stream", 0))
    assert len(list(tmp_path.glob("event_date=*/*.parquet"))) == 3


def test_backlog_append_is_idempotent(spark, odd_data, tmp_path):
    first_run_rows = collect_sorted_rows(
        lake_append_backlog(spark, odd_data, str(tmp_path))
    )
    assert_rows(lake_append_backlog(spark, odd_data, str(tmp_path)), first_run_rows)


def test_compaction_limits_file_count_and_rows_per_file(spark, odd_data, tmp_path):
    cleaned_df = clean_lake(ExportReader(spark, odd_data).lake().repartition(16))
    write_compact_lake(cleaned_df, str(tmp_path / "lake"), max_rows_per_file=100)
    for partition_dir in tmp_path.glob("lake/event_date=*"):
        row_counts = [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        assert max(row_counts) <= 100 and len(row_counts) <= sum(row_counts) // 100 + 1
    compacted_df = read_lake(spark, str(tmp_path / "lake"))
    assert_rows(clean_lake(compacted_df), collect_sorted_rows(cleaned_df))


def test_compaction_does_not_overwrite_existing_lake(spark, tmp_path):
    events_df = create_events_df(spark, make_lake_row("2024-01-01"))
    write_lake(events_df, str(tmp_path / "lake"))
    with pytest.raises(Exception, match="already exists"):
        write_compact_lake(
            events_df.withColumn("user_id", lit("other")), str(tmp_path / "lake")
        )
    assert_rows(read_lake(spark, str(tmp_path / "lake")), [make_lake_row("2024-01-01")])


def test_reconciliation_skips_broadcast_above_size_limit(spark, odd_data, monkeypatch):
    monkeypatch.setattr("footfall.operators.archive.MAX_BROADCAST_SECONDS", 1)
    differences_df = reconcile_lake_with_enriched(spark, odd_data)
    assert "Broadcast" not in get_query_plan(differences_df)
    assert_rows(
        differences_df,
        collect_sorted_rows(run_sql(odd_data, LAKE_TOPIC_DIFFERENCES_SQL)),
    )
