"""Tests for windowed metrics and deduplication across micro-batches and restarts."""

from functools import partial
from pathlib import Path

import pytest

from footfall.functions.times import MINUTE
from footfall.model import ACTIVE_USERS, PAGE_VIEW_COUNTS
from footfall.operators.codec import decode_enriched
from footfall.plans.messages import DECODED_ENRICHED_SQL, stream_dedupe_enriched
from footfall.sinks.lake import append_to_lake
from footfall.sinks.upsert import Batch
from footfall.streaming import windows
from footfall.streaming.distinct import (
    read_deduplicated_events,
    start_deduplication,
    deduplicate_within_partitions,
    get_new_events,
)
from footfall.streaming.leaderboard import TOP_PAGES, start_leaderboard
from tests.support import (
    assert_rows,
    at,
    click,
    messages,
    encode_payload,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    view,
)


def read_view_counts(table):
    return table.read().select("window_start", "view_count")


def test_late_view_is_dropped_only_after_its_window_closes(feed):
    table = feed.table(PAGE_VIEW_COUNTS)
    query = windows.start_page_views(feed.replay_runner(), feed.stream(), table)
    # The 10:08:30 watermark starts dropping late rows two batches after the view that sets it.
    feed.process(
        query,
        [view("10:10:30")],
        [view("10:01")],
        [view("10:01"), view("10:07:30"), view("10:08:10")],
    )
    assert_rows(
        read_view_counts(table), [(at("10:01"), 1), (at("10:08"), 1), (at("10:10"), 1)]
    )


def test_only_views_advance_page_view_watermark(feed):
    table = feed.table(PAGE_VIEW_COUNTS)
    query = windows.start_page_views(feed.replay_runner(), feed.stream(), table)
    feed.process(query, [click("12:00", "/page_view")], [], [view("10:00")])
    assert_rows(read_view_counts(table), [(at("10:00"), 1)])


def test_first_batch_never_drops_views_as_late(feed):
    event_times = [
        at("10:00", day)
        for day in ("0001-01-02", "1969-12-31", "1970-01-01", "9999-12-30")
    ]
    feed.send(*((time, "u", "/a", "page_view") for time in event_times))
    table = feed.catch_up(windows.start_page_views, PAGE_VIEW_COUNTS, feed.topic)
    assert_rows(read_view_counts(table), [(time, 1) for time in event_times])


def test_batch_writes_only_updated_counts_and_evicts_closed_windows(feed, caplog):
    table = feed.table(PAGE_VIEW_COUNTS)
    query = windows.start_page_views(feed.replay_runner(), feed.stream(), table)
    with caplog.at_level("INFO", "footfall"):
        feed.process(
            query,
            [view("10:00"), view("10:01"), view("10:30")],
            [view("10:30"), view("10:30", None)],
        )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert (
        "page_view_counts, batch 1: 1 rows written, 1 with a null key skipped"
        in caplog.messages
    )
    assert_rows(
        read_view_counts(table), [(at("10:00"), 1), (at("10:01"), 1), (at("10:30"), 2)]
    )


@pytest.mark.parametrize(
    "start", [windows.start_active_users, windows.start_exact_active_users]
)
def test_late_event_counts_only_in_open_windows(feed, start):
    table = feed.table(ACTIVE_USERS)
    late_events = [click("10:01", user="lost"), click("10:07:30", user="late")]
    feed.process(
        start(feed.replay_runner(), feed.stream(), table),
        [view("10:10:30")],
        [view("10:10:31")],
        late_events,
    )
    expected = [
        (at("10:04") + index * MINUTE, user_count)
        for index, user_count in enumerate([1, 1, 2, 2, 1, 1, 1])
    ]
    assert_rows(table.read().drop("window_end"), expected)


def test_leaderboard_reranks_pages_after_restart(feed):
    def refresh_leaderboard():
        table = feed.catch_up(
            partial(start_leaderboard, places=2), TOP_PAGES, feed.topic
        )
        return table.read().select("place", "page_url", "view_count")

    feed.send(*(view("10:00", page) for page in ("/a", "/a", "/b", "/c")))
    assert_rows(refresh_leaderboard(), [(1, "/a", 2), (2, "/b", 1)] * 5)
    feed.send(view("10:00", "/c"), view("10:00", "/c"))
    assert_rows(refresh_leaderboard(), [(1, "/c", 3), (2, "/a", 2)] * 5)


def test_burst_counts_accumulate_into_one_alert_across_restarts(feed):
    for events, expected_alerts in (
        ([view("10:00")] * 19, []),
        ([click("10:00")], [(20, 19)]),
        ([view("10:00:59")], [(21, 20)]),
    ):
        feed.send(*events)
        table = feed.catch_up(
            windows.start_user_bursts, windows.USER_BURSTS, feed.topic
        )
        assert_rows(table.read().select("event_count", "view_count"), expected_alerts)


def test_late_duplicates_are_dropped_after_restart(spark, feed):
    first_event = view("10:00", None, None)
    second_event = view("10:00", "", "")
    feed.send(first_event, first_event, view("23:00"))
    stream_dedupe_enriched(spark, feed.data_dir, feed.home)
    feed.send(first_event, second_event)
    deduplicated_df = stream_dedupe_enriched(spark, feed.data_dir, feed.home)
    assert_rows(
        deduplicated_df.drop("processing_time"),
        [first_event, second_event, view("23:00")],
    )


def test_deduplication_is_stateless_and_reads_only_batch_date_partitions(spark, feed):
    path = feed.path("distinct")
    old_event = (at("10:00", "2023-05-05"), "u", "/a", "click")
    query = start_deduplication(
        feed.replay_runner(), "distinct", decode_enriched(feed.stream()), path
    )
    feed.process(query, [old_event, view("10:00")], [view("10:00"), view("10:01")])
    assert not query.lastProgress.stateOperators
    batch_df = decode_enriched(
        messages(spark, encode_payload(view("10:01")), encode_payload(view("10:02")))
    )
    new_events_df = get_new_events(batch_df, path)
    assert_rows(new_events_df.select("event_time"), [(at("10:02"),)])
    assert all(
        "2024-01-01" in file for file in new_events_df.inputFiles()
    ) and "Arrow" not in get_query_plan(new_events_df)
    for _ in range(2):
        append_to_lake(new_events_df, path, Batch("other stream", 0))
    deduplicated_df = read_deduplicated_events(spark, path).drop("processing_time")
    assert_rows(
        deduplicated_df, [old_event, view("10:00"), view("10:01"), view("10:02")]
    )


def test_deduplication_keeps_one_input_row_per_enriched_event(run_job, data_dir):
    input_rows = {
        row[1:]
        for row in collect_sorted_rows(run_sql(data_dir, DECODED_ENRICHED_SQL))
        if row[1]
    }
    deduplicated = run_job(stream_dedupe_enriched, data_dir)
    assert set(collect_sorted_rows(deduplicated)) <= input_rows
    assert_rows(deduplicated.drop("processing_time"), {row[:4] for row in input_rows})


def test_hot_key_is_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "'same' AS key", "id"
    )
    assert_rows(
        deduplicate_within_partitions(duplicates_df, ["key"], greatest=["id"]),
        [("same", max_id) for max_id in range(9_999, 40_000, 10_000)],
    )


def test_small_state_stores_use_little_disk_space(spark, feed):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            spark.sparkContext._jsc.sc().conf()
        )
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    table = feed.table(PAGE_VIEW_COUNTS)
    feed.process(
        windows.start_page_views(feed.replay_runner(), feed.stream(), table),
        [view("10:00")],
    )
    new_stores = set(local_dir.glob("StateStoreId*")) - existing_stores
    disk_usage_bytes = [
        sum(512 * path.stat().st_blocks for path in store.rglob("*"))
        for store in new_stores
    ]
    assert disk_usage_bytes and max(disk_usage_bytes) < 1 << 20
    assert_rows(read_view_counts(table), [(at("10:00"), 1)])
