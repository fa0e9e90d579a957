"""Tests for sessions, visits and baskets across micro-batches, failures and restarts."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from footfall.files import materialize
from footfall.functions.times import MINUTE, SECOND
from footfall.model import COUNT, TEXT, TIME, USER_SESSIONS, schema
from footfall.plans.live_sessions import (
    stream_abandoned_baskets,
    stream_inactivity_sessions,
    stream_session_history,
)
from footfall.plans.messages import DECODED_EVENTS_SQL
from footfall.session import settings
from footfall.streaming.baskets import abandoned_baskets, aggregate_baskets_and_payments
from footfall.streaming.runner import await_all
from footfall.streaming.sessions import (
    apply_markers,
    start_latest_sessions,
    track_sessions,
)
from tests.support import (
    assert_rows,
    at,
    end,
    read_export_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    session,
    start,
    make_watermark_event,
    view,
)

TIMED_OUT_SESSION = session("10:00", None, 900)


def run_session_stream(feed, batches):
    """Process the given micro-batches followed by an empty one and return the emitted sessions."""
    history = feed.log("history", USER_SESSIONS.schema)
    feed.process(
        track_sessions(feed.replay_runner(), "history", feed.stream(), history.append),
        *batches,
        [],
    )
    return history.read()


def sessionize_brute_force(batches):
    """Compute the expected output of `run_session_stream` in plain Python."""

    def truncate_to_millis(time):
        return time - timedelta(microseconds=time.microsecond % 1000)

    sessions = []
    open_starts = {}
    last_seen_watermarks = {}
    late_cutoff = watermark = at("00:00", "1900-01-01")
    for batch in [*batches, []]:
        markers = sorted(
            (time, event_type == "session_end", user)
            for time, user, _, event_type in batch
            if event_type in ("session_start", "session_end")
            and user is not None
            and time
            and time > late_cutoff
        )
        for time, is_end, user in markers:
            last_seen_watermarks[user] = watermark
            if not is_end:
                open_starts[user] = time
            elif user in open_starts and time >= open_starts[user]:
                start_time = open_starts.pop(user)
                sessions.append((user, start_time, time, (time - start_time) // SECOND))
        for user, start_time in list(open_starts.items()):
            if watermark > max(
                truncate_to_millis(start_time) + 15 * MINUTE, last_seen_watermarks[user]
            ):
                sessions.append((user, open_starts.pop(user), None, 900))
        late_cutoff, watermark = watermark, max(
            [
                watermark,
                *(truncate_to_millis(time) - 2 * MINUTE for time, _, _ in markers),
            ]
        )
    return sessions


CASES = {
    "across batches": (
        [[start("10:00")], [end("10:05")]],
        [session("10:00", "10:05", 300)],
    ),
    "data beats the timer": (
        [[start("10:00"), make_watermark_event("10:30")], [end("10:31")]],
        [session("10:00", "10:31", 1860)],
    ),
    "timer beats the data": (
        [
            [start("10:00"), make_watermark_event("10:30")],
            [make_watermark_event("10:30:30")],
            [end("10:31")],
        ],
        [TIMED_OUT_SESSION],
    ),
    "timer behind the watermark": (
        [
            [make_watermark_event("11:00")],
            [start("10:00"), make_watermark_event("11:01")],
        ],
        [TIMED_OUT_SESSION],
    ),
    "older end": ([[start("10:01")], [end("10:00:30")]], []),
    "older start": (
        [[start("10:01")], [start("10:00"), end("10:02")]],
        [session("10:00", "10:02", 120)],
    ),
    "late start": (
        [[make_watermark_event("10:10")], [], [start("10:08"), end("10:09")]],
        [],
    ),
}


@pytest.mark.parametrize(("batches", "expected"), CASES.values(), ids=CASES)
def test_batch_boundaries_determine_whether_sessions_end_or_time_out(
    feed, batches, expected
):
    assert sessionize_brute_force(batches) == expected
    assert_rows(run_session_stream(feed, batches), expected)


def test_random_batches_match_brute_force(feed):
    rng = Random(3)

    def make_random_marker(batch_minute):
        time = (
            at("10:00")
            + (batch_minute - rng.choice([0, 0, 1, 2, 3, 8, 11, 17, 25])) * MINUTE
        )
        return (
            time,
            f"u{rng.randrange(150)}",
            None,
            rng.choice(["session_start", "session_end"]),
        )

    batches = [
        [make_random_marker(batch_minute) for _ in range(160)]
        for batch_minute in (0, 9, 9, 30, 33, 50)
    ]
    assert_rows(run_session_stream(feed, batches), sessionize_brute_force(batches))


def test_session_history_from_hourly_batches_matches_brute_force(run_job, data_dir):
    arrival_times = {
        message_id: time
        for message_id, time, _ in read_export_rows(data_dir, "activity_messages")
    }
    events_by_hour = defaultdict(list)
    for message_id, *event, _ in collect_sorted_rows(
        run_sql(data_dir, DECODED_EVENTS_SQL)
    ):
        events_by_hour[f"{arrival_times[message_id]:%F %H}"].append(event)
    expected = sessionize_brute_force(
        events_by_hour[hour] for hour in sorted(events_by_hour)
    )
    assert_rows(run_job(stream_session_history, data_dir), expected)


def test_failed_batch_is_replayed_with_same_sessions(feed):
    history = feed.log("history", USER_SESSIONS.schema)

    def run_query(sink):
        await_all([track_sessions(feed.runner(), "history", feed.stream(), sink)])

    def failing_sink(sessions_df, batch):
        raise OSError("made-up outage")

    feed.send(start("10:00"), start("10:00", "v"))
    run_query(history.append)
    feed.send(end("10:05", "v"), make_watermark_event("10:30"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_query(failing_sink)
    run_query(history.append)
    assert_rows(
        history.read(), [TIMED_OUT_SESSION, ("v", at("10:00"), at("10:05"), 300)]
    )


def test_each_batch_updates_state_store_once(feed):
    query = start_latest_sessions(
        feed.replay_runner(), feed.stream(), feed.table(USER_SESSIONS)
    )
    feed.process(query, [start("10:00")], [end("10:01"), start("10:02")])
    assert [
        p.stateOperators[0].numRowsUpdated
        for p in query.recentProgress
        if p.numInputRows
    ] == [1, 2]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_batch_is_scanned_once_for_user_ids_and_once_for_pairing(
    spark, broadcast_limit
):
    time_fields = {"session_start_time": TIME, "session_end_time": TIME}
    state_schema = schema(
        user_id=TEXT, **time_fields, session_duration_seconds=COUNT, open_until=TIME
    )
    inactive_row, null_user_row, *active_rows = (
        (user, at("10:00"), None, None, at("10:20"))
        for user in ("silent", None, "ends", "restarts", "")
    )
    markers = [
        ("ends", at("10:05"), True),
        ("restarts", at("09:59"), False),
        ("", at("09:58"), True),
    ]
    open_sessions_df = materialize(
        create_df(
            spark,
            [inactive_row, inactive_row, null_user_row, *active_rows],
            state_schema,
        ),
        "open",
    )
    markers_df = materialize(
        create_df(
            spark, markers, "user_id string, event_time timestamp, is_end boolean"
        ),
        "arrived",
    )
    expected = [
        ("ends", at("10:00"), at("10:05"), 300, None),
        ("restarts", at("09:59"), None, None, at("10:14")),
        ("", at("10:00"), None, None, at("10:15")),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        updated_df = apply_markers(
            open_sessions_df, markers_df, lit(at("09:50")), 15 * MINUTE
        )
        assert_rows(updated_df, [inactive_row, inactive_row, null_user_row, *expected])
        final_plan = get_query_plan(updated_df).partition("== Initial Plan ==")[0]
    # Two scans read the batch; the other two read the open sessions.
    assert final_plan.count("Scan parquet") == 4


def test_table_keeps_latest_session_and_timeout_clears_end_time(feed):
    feed.send(start("09:50"), end("09:51"), start("09:52"), end("09:54"))
    table = feed.catch_up(start_latest_sessions, USER_SESSIONS, feed.topic)
    assert_rows(table.read(), [session("09:52", "09:54", 120)])
    feed.send(start("10:00"), make_watermark_event("10:30"))
    assert_rows(
        feed.catch_up(start_latest_sessions, USER_SESSIONS, feed.topic).read(),
        [TIMED_OUT_SESSION],
    )


def test_open_visit_continues_after_restart(spark, feed):
    closed_visit = ("u", at("09:00"), at("09:00"), 0, 1)
    feed.send(view("09:00"), view("10:00"))
    visits_df = stream_inactivity_sessions(spark, feed.data_dir, feed.home)
    assert_rows(visits_df, [closed_visit, ("u", at("10:00"), at("10:00"), 0, 1)])
    feed.send(view("10:15"))
    visits_df = stream_inactivity_sessions(spark, feed.data_dir, feed.home)
    assert_rows(visits_df, [closed_visit, ("u", at("10:00"), at("10:15"), 900, 2)])


def test_payment_after_restart_matches_pending_basket(spark, feed):
    feed.send(
        view("09:00", "/basket"),
        view("09:59:59.999999", "/basket"),
        view("10:00", "/basket"),
    )
    assert stream_abandoned_baskets(spark, feed.data_dir, feed.home).count() == 3
    feed.send(view("10:15", "/pay"))
    abandoned_df = stream_abandoned_baskets(spark, feed.data_dir, feed.home)
    assert_rows(abandoned_df, [("u", at("09:00")), ("u", at("09:59:59.999999"))])


def test_session_starting_at_unix_epoch_is_stored(feed):
    start_time = at("00:00", "1970-01-01")
    end_time = at("00:01", "1970-01-01")
    feed.send(
        (start_time, "u", None, "session_start"), (end_time, "u", None, "session_end")
    )
    assert_rows(
        feed.catch_up(start_latest_sessions, USER_SESSIONS, feed.topic).read(),
        [("u", start_time, end_time, 60)],
    )


def test_basket_burst_from_one_user_does_not_skew_partitions(spark):
    views_df = spark.range(30_000).selectExpr(
        "timestamp_millis(id * 20) AS event_time",
        "if(id >= 0, 'robot', NULL) AS user_id",
        "if(id = 9999, '/pay', '/basket') AS page_url",
        "'page_view' AS event_type",
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_ids = (
            abandoned_baskets(aggregate_baskets_and_payments(views_df))
            .select(spark_partition_id())
            .toArrow()[0]
        )
    assert (
        len(partition_ids) == 20_000
        and partition_ids.to_pandas().value_counts().max() < len(partition_ids) / 3
    )
