"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from footfall.plans import (
    audience,
    lake,
    lateness,
    messages,
    navigation,
    sessions,
    traffic,
)
from tests import made_up_exports
from tests.support import assert_rows, at, click, end, encode_payload, start, view

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given lake events and tables. Omitted tables are empty."""
    return lambda job, *events, **tables: job(
        spark, made_up_exports.write(tmp_path, {"lake_events": events, **tables})
    )


def make_messages(*arrivals):
    """Build message rows, numbered from 0, from (arrival time, event) pairs."""
    return [
        (message_id, at(arrival_time), encode_payload(event))
        for message_id, (arrival_time, event) in enumerate(arrivals)
    ]


def make_click_on_day(day, user="u", clock="00:00"):
    return at(clock, day), user, "/a", "click"


def test_late_event_audit(run):
    # The first batch advances every watermark to 10:08, but late rows are only dropped from the third batch on.
    message_rows = make_messages(
        ("12:00:00", view("10:10:00.0009")),
        ("12:00:09.999", start("10:10")),
        ("12:00:10", view("09:00")),
        ("12:05:00", view("10:07:59.999999")),
        ("12:05:00", view("10:08")),
        ("12:05:00", end("10:08")),
        ("12:05:00", end("10:08:00.000001")),
        ("12:05:00", end("10:04", None)),
        ("12:05:00", click("10:03:59")),
    )
    expected = [
        (3, True, False, 1),
        (5, False, True, 0),
        (7, False, False, 4),
        (8, False, False, 5),
    ]
    assert_rows(
        run(lateness.late_event_audit, activity_messages=message_rows).drop(
            "event_time"
        ),
        expected,
    )


def test_watermark_delay_tradeoff(run):
    late_arrivals = [
        ("12:02", view(event_time)) for event_time in ("10:08:59", "10:08", "10:04:30")
    ]
    message_rows = make_messages(
        ("12:00", view("10:10")), ("12:01", click("11:00")), *late_arrivals
    )
    dropped_by_delay = {
        0: (3, 2),
        30: (3, 2),
        60: (3, 2),
        120: (1, 1),
        180: (1, 1),
        300: (1, 1),
        900: (0, 0),
        3600: (0, 0),
    }
    expected = [
        (delay, 4, views, views / 4, minutes)
        for delay, (views, minutes) in dropped_by_delay.items()
    ]
    assert_rows(
        run(lateness.watermark_delay_tradeoff, activity_messages=message_rows), expected
    )


def test_fast_clock_audit(run):
    events = [
        view("10:00"),
        view("10:00:00.001"),
        view("10:02"),
        view("10:02:00.001"),
        view("10:00", user="punctual"),
    ]
    message_rows = make_messages(*(("10:00", event) for event in events))
    assert_rows(
        run(lateness.fast_clock_audit, activity_messages=message_rows),
        [("u", 4, 3, 1, 120_001)],
    )


def test_resent_message_report(run):
    duplicates = [
        (arrival_time, view("10:00", None))
        for arrival_time in ("10:59:59", "11:00", "11:00:30.9")
    ]
    message_rows = make_messages(*duplicates, ("11:00", view("10:00", "")))
    expected = [(at("10:00"), 1, 1, 2, 31), (at("11:00"), 1, 0, 0, None)]
    assert_rows(
        run(messages.resent_message_report, activity_messages=message_rows), expected
    )


def test_lake_partition_counts(run):
    end_of_day_event = view("23:59:59.999999")
    midnight_event = make_click_on_day("2024-01-02")
    rows = [
        (*end_of_day_event, "2024-01-01"),
        (*midnight_event, "2024-01-01"),
        (*end_of_day_event, None),
        (None,) * 5,
        (None, "", None, None, None),
    ]
    expected = [
        ("2024-01-01", 2, end_of_day_event[0], midnight_event[0], 1, 0),
        (None, 3, end_of_day_event[0], end_of_day_event[0], 1, 1),
    ]
    assert_rows(run(lake.lake_partition_counts, *rows), expected)


def test_reconcile_lake_with_enriched(run):
    expired = view("09:59:59")
    lake_only = view("10:00")
    matched = view("10:01", None)
    duplicated = view("09:00")
    topic_only = view("08:00")
    message_rows = make_messages(
        *(("10:00", event) for event in (matched, duplicated, duplicated, topic_only))
    )
    assert_rows(
        run(
            lake.reconcile_lake_with_enriched,
            expired,
            lake_only,
            matched,
            duplicated,
            enriched_messages=message_rows,
        ),
        [
            (*lake_only, 1, 0, "missing_in_topic"),
            (*duplicated, 1, 2, "count_differs"),
            (*topic_only, 0, 1, "missing_in_lake"),
        ],
    )


def test_session_timeout_tradeoff(run):
    markers = (
        start("10:00"),
        end("10:05"),
        start("11:00"),
        end("11:05:00.000001"),
        start("12:00"),
    )
    result_df = run(sessions.session_timeout_tradeoff, *markers).where(
        "timeout_seconds <= 600"
    )
    assert_rows(result_df, [(60, 2, 2, 1.0), (300, 2, 1, 0.5), (600, 2, 0, 0.0)])


def test_session_marker_audit(run):
    tied_markers = [end("10:00"), end("10:00"), start("10:00"), start("10:00")]
    overnight_markers = [
        start("23:59"),
        (at("00:00", "2024-01-02"), "u", None, "session_end"),
    ]
    unpaired_markers = [
        start("10:00", "v"),
        end("10:00", None),
        (None, "u", None, "session_end"),
    ]
    counts = dict(
        paired_start=2,
        overwritten_start=1,
        open_start=1,
        paired_end=1,
        orphan_end=1,
        unusable=1,
    )
    expected = [
        *((DAY, *count) for count in counts.items()),
        (NEXT_DAY, "paired_end", 1),
        (None, "unusable", 1),
    ]
    assert_rows(
        run(
            sessions.session_marker_audit,
            *tied_markers,
            *overnight_markers,
            *unpaired_markers,
        ),
        expected,
    )


def test_daily_session_stats(run):
    end_by_start = {
        "09:00": "09:00:01.999",
        "09:10": "09:10:02",
        "09:20": "09:20:05",
        "10:00": "11:00",
    }
    paired_markers = [
        marker
        for start_time, end_time in end_by_start.items()
        for marker in (start(start_time), end(end_time))
    ]
    # The final watermark is 10:58, so only sessions that start before 10:43 time out.
    unpaired_starts = start("10:42:59.999", "timed out"), start("10:43", "still open")
    assert_rows(
        run(sessions.daily_session_stats, *paired_markers, *unpaired_starts),
        [(DAY, 4, 1, 2, 902.0, 3.5, 3600)],
    )


def test_entry_page_bounce_rates(run):
    bounced_session = [
        start("10:00"),
        view("10:00"),
        view("10:00"),
        click("10:00:30"),
        end("10:01"),
        view("10:01:00.000001"),
    ]
    multi_page_session = [
        start("11:00"),
        view("11:01", "/b"),
        view("11:01"),
        end("11:01"),
    ]
    null_page_session = [start("12:00"), view("12:00", None), end("12:01")]
    assert_rows(
        run(
            sessions.entry_page_bounce_rates,
            *bounced_session,
            *multi_page_session,
            *null_page_session,
        ),
        [("/a", 2, 1, 0.5)],
    )


def test_page_view_rollup(run):
    views = [
        view(event_time, None)
        for event_time in (
            "10:00",
            "10:59",
            "10:59:59.999999",
            "10:59:59.999999",
            "11:00",
        )
    ]
    expected = [
        ("hour", at("10:00"), at("11:00"), None, 4, 2, 3),
        ("hour", at("11:00"), at("12:00"), None, 1, 1, 1),
        ("day", at("00:00"), at("00:00", "2024-01-02"), None, 5, 3, 3),
    ]
    assert_rows(run(traffic.page_view_rollup, *views), expected)


def test_minute_dashboard(run):
    views = [view("10:00:30", page, "viewer") for page in ("/b", "/a", None, None)]
    result_df = run(
        traffic.minute_dashboard, *views, start("10:04:59.5"), end("10:05:02")
    )
    expected = [
        (at("10:00"), 4, "/a", 1, 0, None),
        (at("10:04"), 0, None, 2, 0, None),
        (at("10:05"), 0, None, 1, 1, 2.0),
    ]
    assert_rows(result_df, expected)


def test_daily_weekly_active_users(run):
    rows = [
        make_click_on_day("2024-01-01", ""),
        make_click_on_day("2024-01-07"),
        make_click_on_day("2024-01-08"),
        make_click_on_day("2024-01-08"),
        make_click_on_day("2024-01-09", None),
    ]
    expected = [
        (DAY, 1, 1, 1),
        (date(2024, 1, 7), 1, 1, 2),
        (date(2024, 1, 8), 1, 0, 1),
    ]
    assert_rows(run(audience.daily_weekly_active_users, *rows), expected)


def test_retention_cohorts(run):
    rows = [
        make_click_on_day("2024-01-07", clock="23:59:59"),
        make_click_on_day("2024-01-08"),
        make_click_on_day("2024-01-01", "v"),
        make_click_on_day("2024-01-22", "v"),
    ]
    expected = [(DAY, 0, 2, 2, 1.0), (DAY, 1, 1, 2, 0.5), (DAY, 3, 1, 2, 0.5)]
    assert_rows(run(audience.retention_cohorts, *rows), expected)


def test_user_activity_profiles(run):
    views = [view("09:00", page) for page in ("/b", "/B", None, None)]
    markers = [start("10:00"), end("10:00:01.6"), start("11:00"), end("11:00:01.6")]
    result_df = run(
        audience.user_activity_profiles,
        *views,
        *markers,
        make_click_on_day("2024-01-02"),
        (None, "untimed", "/a", "click"),
    )
    assert_rows(
        result_df, [("u", at("09:00"), at("00:00", "2024-01-02"), 2, 4, 1, "/B", 2, 2)]
    )


def test_heavy_hitters(run):
    users = ["guest"] * 992 + [""] * 5 + ["rare"] * 3 + [None] * 1000
    result_df = run(
        audience.heavy_hitters, *((None, user, None, None) for user in users)
    )
    assert_rows(result_df, [("user_id", "guest", 992), ("user_id", "", 5)])


def test_page_transitions(run):
    views = [
        view("10:00", "/b"),
        view("10:00"),
        view("10:00"),
        view("10:15"),
        view("10:16"),
        view("10:31:00.000001"),
    ]
    expected = [("/a", "/b", 1, 0.5), ("/b", "/a", 1, 1.0), ("/a", "/a", 1, 0.5)]
    assert_rows(
        run(navigation.page_transitions, *views, view("10:20", "/c", "other")), expected
    )


def test_common_page_paths(run):
    event_times = ("09:45", "10:00", "10:15", "10:15", "10:30:00.000001")
    views = [view(event_time, page) for event_time, page in zip(event_times, "abcde")]
    assert_rows(
        run(navigation.common_page_paths, *views),
        [("a", "b", "c", 1), ("b", "c", "d", 1)],
    )


def test_page_engagement(run):
    first_visit_events = [
        view("10:00"),
        view("10:00"),
        view("10:00", "/b"),
        click("10:01"),
        end("10:15"),
    ]
    later_events = [
        view("11:00"),
        view("11:00:00.3", None),
        view("12:00", "/c"),
        end("12:15:00.000001"),
    ]
    expected = [
        ("/a", 3, 1, 1 / 3, 3, 600.1),
        ("/b", 1, 0, 0.0, 1, 900.0),
        ("/c", 1, 0, 0.0, 0, None),
    ]
    assert_rows(
        run(
            navigation.page_engagement,
            *first_visit_events,
            *later_events,
            click("13:00", "/d"),
        ),
        expected,
    )
