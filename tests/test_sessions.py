"""Tests for batch sessionization, visits and user journeys."""

import pytest

from footfall.operators.journeys import daily_funnel, session_activity
from footfall.operators.navigation import attribute_payments_to_last_touch
from footfall.operators.session_stats import compute_hourly_peak_concurrency
from footfall.operators.sessions import completed_sessions, sessionize
from footfall.operators.visits import visits
from tests.support import (
    assert_rows,
    at,
    click,
    end,
    create_events_df,
    session,
    start,
    make_watermark_event,
    view,
)

CASES = {
    "simple": ([start("10:00"), end("10:05")], [session("10:00", "10:05", 300)]),
    "unsorted": ([end("10:05"), start("10:00")], [session("10:00", "10:05", 300)]),
    "second start": (
        [start("10:00"), start("10:02"), end("10:05")],
        [session("10:02", "10:05", 180)],
    ),
    "orphan ends": (
        [end("09:59"), start("10:00"), end("10:01"), end("10:02")],
        [session("10:00", "10:01", 60)],
    ),
    "truncated": (
        [start("10:00:00.9"), end("10:00:02.1")],
        [session("10:00:00.9", "10:00:02.1", 1)],
    ),
    "uncapped": ([start("10:00"), end("11:00")], [session("10:00", "11:00", 3600)]),
    "tie": ([end("10:00"), start("10:00")], [session("10:00", "10:00", 0)]),
    "repeats": ([start("10:00"), end("10:05")] * 2, [session("10:00", "10:05", 300)]),
    "watermark on the deadline": (
        [start("10:00"), make_watermark_event("10:17:00.000999")],
        [],
    ),
    "watermark past the deadline": (
        [start("10:00"), make_watermark_event("10:17:00.001")],
        [session("10:00", None, 900)],
    ),
    "clicks do not extend": (
        [start("10:00"), click("10:14"), make_watermark_event("10:18")],
        [session("10:00", None, 900)],
    ),
    "only markers move the watermark": ([start("10:00"), view("12:00")], []),
    "no time or user": (
        [
            (None, "u", None, "session_start"),
            end("10:05"),
            start("10:00", None),
            make_watermark_event("11:00"),
        ],
        [],
    ),
}


@pytest.mark.parametrize(("rows", "expected"), CASES.values(), ids=CASES)
def test_sessionize_pairs_start_and_end_markers(spark, rows, expected):
    assert_rows(sessionize(create_events_df(spark, *rows)), expected)


def test_session_boundaries_are_inclusive(spark):
    included_events = [
        view("10:00", "/b"),
        view("10:00", "/c"),
        click("11:00", None),
        view("12:00"),
        view("12:00"),
    ]
    excluded_events = [
        view("09:59:59.999999", "/x"),
        view("12:00:00.000001", "/x"),
        view("11:00", "/x", "other"),
    ]
    activity_df = session_activity(
        create_events_df(
            spark, start("10:00"), end("12:00"), *included_events, *excluded_events
        )
    )
    assert_rows(activity_df, [("u", at("10:00"), at("12:00"), 4, 1, 3, "/b", "/a")])


@pytest.mark.parametrize(
    ("clocks", "reached"),
    [
        (("10:00", "11:00", "11:00:01", "13:00"), (1, 1, 1, 1)),
        (("10:00", "11:00", "11:00", "13:00"), (1, 1, 0, 0)),
        (("11:00", "10:00", "12:00", "13:00"), (1, 0, 0, 0)),
        (("09:00", "10:00", "12:00", "13:00"), (0, 0, 0, 0)),
    ],
)
def test_funnel_requires_strictly_increasing_timestamps_within_session(
    spark, clocks, reached
):
    views = map(view, clocks, ("/start", "/catalog", "/basket", "/pay"))
    funnel_df = daily_funnel(
        create_events_df(spark, start("10:00"), end("13:00"), *views)
    )
    assert_rows(funnel_df.drop("activity_date"), [(1, *reached)])


def test_peak_concurrency_includes_earlier_hour_sessions_and_excludes_zero_length_sessions(
    spark,
):
    intervals = {
        "a": ("09:10", "11:30"),
        "b": ("09:20", "11:00"),
        "c": ("11:30", "11:40"),
        "d": ("13:00", "13:00"),
    }
    rows = [
        marker
        for user, (start_time, end_time) in intervals.items()
        for marker in (start(start_time, user), end(end_time, user))
    ]
    peaks_df = compute_hourly_peak_concurrency(
        completed_sessions(create_events_df(spark, *rows))
    )
    assert_rows(
        peaks_df, [(at("09:00"), 2, 2), (at("11:00"), 1, 1), (at("13:00"), 1, 0)]
    )


def test_inactivity_equal_to_gap_does_not_split_visit(spark):
    visits_df = visits(
        create_events_df(
            spark,
            view("10:00"),
            click("10:15"),
            click("10:15"),
            view("10:30:00.000001"),
        )
    )
    second_visit_time = at("10:30:00.000001")
    assert_rows(
        visits_df,
        [
            ("u", at("10:00"), at("10:15"), 900, 3),
            ("u", second_visit_time, second_visit_time, 0, 1),
        ],
    )


def test_payment_is_attributed_to_last_preceding_non_checkout_page(spark):
    pages_by_time = {
        "08:00": "/pay",
        "09:00": "/offer",
        "10:00": "/item",
        "10:30": "/basket",
        "11:00": "/pay",
    }
    attribution_df = attribute_payments_to_last_touch(
        create_events_df(
            spark,
            *map(view, pages_by_time, pages_by_time.values()),
            view("11:00", "/too-late")
        )
    )
    assert_rows(attribution_df, [(None, 1, None), ("/item", 1, 3600.0)])
