"""Windowed counts and rankings over a table of events."""

from collections import defaultdict
from datetime import timedelta

import pytest

from footfall.functions.times import MINUTE
from footfall.operators.audience import active_users, exact_active_users
from footfall.operators.traffic import (
    get_daily_top_pages,
    page_view_counts,
    detect_spikes,
)
from footfall.sources.exports import ExportReader
from tests.support import (
    assert_rows,
    at,
    click,
    create_events_df,
    read_export_rows,
    view,
)

ROWS = [
    view("10:00", user="u1"),
    click("10:00:30", "/b", "u3"),
    view("10:00:59.999999", user="u1"),
    view("10:01", user="u2"),
    view("10:01", None, None),
    (None, "u4", "/a", "page_view"),
]


def test_minute_window_includes_start_and_excludes_end(spark):
    first_window = (at("10:00"), at("10:01"))
    second_window = (at("10:01"), at("10:02"))
    assert_rows(
        page_view_counts(create_events_df(spark, *ROWS)),
        [
            (*first_window, "/a", 2),
            (*second_window, "/a", 1),
            (*second_window, None, 1),
        ],
    )


@pytest.mark.parametrize("count", [active_users, exact_active_users])
def test_event_of_any_type_counts_in_five_sliding_windows(spark, count):
    starts = [at("09:56") + minutes * MINUTE for minutes in range(6)]
    expected = [
        (start, start + 5 * MINUTE, user_count)
        for start, user_count in zip(starts, [2, 3, 3, 3, 3, 1])
    ]
    assert_rows(count(create_events_df(spark, *ROWS)), expected)


@pytest.mark.parametrize("count", [active_users, exact_active_users])
def test_windows_with_only_null_users_have_zero_active_users(spark, count):
    assert_rows(
        count(create_events_df(spark, view("10:00", user=None))).select(
            "active_user_count"
        ),
        [(0,)] * 5,
    )


@pytest.mark.parametrize(
    ("size_seconds", "slide_seconds"), [(60, 60), (420, 120), (2000, 10)]
)
def test_exact_active_users_match_brute_force_for_any_window(
    spark, odd_data, size_seconds, slide_seconds
):
    size = timedelta(seconds=size_seconds)
    slide = timedelta(seconds=slide_seconds)
    users_by_window = defaultdict(set)
    for time, user, *_ in read_export_rows(odd_data, "lake_events"):
        start = time and time - (time - at("00:00", "1970-01-01")) % slide
        while time and start + size > time:
            users_by_window[start].add(user)
            start -= slide
    expected = [
        (start, start + size, len(users - {None}))
        for start, users in users_by_window.items()
    ]
    assert_rows(
        exact_active_users(ExportReader(spark, odd_data).lake(), size, slide), expected
    )


def test_spike_baseline_is_exactly_the_preceding_hour(spark):
    rows = [view("08:59:59")] * 2 + [view("09:00")] * 36 + [view("10:00")] * 3
    rows += [view("09:00", "/b")] * 37 + [view("10:00", "/b")] * 3
    spikes_df = detect_spikes(page_view_counts(create_events_df(spark, *rows)))
    assert_rows(
        spikes_df,
        [
            ("/a", at("09:00"), 36, 2 / 60),
            ("/a", at("10:00"), 3, 0.6),
            ("/b", at("09:00"), 37, 0.0),
        ],
    )


def test_top_page_reports_previous_day_views_even_if_previously_unranked(spark):
    previous_day_rows = [
        (at("23:59", "2023-12-31"), "u", page, "page_view")
        for page in ("/b", "/b", "/a")
    ]
    ranked_df = get_daily_top_pages(
        create_events_df(
            spark, *previous_day_rows, view("00:00", "/b"), view("00:00", "/a")
        ),
        places=1,
    )
    assert_rows(
        ranked_df.drop("activity_date"), [(1, "/b", 2, 2 / 3, 0), (1, "/a", 1, 0.5, 1)]
    )
