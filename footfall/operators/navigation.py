"""Page transition, attribution and dwell time metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    struct,
    try_divide,
    unix_micros,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import all_not_null, is_click, is_end, is_view
from footfall.functions.times import SECOND, elapsed, to_micros, shift
from footfall.model import CHECKOUT_PATH, PAYMENT_PAGE, VISIT_GAP
from footfall.operators.groups import with_group_total
from footfall.operators.timeline import (
    RunningAggregate,
    with_lead_rows,
    with_running_aggregates,
)

# Maximum lookback when attributing a payment to an earlier view.
ATTRIBUTION_WINDOW = timedelta(days=7)

_VIEW_ORDER = ("event_time", "page_url")


def _select_views(events: DataFrame) -> DataFrame:
    fields = ("user_id", *_VIEW_ORDER)
    return events.where(is_view() & all_not_null(*fields)).select(*fields)


def page_flows(events: DataFrame, max_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Count distinct views by `from_page` (the page viewed) and `to_page` (the user's next view).

    `to_page` is null for exits, where no view followed within `max_gap`. The result is materialized
    because it is much smaller than the input and is always reused.
    """
    to_page = when(
        col("next_1.event_time") <= shift("event_time", max_gap), col("next_1.page_url")
    )
    flows = (
        with_lead_rows(
            _select_views(events).distinct(), "user_id", _VIEW_ORDER, max_gap
        )
        .groupBy(col("page_url").alias("from_page"), to_page.alias("to_page"))
        .agg(count("*").alias("move_count"))
    )
    return materialize(flows, "page-flows")


def with_transition_shares(flows: DataFrame) -> DataFrame:
    """Add `move_share`, each flow's fraction of the total `move_count` for its `from_page` in `flows`."""
    with_totals = with_group_total(
        flows, "from_page", "move_count", spread_by="to_page"
    )
    return with_totals.withColumn(
        "move_share", col("move_count") / col("group_total")
    ).drop("group_total")


def compute_page_transitions(flows: DataFrame) -> DataFrame:
    """Return page-to-page transitions, excluding exits, with their share of the source page's transitions."""
    return with_transition_shares(flows.where(all_not_null("to_page")))


def get_top_paths(
    events: DataFrame, places: int = 100, max_gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return the `places` most frequent three-view paths, breaking ties by ascending URL.

    Consecutive views must be at most `max_gap` apart.
    """
    page_cols = {
        "first_page": "page_url",
        "second_page": "next_1.page_url",
        "third_page": "next_2.page_url",
    }
    second_time = col("next_1.event_time")
    third_time = col("next_2.event_time")
    return (
        with_lead_rows(
            _select_views(events).distinct(),
            "user_id",
            _VIEW_ORDER,
            2 * max_gap,
            steps=2,
        )
        .where(
            (second_time <= shift("event_time", max_gap))
            & (third_time <= shift(second_time, max_gap))
        )
        .select(*page_cols.values())
        .toDF(*page_cols)
        .groupBy(*page_cols)
        .agg(count("*").alias("path_count"))
        .orderBy(desc("path_count"), *page_cols)
        .limit(places)
    )


def attribute_payments_to_last_touch(
    events: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each distinct payment view to the user's most recent prior view of a non-checkout page.

    Ties are broken by descending URL. Payments with no such view within `lookback` are counted under a null page.
    """
    page = col("page_url")
    is_touchpoint = ~page.isin(*CHECKOUT_PATH) & ~page.startswith(f"{PAYMENT_PAGE}/")
    last_touch = {
        "touch": RunningAggregate(
            F.max, when(is_touchpoint, struct("event_time", "page_url"))
        )
    }
    views = _select_views(events.where(is_touchpoint | (page == PAYMENT_PAGE)))
    return (
        with_running_aggregates(
            views.distinct(), ["user_id"], "event_time", last_touch, carry_from=views
        )
        .where(page == PAYMENT_PAGE)
        .withColumn(
            "touch",
            when(
                col("event_time") <= shift("touch.event_time", lookback), col("touch")
            ),
        )
        .groupBy(col("touch.page_url").alias("source_page"))
        .agg(
            count("*").alias("payment_count"),
            avg(elapsed("touch.event_time", "event_time")).alias(
                "mean_seconds_to_payment"
            ),
        )
    )


def engagement(events: DataFrame, max_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute views, clicks and mean dwell time for each viewed page.

    Dwell time runs until the user's next view or session end. It is measured only if that event is strictly
    later and occurs within `max_gap`.
    """
    join_keys = ["user_id", "event_time"]
    event_times = (
        events.where((is_view() | is_end()) & all_not_null(*join_keys))
        .select(*join_keys)
        .distinct()
    )
    dwell_times = (
        with_lead_rows(event_times, "user_id", ["event_time"], max_gap)
        .select(
            *join_keys,
            (unix_micros("next_1.event_time") - unix_micros("event_time")).alias(
                "dwell"
            ),
        )
        .where(col("dwell") <= to_micros(max_gap))
    )
    timed_views = (
        _select_views(events)
        .groupBy(*join_keys, "page_url")
        .agg(count("*").alias("timed"))
        .join(dwell_times, join_keys)
        .select("page_url", "timed", (col("dwell") / to_micros(SECOND)).alias("dwell"))
    )
    interactions = events.where(
        (is_view() | is_click()) & all_not_null("event_time")
    ).select("page_url", "event_type")
    view_count = count_if(is_view())
    click_count = count_if(is_click())
    return (
        interactions.unionByName(timed_views, allowMissingColumns=True)
        .where(all_not_null("page_url"))
        .groupBy("page_url")
        .agg(
            view_count.alias("view_count"),
            click_count.alias("click_count"),
            try_divide(click_count, view_count).alias("clicks_per_view"),
            sum_or_zero("timed").alias("timed_views"),
            (F.sum(col("dwell") * col("timed")) / F.sum("timed")).alias(
                "mean_dwell_seconds"
            ),
        )
        .where(col("view_count") > 0)
    )
