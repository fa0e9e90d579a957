"""Time-sliced operators match plain per-key windows and distribute a skewed key across all tasks."""

import re
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

from footfall.functions.times import DAY, MINUTE, SECOND, shift
from footfall.operators.timeline import (
    SLICE_SECONDS_CONF,
    RunningAggregate,
    compute_slice_width,
    with_lead_rows,
    with_range_window_columns,
    with_lag_and_lead,
    with_running_aggregates,
)
from footfall.plans import navigation, sessions
from footfall.session import settings
from tests.support import (
    assert_rows,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_shuffle_exchanges,
)

EPOCH = at("00:00", "1970-01-01")
SCHEMA = "key string, time timestamp, rank int"

instants = st.integers(-40, 40).map(lambda seconds: EPOCH + seconds * SECOND)
timelines = st.sets(
    st.tuples(st.sampled_from("ab"), instants, st.integers(0, 3)), min_size=25
).map(sorted)
widths = st.sampled_from(["1", "7", "30"])


@given(timelines, widths)
def test_lag_and_lead_cross_slice_boundaries(spark, rows, width):
    def get_values_if_same_key(row, other):
        return other[1:] if other and other[0] == row[0] else (None, None)

    triples = zip([None, *rows], rows, [*rows[1:], None])
    expected = [
        (*row, *get_values_if_same_key(row, lag), *get_values_if_same_key(row, lead))
        for lag, row, lead in triples
    ]
    with settings(spark, {SLICE_SECONDS_CONF: width}):
        assert_rows(
            with_lag_and_lead(create_df(spark, rows, SCHEMA), "key", "time", "rank"),
            expected,
        )


@given(timelines, widths)
def test_running_aggregates_cross_slice_boundaries(spark, rows, width):
    expected = [
        (*row, sum(other[0] == row[0] and other < row for other in rows) or None)
        for row in rows
    ]
    aggregates = {"earlier": RunningAggregate(F.sum, lit(1))}
    with settings(spark, {SLICE_SECONDS_CONF: width}):
        result_df = with_running_aggregates(
            create_df(spark, rows, SCHEMA),
            ["key"],
            "time",
            aggregates,
            tie_rank=col("rank"),
        )
    assert_rows(result_df.drop("time_slice"), expected)


@given(timelines, st.sampled_from([1, 8, 40]), st.sampled_from([1, 2, 3]))
def test_lead_rows_cross_second_and_slice_boundaries(spark, rows, time_divisor, steps):
    rows = [
        (key, EPOCH + (time - EPOCH) / time_divisor, rank) for key, time, rank in rows
    ]

    def get_expected_lead(index, step):
        row = rows[index]
        candidates = rows[index + step : index + step + 1]
        return next(
            (
                other[1:]
                for other in candidates
                if other[0] == row[0] and other[1] <= row[1] + SECOND
            ),
            (None, None),
        )

    result_df = with_lead_rows(
        create_df(spark, rows, SCHEMA), "key", ["time", "rank"], SECOND, steps
    )
    lead_cols = (col(f"next_{step + 1}") for step in range(steps))
    in_range_cols = (
        when(lead["time"] <= shift("time", SECOND), lead[name])
        for lead in lead_cols
        for name in ("time", "rank")
    )
    expected = [
        sum((get_expected_lead(index, step + 1) for step in range(steps)), row)
        for index, row in enumerate(rows)
    ]
    assert_rows(result_df.select("key", "time", "rank", *in_range_cols), expected)


def test_lead_rows_do_not_shuffle_duplicate_columns(spark):
    df = create_df(spark, [("a", EPOCH, 0), ("a", EPOCH, 1)], SCHEMA)
    shuffles = get_shuffle_exchanges(
        with_lead_rows(df, "key", ["time", "rank"], SECOND)
    )
    extra_cols = [
        set(re.findall(r"(\w+)#", shuffle)) - set(df.columns) for shuffle in shuffles
    ]
    assert extra_cols == [set(), {"next_1", "inner_second", "time_slice"}]


@given(timelines, st.sampled_from([-9, -1, 1, 9]))
def test_range_window_includes_rows_from_adjacent_slices(spark, rows, range_seconds):
    low, high = sorted((0, range_seconds))

    def is_in_range(row, other):
        return row[0] == other[0] and low <= (other[1] - row[1]) / SECOND <= high

    def build_count_columns(key):
        return {
            "near": count("*").over(
                key.orderBy(unix_seconds("time")).rangeBetween(low, high)
            )
        }

    result_df = with_range_window_columns(
        create_df(spark, rows, SCHEMA),
        ["key"],
        "time",
        range_seconds * SECOND,
        build_count_columns,
    )
    assert_rows(
        result_df,
        [(*row, sum(is_in_range(row, other) for other in rows)) for row in rows],
    )


@pytest.mark.parametrize("width", ["1", "86400"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            sessions.session_marker_audit, sessions.MARKER_OUTCOMES_SQL, id="markers"
        ),
        pytest.param(
            sessions.checkout_funnel, sessions.CHECKOUT_FUNNEL_SQL, id="funnel"
        ),
        pytest.param(
            navigation.page_engagement, navigation.PAGE_ENGAGEMENT_SQL, id="engagement"
        ),
    ],
)
def test_results_are_independent_of_slice_width(spark, odd_data, job, sql, width):
    with settings(spark, {SLICE_SECONDS_CONF: width}):
        assert_rows(job(spark, odd_data), collect_sorted_rows(run_sql(odd_data, sql)))


@pytest.mark.parametrize(
    ("partitions", "seconds"), [("8", 900), ("200", 432), ("20000", 4), ("500000", 1)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert compute_slice_width(spark.range(1), DAY) == timedelta(seconds=seconds)


def _build_next_time_columns(key):
    return {"next": F.lead("time").over(key.orderBy("time"))}


OPERATORS = {
    "neighbours": lambda df: with_lag_and_lead(df, "key", "time", "id"),
    "running": lambda df: with_running_aggregates(
        df, ["key"], "time", {"total": RunningAggregate(F.sum, col("id"))}
    ),
    "nearby": lambda df: with_range_window_columns(
        df, ["key"], "time", 15 * MINUTE, _build_next_time_columns
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_skewed_key_is_distributed_evenly_across_tasks(spark, operator):
    row_count = 80_000
    slice_count = 80_000 * 30 // 900
    df = spark.range(row_count).select(
        "id",
        when(col("id") >= 0, "guest").alias("key"),
        timestamp_seconds(col("id") * 30).alias("time"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = (
            operator(df).withColumn("task", spark_partition_id()).toArrow()["task"]
        )
    # In addition to its share of the rows, one task may receive the two boundary rows of each slice.
    assert (
        partition_ids.to_pandas().value_counts().max()
        < 1.2 * row_count / 8 + 2 * slice_count
    )


def test_ten_minute_burst_from_one_user_is_distributed_across_tasks(spark):
    row_count, burst_seconds = 120_000, 600
    df = spark.range(row_count).select(
        when(col("id") >= 0, "robot").alias("key"),
        timestamp_millis(3_600_000 + col("id") * 5).alias("time"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            with_lead_rows(df, "key", ["time"], 15 * MINUTE)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert result["next_1"].null_count == 1
    assert (
        result["task"].to_pandas().value_counts().max()
        < 1.4 * row_count / 8 + 2 * burst_seconds
    )
