"""Skew-resistant window functions over each key's timeline.

A window partitioned by user sorts all of a user's rows in one task, and a hot key such as the shared guest
id or a bot can account for a third of the table. These operators split each timeline into time slices,
process the slices independently, and then combine the results. A window partition holds at most one slice
of a key, or two rows per slice, a count that depends on the time range rather than the traffic volume.

Slices get narrower as `spark.sql.shuffle.partitions` grows, so a hot key is distributed across a cluster of
any size. `spark.footfall.sliceSeconds` overrides the slice width, which never affects the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from footfall.functions.events import all_not_null
from footfall.functions.times import SECOND, bucket, shift

SLICE_SECONDS_CONF = "spark.footfall.sliceSeconds"
_MAX_SLICE_WIDTH = timedelta(minutes=15)
# Time spans that are divided into one slice per task. Lag and lead have no per-slice overhead.
# Running aggregates add an extra row per slice, so they use coarser slices.
_FINE_SPAN = timedelta(days=1)
_COARSE_SPAN = timedelta(weeks=4)
# Width of an overlapping slice as a multiple of its overlap with the adjacent slice.
_SLICE_WIDTH_MULTIPLIER = 8
_NUM_TIE_RANKS = 4


class RunningAggregate(NamedTuple):
    """An aggregate whose function can also merge its own partial results, such as `F.sum` or `F.max`."""

    combine: Callable[[str], Column]
    value: Column


def compute_slice_width(
    df: DataFrame, span: timedelta, max_width: timedelta = _MAX_SLICE_WIDTH
) -> timedelta:
    """Return a width in whole seconds that splits `span` into at least one slice per shuffle partition."""
    conf = df.sparkSession.conf
    default_width = min(span / int(conf.get("spark.sql.shuffle.partitions")), max_width)
    return (
        max(int(conf.get(SLICE_SECONDS_CONF, None) or default_width // SECOND), 1)
        * SECOND
    )


def with_lag_and_lead(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Add `previous_<name>` and `next_<name>` for `time_col` and `tiebreak_col` from the key's adjacent rows.

    Rows must be unique on (`key`, `time_col`, `tiebreak_col`), and none of these may be null.
    """
    slice_window = Window.partitionBy(key, "time_slice").orderBy(time_col, tiebreak_col)
    lag_lead_cols = {
        f"{prefix}_{name}": offset_fn(name).over(slice_window)
        for prefix, offset_fn in (("previous", lag), ("next", lead))
        for name in (time_col, tiebreak_col)
    }
    # Null the slice id on each slice's first and last row so that these boundary rows share a window partition.
    interior_slice = when(
        all_not_null(f"previous_{time_col}", f"next_{time_col}"), col("time_slice")
    )
    return (
        df.withColumn(
            "time_slice", bucket(time_col, compute_slice_width(df, _FINE_SPAN))
        )
        .withColumns(lag_lead_cols)
        .withColumn("time_slice", interior_slice)
        .withColumns(
            {name: coalesce(name, fallback) for name, fallback in lag_lead_cols.items()}
        )
        .drop("time_slice")
    )


def with_lead_rows(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    lookahead: timedelta,
    steps: int = 1,
) -> DataFrame:
    """Add the key's following rows as `next_1` to `next_<steps>`, each a struct of `order_cols`.

    Each key's rows must be unique on `order_cols`, the first of which is the timestamp. Rows beyond `lookahead`
    may be returned as null. Leads are first computed within each second, and only its first and last `steps`
    rows are windowed across seconds. This distributes even a burst of a few minutes across all tasks.
    """
    time_col, second = order_cols[0], col("second")

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"next_{n}": lead(struct(*order_cols), n).over(window.orderBy(*order_cols))
            for n in range(1, steps + 1)
        }

    def fill_missing_leads(boundary_window: WindowSpec) -> dict[str, Column]:
        return {
            name: coalesce(name, fallback)
            for name, fallback in build_lead_columns(boundary_window).items()
        }

    per_second_window = Window.partitionBy(key, second)
    lag_time, lead_time = (
        offset_fn(time_col, steps).over(per_second_window.orderBy(*order_cols))
        for offset_fn in (lag, lead)
    )
    # Repartition first: the window's own shuffle would include its inputs, duplicating every column in `order_cols`.
    repartitioned_df = df.repartition(key, bucket(time_col, SECOND))
    leads_df = repartitioned_df.withColumn(
        "second", bucket(time_col, SECOND)
    ).withColumns(
        {
            **build_lead_columns(per_second_window),
            "inner_second": when(lag_time.isNotNull() & lead_time.isNotNull(), second),
        }
    )
    return with_range_window_columns(
        leads_df, [key, "inner_second"], time_col, lookahead, fill_missing_leads
    ).drop("second", "inner_second")


def with_range_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_offset: timedelta,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look at most `max_offset` ahead in time, or back if it is negative.

    `build_columns` receives a partitioned window spec and adds the ordering and frame. Rows within `max_offset`
    of a slice are replicated into it from the adjacent slice, so one shuffle is enough. Rows beyond that may or
    may not be visible. Slices are wider than `max_offset`, so keys should have a bounded number of rows per second.
    """
    width = _SLICE_WIDTH_MULTIPLIER * abs(max_offset)
    primary_slice = bucket(time_col, width)
    return (
        df.withColumn(
            "time_slice",
            explode(
                sequence(primary_slice, bucket(shift(time_col, -max_offset), width))
            ),
        )
        .repartition(*keys, "time_slice")
        .withColumns(build_columns(Window.partitionBy(*keys, "time_slice")))
        .where(col("time_slice") == primary_slice)
        .drop("time_slice")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    tie_rank: Column | int = 0,
    width: timedelta | None = None,
    carry_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the key's strictly preceding rows.

    `time_col` must be non-null. `tie_rank`, from 0 to 3, orders rows with the same timestamp. The result also has
    a `time_slice` column and is partitioned by `keys` and `time_slice`, so further per-slice work needs no shuffle.

    Per-slice aggregates require a second pass, which reads `carry_from` if given. It must yield the same slices
    and aggregates as `df` but can be cheaper to compute, such as the input before deduplication for a maximum.
    """
    input_cols = {name: agg.value for name, agg in aggregates.items()}
    input_cols["time_slice"] = bucket(
        time_col, width or compute_slice_width(df, _COARSE_SPAN)
    )
    sliced_df = df.withColumns(
        {**input_cols, "_position": unix_micros(time_col) * _NUM_TIE_RANKS + tie_rank}
    )
    agg_exprs = {name: agg.combine(name) for name, agg in aggregates.items()}

    # Prepend a sentinel row to each slice to carry over the aggregates of all preceding slices.
    sentinel_position = -(2**62)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("time_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        (df if carry_from is None else carry_from)
        .withColumns(input_cols)
        .groupBy(*keys, "time_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_slices) for name, expr in agg_exprs.items()}
        )
        .dropna("all", subset=list(aggregates))
        .withColumn("_position", lit(sentinel_position))
    )
    slice_window = Window.partitionBy(*keys, "time_slice").orderBy("_position")
    preceding_rows = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        sliced_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
        )
        .where(col("_position") != sentinel_position)
        .drop("_position")
    )
