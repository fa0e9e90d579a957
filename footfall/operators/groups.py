"""Skew-resistant per-group operators that never shuffle a large group into a single task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from footfall.files import materialize
from footfall.functions.events import all_not_null

# A potentially skewed group is salted across this many tasks.
NUM_SALT_BUCKETS = 256
# Maximum row count for a group to be processed in a single task.
SMALL_GROUP = 10_000


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep_first: Collection[str] = (),
) -> DataFrame:
    """Return the latest row per key by `order`, nulls included. `keep_first` columns come from the earliest row."""
    value_cols = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(*latest_values(value_cols, order, keep_first))
        .select(*df.columns)
    )


def latest_values(
    columns: Sequence[str], order: Sequence[str], keep_first: Collection[str] = ()
) -> list[Column]:
    """Build the aggregate expressions used by `latest_per_key`."""
    # A single fixed-width order column lets Spark use hash aggregation instead of sort aggregation.
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    return [
        (min_by if name in keep_first else max_by)(name, sort_key).alias(name)
        for name in columns
    ]


def top_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= places)


def with_group_total(
    df: DataFrame, group_col: str, value: str, spread_by: str
) -> DataFrame:
    """Add `group_total`, the sum of `value` over the row's group. Rows with a null group key are dropped.

    Small groups are summed with a window in one shuffle. The few large groups are pre-aggregated and
    salted by `spread_by` to avoid skew.
    """
    df = df.where(all_not_null(group_col))
    group_totals = df.groupBy(group_col).agg(
        count("*").alias("_rows"), F.sum(value).alias("group_total")
    )
    large_groups = materialize(
        group_totals.where(col("_rows") > SMALL_GROUP), "large-groups"
    )
    return (
        df.join(large_groups, group_col, "left")
        .withColumn(
            "_salt",
            when(
                all_not_null("_rows"), pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS))
            ),
        )
        .repartition(group_col, "_salt")
        .withColumn(
            "group_total",
            coalesce(
                "group_total", F.sum(value).over(Window.partitionBy(group_col, "_salt"))
            ),
        )
        .drop("_rows", "_salt")
    )
