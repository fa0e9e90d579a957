"""Curriculum-based data mixing, with source weights that change during training.

Training time runs from 0 to 1. A source's schedule gives its weight at evenly spaced times, with linear interpolation
in between. The schedule's integral determines the source's total word count, and its cumulative integral the words
required by each point in time. A source's documents are put in a seeded random order, and each is scheduled at the
time when cumulative demand reaches its midpoint. Sorting by that position interleaves the sources as scheduled.

Only the DataFrame API is used, and neither a source's documents nor the sources are collected into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    PassthroughColumns,
    null_safe_left_join,
    text_or_empty,
    word_count,
)
from footfall.llm.scratch import materialize

BUDGET = 1.5
MAX_EPOCHS = 2

# Each source's ordering is split into 2 ** 12 buckets so that word counts can be summed in parallel.
_BUCKET_BITS = 12


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, `positions` and `taken`, and its source's `source_size` and `target`.

    `schedules` has one row per `source` with an array of non-negative `weights`. A total of `budget` times the corpus
    word count is allocated to sources by mean weight. Each source is capped at `max_epochs` times its size, and the
    excess is redistributed. `positions` are the training times at which the document is sampled, and `taken` is the
    total words it contributes. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as its own source. Documents with no words, and sources with no schedule or zero weight,
    are never sampled. Null IDs and duplicate rows are treated as ordinary documents. Other columns pass through unless
    an output column has the same name. The result depends on IDs, texts and `seed`, but not on partitioning.
    """
    passthrough = PassthroughColumns(docs)
    plan_df = _build_plan(passthrough, schedules, budget, max_epochs, seed)
    return passthrough.restored(
        plan_df, "size", "source_size", "target", "taken", "positions"
    )


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the training stream for `plan_mix`: one row per use of a document, sorted by an added `position`."""
    passthrough = PassthroughColumns(docs)
    samples_df = _build_plan(
        passthrough, schedules, budget, max_epochs, seed
    ).withColumn("position", explode("positions"))
    return passthrough.restored(samples_df.orderBy("position", "draw"), "position")


def assign_schedules_round_robin(
    docs: DataFrame, weight_schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `weight_schedules` round-robin to the sources, ordered by code point with nulls last."""
    order = col("source").asc_nulls_last()
    sources_df = docs.select("source").distinct().repartitionByRange(order)
    partitioned_df = materialize(
        sources_df.withColumn("range", spark_partition_id()), "sources"
    )
    partition_sizes = dict(partitioned_df.groupBy("range").count().collect())
    offsets, total = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(total % len(weight_schedules))
        total += partition_sizes.get(partition_id, 0)
    rank = (
        lit(offsets)[col("range")]
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in weight_schedules)
    )
    return partitioned_df.select(
        "source", schedule_array[rank % len(weight_schedules)].alias("weights")
    )


def _build_plan(
    passthrough: PassthroughColumns,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1"
        )
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    bucket_id = shiftright(sort_key, 64 - _BUCKET_BITS)
    # The bucket key is never null, so the window and the join below can share one shuffle of the documents.
    bucket_key = concat_ws("/", bucket_id, "source")
    df = passthrough.alongside(
        source=col("source"),
        size=word_count(text_or_empty()),
        draw=sort_key,
        place=bucket_id,
        stretch=bucket_key,
    )
    buckets_df = df.groupBy("source", "place", "stretch").agg(
        F.sum("size").alias("size")
    )
    buckets_df = materialize(
        buckets_df.withColumn("start", _words_before("source", "place")), "stretches"
    )
    sizes_df = buckets_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = _with_targets(
        materialize(
            null_safe_left_join(sizes_df, _integrate_schedules(schedules), "source"),
            "demand",
        ),
        budget,
        max_epochs,
    )

    df = df.withColumn("middle", _words_before("stretch", "draw") + col("size") / 2)
    df = df.join(
        null_safe_left_join(buckets_df, sources_df, "source").drop(
            "source", "place", "size"
        ),
        "stretch",
        "left",
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("start") + col("middle"),
    )
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints,
        lambda offset: _time_at_demand(offset / col("target") * col("weight")),
    )
    return df.withColumns(
        {"positions": positions, "taken": size(sampled_midpoints) * col("size")}
    )


def _words_before(partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each source's `weights`, and add their cumulative integral `demand` and total integral `weight`."""
    raw_weights = first(col("weights").cast("array<double>"))
    weights = col("weights")
    is_valid = forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    ) & (size(raw_weights) > 0)
    validated_weights = when(is_valid & (count("*") == 1), raw_weights).otherwise(
        raise_error(
            "A source needs one schedule, of finite weights that are not negative"
        )
    )
    n_segments = size(weights) - 1
    cumulative_demand = aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / (2 * n_segments)
        ),
    )
    return (
        schedules.groupBy("source")
        .agg(validated_weights.alias("weights"))
        .withColumn(
            "weights",
            when(size(weights) == 1, concat(weights, weights)).otherwise(weights),
        )
        .withColumn("demand", cumulative_demand)
        .withColumn("weight", element_at("demand", -1))
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by raising the words per unit of weight until the budget is spent or every source is capped."""
    weight = coalesce("weight", lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate > max_words
        agg_exprs = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources_df.agg(*agg_exprs).first()
        next_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources_df.withColumn("target", least(weight * rate, max_words))
        rate = next_rate


def _time_at_demand(demand: Column) -> Column:
    """Invert the cumulative integral of the row's schedule, which is piecewise quadratic."""
    weights = col("weights")
    cumulative_demand = col("demand")
    n_segments = size("weights") - 1
    segment = size(
        F.filter(
            F.slice(cumulative_demand, 2, n_segments - 1),
            lambda end_demand: end_demand < demand,
        )
    )
    area = (demand - cumulative_demand[segment]) * n_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    fraction = try_divide(
        2 * area,
        start_weight
        + sqrt(greatest(start_weight * start_weight + 2 * slope * area, lit(0.0))),
    )
    return (segment + coalesce(fraction, lit(0.0))) / n_segments
