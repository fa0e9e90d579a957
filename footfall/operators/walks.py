"""Random walks on the navigation graph, computed by iteratively joining per-page values with weighted edges."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.files import materialize
from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import all_not_null
from footfall.functions.times import floor_div
from footfall.model import PAYMENT_PAGE
from footfall.operators.navigation import (
    compute_page_transitions,
    with_transition_shares,
)

# A high-degree page's edges are split into shards of roughly this size to avoid join skew.
LINKS_PER_SHARD = 10_000
_LINKS_PER_TASK = 4_000_000
_ITERATIONS_PER_CHECKPOINT = 10


def compute_page_rank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `importance` of every viewed page from `page_flows` output.

    The L1 error is at most `tolerance`. The walk always teleports from dangling pages (no outgoing edges).
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "Convergence needs a damping below 1 and a tolerance of at least 1e-12"
        )
    # View counts are a good initial estimate.
    pages = flows.groupBy(col("from_page").alias("page_url")).agg(
        F.sum("move_count").alias("value")
    )
    pages, flows = _assign_page_ids(pages, flows)
    edges = compute_page_transitions(flows).select(
        col("from_page").alias("source"),
        col("to_page").alias("target"),
        (col("move_share") * damping).alias("weight"),
    )
    with _Graph(pages, edges) as graph:
        ranks, value = graph.start, col("value")
        while True:
            stats = ranks.agg(
                count("*").alias("pages"),
                F.sum(value).alias("total"),
                sum_or_zero(when(col("degree") == 0, value)).alias("stranded"),
                (F.sum(F.abs(value - col("previous"))) / F.sum(value)).alias("change"),
            ).first()
            # Each iteration shrinks the error by the damping factor, so the last change bounds the remaining error.
            has_converged = (
                stats.change is not None
                and 2 * stats.change * damping / (1 - damping) <= tolerance
            )
            if not stats.pages or has_converged:
                return graph.with_urls(ranks).select(
                    "page_url", (value / stats.total).alias("importance")
                )
            # Rescale so each page's teleport mass is exactly 1. Iterations are then identical and need no global sum.
            teleport_mass = (
                (1 - damping) * stats.total + damping * stats.stranded
            ) / stats.pages
            ranks = graph.walk(
                ranks.withColumn("value", value / teleport_mass),
                _ITERATIONS_PER_CHECKPOINT,
                bonus=1.0,
            )


def reach_probability(
    flows: DataFrame, goal_page: str = PAYMENT_PAGE, moves: int = 10
) -> DataFrame:
    """Compute the probability that a random walk from each viewed page reaches `goal_page` within `moves` steps.

    The walk follows the observed transition and exit rates.
    """
    is_goal = col("from_page") == goal_page
    pages = flows.select(
        col("from_page").alias("page_url"), is_goal.cast("int").alias("value")
    ).distinct()
    # Probabilities propagate along reversed edges. Make the goal an absorbing state so that it stays at 1.
    absorbing_flows = flows.withColumn(
        "to_page", when(is_goal, goal_page).otherwise(col("to_page"))
    )
    pages, absorbing_flows = _assign_page_ids(pages, absorbing_flows)
    merged_flows = absorbing_flows.groupBy("from_page", "to_page").agg(
        F.sum("move_count").alias("move_count")
    )
    reversed_edges = (
        with_transition_shares(merged_flows)
        .where(all_not_null("to_page"))
        .select(
            col("to_page").alias("source"),
            col("from_page").alias("target"),
            col("move_share").alias("weight"),
        )
    )
    with _Graph(pages, reversed_edges) as graph:
        probabilities = graph.with_urls(graph.walk(graph.start, moves))
    return probabilities.select("page_url", col("value").alias("reach_probability"))


class _Graph:
    """A graph of pages (page, page_url, value) and edges (source, target, weight), partitioned for iterative joins.

    Inside a `with` block the partitioned edges stay cached, so each iteration shuffles only the values.

    Iterations operate on vectors of (page, value, degree, previous). Every page gets an extra zero-weight
    self-loop, which keeps pages without incoming edges in the vector and carries each page's degree and
    previous value into the next iteration.
    """

    def __init__(self, pages: DataFrame, edges: DataFrame):
        self._pages = pages
        edges = materialize(edges, "page-links")
        pages_with_degree = (
            pages.select("page", "value")
            .unionByName(
                edges.select(col("source").alias("page"), "target"),
                allowMissingColumns=True,
            )
            .groupBy("page")
            .agg(
                F.max("value").cast("double").alias("value"),
                count("target").alias("degree"),
            )
        )
        self.start = materialize(pages_with_degree, "page-values").withColumn(
            "previous", lit(None).cast("double")
        )

        degrees = self.start.select(col("page").alias("source"), "degree")
        hubs = materialize(degrees.where(_get_max_shard_index("degree") > 0), "hubs")
        shard = when(
            all_not_null("degree"),
            pmod(xxhash64("target"), _get_max_shard_index("degree") + 1),
        ).otherwise(0)
        sharded_edges = edges.join(hubs, "source", "left").select(
            "source", "target", "weight", shard.alias("shard")
        )
        self_loops = degrees.withColumns(
            {"target": col("source"), "weight": lit(0.0), "shard": lit(0)}
        )
        # Each task emits a partial sum per target page on every iteration, so fewer partitions shuffle less data.
        min_partitions = math.ceil(
            degrees.agg(sum_or_zero(col("degree") + 1)).first()[0] / _LINKS_PER_TASK
        )
        num_partitions = max(
            min_partitions, edges.sparkSession.sparkContext.defaultParallelism
        )
        self._links = sharded_edges.unionByName(
            self_loops, allowMissingColumns=True
        ).repartition(num_partitions, "source", "shard")

    def __enter__(self) -> _Graph:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._links.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

    def walk(self, vector: DataFrame, steps: int, bonus: float = 0.0) -> DataFrame:
        """Run `steps` iterations, setting each page's value to the weighted sum of its incoming values plus `bonus`."""
        shards = explode(sequence(lit(0), _get_max_shard_index("degree")))
        source_cols = (col("page").alias("source"), col("value"), shards.alias("shard"))
        target_page = col("target").alias("page")
        aggregates = (
            (F.sum(col("weight") * col("value")) + bonus).alias("value"),
            F.max("degree").alias("degree"),
            F.max(when(all_not_null("degree"), col("value"))).alias("previous"),
        )
        for step in range(1, steps + 1):
            # Use a shuffle hash join built on the values to avoid sorting the edges on every iteration.
            source_values = vector.select(*source_cols).hint("shuffle_hash")
            vector = (
                source_values.join(self._links, ["source", "shard"])
                .groupBy(target_page)
                .agg(*aggregates)
            )
            if step % _ITERATIONS_PER_CHECKPOINT == 0 or step == steps:
                vector = materialize(vector, "page-values")
        return vector

    def with_urls(self, vector: DataFrame) -> DataFrame:
        return vector.join(self._pages.select("page", "page_url"), "page")


def _assign_page_ids(pages: DataFrame, flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a numeric `page` id to `pages` and replace the much longer URLs in `flows` with those ids."""
    pages = materialize(pages, "pages")
    # Hashing assigns ids to the flows without a join. On a rare hash collision, retry with the next seed.
    seed = next(
        seed
        for seed in itertools.count()
        if _is_unique(pages, _number("page_url", seed))
    )
    endpoint_ids = {
        name: when(all_not_null(name), _number(name, seed))
        for name in ("from_page", "to_page")
    }
    return pages.withColumn("page", _number("page_url", seed)), flows.withColumns(
        endpoint_ids
    )


def _number(url: str, seed: int) -> Column:
    return xxhash64(lit(seed), url)


def _is_unique(df: DataFrame, value: Column) -> bool:
    return df.groupBy(value).count().where(col("count") > 1).isEmpty()


def _get_max_shard_index(degree_col: str) -> Column:
    return floor_div(col(degree_col), LINKS_PER_SHARD)
