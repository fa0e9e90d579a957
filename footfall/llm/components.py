"""Scalable connected components using hooking and graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from footfall.llm.scratch import ScratchSpace


def component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` of the edge list (`a`, `b`) to its `root`, the smallest node in its component.

    Each iteration hooks nodes onto their smallest neighbour and contracts the resulting trees into their roots.
    Every two iterations at least halve the number of nodes that still have edges. Only partial aggregates and
    plain joins are used, so there is no limit on node degree.
    """
    roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    edges = scratch.table(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root")), scratch
        )
        roots = relabel_nodes(roots, "root", parents).unionByName(parents)
        contracted = scratch.table(
            _normalize_edges(
                relabel_nodes(relabel_nodes(edges, "a", parents), "b", parents)
            ).distinct(),
            "edges",
        )
        scratch.release(edges)
        edges = contracted
    return roots


def relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(
        roots.toDF("old_label", "new_label"), col(column) == col("old_label"), "left"
    )
    return joined.withColumn(column, coalesce("new_label", column)).drop(
        "old_label", "new_label"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve every node of a forest to its root by pointer jumping, doubling the distance covered with each join."""
    parents = scratch.table(parents, "hooks")
    while True:
        pointers = parents.select("node", "root")
        grandparents = scratch.table(
            relabel_nodes(pointers.withColumn("parent", col("root")), "root", pointers),
            "hooks",
        )
        scratch.release(parents)
        parents = grandparents
        if parents.where("root != parent").isEmpty():
            return parents.select("node", "root")
