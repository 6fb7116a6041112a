"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps compute a minimum per node with map-side aggregation, then join it back with a skew join that Spark splits
for high-degree nodes. No task has to hold a whole component. Each iteration is checkpointed to shared storage.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.skew import skew_join
from meterworks.session import briefly_checkpointed, checkpointed


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes_df(node, first_id)``: the minimum ``first_id`` reachable via ``edges_df(a, b)``."""
    roots_df = _contract_to_stars(edges_df).select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )
    members_df = roots_df.union(roots_df.select("root", "root").distinct()).join(
        nodes_df.select("node", "first_id"), "node"
    )
    min_ids_df = members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_df = checkpointed(
        skew_join(members_df, min_ids_df, ["root"]).select("node", "component_id")
    )
    return nodes_df.join(components_df, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Return ``(high, low)`` edges that connect each node directly to the minimum node of its component."""
    edges_df = edges_df.filter(F.col("a") != F.col("b"))
    edges_df = edges_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()
    with ExitStack() as checkpoint_stack:
        edges_df = checkpoint_stack.enter_context(briefly_checkpointed(edges_df))
        while not _has_converged(edges_df):
            with checkpoint_stack.pop_all():
                edges_df = checkpoint_stack.enter_context(
                    briefly_checkpointed(_small_star(_large_star(edges_df)))
                )
        return checkpointed(edges_df)


def _parents(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = skew_join(edges_df, _parents(edges_df, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew_join(edges_df, _parents(edges_df, "high"), ["high"])
    return joined_df.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star: each node is either a root or has a single edge, to a root."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("all")
    )
    return not degrees_df.filter((F.col("up") > 0) & (F.col("all") > 1)).count()


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in place, as a task-local union-find.

    ``roots`` maps each item to the minimum of its set. Emitting only ``(item, root)`` edges preserves the task's
    components with fewer edges than items.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
