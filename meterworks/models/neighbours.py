"""Approximate nearest-neighbour search over load shapes, using a random-projection forest refined by NN-descent.

Each tree sorts the shapes by which side of each random hyperplane they fall on, and splits that order into fixed-size
cells that are searched by brute force. Neighbours that never share a cell usually have a neighbour in common,
so the neighbours of each shape are then compared pairwise until few neighbour lists still improve. The cost per shape
does not grow with the number of meters, and duplicate shapes are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY
from meterworks.models.profiles import compute_load_shapes
from meterworks.operators.ordering import with_positions
from meterworks.operators.skew import skew_join
from meterworks.schemas import METER_ID
from meterworks.session import IterationCheckpointer, checkpointed

BLOCK_SIZE = 1_024

_TREE_DEPTH = 48
_MATCHES = "query_id BIGINT, neighbour_id BIGINT, distance DOUBLE"


def _brute_force_knn(
    ids: np.ndarray, shapes: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each shape's ``k`` nearest neighbours in ``shapes``, including itself, as the columns of ``_MATCHES``."""
    k = min(k, len(ids))
    top_k = np.argpartition(
        (shapes**2).sum(axis=1) - 2 * shapes @ shapes.T, k - 1, axis=1
    )[:, :k]
    return (
        np.repeat(ids, k),
        ids[top_k].ravel(),
        np.linalg.norm(shapes[top_k] - shapes[:, None], axis=2).ravel(),
    )


def _search_within_groups(groups: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Run a brute-force k-NN search within each group. Groups must be of bounded size."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.groupby(
                batch["ids"].map(len).cumsum() // (16 * BLOCK_SIZE)
            ):
                pairs = zip(chunk["ids"], chunk["values"])
                matches = [
                    _brute_force_knn(ids, values.reshape(len(ids), -1), k)
                    for ids, values in pairs
                ]
                columns = map(np.concatenate, zip(*matches))
                yield pd.DataFrame(
                    dict(zip(("query_id", "neighbour_id", "distance"), columns))
                )

    members = groups.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(METER_ID, "shape"))).alias("members")
    )
    packed = members.select(
        F.col("members")[METER_ID].alias("ids"),
        F.flatten("members.shape").alias("values"),
    )
    return packed.mapInPandas(search, _MATCHES)


def _best(
    matches: DataFrame, key: str, k: int, other: str = "neighbour_id"
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", other))
    return matches.withColumn("place", rank).where(F.col("place") <= k)


def _select_nearest_neighbours(matches: DataFrame, k: int) -> DataFrame:
    pairs = matches.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    return _best(pairs, "query_id", k).drop("place")


def _projection_tree_paths(n_trees: int, seed: int) -> Column:
    """Encode the shape's path in each tree as an integer: one bit per hyperplane, with the root's most significant."""
    planes = np.random.default_rng(seed).normal(
        size=(HOURS_PER_DAY, n_trees * _TREE_DEPTH)
    )

    def encode_paths(shapes: pd.Series) -> pd.Series:
        sides = (np.stack(shapes) @ planes > 0).reshape(-1, n_trees, _TREE_DEPTH)
        return pd.Series(list(sides @ (1 << np.arange(_TREE_DEPTH)[::-1])))

    return F.pandas_udf(encode_paths, "ARRAY<BIGINT>")("shape")


def _refine_neighbours(nearest: DataFrame, shapes: DataFrame, k: int) -> DataFrame:
    """Run one NN-descent iteration: compare each shape's neighbours and nearest reverse neighbours pairwise."""
    forward = nearest.select(
        F.col("query_id").alias("hub"), F.col("neighbour_id").alias(METER_ID)
    )
    reverse = _best(nearest, "neighbour_id", k, other="query_id").select(
        "neighbour_id", "query_id"
    )
    neighbourhoods = skew_join(forward.union(reverse).distinct(), shapes, [METER_ID])
    return _select_nearest_neighbours(
        nearest.union(_search_within_groups(neighbourhoods, ["hub"], k // 2)), k
    )


def find_similar_meters(
    readings: DataFrame,
    n_neighbours: int = 5,
    n_trees: int = 8,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return the ``n_neighbours`` other meters nearest to each meter by load shape, ranked by exact distance.

    The search is approximate: most results are true nearest neighbours, and the rest are close. Refinement stops
    once the fraction of neighbours replaced in an iteration is at most ``tolerance``.
    """
    k = n_neighbours + 1
    n_candidates = 3 * (n_neighbours + 1)
    shapes = checkpointed(compute_load_shapes(readings))
    # Ties are broken by lowest id, so only the first k duplicates of a shape can be selected as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("shape").orderBy(METER_ID))
    eligible = shapes.withColumn("copy_no", duplicate_rank).where(F.col("copy_no") <= k)
    shape_groups = checkpointed(
        eligible.groupBy("shape").agg(
            F.min(METER_ID).alias(METER_ID), F.collect_list(METER_ID).alias("copies")
        )
    )
    unique_shapes = shape_groups.select(METER_ID, "shape")

    paths = checkpointed(
        unique_shapes.select(
            METER_ID,
            F.posexplode(_projection_tree_paths(n_trees, seed)).alias("tree", "path"),
        )
    )
    cells = with_positions(paths, ["tree"], ["path", METER_ID]).withColumn(
        "cell", F.expr(f"n_before DIV {BLOCK_SIZE}")
    )
    checkpointer = IterationCheckpointer(n_kept=2)
    cell_matches = _search_within_groups(
        cells.join(unique_shapes, METER_ID), ["tree", "cell"], n_candidates
    )
    nearest = checkpointer.checkpointed(
        _select_nearest_neighbours(cell_matches, n_candidates)
    )
    convergence_threshold = tolerance * k * unique_shapes.count()
    while True:
        previous = nearest
        nearest = checkpointer.checkpointed(
            _refine_neighbours(nearest, unique_shapes, n_candidates)
        )
        top_k = _best(nearest, "query_id", k).drop("place")
        if (
            top_k.join(previous, ["query_id", "neighbour_id"], "left_anti").count()
            <= convergence_threshold
        ):
            break

    members = shape_groups.select(F.col(METER_ID).alias("neighbour_id"), "copies")
    matches = (
        skew_join(top_k, members, ["neighbour_id"])
        .withColumn("neighbour_id", F.explode("copies"))
        .drop("copies")
    )
    query_ids = skew_join(
        shapes, unique_shapes.withColumnRenamed(METER_ID, "query_id"), ["shape"]
    ).select(METER_ID, "query_id")
    neighbours = skew_join(query_ids, matches, ["query_id"]).where(
        F.col(METER_ID) != F.col("neighbour_id")
    )
    return _best(neighbours, METER_ID, n_neighbours).select(
        METER_ID, "place", "neighbour_id", "distance"
    )
