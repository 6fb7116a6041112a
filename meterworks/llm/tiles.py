"""All-pairs comparison within each hash bucket, in tasks of bounded size.

A bucket with more than ``block_rows`` members is hash-partitioned into blocks, and each pair of blocks becomes a
tile. Every pair of members is compared in exactly one tile, so skewed buckets are distributed without missing pairs.
Pairs are never materialized as rows: each task compares them in arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.session import checkpointed

_TILE_KEY = ["bucket", "tile"]

# Tile sides. Members of a single-block tile are all WITHIN; otherwise LEFT members are compared with RIGHT members.
WITHIN, LEFT, RIGHT = 0, -1, 1


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Add ``tile`` and ``side`` to ``members(bucket, node, ...)``, replicating a member for each tile it is in."""
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > block_rows)
    skewed_buckets = checkpointed(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / block_rows).alias("blocks")
        )
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = members.join(skewed_buckets, "bucket", "left").select(
        *members.columns,
        F.pmod(F.xxhash64("node"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    tile = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    side = F.signum(F.col("own") - F.col("other")).cast("byte")
    return replicated.select(*members.columns, tile.alias("tile"), side.alias("side"))


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare(rows, offsets)`` on batches of whole tiles. Tile ``i`` is ``rows[offsets[i]:offsets[i + 1]]``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
            offsets = np.flatnonzero(
                np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
            )
            pending = [rows[offsets[-1] :]]
            yield compare(rows[: offsets[-1]], offsets)
        for rows in pending:
            yield compare(rows, np.array([0, len(rows)]))

    # Sort members deterministically so that a retried task picks the same edges to represent a component.
    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
        .mapInArrow(process_partition, schema)
    )
