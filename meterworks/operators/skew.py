"""Joins and per-group operations that stay balanced under data skew.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Nor do windows over rows
pre-aggregated by hour or day, because the date range bounds their size. This module covers the remaining cases.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.session import checkpointed

GROUP_ROW_LIMIT = "spark.meterworks.groupRowLimit"
DEFAULT_GROUP_ROW_LIMIT = 50_000
MAX_BROADCAST_KEYS = 100_000
BROADCAST_ROW_LIMIT = "spark.meterworks.broadcastRowLimit"
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
# Number of 64-bit words. Ten million keys give a false positive rate of about 1 in 15.
BLOOM_FILTER_WORDS = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` so that a hot key can be split across tasks. The join is null-safe.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A lookup table aggregated by the join keys does not qualify, so a hot key
    would go to a single task. Packing the keys into a struct hides the shared partitioning from the planner, at the
    cost of one extra shuffle of the lookup table. Whether to broadcast is left to Spark's own size check.

    Consecutive ``skew_join`` calls on the same keys would share a partitioning again: join their lookup tables first.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    join_key = f"_key_{uuid.uuid4().hex}"
    packed = lookup_df.select(F.struct(*keys).alias(join_key), *value_cols)
    return df.join(packed, F.struct(*keys) == F.col(join_key), how).drop(join_key)


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Add a hash join hint to a materialised, narrow ``lookup_df`` so ``skew_join`` never sorts the much larger side.

    Spark's own size check ignores the other side, and would shuffle and sort billions of readings to avoid broadcasting
    a few megabytes. The lookup table is therefore counted eagerly and broadcast if it has at most
    ``spark.meterworks.broadcastRowLimit`` rows. Above that limit, a shuffle hash join is used.
    """
    limit = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_ROW_LIMIT, str(DEFAULT_BROADCAST_ROW_LIMIT)
        )
    )
    return lookup_df.hint("broadcast" if lookup_df.count() <= limit else "shuffle_hash")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup_df`` and rows whose keys are not.

    The first part contains every match and a few false positives, so only it needs an exact join. The keys of
    ``lookup_df`` are broadcast as a Bloom filter with at most ``BLOOM_FILTER_WORDS`` rows, regardless of key count.
    """
    word_col, mask_col = (f"_{name}_{uuid.uuid4().hex}" for name in ("word", "mask"))
    key_types = [field.dataType for field in df.select(*keys).schema]
    key_cols = [F.col(key) if isinstance(key, str) else key for key in keys]
    key_hash = F.xxhash64(
        *(column.try_cast(data_type) for column, data_type in zip(key_cols, key_types))
    )
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    key_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(mask_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    may_match = F.coalesce(mask_col, F.lit(0)).bitwiseAND(key_mask) == key_mask
    return joined.filter(may_match).drop(word_col, mask_col), joined.filter(
        ~may_match
    ).drop(word_col, mask_col)


@dataclass(frozen=True)
class SkewedGroups:
    """The groups that are too large for one task: those above ``spark.meterworks.groupRowLimit`` rows."""

    keys: Sequence[str]
    groups: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedGroups:
        """Detect skewed groups in ``df`` by eagerly counting rows per key in one pre-aggregated pass."""
        limit = int(
            df.sparkSession.conf.get(GROUP_ROW_LIMIT, str(DEFAULT_GROUP_ROW_LIMIT))
        )
        groups = checkpointed(
            df.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
        )
        n_groups = groups.count()
        if n_groups == 0:
            return cls(keys, None)
        return cls(
            keys, F.broadcast(groups) if n_groups <= MAX_BROADCAST_KEYS else groups
        )

    def route(
        self, df: DataFrame, transform_regular: Transform, transform_hot: Transform
    ) -> DataFrame:
        """Apply ``transform_hot`` to the skewed groups and ``transform_regular`` to the rest, then union the results.

        Only ``transform_regular`` may process an entire group in a single task.
        """
        if self.groups is None:
            return transform_regular(df)
        regular_df = skew_join(df, self.groups, self.keys, "left_anti")
        hot_df = skew_join(df, self.groups, self.keys, "left_semi")
        return transform_regular(regular_df).unionByName(transform_hot(hot_df))
