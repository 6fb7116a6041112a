"""Last-writer-wins version resolution.

Uses aggregation wherever a key may have many rows, so that they are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.skew import SkewedGroups, skew_join


def get_latest_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``order_by`` columns and ``value_cols`` of each key's greatest row by ``order_by``. Supports streaming."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def filter_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    prefer: Column | None = None,
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Keep all rows of the greatest ``version`` for each key. Nulls sort lowest.

    If ``prefer`` is given, versions with at least one row that satisfies it take precedence over those with none.

    When most keys have only a row or two, the table of latest versions is about as large as the input, and joining it
    back costs three shuffles. Pass the ``hot`` groups in that case, so all other groups are resolved in one shuffle.
    """
    is_preferred = F.lit(True) if prefer is None else prefer

    def filter_by_join(hot_df: DataFrame) -> DataFrame:
        latest_versions = get_latest_row(
            hot_df.withColumn("_preferred", is_preferred),
            keys,
            ["_preferred", *version],
            [],
        )
        return skew_join(hot_df, latest_versions, [*keys, *version], "left_semi")

    def filter_by_window(regular_df: DataFrame) -> DataFrame:
        row_version = F.struct(*version)
        latest = F.max(F.struct(is_preferred, row_version.alias("version"))).over(
            Window.partitionBy(*keys)
        )
        return (
            regular_df.withColumn("_best", latest)
            .filter(F.col("_best.version") == row_version)
            .drop("_best")
        )

    return (
        hot.route(df, filter_by_window, filter_by_join) if hot else filter_by_join(df)
    )


def merge_versions(
    stored: DataFrame,
    arriving: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    prefer: Column | None = None,
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Apply ``filter_latest_version`` to the union of both inputs. A redelivered version replaces its stored copy."""
    combined = stored.withColumn("_arriving", F.lit(False)).unionByName(
        arriving.withColumn("_arriving", F.lit(True))
    )
    return filter_latest_version(
        combined, keys, [*version, "_arriving"], prefer, hot
    ).drop("_arriving")
