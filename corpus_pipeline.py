"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
checkpointed as Parquet in shared storage, so losing an executor never recomputes an earlier stage.

Every stage processes text without truncation, returns no rows for empty input, and drops columns not in ``COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import quality, queries, secret_scan, simhash
from meterworks.session import checkpointed

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Without labels, keep all.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    scored_df = queries.with_toxicity(docs, queries.read(spark, sf_dir, "labels"))
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.apply_rules(docs).filter("kept").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID in each group of near duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=4, max_distance=4
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` without dropping any rows. Null text stays null."""
    return secret_scan.mask_secrets(docs.select(COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Empty input returns no rows."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
