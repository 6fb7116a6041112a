"""Queries that apply the operators to the tables in a data directory. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import (
    bpe,
    embeddings,
    html_text,
    lattice,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    urls,
)
from meterworks.llm.katz import KatzModel
from meterworks.llm.piece_table import PieceTable
from meterworks.llm.texts import sanitize_text
from meterworks.session import clone_session, settings_in_force
from meterworks.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
# Lowered for operators whose workers hold a large word lookup table, leaving little memory for batches.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SITE_RULES = [
    urls.SiteRule(urls.ALLOW, "com", "/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/en/"),
    urls.SiteRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.SiteRule(urls.BLOCK, "net", "/es/"),
    urls.SiteRule(urls.BLOCK, "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, by a checksum of the id. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 2, F.lit(False)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result. ``base_failed`` flags short or repetitive texts."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.apply_rules(read(spark, data_dir, "documents"), figures=metrics)
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the site rules, falling back to rules mined from the URLs they match."""
    classified = urls.filter_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` from a toxicity model trained with a quarter of the labels held out."""
    return toxicity.score(
        documents, toxicity.train(documents, labels.filter(~is_held_out(4)))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = with_toxicity(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with its token ids replaced by a checksum."""
    chunks = packing.chunk_documents(
        documents, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS
    )
    with settings_in_force(documents.sparkSession, {ARROW_BATCH_BYTES_KEY: "8m"}):
        return packing.pack(
            chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
        )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and near-duplicate group, comparing only vectors with the same label."""
    return embeddings.find_near_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.98
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with a seventh of the documents held out."""
    documents = read(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(7)
    )
    scored = KatzModel.train(documents.filter(~F.col("held_out"))).score(documents)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches.

    A pattern's span covers its full match, so an ``assign`` starts at the name to which the secret is assigned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def to_sort_key(span: Column) -> Column:
            rank = F.array_position(F.lit(list(secret_scan.KINDS)), span["kind"])
            label = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
            return F.struct(
                span["match_start"], rank, span["end"], label.alias("label")
            )

        return F.array_join(F.sort_array(F.transform(spans, to_sort_key))["label"], ",")

    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the text."""
    table = PieceTable.load(tokenizer_file("piece_bpe_32k.model"))
    documents = read(
        clone_session(spark, {ARROW_BATCH_BYTES_KEY: "2m"}), data_dir, "documents"
    )
    decoded = lattice.encode(documents, table, also_decode=True)
    round_trip = (F.col("decoded") == sanitize_text()).alias("round_trip")
    return decoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), round_trip
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2("packed_ids", 256),
    }
    encoded = bpe.encode(read(spark, data_dir, "documents"), vocabulary).withColumns(
        summary_cols
    )
    decoded = bpe.decode(encoded, vocabulary, keep=["doc_id", *summary_cols])
    return decoded.select(
        "doc_id", *summary_cols, F.sha2("text", 256).alias("decoded_sha256")
    )
