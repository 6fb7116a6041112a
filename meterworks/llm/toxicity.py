"""Toxicity scoring with a factorization machine over hashed term features.

Each term has a linear weight and a latent vector. The dot product of two terms' vectors models their interaction,
so the model can learn that an insult combined with the name of a group is worse than either alone. A text's terms
are its words and their stems, hashed into a fixed-size feature space. Spark computes how well each term separates
the labels, the model is trained with sparse updates on a bounded sample, and each text is then scored in full on
the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import (
    hash_texts,
    iter_slices,
    split_words,
    sanitize_text,
    with_fields,
)
from meterworks.session import briefly_checkpointed, create_scratch_folder

HASH_BITS = 18
STEM_LETTERS = 5
BATCH_ROWS = 256
# Training runs full epochs until both minimums are reached.
MIN_EPOCHS, MIN_STEPS = 3, 900
# Index of the text length feature, which follows the hashed term features.
_LENGTH = 2**HASH_BITS
_TERM_FIELDS = "terms array<int>, counts array<int>, n_words int"


@dataclass(frozen=True)
class TermBags:
    """Bags of terms in CSR layout: text ``i`` has ``terms[offsets[i]:offsets[i + 1]]``, with matching ``counts``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermBags:
        words = split_words(texts, string.punctuation.encode())
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.distinct.cast(pa.string())), "«»“”‘’„¿¡…—–"
        )
        stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS).dictionary_encode()
        stem_hashes = ~hash_texts(stems.dictionary)[stems.indices.to_numpy()]
        text_indices, pairs = words.owners(), []
        for hashes in (hash_texts(normalized), stem_hashes):
            terms = hashes & (2**HASH_BITS - 1)
            pairs.append(text_indices << HASH_BITS | terms[words.codes])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        offsets = np.searchsorted(pairs >> HASH_BITS, np.arange(len(texts) + 1))
        return cls(offsets, pairs & (2**HASH_BITS - 1), counts, np.diff(words.offsets))

    @classmethod
    def from_arrow(cls, rows: pa.Table) -> TermBags:
        offsets = np.concatenate(
            [[0], pc.list_value_length(rows["terms"]).to_numpy().cumsum()]
        )
        terms, counts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")
        )
        return cls(offsets, terms, counts, rows["n_words"].to_numpy())

    def to_arrow(self) -> pa.StructArray:
        offsets = self.offsets.astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (self.terms, self.counts)
        ]
        return pa.StructArray.from_arrays(
            [*lists, self.n_words.astype(np.int32)], ["terms", "counts", "n_words"]
        )


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse feature matrix: row ``i`` has ``sizes[i]`` entries in ``columns`` and ``values``. No row is empty."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.sizes.cumsum() - self.sizes).astype(
            np.float64
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: per-term scales, a weight and latent factors for each term and for text length, and a bias."""

    scales: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def features(self, bags: TermBags) -> SparseFeatures:
        """Build one feature row per text, weighting log counts by a length normalization plus the per-term scale."""
        sizes, terms = np.diff(bags.offsets), bags.terms
        values = np.log1p(bags.counts) * (
            np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes) + self.scales[terms]
        )
        values = np.insert(values, sizes.cumsum(), np.log1p(bags.n_words) / 5)
        return SparseFeatures(
            sizes + 1,
            np.insert(terms, sizes.cumsum(), _LENGTH).astype(np.intp),
            values.astype(np.float32),
        )

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the weighted sum of its latent vectors."""
        contributions = self.weights.take(features.columns) * features.values
        factor_sums = []
        for factor in self.factors:
            scaled = factor.take(features.columns) * features.values
            contributions -= scaled * scaled / 2
            factor_sums.append(features.sums(scaled))
        logits = (
            self.bias + features.sums(contributions) + np.square(factor_sums).sum(0) / 2
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), np.array(factor_sums)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    n_factors: int = 8,
    llr_midpoint: float = 15.0,
    counts_at_once: int = 3_000_000,
) -> ToxicityModel:
    """Train a model on ``labels(doc_id, toxic)``, using a hash-based sample of at most ``max_rows`` labelled documents.

    All terms are used. Terms associated with toxic texts are scaled up, reaching half of their full scale at a
    likelihood-ratio test statistic of ``llr_midpoint``. Each epoch covers the whole sample, with batch assignment and
    order determined by text hash. ``counts_at_once`` is the approximate number of term counts collected to the driver
    at a time, and does not affect the learned weights.

    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and texts are deduplicated.
    Without labels or documents, every text scores near 0.
    """
    valid_labels = labels.filter(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic") != 0).cast("int")).alias("toxic")
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    texts = texts.groupBy(sanitize_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    with briefly_checkpointed(texts) as sample:
        n_texts, n_toxic = sample.agg(
            F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))
        ).first()
        scales, doc_freqs = _compute_term_stats(sample, n_texts, n_toxic, llr_midpoint)
        n_batches = math.ceil(n_texts / BATCH_ROWS)
        n_partitions = 1 + int(doc_freqs.sum()) // counts_at_once
        n_epochs = max(MIN_EPOCHS, math.ceil(MIN_STEPS / max(n_batches, 1)))
        batches = (
            _iter_training_batches(
                sample, n_batches, min(n_partitions, n_batches), n_epochs
            )
            if n_texts
            else ()
        )
        return _fit(
            scales,
            doc_freqs,
            batches,
            n_epochs * n_batches,
            n_texts,
            n_toxic,
            n_factors,
        )


def _iter_training_batches(
    sample: DataFrame, n_batches: int, n_partitions: int, n_epochs: int
) -> Iterator[tuple[TermBags, np.ndarray]]:
    """Yield ``(bags, labels)`` batches for every epoch, staged in the scratch folder in partitions of whole batches."""
    folder = create_scratch_folder(sample.sparkSession)
    batched = sample.withColumn("place", F.xxhash64("text")).withColumn(
        "batch", F.pmod("place", F.lit(n_batches))
    )
    bags = with_fields(
        batched,
        F.col("text"),
        _TERM_FIELDS,
        lambda texts: TermBags.of(texts).to_arrow(),
    ).drop("text")

    @lru_cache(maxsize=1)
    def load_partition(partition: int) -> list[tuple[TermBags, np.ndarray]]:
        rows = (
            staged.filter(F.col("part") == partition)
            .toArrow()
            .sort_by([("batch", "ascending"), ("place", "ascending")])
        )
        _, starts, sizes = np.unique(
            rows["batch"].to_numpy(), return_index=True, return_counts=True
        )
        return [
            (TermBags.from_arrow(batch), batch["toxic"].to_numpy())
            for batch in map(rows.slice, starts, sizes)
        ]

    try:
        partitioned = bags.withColumn(
            "part", F.floor(F.col("batch") * n_partitions / n_batches)
        )
        partitioned.write.parquet(f"{folder}/bags", partitionBy="part")
        staged = sample.sparkSession.read.parquet(f"{folder}/bags")
        for i in range(n_epochs * n_partitions):
            yield from load_partition(i % n_partitions)
    finally:
        folder.remove()


def _compute_term_stats(
    sample: DataFrame, n_texts: int, n_toxic: int, llr_midpoint: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's scale (its significance-weighted toxic log frequency ratio) and document frequency."""

    def count_terms(batches):
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                bags = TermBags.of(batch["text"][chunk])
                is_toxic = np.repeat(
                    batch["toxic"][chunk].to_numpy(), np.diff(bags.offsets)
                )
                terms, term_indices, doc_freq = np.unique(
                    bags.terms, return_inverse=True, return_counts=True
                )
                yield pa.record_batch(
                    [terms, doc_freq, np.bincount(term_indices, is_toxic)],
                    ["term", "held", "toxic"],
                )

    counts = sample.mapInArrow(count_terms, "term long, held long, toxic double")
    counts = counts.groupBy("term").agg(
        F.sum("held").alias("held"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("held")
    toxic_freq = F.col("toxic")
    alt_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    llr = 2 * (alt_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_texts)))
    prior = (n_toxic + 1) / (n_texts + 2)
    log_ratio = F.log((toxic_freq + prior) / prior) - F.log(
        (doc_freq - toxic_freq + 1 - prior) / (1 - prior)
    )
    scale = F.greatest(log_ratio, F.lit(0.0)) / 4 * llr**4 / (llr**4 + llr_midpoint**4)
    term_stats = counts.select("term", scale.alias("scale"), "held").toArrow()
    scales = np.zeros(_LENGTH, np.float32)
    doc_freqs = np.zeros(_LENGTH)
    terms = term_stats["term"].to_numpy()
    scales[terms], doc_freqs[terms] = (
        term_stats["scale"].to_numpy(),
        term_stats["held"].to_numpy(),
    )
    return scales, doc_freqs


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the maximum likelihood rate."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _fit(
    scales: np.ndarray,
    doc_freqs: np.ndarray,
    batches: Iterable[tuple[TermBags, np.ndarray]],
    n_steps: int,
    n_texts: int,
    n_toxic: int,
    n_factors: int,
) -> ToxicityModel:
    """Minimize logistic loss with mini-batch Adam and weight decay. Each step updates only the terms in its batch."""
    rng = np.random.default_rng(0)
    # Zero the factors of terms absent from the training sample so that they have no effect on scores.
    factors = (
        rng.normal(0, 0.01, (n_factors, _LENGTH + 1))
        * np.append(doc_freqs > 0, n_texts > 0)
    ).astype(np.float32)
    bias = np.array([np.log((n_toxic + 0.01) / (n_texts - n_toxic + 1))])
    model = ToxicityModel(scales, np.zeros(_LENGTH + 1, np.float32), factors, bias)
    decay = 0.1 / max(n_texts, 1)
    term_optimizers = [
        _Adam(model.weights, 0.1, decay),
        *(_Adam(factor, 0.01, 10 * decay) for factor in factors),
    ]
    bias_optimizer = _Adam(bias, 0.1, 0.0)
    n_updates = np.zeros(_LENGTH + 1, np.float32)
    for step, (bags, labels) in enumerate(batches):
        features = model.features(bags)
        probabilities, factor_sums = model.forward(features)
        errors = (probabilities - labels) / len(labels)
        active_columns = np.flatnonzero(np.bincount(features.columns) > 0)
        n_updates[active_columns] += 1
        bias_correction = 1 - 0.99 ** n_updates[active_columns]
        for optimizer, gradient in zip(
            term_optimizers,
            compute_gradients(model, features, active_columns, errors, factor_sums),
        ):
            optimizer.move(
                active_columns, gradient, 1 - step / n_steps, bias_correction
            )
        bias_optimizer.move(
            np.arange(1),
            errors.sum(keepdims=True),
            1 - step / n_steps,
            1 - 0.99 ** (step + 1),
        )
    return model


def compute_gradients(
    model: ToxicityModel,
    features: SparseFeatures,
    active_columns: np.ndarray,
    errors: np.ndarray,
    factor_sums: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield a batch's loss gradients over its ``active_columns``: first for the weights, then for each factor."""
    positions = np.empty(_LENGTH + 1, np.intp)
    positions[active_columns] = np.arange(len(active_columns))
    positions = positions.take(features.columns)
    weighted_errors = np.repeat(errors, features.sizes) * features.values
    yield np.bincount(positions, weighted_errors)
    self_interaction = np.bincount(positions, weighted_errors * features.values)
    for factor, factor_sum in zip(model.factors, factor_sums):
        yield np.bincount(
            positions, weighted_errors * np.repeat(factor_sum, features.sizes)
        ) - self_interaction * factor.take(active_columns)


class _Adam:
    """Sparse in-place Adam optimizer. ``bias_correction`` compensates for the zero-initialized second moment."""

    def __init__(self, values: np.ndarray, learning_rate: float, weight_decay: float):
        self._values = values
        self._pace = learning_rate
        self._decay = weight_decay
        self._means = np.zeros_like(values)
        self._squares = np.zeros_like(values)

    def move(
        self,
        indices: np.ndarray,
        gradient: np.ndarray,
        lr_scale: float,
        bias_correction: np.ndarray | float,
    ) -> None:
        values, first_moment, second_moment = (
            array.take(indices) for array in (self._values, self._means, self._squares)
        )
        gradient = gradient.astype(values.dtype) + self._decay * values
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        values -= (
            self._pace
            * lr_scale
            * first_moment
            / (np.sqrt(second_moment / bias_correction) + 1e-4)
        )
        self._values[indices], self._means[indices], self._squares[indices] = (
            values,
            first_moment,
            second_moment,
        )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is toxic.

    Each row is scored independently, using only its full text. Null text is treated as empty, and empty input returns
    no rows. An existing ``score`` column is replaced and all other columns are preserved.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        probabilities, _ = model.forward(model.features(TermBags.of(texts)))
        return pa.StructArray.from_arrays([probabilities.round(12)], ["score"])

    return with_fields(documents, sanitize_text(), "score double", predict)
