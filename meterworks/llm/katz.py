"""An n-gram language model with Good-Turing discounts and Katz backoff.

    P(word | context) = discounted count(context, word) / count(context)    if the pair was seen
                      = backoff(context) * P(word | shorter context)        otherwise
    P(word)           = discounted count(word) / tokens                     if the word was seen
                      = an equal share of the leftover probability mass     otherwise

Each backoff weight redistributes exactly the mass discounted from its context, so every distribution sums to 1.
The number of unseen words is assumed to be the vocabulary size plus one.

The model stores every word and, for each order, every (context, word) pair in tables partitioned by shard. Pairs are
sharded by context, and frequent contexts are salted across several shards. For counting and scoring, tokens are
shuffled to their shards as compressed columnar blocks, at about five bytes per token for bigrams. A token not found in
its shard backs off to the next lower order. Words are identified by a 64-bit hash, and longer contexts by 58 bits.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.llm.texts import (
    Words,
    to_bytes_and_offsets,
    min_count_for_budget,
    hash_texts,
    find_sorted_positions,
    iter_slices,
    temp_column_name,
    split_words,
    sanitize_text,
)
from meterworks.session import checkpointed, create_scratch_folder

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# End-of-text token, also used as the context of a text's first word.
BOUNDARY = b""
_NUM_FOLDERS = 16
_SHORT_WORD_BYTES = 24
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_BLOCKS_SCHEMA = "shard int, block array<binary>"
_TABLE_SCHEMAS = {
    "words": "word long, n long",
    "pairs": f"{_BLOCKS_SCHEMA}, tokens long, n_with_count array<long>, part int",
    "contexts": f"{_BLOCKS_SCHEMA}, part int",
}
_SUMS_SCHEMA = "key long, n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return Katz discount factors indexed by count. The last entry applies to all higher counts.

    Falls back to an absolute discount of 0.5 where counts are too sparse or too uniform to give a factor in (0, 1).
    """
    n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    factors = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        factor = 0
        if n[count] and cutoff_ratio < 1:
            factor = (
                (count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio
            ) / (1 - cutoff_ratio)
        factors[count] = factor if 0 < factor < 1 else 1 - 0.5 / count
    return factors


def _apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors.take(counts, mode="clip")


@dataclass(frozen=True)
class _Tokens:
    """A columnar batch of token occurrences. ``n_rare`` is the word count for unranked words and 0 for ranked ones."""

    key: np.ndarray
    context: np.ndarray
    word: np.ndarray
    n_rare: np.ndarray
    shorter_contexts: Sequence[np.ndarray] = ()

    @classmethod
    def of(cls, *columns: np.ndarray) -> _Tokens:
        return cls(*columns[:4], columns[4:])

    @property
    def order(self) -> int:
        return 2 + len(self.shorter_contexts)

    def columns(self) -> list[np.ndarray]:
        return [self.key, self.context, self.word, self.n_rare, *self.shorter_contexts]

    def __getitem__(self, index: np.ndarray | slice) -> _Tokens:
        return _Tokens.of(*(column[index] for column in self.columns()))

    def backed_off(self) -> _Tokens:
        return replace(
            self,
            context=self.shorter_contexts[0],
            shorter_contexts=self.shorter_contexts[1:],
        )

    def pair_ids(self) -> np.ndarray:
        return self.context * (2**32 + 15) + self.word


@dataclass(frozen=True)
class _Unigrams:
    """Unigram statistics broadcast to every task: corpus totals and a bounded list of the most frequent words.

    Frequent words are encoded by rank, which compresses well. All others are encoded by hash and carry their count.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    factors: np.ndarray
    freed: float
    shard_tokens: int

    @classmethod
    def of(cls, words: DataFrame, shard_tokens: int, ranked_words: int) -> _Unigrams:
        count_bucket = F.least("n", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("level")
        histogram = (
            words.groupBy(count_bucket)
            .agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))
            .collect()
        )
        factors = good_turing_discounts({row.level: row.words for row in histogram})
        leftover_mass = sum(
            row.tokens * (1 - factors.take(row.level, mode="clip")) for row in histogram
        )
        frequent = (
            words.where(
                F.col("n") >= min_count_for_budget(words, F.lit(1), ranked_words)
            )
            .toArrow()
            .sort_by("word")
        )
        hashes = frequent["word"].to_numpy()
        counts = frequent["n"].to_numpy()
        rank_order = np.argsort(-counts, kind="stable")
        totals = sum(row.tokens for row in histogram), sum(
            row.words for row in histogram
        )
        return cls(
            hashes,
            np.argsort(rank_order),
            np.append(counts[rank_order], 0),
            *totals,
            factors,
            leftover_mass,
            shard_tokens,
        )

    @property
    def n_shards(self) -> int:
        return max(1, math.ceil(self.n_tokens / self.shard_tokens))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        codes = hashes.copy()
        positions = find_sorted_positions(self.hashes, hashes)
        codes[positions >= 0] = self.ranks[positions[positions >= 0]]
        return codes

    def count_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each ranked word, or 0 for unranked words."""
        return self.counts[
            np.minimum(codes.view(np.uint64), np.uint64(len(self.ranks)))
        ]

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, float]:
        """Return each word's probability (0 if unseen) and the probability of a single unseen word."""
        total = self.n_tokens + (not self.freed)
        seen_probs = (
            _apply_discounts(self.count_of(tokens.word) + tokens.n_rare, self.factors)
            / total
        )
        return seen_probs, (self.freed or 1) / total / (self.n_words + 1)

    def contexts(self, history: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return context codes, longest first, for the preceding words in ``history``, given nearest first.

        A context is at most as frequent as its rarest word. Multi-word contexts store the bit length of that count in
        their low six bits.
        """
        context_codes = [history[0]]
        for length, word in enumerate(history[1:], 2):
            combined_hash = pd.util.hash_array(
                pd.util.hash_array(context_codes[-1]).view(np.int64) + word
            ).view(np.int64)
            context_codes.append(
                combined_hash & ~63
                | np.frexp(
                    np.min([self.count_of(word) for word in history[:length]], axis=0)
                )[1]
            )
        return context_codes[::-1]

    def homes(self, contexts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first shard and the number of consecutive shards its pairs are salted across."""
        max_counts = (
            self.count_of(contexts) if order == 2 else (1 << (contexts & 63)) - 1
        )
        return _hash_codes(contexts) % self.n_shards, np.minimum(
            1 + 4 * max_counts // self.shard_tokens, self.n_shards
        )

    def shards(self, tokens: _Tokens) -> np.ndarray:
        first_shard, n_salts = self.homes(tokens.context, tokens.order)
        return (first_shard + _hash_codes(tokens.word) % n_salts) % self.n_shards


class _Shard:
    """A task's in-memory lookup tables for one shard of one n-gram order."""

    def __init__(
        self,
        pairs: Sequence[np.ndarray],
        contexts: Sequence[np.ndarray],
        factors: np.ndarray,
    ):
        pairs = _Tokens.of(*pairs)
        self._pairs = pd.Index(pairs.pair_ids())
        self._kept = np.append(_apply_discounts(pairs.key, factors), 0)
        self._contexts = pd.Index(contexts[0])
        self._totals = np.append(contexts[1], 1)
        self._backoffs = np.append(contexts[2].view(np.float64), 1)

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's probability (0 if unseen) and its context's backoff weight."""
        context_indices = self._contexts.get_indexer(tokens.context)
        return (
            self._kept[self._pairs.get_indexer(tokens.pair_ids())]
            / self._totals[context_indices],
            self._backoffs[context_indices],
        )


def _backoff_probabilities(
    models: Sequence[_Shard | _Unigrams], tokens: _Tokens
) -> np.ndarray:
    """Compute token probabilities by backing off recursively through ``models``, highest order first."""
    if not models:
        return np.ones(len(tokens.word))
    seen_probs, backoff = models[0].look_up(tokens)
    return np.where(
        seen_probs > 0, seen_probs, backoff * _backoff_probabilities(models[1:], tokens)
    )


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return (
        codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).astype(np.uint32)


def _compress_columns(*columns: np.ndarray) -> list[bytes]:
    """Compress 64-bit columns by splitting them into byte planes and dropping all-zero high-order planes."""

    def compress_column(column: np.ndarray) -> bytes:
        values = np.ascontiguousarray(column).view("<u8")
        width = (int(values.max(initial=1)).bit_length() + 7) // 8
        planes = np.ascontiguousarray(
            values.view(np.uint8).reshape(-1, 8)[:, :width].T
        ).ravel()
        return (
            bytes([width])
            + len(values).to_bytes(7, "little")
            + pa.compress(planes, "zstd", asbytes=True)
        )

    return [compress_column(column) for column in columns]


def _decompress_columns(block: Sequence[bytes]) -> list[np.ndarray]:
    def decompress_column(data: bytes) -> np.ndarray:
        width = data[0]
        size = int.from_bytes(data[1:8], "little")
        planes = np.frombuffer(
            pa.decompress(data[8:], width * size, "zstd"), np.uint8
        ).reshape(width, size)
        values = np.zeros((size, 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values.view("<i8").ravel()

    return [decompress_column(data) for data in block]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Short words, the vast majority, use vectorized hashing of 8-byte chunks."""
    data, offsets = to_bytes_and_offsets(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    padded = np.append(data, np.zeros(_SHORT_WORD_BYTES + 8, np.uint8))
    windows = np.ndarray(len(data) + _SHORT_WORD_BYTES, "<u8", padded, strides=1)
    hashes = pd.util.hash_array(sizes + 1)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes = pd.util.hash_array(
            hashes
            ^ windows[starts + byte_offset]
            & _LOW_BYTE_MASKS.take(sizes - byte_offset, mode="clip")
        )
    long_indices = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    hashes[long_indices] = hash_texts(words.take(long_indices)).view(np.uint64)
    return hashes.view(np.int64)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts)).closed_with(BOUNDARY)


def _sum_by_pair(token_batches: Sequence[_Tokens]) -> _Tokens:
    """Group tokens by (context, word) pair and sum their ``key`` values."""
    tokens = _Tokens.of(
        *(
            np.concatenate(column)
            for column in zip(*(batch.columns() for batch in token_batches))
        )
    )
    pair_ids = tokens.pair_ids()
    sort_indices = np.argsort(pair_ids)
    starts = _run_starts(pair_ids[sort_indices])
    return replace(
        tokens[sort_indices[starts]],
        key=np.add.reduceat(tokens.key[sort_indices], starts),
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _compress_runs(tokens: _Tokens) -> list[bytes]:
    """Compress tokens, run-length encoding their keys."""
    starts = _run_starts(tokens.key)
    return _compress_columns(
        tokens.key[starts],
        np.diff(starts, append=len(tokens.key)),
        *tokens.columns()[1:],
    )


def _sum_by_key(tokens: _Tokens, **metrics: np.ndarray) -> pa.RecordBatch:
    starts = _run_starts(tokens.key)
    sums = {name: np.add.reduceat(values, starts) for name, values in metrics.items()}
    return pa.record_batch(
        {
            "key": tokens.key[starts],
            "n_tokens": np.diff(starts, append=len(tokens.key)),
            **sums,
        }
    )


_Route = Callable[[_Tokens], np.ndarray]
_Packer = Callable[[_Tokens], list[bytes]]


def _partition_into_blocks(
    token_batches: Iterable[_Tokens], route: _Route, pack: _Packer = _compress_runs
) -> Iterator[pa.RecordBatch]:
    for tokens in (batch for batch in token_batches if len(batch.word)):
        shards = route(tokens)
        sort_indices = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        starts = _run_starts(shards[sort_indices])
        sorted_tokens = tokens[sort_indices]
        blocks = [
            pack(sorted_tokens[start:stop])
            for start, stop in pairwise([*starts, len(sort_indices)])
        ]
        yield pa.record_batch(
            [shards[sort_indices[starts]].astype(np.int32), pa.array(blocks)],
            ["shard", "block"],
        )


def _build_token_blocks(
    texts: DataFrame,
    words: DataFrame,
    unigrams_bc: Broadcast[_Unigrams],
    order: int,
    route: _Route,
    pack: _Packer,
) -> DataFrame:
    """Tokenize ``texts(key, text)`` into blocks partitioned by ``route``. Rare words are first joined to their counts.

    Routing depends only on the token itself, so a retried task sends it to the same shard.
    """
    column_names = [
        "key",
        "context",
        "word",
        "n_rare",
        *(f"context_{n}" for n in range(2, order)),
    ]

    def iter_tokens(batches: Iterator[pa.RecordBatch], rare: bool) -> Iterator[_Tokens]:
        for keys, batch_texts in (batch.columns for batch in batches):
            for chunk in iter_slices(batch_texts):
                yield build_tokens(
                    keys[chunk].to_numpy(), _tokenize(batch_texts[chunk]), rare
                )

    def build_tokens(keys: np.ndarray, tokenized: Words, rare: bool) -> _Tokens:
        codes = unigrams_bc.value.codes(_hash_words(tokenized.distinct))
        positions = np.flatnonzero(
            ((unigrams_bc.value.count_of(codes) == 0) == rare)[tokenized.codes]
        )
        text_indices = tokenized.owners()[positions]
        # Clamp each context at the boundary token that ends the previous text.
        history_positions = [
            positions - 1,
            *(
                np.maximum(positions - n, tokenized.offsets[text_indices] - 1)
                for n in range(2, order)
            ),
        ]
        context, *shorter_contexts = unigrams_bc.value.contexts(
            [codes[tokenized.codes[indices]] for indices in history_positions]
        )
        return _Tokens(
            keys[text_indices],
            context,
            codes[tokenized.codes[positions]],
            np.zeros_like(context),
            shorter_contexts,
        )

    def build_frequent_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_into_blocks(iter_tokens(batches, rare=False), route, pack)

    def extract_rare_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(tokens.columns(), column_names)
            for tokens in iter_tokens(batches, rare=True)
        )

    def build_rare_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_into_blocks(
            (
                _Tokens.of(*(column.to_numpy() for column in batch.columns))
                for batch in batches
            ),
            route,
            pack,
        )

    rare_df = texts.mapInArrow(
        extract_rare_rows, ", ".join(f"{name} long" for name in column_names)
    ).join(words, "word", "left")
    rare_df = (
        rare_df.withColumn("n_rare", F.coalesce("n", F.lit(0)))
        .select(column_names)
        .mapInArrow(build_rare_blocks, _BLOCKS_SCHEMA)
    )
    return texts.mapInArrow(build_frequent_blocks, _BLOCKS_SCHEMA).union(rare_df)


def _pair_blocks_with_shards(
    batches: Iterator[pa.RecordBatch], factors: np.ndarray
) -> Iterator[tuple[_Shard, _Tokens]]:
    """Yield (shard, tokens) for each token block, streaming the blocks with one shard in memory at a time."""
    empty = np.zeros(0, np.int64)
    for _, rows in groupby(_rows(batches), lambda row: row["shard"]):
        shard_data = {"pairs": [empty] * 4, "contexts": [empty] * 3}
        shard = None
        for row in rows:
            if row["kind"] != "tokens":
                shard_data[row["kind"]] = _decompress_columns(row["block"][:4])
                continue
            shard = shard or _Shard(
                shard_data.pop("pairs"), shard_data.pop("contexts"), factors
            )
            keys, run_lengths, *columns = _decompress_columns(row["block"])
            yield shard, _Tokens.of(np.repeat(keys, run_lengths), *columns)


class KatzModel:
    """A Katz backoff model backed by the ``words``, ``pairs-<order>`` and ``contexts-<order>`` tables from ``train``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        settings = json.loads(HadoopPath(spark, f"{folder}/settings.json").read_text())
        self._order = settings.pop("order")
        self._unigrams = _Unigrams.of(self._table("words"), **settings)
        self._shared = spark.sparkContext.broadcast(self._unigrams)

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        shard_tokens: int = 2_000_000,
        ranked_words: int = 2**20,
        order: int = 2,
    ) -> KatzModel:
        """Train on all rows, including duplicates, and save to a new ``folder`` (by default in shared scratch space).

        Text is ASCII-lowercased, split on ASCII whitespace and terminated with a boundary token. Null text is treated
        as empty. ``shard_tokens`` and ``ranked_words`` bound memory use and do not affect probabilities. ``order`` is
        the maximum n-gram length and must be at least 2. Each additional order costs more than the whole bigram model.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        spark = documents.sparkSession
        folder = folder or str(create_scratch_folder(spark))

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokenized in (
                _tokenize(batch[0][chunk])
                for batch in batches
                for chunk in iter_slices(batch[0])
            ):
                yield pa.record_batch(
                    [_hash_words(tokenized.distinct), np.bincount(tokenized.codes)],
                    ["word", "n"],
                )

        counts = documents.select(sanitize_text()).mapInArrow(
            count_words, _TABLE_SCHEMAS["words"]
        )
        counts.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(
            f"{folder}/words"
        )
        settings = {
            "shard_tokens": shard_tokens,
            "ranked_words": ranked_words,
            "order": order,
        }
        HadoopPath(spark, f"{folder}/settings.json").write_text(json.dumps(settings))
        model = cls(spark, folder)
        for n in range(2, order + 1):
            model._write(f"pairs-{n}", model._count_pairs(documents, n))
            model._write(f"contexts-{n}", model._normalise(n))
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text and is always finite. ``base_score`` is the same under a
        unigram model with add-one smoothing. Null text is treated as empty and has one token. Each row is scored on
        its own text, even if its ``doc_id`` is null or duplicated. A model trained on no documents scores every text
        as 0. Other columns are preserved unless their names collide with an output column.
        """
        join_key = temp_column_name()
        documents = documents.withColumn(
            join_key, F.xxhash64("doc_id", sanitize_text())
        )
        sums = self._shard_sums(
            documents.select(F.col(join_key).alias("key"), sanitize_text())
        )
        # Duplicate rows share a key, so divide their combined sums by the number of copies.
        sums = sums.unionByName(
            documents.select(F.col(join_key).alias("key"), F.lit(1).alias("copies")),
            True,
        )
        metrics = {
            name: F.sum(name) / F.sum("copies")
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        metrics |= {
            name: metrics[name].cast("long") for name in ("n_tokens", "n_known")
        }
        scores = sums.groupBy(F.col("key").alias(join_key)).agg(
            *(value.alias(name) for name, value in metrics.items())
        )
        scored = (
            documents.drop(*metrics).join(checkpointed(scores), join_key).drop(join_key)
        )
        return scored.withColumn(
            "train_tokens", F.lit(self._unigrams.n_tokens).cast("long")
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[name.partition("-")[0]]).parquet(
            f"{self._folder}/{name}"
        )

    def _write(self, name: str, shards: DataFrame) -> None:
        shards.withColumn("part", F.col("shard") % _NUM_FOLDERS).write.parquet(
            f"{self._folder}/{name}", partitionBy="part"
        )

    def _pair_factors(self, order: int) -> np.ndarray:
        counts = self._table(f"pairs-{order}").select(F.posexplode("n_with_count"))
        return good_turing_discounts(dict(counts.groupBy("pos").sum("col").collect()))

    def _count_pairs(self, documents: DataFrame, order: int) -> DataFrame:
        """Return pair counts, one row per shard. Counts are pre-aggregated map-side and merged as blocks arrive."""
        unigrams_bc = self._shared
        shard_tokens = self._unigrams.shard_tokens

        def pack_counts(tokens: _Tokens) -> list[bytes]:
            return _compress_columns(*_sum_by_pair([tokens]).columns())

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_rows(batches), lambda row: row["shard"]):
                partial_counts, n_buffered = [], 0
                for row in rows:
                    partial_counts.append(
                        _Tokens.of(*_decompress_columns(row["block"]))
                    )
                    if (
                        n_buffered := n_buffered + len(partial_counts[-1].word)
                    ) > shard_tokens // 2:
                        partial_counts = [_sum_by_pair(partial_counts)]
                        n_buffered = 0
                pairs = _sum_by_pair(partial_counts)
                count_of_counts = np.bincount(
                    np.minimum(pairs.key, MAX_DISCOUNTED_COUNT + 2)
                )
                columns = [
                    [np.int32(shard)],
                    [_compress_columns(*pairs.columns())],
                    [pairs.key.sum()],
                    [count_of_counts],
                ]
                yield pa.record_batch(
                    columns, ["shard", "block", "tokens", "n_with_count"]
                )

        texts = documents.select(F.lit(1).cast("long"), sanitize_text())
        words = self._table("words")
        blocks = _build_token_blocks(
            texts,
            words,
            unigrams_bc,
            order,
            lambda tokens: unigrams_bc.value.shards(tokens),
            pack_counts,
        )
        schema = f"{_BLOCKS_SCHEMA}, tokens long, n_with_count array<long>"
        return (
            blocks.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(merge_counts, schema)
        )

    def _normalise(self, order: int) -> DataFrame:
        """Return one row per shard with the total counts and backoff weights of its contexts.

        ``lower`` is the probability mass that the next lower order assigns to a context's seen words. Only unigrams
        are broadcast, so tasks can compute it locally only for bigrams.
        """
        unigrams_bc = self._shared
        factors = self._pair_factors(order)

        def sum_by_context(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pairs in (
                _Tokens.of(*_decompress_columns(row["block"])) for row in _rows(batches)
            ):
                context_indices, contexts = pd.factorize(pairs.context)
                lower_probs = (
                    unigrams_bc.value.look_up(pairs)[0]
                    if order == 2
                    else np.zeros(len(context_indices))
                )
                masses = (
                    pairs.key,
                    pairs.key - _apply_discounts(pairs.key, factors),
                    lower_probs,
                )
                shard_ranges = (
                    column.astype(np.int64)
                    for column in unigrams_bc.value.homes(contexts, order)
                )
                columns = [
                    contexts,
                    *shard_ranges,
                    *(np.bincount(context_indices, mass) for mass in masses),
                ]
                yield pa.record_batch(
                    columns, ["context", "first", "ways", "total", "freed", "lower"]
                )

        def pack_contexts(rows: pa.Table) -> pa.Table:
            block = _compress_columns(
                *(rows[name].to_numpy() for name in ("context", "total", "backoff"))
            )
            return pa.table([rows["shard"][:1], [block]], ["shard", "block"])

        schema = "context long, first long, ways long, total double, freed double, lower double"
        sums = (
            self._table(f"pairs-{order}")
            .select("block")
            .mapInArrow(sum_by_context, schema)
        )
        if order > 2:
            sums = sums.unionByName(self._lower_masses(order), allowMissingColumns=True)
        shard_range_aggs = (F.max(name).alias(name) for name in ("first", "ways"))
        sums = sums.groupBy("context").agg(
            *shard_range_aggs,
            *(F.sum(name).alias(name) for name in ("total", "freed", "lower")),
        )
        # A context with no discounted pairs has no leftover mass. Add a pseudocount to reserve some for unseen words.
        pseudocount = (F.col("freed") == 0).cast("int")
        total = F.col("total") + pseudocount
        shards = F.explode(
            F.sequence(F.col("first"), F.col("first") + F.col("ways") - 1)
        )
        weights = sums.select(
            "context",
            total.cast("long").alias("total"),
            ((F.col("freed") + pseudocount) / total / (1 - F.col("lower"))).alias(
                "backoff"
            ),
            shards.alias("shard"),
        )
        weights = weights.withColumn(
            "shard", (F.col("shard") % self._unigrams.n_shards).cast("int")
        )
        return weights.groupBy("shard").applyInArrow(pack_contexts, _BLOCKS_SCHEMA)

    def _lower_masses(self, order: int) -> DataFrame:
        """Look up each pair's lower-order probability, which always exists, and return partial sums by context."""
        (route, colocate), factors = self._way_to(order - 1), self._pair_factors(
            order - 1
        )

        def build_lookup_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (
                _Tokens.of(*_decompress_columns(row["block"])) for row in _rows(batches)
            )
            return _partition_into_blocks(
                (replace(pairs.backed_off(), key=pairs.context) for pairs in shards),
                route,
            )

        def sum_lower_probs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _sum_by_key(pairs, lower=shard.look_up(pairs)[0])
                for shard, pairs in _pair_blocks_with_shards(batches, factors)
            )

        colocated_df = colocate(
            self._table(f"pairs-{order}")
            .select("block")
            .mapInArrow(build_lookup_blocks, _BLOCKS_SCHEMA)
        )
        return colocated_df.mapInArrow(
            sum_lower_probs, "key long, n_tokens long, lower double"
        ).selectExpr("key AS context", "lower")

    def _way_to(self, order: int) -> tuple[_Route, Callable[[DataFrame], DataFrame]]:
        """Return functions that route tokens to an order's shards and colocate them for ``_pair_blocks_with_shards``.

        Shards skewed by very frequent pairs are replicated, and keys are hashed across the replicas.
        """
        unigrams_bc = self._shared
        n_shards = self._unigrams.n_shards
        n_replicas = F.ceil(F.col("tokens") / (2 * self._unigrams.shard_tokens)).alias(
            "lanes"
        )
        skewed_shards = checkpointed(
            self._table(f"pairs-{order}").select("shard", n_replicas).where("lanes > 1")
        )
        replica_counts = np.ones(n_shards, np.uint32)
        for shard, count in skewed_shards.collect():
            replica_counts[shard] = count

        def route(tokens: _Tokens) -> np.ndarray:
            shards = unigrams_bc.value.shards(tokens)
            return shards + n_shards * (
                _hash_codes(tokens.key) % replica_counts[shards]
            )

        def colocate(blocks: DataFrame) -> DataFrame:
            combined_df = blocks.withColumn("kind", F.lit("tokens"))
            last_replica_id = (
                F.col("shard") + (F.coalesce("lanes", F.lit(1)) - 1) * n_shards
            )
            replica_ids = F.explode(
                F.sequence("shard", last_replica_id.cast("int"), F.lit(n_shards))
            )
            for name in ("pairs", "contexts"):
                model_df = self._table(f"{name}-{order}").join(
                    skewed_shards, "shard", "left"
                )
                combined_df = combined_df.union(
                    model_df.select(replica_ids, "block", F.lit(name))
                )
            return combined_df.repartition("shard").sortWithinPartitions(
                "shard", F.col("kind") == "tokens"
            )

        return route, colocate

    def _shard_sums(self, texts: DataFrame) -> DataFrame:
        """Return per-shard partial sums of each text's metrics."""
        route, colocate = self._way_to(self._order)
        blocks = _build_token_blocks(
            texts,
            self._table("words"),
            self._shared,
            self._order,
            route,
            _compress_runs,
        )
        return self._evaluated(colocate(blocks), self._order)

    def _evaluated(self, colocated_df: DataFrame, order: int) -> DataFrame:
        """Score tokens across shards. Unseen n-grams get their backoff weight here and recurse to the next lower order."""
        unigrams_bc = self._shared
        factors = self._pair_factors(order)

        def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            unigrams = unigrams_bc.value
            for shard, tokens in _pair_blocks_with_shards(batches, factors):
                counts = unigrams.count_of(tokens.word) + tokens.n_rare
                base_score = np.log10(
                    (counts + 1) / (unigrams.n_tokens + unigrams.n_words + 1)
                )
                score = np.log10(
                    _backoff_probabilities(
                        [shard, unigrams] if order == 2 else [shard], tokens
                    )
                )
                yield _sum_by_key(
                    tokens, n_known=np.sign(counts), base_score=base_score, score=score
                )

        sums = colocated_df.mapInArrow(score_tokens, _SUMS_SCHEMA)
        if order == 2:
            return sums
        route, colocate = self._way_to(order - 1)

        def back_off_unseen(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unseen = (
                tokens[shard.look_up(tokens)[0] == 0]
                for shard, tokens in _pair_blocks_with_shards(batches, factors)
            )
            return _partition_into_blocks(
                (tokens.backed_off() for tokens in unseen), route
            )

        lower_order_sums = self._evaluated(
            colocate(
                checkpointed(colocated_df.mapInArrow(back_off_unseen, _BLOCKS_SCHEMA))
            ),
            order - 1,
        )
        return sums.unionByName(
            lower_order_sums.select("key", "score"), allowMissingColumns=True
        )
