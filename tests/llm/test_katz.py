"""Test the Katz backoff language model against a recursive reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm import katz
from meterworks.llm.katz import KatzModel, good_turing_discounts
from tests.frames import tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

END_TOKEN = ""
TRAINING = [
    *((seed, generate_text(seed, 40)) for seed in range(60)),
    *[(99, "always together " * 300)] * 3,
    *EDGE_CASE_ROWS[:5],
]
MANY_SHARDS = {"shard_tokens": 150, "ranked_words": 40}
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


class ReferenceKatzModel:
    def __init__(self, texts, order=2):
        self.counts = defaultdict(Counter)
        self.order = order
        for text in texts:
            for context, word in self.pairs_of(text):
                for start in range(order):
                    self.counts[context[start:]][word] += 1
        self.factors = [
            good_turing_discounts(
                Counter(
                    n
                    for context, counts in self.counts.items()
                    if len(context) == k
                    for n in counts.values()
                )
            )
            for k in range(order)
        ]
        self.words, self.levels = self.counts[()], {}

    def pairs_of(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[start : start + self.order - 1]), word)
            for start, word in enumerate(tokenize(text))
        ]

    def probability(self, context, word):
        if context not in self.levels:
            counts = self.counts[context]
            discounted = {
                word: n * self.factors[len(context)][min(n, 6)]
                for word, n in counts.items()
            }
            total = counts.total() + (discounted == counts)
            normalizer = (
                1 - sum(self.probability(context[1:], word) for word in counts)
                if context
                else len(counts) + 1
            )
            self.levels[context] = (
                discounted,
                total,
                (1 - sum(discounted.values()) / total) / normalizer,
            )
        discounted, total, backoff = self.levels[context]
        return (
            discounted[word] / total
            if word in discounted
            else backoff * (self.probability(context[1:], word) if context else 1)
        )

    def figures(self, text):
        tokens, total = tokenize(text), self.words.total()
        base_score = sum(
            math.log10((self.words[word] + 1) / (total + len(self.words) + 1))
            for word in tokens
        )
        score = sum(
            math.log10(self.probability(context, word))
            for context, word in self.pairs_of(text)
        )
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            total,
            base_score,
            score,
        )


def test_discounts_match_katz_formula():
    factors = good_turing_discounts({1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40})
    assert (
        factors[1:3] == pytest.approx([(0.6 - 0.24) / 0.76, (0.75 - 0.24) / 0.76])
        and factors[6] == 1
    )
    assert good_turing_discounts({1: 2, 3: 5})[1:4] == pytest.approx(
        [0.5, 0.75, 2.5 / 3]
    )


def test_word_hash_uses_all_bytes_and_is_independent_of_batch():
    words = sorted(
        {
            "a" * size + suffix
            for size in range(40)
            for suffix in ("", "\0", "\0\0", "b")
        }
    )
    hashes = katz._hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words) and hashes == [
        katz._hash_words(pa.array([word]))[0] for word in words
    ]


def test_every_stored_distribution_sums_to_one(spark):
    model = KatzModel.train(documents(spark, TRAINING), order=3)
    orders = [unigrams := model._unigrams]
    for n in (2, 3):
        pairs, contexts = (
            katz._decompress_columns(model._table(f"{name}-{n}").first().block)
            for name in ("pairs", "contexts")
        )
        orders.insert(0, katz._Shard(pairs, contexts, model._pair_factors(n)))
    # The rank of every vocabulary word, plus -1 to represent out-of-vocabulary words.
    words = np.append(np.arange(unigrams.n_words), -1)
    for history in [
        (END_TOKEN, END_TOKEN),
        ("together", "always"),
        ("baba", END_TOKEN),
        ("baba", "never seen"),
        ("never seen", "one"),
    ]:
        codes = unigrams.codes(katz._hash_words(pa.array(history)))
        context, backoff_context = unigrams.contexts(
            [np.full(len(words), code) for code in codes]
        )
        tokens = katz._Tokens.of(words, context, words, 0 * words, backoff_context)
        bigram_probs = katz._backoff_probabilities(orders[1:], tokens.backed_off())
        trigram_probs, backoff = orders[0].look_up(tokens)
        for probs in (
            bigram_probs,
            np.where(trigram_probs > 0, trigram_probs, backoff * bigram_probs),
        ):
            assert probs.sum() + unigrams.n_words * probs[-1] == pytest.approx(
                1, abs=1e-12
            )
        assert trigram_probs.any() == ("never seen" not in history)


@pytest.mark.parametrize(
    "settings", [MANY_SHARDS, {**MANY_SHARDS, "order": 3}, {"order": 4}], ids=[2, 3, 4]
)
def test_scores_match_reference_model(spark, space, settings):
    KatzModel.train(
        documents(spark, TRAINING, ("key", "word")), space.path("model"), **settings
    )
    rows = [*EDGE_CASE_ROWS, *TRAINING[55:64], (100, "ALWAYS always apart")]
    scored = KatzModel(spark, space.path("model")).score(
        documents(spark, rows, ("score", "key", "n_tokens"))
    )
    reference = ReferenceKatzModel(
        (text for _, text in TRAINING), settings.get("order", 2)
    )
    expected = sort_rows((doc_id, *reference.figures(text)) for doc_id, text in rows)
    for actual_row, expected_row in zip(
        tuples(scored, *SCORE_COLUMNS), expected, strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = KatzModel.train(documents(spark, []))
    assert tuples(model.score(documents(spark, [(1, "a b")])), *SCORE_COLUMNS) == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert tuples(model.score(documents(spark, []))) == []
