"""Tests for toxicity scoring, evaluated by held-out accuracy. All texts and insults are synthetic."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterworks.llm import queries, toxicity
from tests.frames import create_df, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def accuracy(spark, model, rows):
    scores = dict(
        tuples(toxicity.score(documents(spark, rows), model), "doc_id", "score")
    )
    return np.mean([(scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in rows])


@pytest.fixture(scope="module")
def examples():
    """Return rows where only matching insult/group pairs are toxic. Each term is equally common in non-toxic pairs."""
    rng, rows = random.Random(0), []
    for doc_id in range(1_500):
        insult, group = rng.randrange(2), rng.randrange(2)
        terms = (
            [["grubby", "vermin"][insult], ["Zorks,", "Quibs!"][group]]
            if doc_id % 3
            else []
        )
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id, 15), *terms]),
                int(bool(terms) and insult == group),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples[:1_200]]
    return toxicity.train(
        documents(spark, examples),
        create_df(spark, LABELS_SCHEMA, [*labels, (None, 1), (5, None), (-7, 1)]),
    )


def test_learns_interactions_that_linear_weights_miss(spark, examples, model):
    assert accuracy(spark, model, examples[1_200:]) >= 0.98
    assert (
        accuracy(spark, replace(model, factors=model.factors * 0), examples[1_200:])
        <= 0.85
    )


def test_learns_interactions_between_individually_uninformative_terms(spark):
    # Each insult and each group appears equally often in toxic and non-toxic texts.
    rows = []
    for doc_id in range(1_500):
        insult, group = divmod(doc_id % 4, 2)
        terms = [["grubby", "vermin"][insult], ["Zorks,", "Quibs!"][group]]
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id, 15), *terms]),
                int(insult == group),
            )
        )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows[:1_200]]
    )
    assert (
        accuracy(spark, toxicity.train(documents(spark, rows), labels_df), rows[1_200:])
        >= 0.98
    )


def test_chunked_training_learns_many_rare_terms(spark):
    # 1,500 insults and 1,500 non-toxic words, each appearing in three labelled texts.
    phrases = [
        " ".join(f"{(n // 2 * 5 + pos) % 1_500}{'xy'[n % 2]}" for pos in range(5))
        for n in range(2_400)
    ]
    rows = [
        (n, f"{phrase} {generate_text(n, 3)}", n % 2)
        for n, phrase in enumerate(phrases)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows[:1_800]]
    )
    model = toxicity.train(documents(spark, rows), labels_df, counts_at_once=20_000)
    assert accuracy(spark, model, rows[1_800:]) >= 0.98


def test_chunked_training_yields_same_weights_and_visits_examples_equally(
    spark, examples, monkeypatch
):
    corpus_df = documents(spark, examples)
    labels_df = create_df(spark, LABELS_SCHEMA, [(row[0], row[2]) for row in examples])
    original_features = toxicity.ToxicityModel.features
    word_counts = []

    def features_spy(model, bags):
        word_counts.extend(bags.n_words)
        return original_features(model, bags)

    monkeypatch.setattr(toxicity, "MIN_STEPS", 20)
    baseline_model = toxicity.train(corpus_df, labels_df)
    monkeypatch.setattr(toxicity.ToxicityModel, "features", features_spy)
    chunked_model = toxicity.train(
        corpus_df.repartition(5), labels_df, counts_at_once=12_000
    )
    assert all(
        np.array_equal(a, b)
        for a, b in zip(vars(baseline_model).values(), vars(chunked_model).values())
    )
    assert (
        len(word_counts) == 4 * len(examples)
        and word_counts == word_counts[: len(examples)] * 4
    )
    assert sorted(word_counts[: len(examples)]) == sorted(
        len(text.split()) for _, text, _ in examples
    )


def test_scores_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    size = 2**toxicity.HASH_BITS + 1
    random_params = (
        rng.random(size - 1),
        rng.normal(0, 0.3, size),
        rng.normal(0, 0.3, (3, size)),
        np.array([-0.5]),
    )
    model = toxicity.ToxicityModel(*random_params)
    labels = np.array([1, 0, 0])
    features = model.features(
        toxicity.TermBags.of(pa.array(["grubby grubby Zorks!", "", "kind Zorks"]))
    )

    def predict_brute_force():
        for stop, n_terms in zip(features.sizes.cumsum(), features.sizes):
            terms = list(zip(features.columns, features.values.astype(float)))[
                stop - n_terms : stop
            ]
            linear = sum(model.weights[term] * value for term, value in terms)
            pairwise = sum(
                model.factors[:, a] @ model.factors[:, b] * x * y
                for (a, x), (b, y) in combinations(terms, 2)
            )
            yield 1 / (1 + np.exp(-model.bias[0] - linear - pairwise))

    def perturbed_loss(params, term, delta):
        params[term] += delta
        loss = -sum(
            np.log(p if label else 1 - p)
            for p, label in zip(predict_brute_force(), labels)
        )
        params[term] -= delta
        return loss

    (probabilities, vectors), active_terms = model.forward(features), np.unique(
        features.columns
    )
    assert probabilities == pytest.approx(list(predict_brute_force()))
    gradients = toxicity.compute_gradients(
        model, features, active_terms, probabilities - labels, vectors
    )
    for params, gradient in zip(
        [model.weights, *model.factors], gradients, strict=True
    ):
        expected = [
            (perturbed_loss(params, term, 1e-5) - perturbed_loss(params, term, -1e-5))
            / 2e-5
            for term in active_terms
        ]
        assert gradient == pytest.approx(expected, abs=1e-6)


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "grubby Zorks"),
        (2, "grubby Zorks"),
        (3, generate_text(3, 40) + " " * 200_000 + "GRUBBY zorks"),
    ]
    scored_rows = tuples(
        toxicity.score(documents(spark, rows, ("score", "terms")), model),
        "doc_id",
        "score",
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[901] == scores[902] < 0.3 < scores[1] == scores[2] and scores[3] > 0.3


def test_held_out_labels_do_not_leak_into_training(spark, examples):
    corpus_df = documents(spark, examples[:400])
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in examples[:400]]
    )
    corrupted_df = labels_df.withColumn(
        "toxic", F.when(queries.is_held_out(4), 1).otherwise(F.col("toxic"))
    )
    expected, actual = (
        tuples(queries.with_toxicity(corpus_df, df), "doc_id", "score")
        for df in (labels_df, corrupted_df)
    )
    assert expected == actual


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.train(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert all(
        score < 0.05
        for (score,) in tuples(
            toxicity.score(documents(spark, EDGE_CASE_ROWS), model), "score"
        )
    )
    assert tuples(toxicity.score(documents(spark, []), model)) == []
