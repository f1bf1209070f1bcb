from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import queries
from depotbooks.llm.quality import (
    FactorisationMachine,
    Features,
    fit_quality,
    score_quality,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, words

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed, n_words):
    """Return low-quality text: pipe-separated words for odd seeds, a repeated word pair for even seeds."""
    return (
        " | ".join(words(seed, n_words))
        if seed % 2
        else " ".join(words(seed, 2) * (n_words // 2))
    )


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(20, 4, rng)
    model.table, model.bias = rng.normal(size=(20, 5)), 0.3
    indices = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    terms = model.table[indices] * values[:, None]
    expected = (
        0.3
        + terms[:, 0].sum()
        + sum(left @ right for left, right in combinations(terms[:, 1:], 2))
    )
    assert model.logits(
        Features(indices, values, np.array([0, 0, 9]))
    ) == pytest.approx([0.3, expected])


def test_factorisation_machine_learns_xor():
    xor_features = Features(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(0, 9, 2)
    )
    model = FactorisationMachine(4, 3, np.random.default_rng(0))
    model.train([(xor_features, np.array([0, 1, 1, 0]))], 200)
    assert (model.logits(xor_features) * [-1, 1, 1, -1] > 2).all()


def test_scores_unseen_and_edge_case_rows(spark, documents):
    examples = {
        seed: (
            generate_low_quality_text(seed, 60)
            if seed % 5 == 0
            else generate_prose(seed, 60)
        )
        for seed in range(200)
    }
    labels = [
        *((seed, int(seed % 5 > 0)) for seed in examples),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality(
        documents(examples),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["n_chars", "source"],
        steps=200,
    )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(500, 60) + " " + generate_low_quality_text(502, 200_000),
        generate_low_quality_text(501, 60),
        generate_prose(500, 60),
    ]
    docs = documents([(None, text) for text in texts * 2]).withColumn(
        "score", lit("theirs")
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert scores[: len(texts)] == scores[len(texts) :] and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)
    assert [score >= 0.3 for score in scores[-3:]] == [False, False, True]


def test_scores_are_neutral_without_training_data(spark, documents):
    model = fit_quality(documents({}), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(documents({}), model).collect() == []
    assert score_quality(
        documents({1: "some words"}), model
    ).first().score == pytest.approx(0.5, abs=0.01)


def test_accuracy_on_held_out_sample_data(spark, sample_dir, sample_column):
    labels = sample_column("labels", "quality")
    predictions = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in predictions]) > 0.97
