import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import queries
from depotbooks.llm.recurrent import AttentionGRU, Weights
from depotbooks.llm.toxicity import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, insert_insults

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(spark, documents):
    texts = {
        seed: (
            insert_insults(generate_prose(seed, 150), seed)
            if seed % 5 == 0
            else generate_prose(seed, 150)
        )
        for seed in range(300)
    }
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in texts),
        (0, 1),
        (1, None),
        (None, 1),
        (300, 0),
        (301, 1),
    ]
    docs = documents(texts | {300: None, 301: "?!"})
    return fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), steps_per_pick=40
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionGRU(3, 2, rng)
    network.weights = Weights(*(weight.astype(float) for weight in network.weights))
    inputs = rng.normal(size=(5, 3, 3))
    labels = np.array([0, 1, 1])
    mask = np.arange(5)[:, None] < [5, 3, 1]

    def compute_loss():
        probabilities = 0.1 + 0.9 / (1 + np.exp(-network.logits(inputs, mask)))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    weight_grads, input_grads = network.gradients(inputs, mask, labels, noise=0.1)
    for values, gradient in zip(
        [*network.weights, inputs], [*weight_grads, input_grads]
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize(
    "count", [1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + STRIDE_WORDS, 1000]
)
def test_windows_overlap_and_cover_every_word(model, count):
    windows = model.read(
        pa.array([" ".join(f"w{number}" for number in range(count))])
    ).windows
    assert set(windows.ravel()) - {-1} == set(range(count))
    assert (
        windows[:-1, STRIDE_WORDS:] == windows[1:, : WINDOW_WORDS - STRIDE_WORDS]
    ).all()


def test_detects_insults_anywhere_in_long_text(documents, model):
    long_text = generate_prose(900, 100_000)
    toxic_text = insert_insults(generate_prose(901, 30), 0).upper()
    texts = [
        long_text,
        f"{long_text} {toxic_text}",
        f"{long_text} {toxic_text} {long_text}",
        toxic_text,
        generate_prose(902, 30),
    ]
    scores = [
        row.score
        for row in score_toxicity(documents(enumerate(texts)), model).collect()
    ]
    assert [score >= 0.3 for score in scores] == [False, True, True, True, False]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(documents, model):
    docs = documents(
        [
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS * 2,
                "xrum" * 250_000,
                insert_insults(generate_prose(903, 40), 0),
            ]
        ]
    )
    docs = docs.withColumns({"score": lit("theirs"), "row": lit(1)})
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]
    assert [row.score for row in score_toxicity(docs, model).collect()[:3]] == [0, 0, 0]


@pytest.mark.parametrize("texts", [{}, {1: "only one label"}])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, documents, texts):
    docs = documents(texts)
    model = fit_toxicity(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert drop_toxic(docs, model).collect() == docs.collect()


def test_classifies_held_out_sample_documents(spark, sample_dir, sample_column):
    labels = sample_column("labels", "toxic")
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) > 0.8
    assert np.mean([row.predicted for row in held_out if not labels[row.doc_id]]) < 0.03
