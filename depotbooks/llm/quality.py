"""Score document quality with a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and each feature pair contributes the dot product of its
vectors. This captures interactions, such as symbol density mattering only in text with short words. The pairwise
term is computed in linear time as half the difference between the square of the sum and the sum of the squares.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit, log2, rint, signum
from pyspark.sql.types import NumericType

from depotbooks.llm.arrays import (
    GOLDEN_RATIO_64,
    flag_run_starts,
    flatten_bytes,
    hash_spans,
    mix64,
    offsets_to_row_indices,
    row_sums,
    sigmoid,
)
from depotbooks.llm.batches import Columns, quoted_col, with_computed_columns
from depotbooks.llm.corpus import collect_binary_examples
from depotbooks.llm.words import NOT_SPACE, Words, byte_class, split_words

_HASHED_SLOTS = 1 << 18
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:?'\"]",
        rb"[!#-&(-+/<->@\[-`{-~-]",
        rb"\n",
        rb"[\x80-\xFF]",
    )
]

# Number of evenly spaced knots per statistic. A value in [0, 1] is linearly interpolated between its two nearest knots.
_KNOTS = 9
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


class Features(NamedTuple):
    """A sparse feature matrix in CSR format: feature indices (``slots``), values and per-document offsets."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class FactorisationMachine:
    """A second-order factorisation machine. Each row of ``table`` holds a slot's linear weight, then its latent vector."""

    def __init__(self, n_slots: int, rank: int, rng: np.random.Generator):
        self.bias = 0.0
        self.table = rng.normal(0, 0.01, (n_slots, 1 + rank)).astype(np.float32)
        self.table[:, 0] = 0

    def logits(self, features: Features) -> np.ndarray:
        return self._forward(features)[0]

    def train(self, batches: Sequence[tuple[Features, np.ndarray]], steps: int) -> None:
        """Minimise the logistic loss with AdaGrad, cycling through the batches."""
        squared_gradients = np.full_like(self.table, 1e-4)
        for step in range(steps if batches else 0):
            features, labels = batches[step % len(batches)]
            logits, terms, sums = self._forward(features)
            errors = (sigmoid(logits) - labels) / len(labels)

            row_indices = offsets_to_row_indices(features.offsets)
            feature_gradients = sums[row_indices] - terms
            feature_gradients[:, 0] = 1
            feature_gradients *= (errors[row_indices] * features.values)[:, None]
            codes, slots = pd.factorize(features.slots)
            gradient = np.stack(
                [np.bincount(codes, column) for column in feature_gradients.T], axis=1
            )
            gradient += _WEIGHT_DECAY * self.table[slots]

            squared_gradients[slots] += gradient**2
            self.table[slots] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients[slots])
            )
            self.bias -= _LEARNING_RATE * float(errors.sum())

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(features.slots, axis=0) * features.values[:, None]
        sums = row_sums(terms, features.offsets)
        sum_of_squares = row_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets
        )
        interactions = ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
        return self.bias + (sums[:, 0] + interactions).astype(np.float64), terms, sums


class QualityModel(NamedTuple):
    machine: FactorisationMachine
    metadata: Sequence[str]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 8000,
    max_example_bytes: int = 24 << 20,
    rank: int = 7,
    steps: int = 600,
) -> QualityModel:
    """Train on the ``text`` and ``metadata`` columns of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    The model is fitted on a class-balanced sample capped at ``max_examples`` texts and ``max_example_bytes``. Its
    bias is then corrected to match the class distribution of all labels. With no labels, every score is about 0.5.
    """
    encoded_docs = docs.select(
        "doc_id", "text", _encode_metadata(docs, metadata).alias("metadata")
    )
    examples = collect_binary_examples(
        encoded_docs, labels, max_examples, max_example_bytes
    )
    rng = np.random.default_rng(0)
    shuffled = examples.rows.take(rng.permutation(len(examples.rows))).combine_chunks()
    batches = [
        (extract_features(batch["text"], batch["metadata"]), batch["label"].to_numpy())
        for batch in shuffled.to_batches(_BATCH_ROWS)
    ]
    machine = FactorisationMachine(_HASHED_SLOTS + _NUM_STATISTICS * _KNOTS, rank, rng)
    machine.train(batches, steps)
    machine.bias += examples.log_odds_correction
    return QualityModel(machine, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1 given each row's full ``text`` and metadata.

    Null text is treated as empty, and null metadata is a separate category. Rows are scored independently, so
    duplicate rows get identical scores. Other columns are unchanged.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
        return [sigmoid(model.machine.logits(extract_features(texts, metadata)))]

    return with_computed_columns(
        docs,
        "score double",
        score_batch,
        "text",
        _encode_metadata(docs, model.metadata),
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> Features:
    """Build sparse features from text statistics, metadata and the square roots of relative term frequencies."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    hashes = words.hashes()
    distinct_hashes, counts, offsets = _count_within_texts(hashes, words.offsets)
    term_freqs = counts / np.diff(words.offsets)[offsets_to_row_indices(offsets)]

    knot_positions = np.clip(
        _compute_text_statistics(texts, words, hashes, term_freqs, offsets), 0, 1 - 1e-9
    ) * (_KNOTS - 1)
    upper_weights, lower_knots = np.modf(knot_positions)
    knot_slots = (
        _HASHED_SLOTS
        + np.arange(_NUM_STATISTICS) * _KNOTS
        + lower_knots.astype(np.int64)
    )
    data, byte_offsets = flatten_bytes(metadata.flatten())
    metadata_slots = (
        (hash_spans(data, byte_offsets[:-1], np.diff(byte_offsets)) % _HASHED_SLOTS)
        .view(np.int64)
        .reshape(len(texts), -1)
    )

    fixed_slots = np.hstack([knot_slots, knot_slots + 1, metadata_slots])
    fixed_values = np.hstack(
        [1 - upper_weights, upper_weights, np.ones(metadata_slots.shape)]
    )
    insert_positions = np.repeat(offsets[:-1], fixed_slots.shape[1])
    return Features(
        np.insert(
            distinct_hashes % _HASHED_SLOTS, insert_positions, fixed_slots.ravel()
        ),
        np.insert(
            np.sqrt(term_freqs, dtype=np.float32),
            insert_positions,
            fixed_values.ravel(),
        ),
        offsets + np.arange(len(offsets)) * fixed_slots.shape[1],
    )


def _encode_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Encode metadata columns as strings such as ``n_chars=11``. Numeric values are binned on a log2 scale."""

    def encode_column(name: str) -> Column:
        value = quoted_col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return concat_ws("=", lit(name), value.cast("string"))

    return array(*map(encode_column, metadata)).cast("array<string>")


def _count_within_texts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes (truncated to 32 bits), their counts and the row offsets."""
    keys = np.sort(
        offsets_to_row_indices(offsets) << 32 | (hashes >> 32).view(np.int64)
    )
    run_starts = np.flatnonzero(flag_run_starts(keys))
    return (
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(run_starts, offsets),
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: Words,
    hashes: np.ndarray,
    term_freqs: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute ``_NUM_STATISTICS`` statistics per text. A square-root transform spreads out typically small ratios."""
    data, byte_offsets = flatten_bytes(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[words.offsets < len(hashes)]] = 0
    n_distinct_bigrams = np.diff(
        _count_within_texts(
            mix64(prev_hashes * GOLDEN_RATIO_64 + hashes), words.offsets
        )[2]
    )
    return np.column_stack(
        [
            *(
                np.sqrt(row_sums(class_mask.take(data), byte_offsets) / n_bytes)
                for class_mask in _BYTE_CLASSES
            ),
            np.log2(n_bytes) / 20,
            row_sums(words.lengths, words.offsets) / n_words / 12,
            row_sums(words.lengths <= 3, words.offsets) / n_words,
            row_sums(prev_hashes == hashes, words.offsets) / n_words,
            np.diff(offsets) / n_words,
            n_distinct_bigrams / n_words,
            np.sqrt(row_sums(term_freqs**2, offsets)),
        ]
    )
