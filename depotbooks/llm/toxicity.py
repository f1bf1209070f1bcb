"""Toxicity scoring with a bidirectional GRU and attention over word and character features.

Each text is split into overlapping word windows that cover all of it, and its score is the maximum window score.
Training uses multiple-instance learning: each round selects the highest-scoring window of every labelled text and
trains on those. A word's input vector concatenates its embedding, its pooled character trigram embeddings and its
``LexicalEvidence`` features.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct

from depotbooks.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    binary_array,
    sliding_uint64,
    find_first_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    sigmoid,
)
from depotbooks.llm.batches import Columns, iter_chunks, with_computed_columns
from depotbooks.llm.corpus import collect_binary_examples
from depotbooks.llm.evidence import (
    EVIDENCE_COLUMNS,
    LexicalEvidence,
    split_lowercase_words,
)
from depotbooks.llm.recurrent import Adam, AttentionGRU
from depotbooks.llm.words import Words

WINDOW_WORDS = 64
STRIDE_WORDS = 48

_WORD_SLOTS = 1 << 16
_TRIGRAM_SLOT_BITS = 13
_EMBEDDING_DIM = 6
_HIDDEN_UNITS = 16
_LONG_WORD_BYTES = 16

_WINDOW_BATCH_SIZE = 256
_BATCH_PER_LABEL = 32
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1

# Probability that a window from a toxic text has no toxic content, due to a selection or labelling error.
_LABEL_NOISE = 0.1


class _EncodedBatch(NamedTuple):
    """Texts encoded as network input. ``windows`` indexes the ``vectors`` of the distinct words; -1 is padding."""

    words: Words
    vectors: np.ndarray
    windows: np.ndarray
    window_starts: np.ndarray
    window_offsets: np.ndarray
    word_slots: np.ndarray
    trigram_slots: np.ndarray
    trigram_offsets: np.ndarray


class ToxicityModel:
    def __init__(self, evidence: LexicalEvidence, rng: np.random.Generator):
        self.evidence = evidence
        self.word_embeddings = np.zeros((_WORD_SLOTS, _EMBEDDING_DIM), np.float32)
        self.trigram_embeddings = np.zeros(
            (1 << _TRIGRAM_SLOT_BITS, _EMBEDDING_DIM), np.float32
        )
        self.network = AttentionGRU(
            2 * _EMBEDDING_DIM + EVIDENCE_COLUMNS + 1, _HIDDEN_UNITS, rng
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        encoded = self.read(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            offsets_to_row_indices(encoded.window_offsets),
            self.window_logits(encoded),
        )
        return sigmoid(max_logits)

    def window_logits(self, encoded: _EncodedBatch) -> np.ndarray:
        logits = np.empty(len(encoded.windows))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            windows = encoded.windows[start : start + _WINDOW_BATCH_SIZE].T
            inputs = encoded.vectors.take(windows, axis=0)
            logits[start : start + _WINDOW_BATCH_SIZE] = self.network.logits(
                inputs, windows >= 0
            )
        return logits

    def read(self, texts: pa.Array, training_label: int | None = None) -> _EncodedBatch:
        words = split_lowercase_words(texts)
        word_ids, hashes = pd.factorize(words.hashes())
        first_indices = find_first_indices(word_ids, len(hashes))
        starts = words.starts[first_indices]
        lengths = words.lengths[first_indices]

        byte_indices = concat_ranges(starts, lengths)
        remaining_bytes = np.repeat(starts + lengths, lengths) - byte_indices
        trigrams = (
            sliding_uint64(words.data)[byte_indices]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 3)]
        )
        trigram_slots = (trigrams * GOLDEN_RATIO_64 >> 64 - _TRIGRAM_SLOT_BITS).view(
            np.int64
        )
        word_slots = (hashes % _WORD_SLOTS).view(np.int64)
        trigram_offsets = lengths_to_offsets(lengths)
        vectors = np.zeros(
            (len(hashes) + 1, self.network.weights.incoming.shape[-2]), np.float32
        )
        trigram_sums = row_sums(
            self.trigram_embeddings.take(trigram_slots, axis=0), trigram_offsets
        )
        vectors[:-1] = np.column_stack(
            [
                self.word_embeddings.take(word_slots, axis=0),
                trigram_sums * _compute_trigram_weights(trigram_offsets),
                self.evidence.of(words, first_indices, hashes, training_label),
                np.ones(len(hashes), np.float32),
            ]
        )

        n_words = np.diff(words.offsets)
        n_windows = np.maximum(-(-(n_words - WINDOW_WORDS) // STRIDE_WORDS), 0) + (
            n_words > 0
        )
        window_starts = np.repeat(
            words.offsets[:-1], n_windows
        ) + STRIDE_WORDS * concat_ranges(0, n_windows)
        word_indices = window_starts[:, None] + np.arange(WINDOW_WORDS)
        word_indices[
            word_indices >= np.repeat(words.offsets[1:], n_windows)[:, None]
        ] = -1
        windows = np.append(word_ids, -1).take(word_indices)
        return _EncodedBatch(
            words,
            vectors,
            windows,
            window_starts,
            lengths_to_offsets(n_windows),
            word_slots,
            trigram_slots,
            trigram_offsets,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_example_bytes: int = 16 << 20,
    n_rounds: int = 3,
    steps_per_pick: int = 100,
) -> ToxicityModel | None:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``label``: 1 for toxic, 0 for clean.

    The network is fitted on a balanced sample of at most ``max_examples`` texts and ``max_example_bytes``, and its
    bias is then corrected to the class prior of the full label set. Return None if either class has no words.
    """
    texts_by_label, log_odds_correction = _collect_training_texts(
        docs, labels, max_examples, max_example_bytes
    )
    pa.default_memory_pool().release_unused()
    if not all(map(len, texts_by_label)):
        return None

    rng = np.random.default_rng(0)
    model = ToxicityModel(LexicalEvidence(*texts_by_label), rng)
    optimiser = Adam(model.network.weights, _WEIGHT_DECAY)
    for round_index, learning_rates in enumerate(
        np.linspace(_LEARNING_RATE, 0, n_rounds * steps_per_pick, False).reshape(
            n_rounds, -1
        )
    ):
        top_windows = [
            _select_most_toxic_windows(model, texts, label, by_network=round_index > 0)
            for label, texts in enumerate(texts_by_label)
        ]
        for learning_rate in learning_rates.tolist():
            batch = [
                windows.take(rng.integers(len(windows), size=_BATCH_PER_LABEL))
                for windows in top_windows
            ]
            _train_step(
                model,
                optimiser,
                [model.read(windows, label) for label, windows in enumerate(batch)],
                learning_rate,
            )
    model.network.weights.bias[:] += log_odds_correction + np.log(
        len(texts_by_label[1]) / len(texts_by_label[0])
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    Null texts and texts without words score 0, as does every text if ``model`` is None. Rows are scored
    independently, so duplicate rows get equal scores. Other columns are unchanged.
    """
    if model is None:
        return docs.withColumn("score", lit(0.0))
    return with_computed_columns(
        docs, "score double", partial(_score_texts, model), make_valid_utf8("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") < threshold).select("row.*")


def _collect_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[pa.Array], float]:
    """Return the sampled clean and toxic texts that contain words, and the log-odds correction for sampling."""
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    examples, correction = collect_binary_examples(texts, labels, max_rows, max_bytes)
    has_words = pc.match_substring_regex(examples["text"], r"[0-9A-Za-z]|[^\x00-\x7F]")
    label_masks = (
        pc.and_(has_words, pc.equal(examples["label"], label)) for label in (0, 1)
    )
    return [
        examples["text"].filter(mask).combine_chunks() for mask in label_masks
    ], correction


def _compute_trigram_weights(offsets: np.ndarray) -> np.ndarray:
    """Return each word's trigram weight. Long words are down-weighted so that they cannot dominate the input."""
    return np.minimum(_LONG_WORD_BYTES / np.diff(offsets), 1).astype(np.float32)[
        :, None
    ]


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    return [model.scores(texts)]


def _select_most_toxic_windows(
    model: ToxicityModel, texts: pa.Array, label: int, by_network: bool
) -> pa.Array:
    """Return each text's top window as a string, ranked by logit if ``by_network``, otherwise by lexical evidence."""
    window_texts = []
    for chunk in iter_chunks(texts):
        encoded = model.read(chunk, label)
        if by_network:
            scores = model.window_logits(encoded)
        else:
            scores = (
                (encoded.vectors[:, 2 * _EMBEDDING_DIM : -1] ** 4)
                .sum(axis=1)[encoded.windows]
                .sum(axis=1)
            )
        top_indices = np.lexsort(
            [-scores, offsets_to_row_indices(encoded.window_offsets)]
        )[encoded.window_offsets[:-1]]
        first_words = encoded.window_starts[top_indices]
        last_words = first_words + (encoded.windows[top_indices] >= 0).sum(axis=1) - 1
        starts = encoded.words.starts[first_words]
        lengths = (
            encoded.words.starts[last_words]
            + encoded.words.lengths[last_words]
            - starts
        )
        window_texts.append(
            binary_array(
                encoded.words.data[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
            )
        )
    return pa.concat_arrays(window_texts).cast(pa.string())


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    batches_by_label: list[_EncodedBatch],
    learning_rate: float,
) -> None:
    """Run one training step on clean and toxic windows. Embeddings use plain SGD, so rare words barely change."""
    inputs = np.hstack(
        [
            encoded.vectors.take(encoded.windows.T, axis=0)
            for encoded in batches_by_label
        ]
    )
    word_mask = np.hstack([encoded.windows.T >= 0 for encoded in batches_by_label])
    labels = np.repeat([0, 1], [len(encoded.windows) for encoded in batches_by_label])
    gradients, d_inputs = model.network.gradients(
        inputs, word_mask, labels, _LABEL_NOISE
    )
    optimiser.step(gradients, learning_rate)

    for label, encoded in enumerate(batches_by_label):
        word_ids, d_embedded = (
            encoded.windows.T.ravel() + 1,
            d_inputs[:, labels == label, : 2 * _EMBEDDING_DIM],
        )
        updates = [
            _EMBEDDING_LEARNING_RATE * np.bincount(word_ids, column.ravel())[1:]
            for column in np.moveaxis(d_embedded, -1, 0)
        ]
        word_updates, trigram_updates = np.hsplit(
            np.stack(updates, axis=1, dtype=np.float32), 2
        )
        trigram_updates *= _compute_trigram_weights(encoded.trigram_offsets)
        np.subtract.at(model.word_embeddings, encoded.word_slots, word_updates)
        np.subtract.at(
            model.trigram_embeddings,
            encoded.trigram_slots,
            trigram_updates[offsets_to_row_indices(encoded.trigram_offsets)],
        )
