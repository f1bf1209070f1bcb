"""Language identification with one unigram model per language over a shared, fixed vocabulary of subword pieces.

A word's segmentation is latent: its probability is summed over all segmentations with the forward algorithm. Each
language's piece probabilities are fitted by expectation-maximisation, so each favours its own segmentations.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from depotbooks.llm.arrays import (
    find_first_indices,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from depotbooks.llm.batches import BATCH_BYTES, Columns, with_computed_columns
from depotbooks.llm.corpus import sample_labelled_docs
from depotbooks.llm.segmentation import PROBABILITY_FLOOR, Lattice, Vocabulary
from depotbooks.llm.words import byte_class, split_words

UNDETERMINED = "und"

_LETTERS = byte_class(rb"[a-z\x80-\xFF]")
_UNSEEN_COUNT = 0.02

# A lattice holds one value per byte and language; this limits how many are in memory at once.
_LATTICE_CELLS = 1 << 19


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``probabilities`` has one row per vocabulary piece and one column per language."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    probabilities: np.ndarray


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    max_examples: int = 20_000,
    max_bytes_per_language: int = 2 << 20,
    iterations: int = 6,
) -> LanguageModel:
    """Fit a model per ``lang`` on a sample capped at ``max_bytes_per_language`` each and ``max_examples`` in total.

    Each language is fitted in its own task. Rows with a null ``lang`` or no text are ignored.
    """
    vocabulary = Vocabulary(pieces)
    examples = docs.select(
        xxhash64("text").alias("doc_id"), make_valid_utf8("text").alias("text"), "lang"
    )
    labels = examples.select(
        "doc_id", col("lang").cast("string").alias("label")
    ).distinct()
    sample = sample_labelled_docs(
        examples.drop("lang"), labels, max_examples, max_bytes_per_language
    )

    def fit_language(rows: pa.Table) -> pa.Table:
        probabilities = _fit_pieces(
            vocabulary, rows.sort_by("key")["text"].combine_chunks(), iterations
        )
        return pa.table({"label": rows["label"][:1], "probabilities": [probabilities]})

    fitted = sample.groupBy("label").applyInArrow(
        fit_language, "label string, probabilities array<double>"
    )
    fitted = fitted.toArrow().sort_by("label")
    probabilities = (
        pc.list_flatten(fitted["probabilities"])
        .to_numpy()
        .reshape(-1, len(vocabulary.pieces))
    )
    return LanguageModel(
        vocabulary, fitted["label"].to_pylist(), np.ascontiguousarray(probabilities.T)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of the whole ``text``, and its probability as ``score``.

    The prior over languages is uniform, and ties go to the first language by name. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Rows are scored
    independently, and other columns are preserved.
    """
    predict = partial(_predict_languages, model)
    return with_computed_columns(
        docs,
        "lang_pred string, score double",
        predict,
        make_valid_utf8("text"),
        chunk_bytes=2 * BATCH_BYTES,
    )


class _DistinctWords:
    """The distinct words in a batch of texts, lowercased and prefixed with a space to match the vocabulary."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.utf8_lower(texts), _LETTERS)
        self.by_text = words.offsets
        self.codes, hashes = pd.factorize(words.hashes())
        first_indices = find_first_indices(self.codes, len(hashes))
        self._offsets = lengths_to_offsets(words.lengths[first_indices] + 1)
        self._data = words.data[
            concat_ranges(
                words.starts[first_indices] - 1, words.lengths[first_indices] + 1
            )
        ]
        self._data[self._offsets[:-1]] = ord(" ")

    def lattices(
        self, vocabulary: Vocabulary, chunk_bytes: int
    ) -> Iterator[tuple[slice, Lattice]]:
        chunk_starts = np.searchsorted(
            self._offsets, range(0, len(self._data), chunk_bytes)
        )
        for start, end in pairwise(np.union1d(chunk_starts, len(self._offsets) - 1)):
            offsets = self._offsets[start : end + 1]
            yield slice(start, end), Lattice(
                vocabulary, self._data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


def _fit_pieces(vocabulary: Vocabulary, texts: pa.Array, iterations: int) -> np.ndarray:
    words = _DistinctWords(texts)
    word_counts = np.bincount(words.codes)
    lattices = list(words.lattices(vocabulary, _LATTICE_CELLS))
    probabilities = np.full(len(vocabulary.pieces), 1 / len(vocabulary.pieces))
    for _ in range(iterations):
        counts = np.full(len(probabilities), _UNSEEN_COUNT)
        for word_slice, lattice in lattices:
            counts += lattice.expected_counts(probabilities, word_counts[word_slice])
        probabilities = np.maximum(counts / counts.sum(), PROBABILITY_FLOOR)
    return probabilities


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = _DistinctWords(texts)
    word_log_probs = np.empty((len(model.languages), words.codes.max(initial=-1) + 1))
    for word_slice, lattice in words.lattices(
        model.vocabulary, _LATTICE_CELLS // len(model.languages)
    ):
        word_log_probs[:, word_slice] = lattice.log_likelihoods(model.probabilities).T
    text_log_probs = np.stack(
        [
            row_sums(log_probs.take(words.codes), words.by_text)
            for log_probs in word_log_probs
        ]
    )

    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    predicted_indices = np.where(
        has_letter, text_log_probs.argmax(axis=0), len(model.languages)
    )
    return labels.take(predicted_indices), has_letter / np.exp(
        text_log_probs - text_log_probs.max(axis=0)
    ).sum(axis=0)
