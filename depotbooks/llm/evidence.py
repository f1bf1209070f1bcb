"""Count-based label statistics for words and their prefixes and suffixes, used as neural network inputs.

Labels apply to whole documents and are determined by a few words in thousands. With only a few hundred labels, a
network cannot learn embeddings that isolate those words; it memorises the documents instead. Counts can isolate
them, and the network then learns how to weight the counts, individually and in context.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from depotbooks.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    flag_run_starts,
    sliding_uint64,
    find_first_indices,
    mix64,
    offsets_to_row_indices,
)
from depotbooks.llm.batches import iter_chunks
from depotbooks.llm.words import ALPHANUMERIC, Words, split_words

EVIDENCE_COLUMNS = 4

_AFFIX_BYTES = (4, 5, 6, 7)
_CONTEXT_BITS = 20
_CHUNK_BYTES = 1 << 18

# Assumed probability that an occurrence of a decisive word is in a text with label 1.
_DECISIVE_THRESHOLD = 0.97
_PRIOR_OCCURRENCES = 4


def split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


class LexicalEvidence:
    """Counts deduplicated occurrences of each word and affix for labels 0 and 1.

    Only a word's first occurrence in each text is counted, and occurrences between the same two neighbouring words
    count once. This keeps a document with many near-duplicates from making its ordinary words look predictive.
    """

    def __init__(self, negative_texts: pa.Array, positive_texts: pa.Array):
        occurrences = _extract_features(positive_texts)
        repeats = occurrences[~flag_run_starts(occurrences)]
        features = repeats[flag_run_starts(repeats)]
        positive_counts = _count_occurrences(features, occurrences)
        positive_total = len(occurrences)
        del occurrences, repeats
        occurrences = _extract_features(negative_texts)
        counts = np.stack(
            [_count_occurrences(features, occurrences), positive_counts], axis=1
        )
        self._share_of_ones = (positive_total + 1) / (
            len(occurrences) + positive_total + 2
        )
        self._traits = pd.Index(features)
        # Leave-one-out: exclude a training text's own occurrence. The last row is for unknown features.
        self._tables = {
            label: np.vstack(
                [self._weigh(np.maximum(counts - own_counts, 0)), [0, 0]]
            ).astype(np.float32)
            for label, own_counts in {None: [0, 0], 0: [1, 0], 1: [0, 1]}.items()
        }

    def of(
        self,
        words: Words,
        word_indices: np.ndarray,
        hashes: np.ndarray,
        own_label: int | None,
    ) -> np.ndarray:
        """Return each selected word's decisiveness and label 1 log ratio, then the maximum of each over its affixes."""
        table = self._tables[own_label]
        evidence = np.zeros((2, len(word_indices), 2), np.float32)
        for feature_type, (rows, features) in enumerate(
            _traits(words, word_indices, hashes)
        ):
            scores = evidence[min(feature_type, 1)]
            scores[rows] = np.maximum(
                scores.take(rows, axis=0),
                table.take(self._traits.get_indexer(features), axis=0),
            )
        return np.hstack(evidence)

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        priors = np.array([1 - self._share_of_ones, self._share_of_ones])
        decisiveness = np.log1p(
            np.maximum(
                counts
                @ np.log([1 - _DECISIVE_THRESHOLD, _DECISIVE_THRESHOLD] / priors),
                0,
            )
        )
        log_ratio = np.maximum(
            np.log(counts / priors + _PRIOR_OCCURRENCES) @ [-1, 1], 0
        )
        return np.stack([decisiveness, log_ratio], axis=1) * (counts[:, 1:] > 1) / 2


def _traits(
    words: Words, word_indices: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions in ``word_indices`` and their feature hashes: whole words, then each prefix and suffix size."""
    yield np.arange(len(word_indices)), hashes >> _CONTEXT_BITS
    windows = sliding_uint64(words.data)
    starts = words.starts[word_indices]
    lengths = words.lengths[word_indices]
    for size in _AFFIX_BYTES:
        rows = np.flatnonzero(lengths > size)
        for is_suffix, affix_starts in enumerate(
            [starts[rows], starts[rows] + lengths[rows] - size]
        ):
            yield rows, mix64(
                windows[affix_starts] & LOW_BYTE_MASKS[size]
                | np.uint64(is_suffix << 63)
            ) >> _CONTEXT_BITS


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return sorted feature hashes, with one entry per deduplicated occurrence."""
    buffer = bytearray()
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        words = split_lowercase_words(chunk)
        hashes = words.hashes()
        codes, uniques = pd.factorize(
            hashes + mix64(offsets_to_row_indices(words.offsets))
        )
        first_indices = find_first_indices(codes, len(uniques))
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        text_starts = words.offsets[words.offsets < len(hashes)]
        prev_hashes[text_starts] = next_hashes[text_starts - 1] = 0
        contexts = (
            mix64(
                prev_hashes[first_indices] * GOLDEN_RATIO_64
                + next_hashes[first_indices]
            )
            >> 64 - _CONTEXT_BITS
        )
        for rows, features in _traits(words, first_indices, hashes[first_indices]):
            buffer += (features << _CONTEXT_BITS | contexts[rows]).tobytes()
    occurrences = np.frombuffer(buffer, np.uint64)
    occurrences.sort()
    is_first = flag_run_starts(occurrences)
    occurrences >>= _CONTEXT_BITS
    return occurrences[is_first]


def _count_occurrences(features: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    return np.searchsorted(occurrences, features, "right") - np.searchsorted(
        occurrences, features
    )
