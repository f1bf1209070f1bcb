"""Document fingerprints from locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are split and hashed again until
one remains. Deterministic coin tossing (Cole and Vishkin, 1986) chooses the boundaries from only a few symbols on
either side. A passage is therefore parsed into the same phrases wherever it occurs, apart from a few at its ends on
each level.

A fingerprint is the root hash of the text, followed by a min-wise sample of the hashes of all its phrases.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    lit,
    sequence,
    size,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from depotbooks.llm.arrays import (
    binary_array,
    flag_run_starts,
    flatten_bytes,
    list_array,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)
from depotbooks.llm.batches import Columns, with_computed_columns

_SAMPLE_BINS = 128
_ROOT_BYTES = 8

# Shorter phrases are common to unrelated texts in the same language, so they only fill bins with no longer phrase.
_MIN_SAMPLED_PHRASE_BYTES = 8

# Four rounds reduce 64-bit hashes to six labels, so local maxima are at most ten symbols apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(256, 256 + 16)) | 1
_BYTE_HASHES = mix64(np.arange(256))

# Parsing makes many passes over its arrays, which is fastest when they fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


class _ParseLevel(NamedTuple):
    """One level's phrases: their hashes (``names``), byte boundaries including the final end, and offsets by text."""

    names: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """Add or replace binary columns with the fingerprints of whole texts, e.g. ``fingerprint="text"``.

    A fingerprint depends only on its text, so identical texts and duplicate rows get the same one. Null is treated
    as empty text. Other columns are preserved.
    """

    def fingerprint_columns(*columns: pa.Array) -> Columns:
        return [_compute_fingerprints(column) for column in columns]

    schema = ", ".join(f"{name} binary" for name in texts)
    return with_computed_columns(
        docs,
        schema,
        fingerprint_columns,
        *texts.values(),
        chunk_bytes=len(texts) * _CHUNK_BYTES,
    )


def with_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Add or replace ``signatures``: ``start``, ``end`` and hash (``name``) of each phrase of at least ``min_bytes``.

    Texts that share a passage share the signatures inside it. A null or short text has none.
    """
    schema = "signatures array<struct<start: bigint, end: bigint, name: bigint>>"
    return with_computed_columns(
        docs,
        schema,
        partial(_compute_signatures, min_bytes),
        "text",
        chunk_bytes=_CHUNK_BYTES,
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints; 1 if both texts are empty."""
    bin_positions = sequence(
        lit(_ROOT_BYTES + 1), lit(_ROOT_BYTES + 2 * _SAMPLE_BINS), lit(2)
    )

    def compare_bins(left_bytes: Column, right_bytes: Column) -> Column:
        """Return 1 for each matching bin and 0 for each mismatch, skipping bins that are empty on both sides."""

        def compare_bin(position: Column) -> Column:
            left_bin = substring(left_bytes, position, 2)
            return when(left_bin != substring(right_bytes, position, 2), 0).when(
                left_bin != lit(bytes(2)), 1
            )

        return array_compact(transform(bin_positions, compare_bin))

    def compute_match_rate(matches: Column) -> Column:
        return coalesce(
            try_divide(size(array_remove(matches, 0)), size(matches)), lit(1.0)
        )

    # The single-element arrays only bind values that Spark would otherwise copy or recompute for each use.
    return transform(
        zip_with(array(left), array(right), compare_bins), compute_match_rate
    )[0]


def _parse_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[_ParseLevel]:
    """Yield each parse level above the raw bytes, until every text is a single phrase."""
    level = _ParseLevel(_BYTE_HASHES.take(data), np.arange(len(data) + 1), offsets)
    while True:
        level = _merge_phrases(_merge_runs(level))
        yield level
        if np.diff(level.offsets).max() <= 1:
            return


def _build_next_level(
    level: _ParseLevel, boundaries: np.ndarray, hashes: np.ndarray
) -> _ParseLevel:
    return _ParseLevel(
        hashes,
        level.bounds.take(boundaries),
        np.searchsorted(boundaries, level.offsets),
    )


def _merge_runs(level: _ParseLevel) -> _ParseLevel:
    """Collapse each run into a hash of its symbol and length. Coin tossing requires adjacent symbols to differ."""
    boundaries = np.flatnonzero(
        np.append(flag_run_starts(level.names, level.offsets), True)
    )
    hashes = level.names.take(boundaries[:-1])
    lengths = np.diff(boundaries)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(mix64(hashes[runs]) + lengths[runs].astype(np.uint64))
    return _build_next_level(level, boundaries, hashes)


def _merge_phrases(level: _ParseLevel) -> _ParseLevel:
    """Start a phrase at each local maximum of the labels. A phrase has one symbol only if it is the whole text."""
    non_empty = np.diff(level.offsets) > 0
    first_indices = level.offsets[:-1][non_empty]
    last_indices = level.offsets[1:][non_empty] - 1
    labels = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_round(labels, first_indices)

    starts_phrase = np.zeros(len(labels) + 1, bool)
    starts_phrase[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    starts_phrase[first_indices + 1] = starts_phrase[last_indices] = False
    starts_phrase[level.offsets] = True
    boundaries = np.flatnonzero(starts_phrase)
    sizes = np.diff(boundaries)

    prefix_sums = np.cumsum(
        level.names * _POSITION_MULTIPLIERS.take(concat_ranges(0, sizes))
    )
    hashes = mix64(np.diff(prefix_sums.take(boundaries[1:] - 1), prepend=np.uint64(0)))
    root_indices = np.flatnonzero(sizes == 1)
    hashes[root_indices] = level.names[boundaries[root_indices]]
    return _build_next_level(level, boundaries, hashes)


def _coin_toss_round(labels: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit in which it differs from its predecessor."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    empty_sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * _SAMPLE_BINS, empty_sentinel, np.uint64)
    for level in _parse_levels(*flatten_bytes(texts)):
        bins = offsets_to_row_indices(level.offsets) * _SAMPLE_BINS + (
            level.names & _SAMPLE_BINS - 1
        ).view(np.int64)
        is_short = np.diff(level.bounds) < _MIN_SAMPLED_PHRASE_BYTES
        np.minimum.at(
            min_hashes, bins, level.names >> 8 | is_short.astype(np.uint64) << 56
        )

    roots = np.zeros((len(texts), 1), ">u8")
    roots[np.diff(level.offsets) > 0, 0] = level.names
    sample = (
        np.where(min_hashes == empty_sentinel, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, _SAMPLE_BINS)
    )
    return binary_array(
        np.hstack([roots.view(np.uint8), sample.view(np.uint8)]),
        np.arange(len(texts) + 1),
    )


def _compute_signatures(min_bytes: int, texts: pa.Array) -> Columns:
    data, offsets = flatten_bytes(texts)
    phrases = []
    for level in _parse_levels(data, offsets):
        eligible = np.flatnonzero(np.diff(level.bounds) >= min_bytes)
        phrases.append(
            np.stack(
                [
                    level.bounds[eligible],
                    level.bounds[eligible + 1],
                    level.names[eligible].view(np.int64),
                ]
            )
        )
    starts, ends, hashes = np.unique(np.hstack(phrases), axis=1)
    signature_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_row_indices(signature_offsets)]
    signatures = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, hashes], ["start", "end", "name"]
    )
    return [list_array(signatures, signature_offsets)]
