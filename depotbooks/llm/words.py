"""Vectorised word tokenisation that avoids creating Python strings."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from depotbooks.llm.arrays import (
    binary_array,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which of the 256 byte values match the regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Words stored as spans of ``data``. Text boundaries are in ``offsets`` (words) and ``text_offsets`` (bytes)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def strings(self) -> pa.Array:
        return binary_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        data, starts, ends - starts, np.searchsorted(starts, text_offsets), text_offsets
    )
