"""Word likelihoods under unigram subword models, marginalized over all segmentations."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from depotbooks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

# Longer words are split into segments of this many bytes. Together with the floor on piece probabilities and
# the per-byte scale factor, this prevents float64 underflow and overflow in the sums over a segment.
MAX_SEGMENT_BYTES = 64
PROBABILITY_FLOOR = 1e-9
_SCALE_PER_BYTE = 3e4


def read_pieces(vocab_path: str) -> list[bytes]:
    """Read subword pieces from a ``.tiktoken`` vocabulary, which has one base64 piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(vocab_path).read_bytes().splitlines()
        if line
    ]


class Vocabulary:
    """Subword trie with vectorized lookups. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        valid_pieces = {
            piece for piece in pieces if 0 < len(piece) <= MAX_SEGMENT_BYTES
        }
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        self.gains = _SCALE_PER_BYTE ** np.array(
            [len(piece) for piece in self.pieces], float
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self.edges = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children), -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))


class Lattice:
    """Segmentation lattice for a batch of words. Each piece occurrence is an arc between two byte boundaries."""

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray
    ):
        counts = -(-np.diff(word_offsets) // MAX_SEGMENT_BYTES)
        offsets = np.append(
            np.repeat(word_offsets[:-1], counts)
            + MAX_SEGMENT_BYTES * concat_ranges(0, counts),
            len(data),
        )
        self._gains = vocabulary.gains
        self._by_word = lengths_to_offsets(counts)
        self._lengths = np.diff(offsets)
        self._first_gaps = offsets[:-1] + np.arange(len(self._lengths))
        self._last_gaps = self._first_gaps + self._lengths
        self._gaps = len(data) + len(self._lengths)

        # Arcs are grouped by (start, length) and ordered by start. Arcs in a group never share a boundary.
        self._arcs = []
        for start in range(self._lengths.max(initial=0)):
            segments = np.flatnonzero(self._lengths > start)
            nodes, length = np.full(len(segments), -1), 0
            while len(segments):
                nodes = vocabulary.edges.get_indexer(
                    nodes * 256 + data[offsets[segments] + (start + length)]
                )
                length += 1
                segments = segments[nodes >= 0]
                nodes = nodes[nodes >= 0]
                piece_ids = vocabulary.piece_at[nodes]
                self._arcs.append(
                    (
                        self._first_gaps[segments[piece_ids >= 0]] + start,
                        length,
                        piece_ids[piece_ids >= 0],
                    )
                )
                has_more_bytes = self._lengths[segments] > start + length
                segments = segments[has_more_bytes]
                nodes = nodes[has_more_bytes]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return a (word, model) matrix of log-likelihoods from a (piece, model) matrix of ``probabilities``."""
        totals = self._forward(probabilities * self._gains[:, None])[self._last_gaps]
        return row_sums(
            np.log(totals) - np.log(_SCALE_PER_BYTE) * self._lengths[:, None],
            self._by_word,
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one model's expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = probabilities * self._gains
        forward = self._forward(weights)
        backward = np.zeros(self._gaps)
        backward[self._last_gaps] = (
            word_counts[offsets_to_row_indices(self._by_word)]
            / forward[self._last_gaps]
        )
        counts = np.zeros(len(weights))
        for starts, length, piece_ids in reversed(self._arcs):
            arc_backward = weights[piece_ids] * backward[starts + length]
            backward[starts] += arc_backward
            np.add.at(counts, piece_ids, forward[starts] * arc_backward)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass, summing over all segmentations from the segment start to each byte boundary."""
        sums = np.zeros((self._gaps, *weights.shape[1:]))
        sums[self._first_gaps] = 1
        for starts, length, piece_ids in self._arcs:
            sums[starts + length] = sums[length:].take(starts, axis=0) + sums.take(
                starts, axis=0
            ) * weights.take(piece_ids, axis=0)
        return sums
