"""Length-limited canonical Huffman codes, with encoding and decoding vectorised across documents.

Bits are packed most significant first. Each document is byte-aligned, and its token ids are grouped into blocks of
``BLOCK_TOKENS``. A *checkpoint* is the bit offset of a block, from which that block can be decoded independently.
"""

import numpy as np

from depotbooks.llm.arrays import (
    flag_run_starts,
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_TOKENS = 512
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Ids with a zero count get length 0."""
    seen_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(seen_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(seen_ids)} ids cannot have codes of {max_bits} bits; up to {MAX_CODE_BITS} are supported"
        )
    seen_ids = seen_ids[np.argsort(counts[seen_ids], kind="stable")]
    leaves = counts[seen_ids]
    merged = counts[:0]
    leaf_flags = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, merged[:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_flags.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(seen_ids) - 2, len(seen_ids))
    for is_leaf in reversed(leaf_flags):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[seen_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


def compute_block_layout(token_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each block's first token, and the offsets that group the blocks by document."""
    block_counts = -(-np.diff(token_offsets) // BLOCK_TOKENS)
    return np.repeat(token_offsets[:-1], block_counts) + BLOCK_TOKENS * concat_ranges(
        0, block_counts
    ), lengths_to_offsets(block_counts)


class HuffmanCode:
    """The canonical Huffman code for the given lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        coded_ids = np.flatnonzero(lengths)
        self._in_order = coded_ids[np.argsort(lengths[coded_ids], kind="stable")]
        self._table_slots = 1 << self._longest - lengths[self._in_order].astype(
            np.int64
        )
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._in_order] = (
            lengths_to_offsets(self._table_slots)[:-1].astype(np.uint64)
            << 64 - self._longest
        )

    def encode(
        self, ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the encoded bytes, their offsets by document, and each block's checkpoint within its document."""
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))
        unpadded_starts = bit_offsets[token_offsets]
        byte_offsets = lengths_to_offsets((np.diff(unpadded_starts) + 7) >> 3)
        block_starts, block_offsets = compute_block_layout(token_offsets)
        checkpoints = (
            bit_offsets[block_starts]
            - unpadded_starts[offsets_to_row_indices(block_offsets)]
        )
        bit_offsets = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_starts)[:-1], np.diff(token_offsets)
        )

        # A code starts in one 32-bit word and may extend into the next.
        word_indices = bit_offsets >> 5
        run_starts = np.flatnonzero(flag_run_starts(word_indices))
        word_pairs = np.bitwise_or.reduceat(
            self._top_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64),
            run_starts,
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> 32
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the concatenated ids of the given blocks, decoded in lockstep with one table lookup per id."""
        ids_and_lengths = (
            self._in_order.astype(np.uint32) << 5 | self.lengths[self._in_order]
        )
        lookup_table = np.repeat(ids_and_lengths, self._table_slots)
        word_pairs = sliding_uint64(data, ">")[::4].astype(np.uint64)

        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = checkpoints[longest_first].astype(np.int64)
        output_indices = lengths_to_offsets(block_sizes)[:-1][longest_first]
        ids = np.empty(block_sizes.sum(), "<u4")
        for num_active in np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes.max(initial=0))
        ):
            bit_offsets = bit_offsets[:num_active]
            output_indices = output_indices[:num_active]
            lookahead = word_pairs.take(bit_offsets >> 5) << (bit_offsets & 31).view(
                np.uint64
            )
            entries = lookup_table.take(
                (lookahead >> 64 - self._longest).view(np.int64)
            )
            ids[output_indices] = entries >> 5
            bit_offsets += entries & 31
            output_indices += 1
        return ids
