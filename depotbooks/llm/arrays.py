"""Vectorized NumPy helpers for processing batches of text within a task.

Variable-length rows are stored contiguously in one flat array. The ``offsets`` array holds the start of each row,
followed by the end of the last row.
"""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets`` along the first axis."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * row_bytes).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each row. Empty rows sum to zero."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def flag_run_starts(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element or start a row."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    if offsets is not None:
        is_run_start[offsets[offsets < len(values)]] = True
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each maximal run of true values within a row."""
    boundaries = np.append(np.flatnonzero(flag_run_starts(mask, offsets)), len(mask))
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    ends = boundaries[1:][is_true_run]
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def find_first_indices(codes: np.ndarray, num_codes: int) -> np.ndarray:
    """Return the index of the first occurrence of each code from 0 to ``num_codes - 1``."""
    first_indices = np.full(num_codes, len(codes))
    np.minimum.at(first_indices, codes, np.arange(len(codes)))
    return first_indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        blocks[starts[span_ids] + tail_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - tail_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tails ^ mix64(tail_offsets)), lengths_to_offsets(tail_counts)
    )
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    return hashes


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result
