"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with minima stored as small floating-point numbers.

A set's hashes are partitioned into ``BUCKETS``. A bucket's 16-bit register holds the leading-zero count of its
minimum hash, plus one, and the ``MANTISSA_BITS`` that follow the first set bit. An empty bucket's register is 0.
"""

import math
from typing import NamedTuple

import numpy as np

from depotbooks.llm.arrays import mix64, offsets_to_row_indices

BUCKETS = 256
MANTISSA_BITS = 10

# For each bucket, the order in which it probes all buckets for a register to copy when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
).astype(np.uint8)

# Register probabilities barely differ between adjacent mantissas, so they are computed per group of mantissas.
_MANTISSA_GROUPS = 4
_GROUP_EDGES = np.outer(
    2.0 ** np.arange(-32, 0), 1 + np.arange(1, _MANTISSA_GROUPS + 1) / _MANTISSA_GROUPS
).ravel()


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    min_hashes = np.ones((len(offsets) - 1) * BUCKETS)
    buckets = offsets_to_row_indices(offsets) * BUCKETS + (hashes & BUCKETS - 1).view(
        np.int64
    )
    np.minimum.at(min_hashes, buckets, (hashes >> 11 | 1) * 2.0**-53)
    fraction, exponent = np.frexp(min_hashes)
    registers = (1 - exponent) << MANTISSA_BITS | (
        (2 * fraction - 1) * 2**MANTISSA_BITS
    ).astype(np.int32)
    return registers.astype("<u2").reshape(-1, BUCKETS)


def compute_register_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return, for each set cardinality, the probability that a bucket's register falls in each group of values."""
    survival_probs = np.exp(np.outer(cardinalities, np.log1p(-_GROUP_EDGES / BUCKETS)))
    return -np.diff(survival_probs, prepend=1).astype(np.float32)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_probs: np.ndarray, right_probs: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for expected random collisions."""
    num_matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    num_occupied = np.count_nonzero(left | right, axis=1)
    expected_collisions = (
        BUCKETS
        * np.einsum("ij,ij->i", left_probs, right_probs)
        * _MANTISSA_GROUPS
        / 2**MANTISSA_BITS
    )
    return (num_matches - expected_collisions) / (num_occupied - expected_collisions)


def jaccard_lower_bound(threshold: float) -> float:
    """Return a lower bound on the estimate for a pair that meets ``threshold``: six standard deviations below it."""
    return threshold - 6 * math.sqrt(threshold * (1 - threshold) / BUCKETS)


class Banding(NamedTuple):
    """LSH banding: sets that match on all ``rows`` registers of any of the ``bands`` become candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_false_negative_rate: float
    ) -> "Banding":
        """Choose the longest bands that fit in a sketch and meet ``max_false_negative_rate`` at ``threshold``."""
        for rows in range(16, 0, -1):
            for bands in range(1, BUCKETS // rows + 1):
                if (1 - threshold**rows) ** bands <= max_false_negative_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{BUCKETS} registers cannot find pairs with a similarity of {threshold} reliably"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band keys per sketch. Empty buckets are densified first (Shrivastava, 2017)."""
        tagged = registers.astype(np.uint32) << 8 | np.arange(BUCKETS, dtype=np.uint32)
        banded = tagged[:, : self.bands * self.rows].copy()
        sketch_ids, buckets = np.nonzero(
            (registers[:, : banded.shape[1]] == 0)
            & registers.any(axis=1, keepdims=True)
        )
        for probe_buckets in _DENSIFICATION_ORDER:
            if not len(sketch_ids):
                break
            banded[sketch_ids, buckets] = probed = tagged[
                sketch_ids, probe_buckets[buckets]
            ]
            still_empty = probed < BUCKETS
            sketch_ids = sketch_ids[still_empty]
            buckets = buckets[still_empty]

        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, row :: self.rows])
        return keys.view(np.int64)
