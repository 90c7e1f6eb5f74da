"""HyperMinHash sketches (Yu and Weber, 2020): MinHash in 16 bits per bucket.

The leading bits of a hash select its bucket. Each register encodes the minimum remainder in its
bucket as a leading-zero count and the mantissa bits after the first set bit. An empty bucket is 0.
"""

import numpy as np

from wordprint.llm.texts import combine_hashes, hash_last_axis, parent_indices

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
# Remainders are truncated to this many bits so that a double represents them exactly.
_REMAINDER_BITS = 53


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set, given the sets' concatenated 64-bit hashes and their sizes."""
    flat_indices = parent_indices(sizes) * N_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    remainders = (hashes << BUCKET_BITS >> (64 - _REMAINDER_BITS)).astype(np.float64)
    minima = np.full(len(sizes) * N_BUCKETS, np.inf)
    np.minimum.at(minima, flat_indices, remainders)

    is_filled = np.isfinite(minima)
    fraction, n_bits = np.frexp(minima[is_filled])
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int32) % 2**MANTISSA_BITS
    registers = np.zeros(len(minima), np.uint16)
    registers[is_filled] = (_REMAINDER_BITS - n_bits + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def compute_band_keys(registers: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return an LSH key for each band of ``rows_per_band`` registers. The sets must be non-empty.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first filled one in
    its own probe order. Registers then match with probability equal to the Jaccard index at any set size.
    """
    # Tag registers with their bucket index, so a copied register only matches one from the same bucket.
    tagged = np.arange(N_BUCKETS, dtype=np.uint32) << 16 | registers
    densified = tagged.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_targets in _DENSIFICATION_ORDERS:
        if not len(rows):
            break
        source_buckets = probe_targets[buckets]
        densified[rows, buckets] = tagged[rows, source_buckets]
        still_empty = registers[rows, source_buckets] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    n_bands = N_BUCKETS // rows_per_band
    bands = densified[:, : n_bands * rows_per_band].reshape(
        len(densified), n_bands, rows_per_band
    )
    return hash_last_axis(bands).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard index between one set and each of several others.

    Returns the estimates and the number of filled buckets each estimate is based on.
    """
    n_filled = np.count_nonzero(registers | other_registers, axis=1)
    n_equal = n_filled - np.count_nonzero(registers != other_registers, axis=1)
    return (n_equal - expected_collisions(size, other_sizes)) / n_filled, n_filled


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets, caused by quantized minima.

    A bucket's minimum is approximately exponential, with rate equal to the set's hashes per bucket. This
    integrates the product of the two densities over each power-of-two interval, weighted by its mantissa step.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes / N_BUCKETS
    combined_rates, inverse_indices = np.unique(rate + other_rates, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _REMAINDER_BITS + 1)
    survival = np.exp(-np.outer(combined_rates, lower_bounds))
    overlap = (survival * (1 - survival) * lower_bounds).sum(axis=1) / combined_rates
    return N_BUCKETS * rate * other_rates * overlap[inverse_indices] / 2**MANTISSA_BITS


_BUCKET_INDICES = np.arange(N_BUCKETS, dtype=np.uint64)
_DENSIFICATION_ORDERS = (
    combine_hashes(_BUCKET_INDICES[:, None], _BUCKET_INDICES)
    .argsort(axis=0)
    .astype(np.uint8)
)
