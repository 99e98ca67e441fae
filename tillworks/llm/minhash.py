"""One-permutation MinHash (Li et al., 2012) with optimal densification (Shrivastava, 2017)."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    counts_to_offsets,
    owners,
    run_start_mask,
)
from tillworks.llm.words import shingles, tokenize_on_whitespace


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, offsets = shingles(tokenize_on_whitespace(texts), shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    text_indices = owners(np.diff(offsets))
    is_first = run_start_mask(text_indices, hashes)
    return hashes[is_first], counts_to_offsets(
        np.bincount(text_indices[is_first], minlength=len(texts))
    )


def _hash_to_bin(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> 32) * bins >> 32).astype(np.int64)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute one MinHash signature row per set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    The range of a single hash function is split into bins, each keeping its minimum hash. An empty
    bin follows its own probe sequence, shared by all sets, and copies the first non-empty bin.
    An empty set has an all-zero signature.
    """
    sizes = np.diff(offsets)
    flat_bins = owners(sizes) * bins + _hash_to_bin(hashes, bins)
    min_indices = np.flatnonzero(run_start_mask(flat_bins))
    values = np.zeros(len(sizes) * bins, np.uint64)
    is_filled = np.zeros(len(sizes) * bins, bool)
    values[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, bins))
    bin_ids = np.arange(bins)
    for attempt in count(1):
        if not len(empty_bins):
            return values.reshape(-1, bins)
        probes = _hash_to_bin(
            mix((bin_ids + attempt * bins).astype(np.uint64) * GOLDEN_RATIO_64), bins
        )
        probed_bins = empty_bins + (probes - bin_ids)[empty_bins % bins]
        is_hit = is_filled[probed_bins]
        values[empty_bins[is_hit]], empty_bins = (
            values[probed_bins[is_hit]],
            empty_bins[~is_hit],
        )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` signature values to one key, seeded per band."""
    num_bands = signatures.shape[1] // rows_per_band
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(rows_per_band):
        keys = mix(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)
