"""DartMinHash signatures of sparse weighted sets (Christiani, "DartMinHash", 2020).

For each key, hashing generates random points ("darts") in the weight-rank plane, on average one per
unit area. A dart hits a set if it lies below the set's weight for that key. Each dart maps to one
signature coordinate, which keeps its lowest-ranked hit. The probability that two sets agree on a
coordinate then equals their weighted Jaccard similarity.

The plane is split into regions of doubling height, and each region into cells of unit area. Cells are
only scanned up to the rank at which every coordinate is expected to have a hit, so a signature of k
coordinates costs about k log k darts plus one per region, rather than k per key.
"""

import math

import numpy as np

from entrymart.llm.arrays import parent_indices, concat_ranges, splitmix64
from entrymart.llm.shingles import WeightedSets

# Poisson CDF of the number of darts per cell, scaled to the range of a 64-bit hash.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)]) * 2.0**64
).astype("u8")


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the 64-bit hash of the lowest-ranked dart per set and coordinate, for up to 65,536 coordinates."""
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / sets.totals()
    signatures = np.zeros(len(rank_limits) * num_hashes, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    pending_ids = np.arange(len(rank_limits))
    while len(pending_ids):
        set_ids, dart_hashes, ranks = _find_dart_hits(sets, pending_ids, rank_limits)
        slots = set_ids * num_hashes + (
            (dart_hashes & np.uint64(0xFFFF)).view(np.int64) * num_hashes >> 16
        )
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks.take(slots))
        signatures[slots[min_idx]] = dart_hashes[min_idx]
        pending_ids = np.flatnonzero(
            np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        )
        rank_limits *= 2
    return signatures.reshape(-1, num_hashes)


def _find_dart_hits(
    sets: WeightedSets, set_ids: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rank of each dart that hits a set in ``set_ids`` below that set's rank limit."""
    sizes = np.diff(sets.offsets)[set_ids]
    element_idx = concat_ranges(sets.offsets[set_ids], sizes)
    region_counts = np.ceil(np.log2(sets.weights[element_idx] + 1)).astype(np.int64)
    element_idx = np.repeat(element_idx, region_counts)
    region_set_ids = np.repeat(np.repeat(set_ids, sizes), region_counts)
    heights = 1 << concat_ranges(0, region_counts)
    weight_fractions = (sets.weights[element_idx] - (heights - 1)) / heights
    scaled_limits = rank_limits[region_set_ids] * heights

    cell_counts = np.ceil(scaled_limits).astype(np.int64)
    cell_offsets = concat_ranges(0, cell_counts)
    region_hashes = splitmix64(
        splitmix64(sets.keys[element_idx]) + heights.view(np.uint64)
    )
    cell_hashes = splitmix64(
        np.repeat(region_hashes, cell_counts) + cell_offsets.view(np.uint64)
    )
    dart_counts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)

    cell_idx = parent_indices(dart_counts)
    region_idx = parent_indices(cell_counts).take(cell_idx)
    dart_hashes = splitmix64(
        cell_hashes.take(cell_idx) + concat_ranges(0, dart_counts).view(np.uint64)
    )
    scaled_ranks = (
        cell_offsets.take(cell_idx) + (dart_hashes >> np.uint64(32)) / 2.0**32
    )
    weight_offsets = (dart_hashes >> np.uint64(16) & np.uint64(0xFFFF)) / 2.0**16
    hits = np.flatnonzero(
        (scaled_ranks < scaled_limits.take(region_idx))
        & (weight_offsets < weight_fractions.take(region_idx))
    )
    region_idx = region_idx.take(hits)
    return (
        region_set_ids.take(region_idx),
        dart_hashes.take(hits),
        scaled_ranks.take(hits) / heights.take(region_idx),
    )
