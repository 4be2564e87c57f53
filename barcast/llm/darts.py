"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart
hits a set if its weight is below the set's weight for that element. Each dart maps to one signature
coordinate, which keeps the hit with the minimum rank. Two signatures then agree in a coordinate
with probability ``sum(min(a, b)) / sum(max(a, b))``, the weighted Jaccard similarity.

Only low-rank darts can be the minimum, so a signature of size k needs about ``k log k`` darts plus one
pass over the elements, whereas classic MinHash needs k hashes per element.
"""

import math
from collections.abc import Iterator

import numpy as np

from barcast.llm.arrays import mix64, segment_ids, concat_ranges

_NO_DART = np.iinfo(np.uint64).max
# Lookup table from the top 16 bits of a unit-area cell's hash to its Poisson(1) dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_DART_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` 32-bit dart fingerprints per set. Sets must be non-empty and weights positive."""
    set_sizes = np.diff(bounds)
    total_weights = np.add.reduceat(weights, bounds[:-1])
    min_darts = np.full((len(set_sizes), size), _NO_DART, np.uint64)
    pending_sets = np.arange(len(set_sizes))
    n_darts = size * (math.log(size) + 2)
    while len(pending_sets):
        element_idx = concat_ranges(bounds[pending_sets], set_sizes[pending_sets])
        set_ids = np.repeat(pending_sets, set_sizes[pending_sets])
        for dart_element_idx, rank, fingerprint in _generate_darts(
            elements[element_idx],
            weights[element_idx],
            n_darts / total_weights[set_ids],
        ):
            coordinate = ((fingerprint >> 32) * np.uint64(size) >> 32).astype(np.int64)
            # Positive floats sort like their bit patterns, so one minimum selects both the rank and its fingerprint.
            packed_darts = (
                rank.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | fingerprint & 0xFFFFFFFF
            )
            np.minimum.at(
                min_darts.reshape(-1),
                set_ids[dart_element_idx] * size + coordinate,
                packed_darts,
            )
        pending_sets = pending_sets[(min_darts[pending_sets] == _NO_DART).any(axis=1)]
        n_darts = 2 * n_darts
    return min_darts.astype(np.uint32)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield the element indices, ranks and fingerprints of the darts below each element's weight and rank limit.

    Both axes are split into dyadic regions, and each region into unit-area cells, so that
    both tall and wide rectangles are covered by few cells.
    """
    for weight_level, weight_start, weight_region_idx in _dyadic_regions(weights):
        for rank_level, rank_start, rank_region_idx in _dyadic_regions(
            rank_limits[weight_region_idx]
        ):
            element_idx = weight_region_idx[rank_region_idx]
            cell_width = 2.0 ** (weight_level - rank_level)
            n_columns = np.minimum(
                np.ceil((weights[element_idx] - weight_start) / cell_width),
                2**rank_level,
            ).astype(np.int64)
            n_rows = np.minimum(
                np.ceil((rank_limits[element_idx] - rank_start) * cell_width),
                2**weight_level,
            ).astype(np.int64)
            cell_element_idx = segment_ids(n_columns * n_rows)
            row, column = np.divmod(
                concat_ranges(0, n_columns * n_rows), n_columns[cell_element_idx]
            )
            region_hashes = mix64(
                mix64(elements[element_idx]) + np.uint64(weight_level << 8 | rank_level)
            )
            cell_hashes = mix64(
                region_hashes[cell_element_idx] + (row << 32 | column).astype(np.uint64)
            )

            n_darts = _DART_COUNTS[cell_hashes >> 48]
            cell_idx = segment_ids(n_darts)
            dart_hashes = mix64(
                cell_hashes[cell_idx] + concat_ranges(0, n_darts).astype(np.uint64)
            )
            dart_element_idx = element_idx[cell_element_idx[cell_idx]]
            weight = (
                weight_start
                + (column[cell_idx] + (dart_hashes >> 32) * 2.0**-32) * cell_width
            )
            rank = (
                rank_start
                + (row[cell_idx] + (dart_hashes & 0xFFFFFFFF) * 2.0**-32) / cell_width
            )
            hit_idx = np.flatnonzero(
                (weight < weights[dart_element_idx])
                & (rank < rank_limits[dart_element_idx])
            )
            yield dart_element_idx[hit_idx], rank[hit_idx], mix64(dart_hashes[hit_idx])


def _dyadic_regions(extents: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the level and start of each dyadic region of an axis, with the indices of the extents that overlap it."""
    level, active_idx = 0, np.arange(len(extents))
    while len(active_idx):
        yield level, 2**level - 1, active_idx
        level += 1
        active_idx = active_idx[extents[active_idx] > 2**level - 1]
