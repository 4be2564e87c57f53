"""Vectorised multikey quicksort of suffixes (Bentley and Sedgewick, 1997)."""

import numpy as np

from barcast.llm.arrays import sizes_to_bounds, mix64, concat_ranges


def sort_suffixes(
    windows: np.ndarray,
    starts: np.ndarray,
    prefix_length: int | np.ndarray,
    bounds: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes, which must be at least eight.

    ``windows`` holds the text as big-endian :func:`~barcast.llm.arrays.sliding_uint64` values. If ``bounds``
    is given, each segment is sorted independently and may have its own prefix length. Returns the sort order
    and the bounds of its runs of equal suffixes.

    Each range is partitioned three ways around a pivot on an eight-byte key, and only the equal partition
    advances to the next eight bytes. Each iteration processes all active ranges at once.
    """
    order = np.arange(len(starts))
    bounds = np.array([0, len(starts)]) if bounds is None else bounds
    is_run_start = np.zeros(len(starts) + 1, bool)
    is_run_start[bounds] = True
    offset = bounds[:-1]
    size = np.diff(bounds)
    depth = np.zeros(len(bounds) - 1, np.int64)
    prefix_length = np.broadcast_to(prefix_length, size.shape)
    while (is_active := (size > 1) & (depth < prefix_length)).any():
        offset = offset[is_active]
        size = size[is_active]
        depth = depth[is_active]
        prefix_length = prefix_length[is_active]
        suffix_ids, range_bounds = order[concat_ranges(offset, size)], sizes_to_bounds(
            size
        )
        keys = windows[
            starts[suffix_ids] + np.repeat(np.minimum(depth, prefix_length - 8), size)
        ].astype(np.uint64)
        pivots = np.repeat(
            keys[
                range_bounds[:-1] + (mix64(offset + size) >> 1).astype(np.int64) % size
            ],
            size,
        )
        partitions = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        partition_sizes = [
            np.diff(np.searchsorted(partition, range_bounds))
            for partition in partitions
        ]
        partition_offsets = [
            offset,
            offset + partition_sizes[0],
            offset + partition_sizes[0] + partition_sizes[1],
        ]
        for partition, partition_offset, partition_size in zip(
            partitions, partition_offsets, partition_sizes
        ):
            order[concat_ranges(partition_offset, partition_size)] = suffix_ids[
                partition
            ]
        offset = np.concatenate(partition_offsets)
        size = np.concatenate(partition_sizes)
        depth = np.concatenate([depth, depth + 8, depth])
        prefix_length = np.tile(prefix_length, 3)
        is_run_start[offset] = True
    return order, np.flatnonzero(is_run_start)
