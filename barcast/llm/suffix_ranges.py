"""Distributed suffix sort that finds the windows which also occur in a lower-ranked text.

Suffixes are sorted by anchor bytes, then by the anchor's offset in the window, the window bytes, and the
rank of the text. Equal windows are therefore adjacent with the lowest rank first, and the suffixes of a
stretch mostly stay together, so they can be shuffled as one row.

Sampled splitters range-partition the suffixes into buckets, each sorted by one task. A splitter may fall
within a run of equal windows, so even very frequent passages can be split across buckets. The run at the
start of a bucket is then resolved by comparing it with the last suffix of the previous bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    sliding_uint64,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_bounds,
    short_substrings,
)
from barcast.llm.multikey import sort_suffixes
from barcast.llm.stretches import STRETCH_SCHEMA, anchor_length
from barcast.operators.sizing import core_count

# Cap the sample size and the number of splitters sent to tasks. Beyond these limits buckets grow; no data is dropped.
_MAX_BUCKETS = 1 << 18
_MAX_SAMPLES = 1 << 21
_SAMPLES_PER_BUCKET = 128
_BATCH_SUFFIXES = 1 << 15
_SIGN_BIT = np.uint64(1 << 63)


def find_repeated_spans(
    stretches: DataFrame, length: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return ``text_hash``, ``rank``, ``starts`` and ``size`` for the spans of stretches covered by repeated windows."""
    n_suffixes = F.col("size") - length + 1
    n_stretches, total_suffixes = stretches.agg(F.count("*"), F.sum(n_suffixes)).first()
    if not n_stretches:
        return stretches.select("text_hash", "rank", "starts", "size")
    n_buckets = min(
        max(
            core_count(stretches.sparkSession),
            math.ceil(total_suffixes / suffixes_per_bucket),
        ),
        _MAX_BUCKETS,
    )
    fraction = (
        min(n_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES, n_stretches) / n_stretches
    )
    sampled_offset = F.pmod(F.xxhash64("text_hash", "stretch"), n_suffixes).alias(
        "drawn"
    )
    sample = (
        stretches.sample(fraction, seed=0)
        .select("rank", "lead", "stretch", sampled_offset)
        .toArrow()
    )
    splitters = Splitters.from_sample(
        sample.combine_chunks().to_batches()[0], n_buckets, length
    )
    bucketed = stretches.mapInArrow(
        partial(_assign_buckets, splitters), f"{STRETCH_SCHEMA}, bucket int"
    )
    return bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        partial(_sort_bucket, splitters),
        "text_hash long, rank long, starts array<int>, size int",
    )


@dataclass(frozen=True)
class Splitters:
    """Sorted range-partition boundaries. Each is the sort key of an actual suffix, the last in its bucket."""

    keys: np.ndarray
    length: int

    @classmethod
    def from_sample(
        cls, sample: pa.RecordBatch, n_buckets: int, length: int
    ) -> "Splitters":
        """Choose balanced splitters, weighting the suffix at offset ``drawn`` by its stretch's suffix count."""
        keys = _sort_keys(
            sample, np.arange(len(sample)), sample["drawn"].to_numpy(), length
        )
        order = np.argsort(_as_byte_strings(keys))
        cum_weights = np.cumsum(
            (np.diff(flatten_bytes(sample["stretch"])[1]) - length + 1)[order]
        )
        return cls(
            keys[
                order[
                    np.searchsorted(
                        cum_weights,
                        np.arange(1, n_buckets) * cum_weights[-1] / n_buckets,
                    )
                ]
            ],
            length,
        )

    def before(self, bucket: int) -> np.ndarray:
        """Return the key of the previous bucket's last suffix, or an empty array for the first bucket."""
        return self.keys[max(bucket - 1, 0) : bucket]


def _sort_keys(
    stretches: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Build byte-comparable sort keys for the suffixes at ``offsets`` within the given rows' stretches."""
    data, bounds = flatten_bytes(stretches["stretch"])
    anchor_offset = stretches["lead"].to_numpy()[rows]
    anchor_width = anchor_length(length)
    keys = np.empty(
        len(rows),
        [
            ("anchor", "u1", anchor_width),
            ("lead", ">u4"),
            ("window", "u1", length),
            ("rank", ">u8"),
        ],
    )
    keys["anchor"] = sliding_window_view(data, anchor_width)[
        bounds[rows] + anchor_offset
    ]
    keys["lead"] = anchor_offset - offsets
    keys["window"] = sliding_window_view(data, length)[bounds[rows] + offsets]
    keys["rank"] = stretches["rank"].to_numpy()[rows].view(np.uint64) ^ _SIGN_BIT
    return keys


def _as_byte_strings(records: np.ndarray) -> np.ndarray:
    width = records.itemsize * math.prod(records.shape[1:])
    return np.frombuffer(records.tobytes(), f"S{width}")


def _assign_buckets(
    splitters: Splitters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each stretch to a bucket. Stretches that share an anchor with a splitter are split at bucket boundaries."""
    length = splitters.length
    keys = _as_byte_strings(splitters.keys)
    anchors = _as_byte_strings(splitters.keys["anchor"])
    for batch in batches:
        data, bounds = flatten_bytes(batch["stretch"])
        anchor_offset = batch["lead"].to_numpy()
        anchor = _as_byte_strings(
            sliding_window_view(data, anchor_length(length))[
                bounds[:-1] + anchor_offset
            ]
        )
        bucket = np.searchsorted(anchors, anchor).astype(np.int32)
        on_boundary = bucket != np.searchsorted(anchors, anchor, "right")
        bucketed = batch.append_column("bucket", pa.array(bucket))
        yield bucketed.filter(~on_boundary)

        n_suffixes = np.diff(bounds)[on_boundary] - length + 1
        row = np.repeat(np.flatnonzero(on_boundary), n_suffixes)
        offset = concat_ranges(0, n_suffixes)
        bucket = np.searchsorted(
            keys, _as_byte_strings(_sort_keys(batch, row, offset, length))
        ).astype(np.int32)
        runs = run_bounds(row, bucket)
        row = row[runs[:-1]]
        offset = offset[runs[:-1]]
        size = np.diff(runs) + length - 1
        yield pa.record_batch(
            {
                **_to_document_spans(batch, row, offset, size),
                "lead": (anchor_offset[row] - offset).astype(np.int32),
                "stretch": short_substrings(data, bounds[row] + offset, size),
                "bucket": bucket[runs[:-1]],
            },
            schema=bucketed.schema,
        )


def _sort_bucket(
    splitters: Splitters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    stretches = pa.concat_batches(input_batches)
    length = splitters.length
    del input_batches
    # Append the previous bucket's last suffix as its own stretch. Any equal window in this bucket has a higher rank.
    boundary_key = splitters.before(stretches["bucket"][0].as_py())
    data, bounds = flatten_bytes(stretches["stretch"])
    words64 = sliding_uint64(np.append(data, boundary_key["window"]), ">")
    starts = bounds[: len(stretches) + len(boundary_key)]
    n_suffixes = np.append(
        np.diff(bounds) - length + 1, np.ones(len(boundary_key), np.int64)
    )
    anchor_offset = np.append(stretches["lead"].to_numpy(), boundary_key["lead"])
    rank = np.append(
        stretches["rank"].to_numpy(), (boundary_key["rank"] ^ _SIGN_BIT).view(np.int64)
    )

    first, last = _find_repeated_windows(
        words64, starts, n_suffixes, anchor_offset, rank, length
    )
    matched = np.flatnonzero(last >= 0)
    yield pa.record_batch(
        _to_document_spans(
            stretches, matched, first[matched], last[matched] - first[matched] + length
        )
    )


def _find_repeated_windows(
    words64: np.ndarray,
    starts: np.ndarray,
    n_suffixes: np.ndarray,
    anchor_offset: np.ndarray,
    rank: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each stretch's first and last window that also occurs at a lower rank.

    The last offset is -1 if there is no such window. All windows of a stretch overlap, so these two offsets
    determine the full span covered by repeated windows.
    """
    # Identical stretches have identical suffixes, so deduplicate them and sort only one representative per group.
    by_size = np.argsort(n_suffixes, kind="stable")
    size_runs = run_bounds(n_suffixes[by_size])
    sizes = n_suffixes[by_size[size_runs[:-1]]] + length - 1
    order, group_runs = sort_suffixes(words64, starts[by_size], sizes, size_runs)
    by_group = by_size[order]
    group_id = np.empty(len(starts), np.int64)
    group_id[by_group] = segment_ids(np.diff(group_runs))
    unique_rows = by_group[group_runs[:-1]]
    min_rank = np.minimum.reduceat(rank[by_group], group_runs[:-1])

    by_anchor, anchor_runs = sort_suffixes(
        words64, (starts + anchor_offset)[unique_rows], anchor_length(length)
    )
    is_shared = np.logical_or.reduceat(
        _exceeds_min_rank_in_run(min_rank[by_anchor], anchor_runs), anchor_runs[:-1]
    )
    run_starts = anchor_runs[:-1][is_shared]
    run_sizes = np.diff(anchor_runs)[is_shared]
    run_suffixes = np.add.reduceat(
        n_suffixes[unique_rows[by_anchor]], anchor_runs[:-1]
    )[is_shared]

    first = np.full(len(unique_rows), length)
    last = np.full(len(unique_rows), -1)
    for batch_slice in batch_slices(run_suffixes, _BATCH_SUFFIXES):
        groups = by_anchor[
            concat_ranges(run_starts[batch_slice], run_sizes[batch_slice])
        ]
        suffix_group = np.repeat(groups, n_suffixes[unique_rows[groups]])
        offset = concat_ranges(0, n_suffixes[unique_rows[groups]])
        suffix_starts = starts[unique_rows[suffix_group]] + offset
        order, window_runs = sort_suffixes(
            words64, suffix_starts, length, sizes_to_bounds(run_suffixes[batch_slice])
        )
        repeats = order[
            _exceeds_min_rank_in_run(min_rank[suffix_group[order]], window_runs)
        ]
        np.minimum.at(first, suffix_group[repeats], offset[repeats])
        np.maximum.at(last, suffix_group[repeats], offset[repeats])
    is_duplicate = rank > min_rank[group_id]
    return np.where(is_duplicate, 0, first[group_id]), np.where(
        is_duplicate, n_suffixes - 1, last[group_id]
    )


def _exceeds_min_rank_in_run(ranks: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return ranks > np.repeat(np.minimum.reduceat(ranks, runs[:-1]), np.diff(runs))


def _to_document_spans(
    stretches: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> dict:
    """Convert spans within the given rows' stretches to document-relative spans."""
    starts, bounds = flatten_lists(stretches["starts"].take(rows))
    return {
        "text_hash": stretches["text_hash"].take(rows),
        "rank": stretches["rank"].take(rows),
        "starts": to_list_array(
            (starts + np.repeat(offsets, np.diff(bounds))).astype(np.int32), bounds
        ),
        "size": sizes.astype(np.int32),
    }
