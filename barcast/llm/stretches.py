"""Use minimizers to find the stretches of text that may be duplicated in another document.

A window is the first ``length`` bytes of a suffix. Its anchor (minimizer) is the substring of about half that
length with the smallest hash. This depends only on the window, so equal windows have equal anchors at the same
offset. A stretch (super-k-mer) is the text covered by consecutive windows that share an anchor: for 50-byte windows,
about 14 suffixes in 63 bytes. A stretch whose anchor occurs in no other document has no cross-document duplicates.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_list_array,
    mix64,
    sliding_uint64,
    concat_ranges,
    run_bounds,
    short_substrings,
)
from barcast.operators.sizing import core_count
from barcast.scratch import Materializer

# ``lead`` is the anchor's offset within the stretch, and ``starts`` holds the stretch's offsets within its document.
STRETCH_SCHEMA = (
    "text_hash long, rank long, starts array<int>, size int, lead int, stretch binary"
)

_SCAN_BYTES = 1 << 16
_BATCH_STRETCHES = 1 << 18
_TEXT_BYTES_PER_TASK = 1 << 25


class _StretchBatch(NamedTuple):
    """Stretches from a batch of texts, with offsets into the batch's concatenated bytes."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def anchor_length(length: int) -> int:
    return 8 * max(1, length // 16)


def find_shared_stretches(
    texts: DataFrame, length: int, store: Materializer
) -> DataFrame:
    """Return the stretches of ``texts`` (``text_hash``, ``rank``, ``text``) whose anchor hash also occurs in another text.

    ``stretch`` is null if the task has already seen the same bytes in a lower-ranked text. All its windows are then
    known duplicates, so a task can emit a single copy of a repeated passage. ``text_hash`` is a content hash,
    so identical texts share a join key; adaptive query execution splits any resulting skewed partitions.
    """
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(core_count(texts.sparkSession), n_bytes // _TEXT_BYTES_PER_TASK)
    # A fingerprint's target partition depends on neighbouring texts, so row order must be deterministic across task retries.
    sorted_texts = texts.select("text_hash", "text").sortWithinPartitions("text_hash")
    fingerprints = sorted_texts.mapInArrow(
        partial(_partition_anchor_fingerprints, length, n_tasks),
        "task int, holders array<long>, marks array<int>",
    )
    repeated = fingerprints.repartitionById(n_tasks, "task").mapInArrow(
        _find_repeated_fingerprints, "text_hash long, mark int"
    )
    repeated_by_text = store(
        repeated.groupBy("text_hash").agg(F.collect_set("mark").alias("marks"))
    )
    return store(
        texts.join(repeated_by_text, "text_hash").mapInArrow(
            partial(_extract_matching_stretches, length), STRETCH_SCHEMA
        )
    )


def _partition_anchor_fingerprints(
    length: int, n_tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints of each text's distinct anchors, grouped by target partition.

    The high 32 bits of an anchor hash select the partition; the low 32 bits are the fingerprint.
    """
    for batch in batches:
        for stretches in _split_into_stretches(batch["text"], length):
            order = np.argsort(stretches.anchor_hash, kind="stable")
            distinct = order[
                run_bounds(stretches.anchor_hash[order], stretches.text[order])[:-1]
            ]
            anchor_hashes = stretches.anchor_hash[distinct]
            text_hashes = batch["text_hash"].to_numpy()[stretches.text[distinct]]
            # Send the first occurrence of each anchor to its hash partition. Multiple occurrences are detected as
            # duplicates in any partition they share, so send them to a salted one to avoid skew from hot anchors.
            runs = run_bounds(anchor_hashes)
            run_sizes = np.diff(runs)
            first_rows = runs[:-1]
            duplicate_rows = concat_ranges(
                runs[:-1][run_sizes > 1], run_sizes[run_sizes > 1]
            )
            partition_keys = np.concatenate(
                [
                    anchor_hashes[first_rows],
                    mix64(anchor_hashes[duplicate_rows] ^ mix64(text_hashes[:1])),
                ]
            )
            partition_ids = ((partition_keys >> 32) * np.uint64(n_tasks) >> 32).astype(
                np.int32
            )
            order = np.argsort(partition_ids, kind="stable")
            output_rows = np.concatenate([first_rows, duplicate_rows])[order]
            partition_bounds = run_bounds(partition_ids[order])
            yield pa.record_batch(
                {
                    "task": partition_ids[order][partition_bounds[:-1]],
                    "holders": to_list_array(
                        text_hashes[output_rows], partition_bounds
                    ),
                    "marks": to_list_array(
                        _fingerprint(anchor_hashes[output_rows]), partition_bounds
                    ),
                }
            )


def _find_repeated_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = [
        (batch["holders"].flatten().to_numpy(), batch["marks"].flatten().to_numpy())
        for batch in batches
    ]
    if not chunks:
        return
    text_hashes, fingerprints = map(np.concatenate, zip(*chunks))
    ordered = np.sort(fingerprints)
    is_repeated = _is_in(
        fingerprints, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    )
    yield pa.record_batch(
        {"text_hash": text_hashes[is_repeated], "mark": fingerprints[is_repeated]}
    )


def _extract_matching_stretches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten_bytes(batch["text"])
        for stretches in _split_into_stretches(batch["text"], length):
            fingerprints = batch["marks"][
                stretches.text[0] : stretches.text[-1] + 1
            ].flatten()
            is_match = _is_in(_fingerprint(stretches.anchor_hash), fingerprints)
            text_index, start, size, anchor, _ = (
                column[is_match] for column in stretches
            )
            if not len(text_index):
                continue
            stretch = short_substrings(data, start, size)
            content_id = stretch.dictionary_encode().indices.to_numpy()
            rank = batch["rank"].to_numpy()[text_index]
            min_rank = np.full(content_id.max() + 1, rank.max())
            np.minimum.at(min_rank, content_id, rank)

            # Collapse repeats of a stretch within a text into one row with multiple start offsets.
            order = np.argsort(text_index << 32 | content_id, kind="stable")
            runs = run_bounds(text_index[order], content_id[order])
            first = order[runs[:-1]]
            yield pa.record_batch(
                {
                    "text_hash": batch["text_hash"].take(text_index[first]),
                    "rank": rank[first],
                    "starts": to_list_array(
                        (start - bounds[text_index])[order].astype(np.int32), runs
                    ),
                    "size": size[first].astype(np.int32),
                    "lead": (anchor - start)[first].astype(np.int32),
                    "stretch": stretch.take(
                        pa.array(first, mask=rank[first] > min_rank[content_id[first]])
                    ),
                }
            )


def _fingerprint(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32).view(np.int32)


def _is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set).to_numpy(zero_copy_only=False)


def _split_into_stretches(texts: pa.Array, length: int) -> Iterator[_StretchBatch]:
    """Yield all stretches of the texts in order, in batches of bounded size regardless of text length."""
    data, bounds = flatten_bytes(texts)
    buffer, n_buffered = [], 0
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        buffer.append(
            _scan_stretches(
                data[chunk_start : chunk_start + _SCAN_BYTES + length - 1],
                chunk_start,
                bounds,
                length,
            )
        )
        n_buffered += len(buffer[-1].text)
        if n_buffered >= _BATCH_STRETCHES:
            yield _StretchBatch(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _StretchBatch(*map(np.concatenate, zip(*buffer)))


def _scan_stretches(
    data: np.ndarray, offset: int, bounds: np.ndarray, length: int
) -> _StretchBatch:
    """Find the stretches in ``data``, a chunk starting at ``offset`` in the concatenated texts delimited by ``bounds``."""
    words64 = sliding_uint64(data).copy()
    word_offsets = range(0, anchor_length(length), 8)
    n_anchors = len(data) - anchor_length(length) + 1
    priority = np.zeros(n_anchors, np.uint64)
    for word_offset in word_offsets:
        priority += words64[word_offset : word_offset + n_anchors]
        priority *= GOLDEN_GAMMA
    # Pack the position into the low bits, so the sliding-window minimum also gives the anchor's offset.
    minima = priority >> 32 << 32 | np.arange(n_anchors, dtype=np.uint64)
    width = 1
    while step := min(width, length - anchor_length(length) + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    split_points = np.union1d(
        run_bounds(minima) + offset,
        bounds[(bounds > offset) & (bounds < offset + len(minima))],
    )
    text_index = np.searchsorted(bounds, split_points[:-1], "right") - 1
    size = (
        np.minimum(split_points[1:] + length - 1, bounds[text_index + 1])
        - split_points[:-1]
    )
    has_full_window = size >= length
    start = split_points[:-1][has_full_window]
    anchor = (minima[start - offset] & 0xFFFFFFFF).astype(np.int64)
    anchor_hash = np.zeros(len(anchor), np.uint64)
    for word_offset in word_offsets:
        anchor_hash = mix64(anchor_hash ^ words64[anchor + word_offset])
    return _StretchBatch(
        text_index[has_full_window],
        start,
        size[has_full_window],
        anchor + offset,
        anchor_hash,
    )
