"""Exact substring deduplication across documents, using a distributed suffix array.

Sorting a suffix for every byte would shuffle fifty times the corpus size. :mod:`~barcast.llm.stretches`
therefore first prunes the suffixes that provably occur in only one document, and packs the rest for
:mod:`~barcast.llm.suffix_ranges` to sort. Removal is always based on byte comparisons, never on hashes alone.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from barcast.llm.steps import stored_steps
from barcast.llm.stretches import find_shared_stretches
from barcast.llm.suffix_ranges import find_repeated_spans
from barcast.llm.texts import text_bytes, text_udf
from barcast.scratch import materialize

MIN_BYTES = 50
SUFFIXES_PER_BUCKET = 4_000_000

_SPAN_REMOVAL_TYPE = "kept binary, spans array<struct<start: int, stop: int>>"
_MAX_RANK = (1 << 63) - 1


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``kept`` bytes and removed ``spans`` (merged and sorted).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document with a
    smaller id. Substrings are matched against the original input and never cross document boundaries. Nothing
    is removed from null or short texts. Rows with the same id are not deduplicated against each other, and
    null ids sort last. ``bucket_suffixes`` only affects task size.
    """
    with_spans = _with_spans(docs, F.col("doc_id"), min_bytes, bucket_suffixes)
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        _remove_spans_column(False).alias("cut"),
    ).select("doc_id", "n_bytes", "cut.*")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from ``text``, keeping all rows and columns.

    Spans are extended to character boundaries, so texts remain valid UTF-8. Null texts stay null.
    """
    # Nest the input columns in a struct to avoid name collisions. Its text field only records whether the text is null.
    passthrough = (
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("document")
    )
    with_spans = _with_spans(docs, passthrough, min_bytes, bucket_suffixes)
    text = F.concat("document.text", _remove_spans_column(True)["kept"].cast("string"))
    return with_spans.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def _with_spans(
    docs: DataFrame, passthrough: Column, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``passthrough``, ``text`` as bytes, and the ``starts`` and ``sizes`` of the spans to remove.

    Spans may overlap. Both arrays are null if there is nothing to remove.
    """
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, got {min_bytes}")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    texts = docs.select(passthrough, rank.alias("rank"), text_bytes().alias("text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    with stored_steps(docs.sparkSession) as store:
        stretches = find_shared_stretches(
            hashed.select("text_hash", "rank", "text"), min_bytes, store
        )
        resolved_spans = stretches.filter(F.isnull("stretch")).drop("lead", "stretch")
        matched_spans = find_repeated_spans(
            stretches.filter(F.isnotnull("stretch")), min_bytes, bucket_suffixes
        )
        spans = matched_spans.unionByName(resolved_spans).select(
            "text_hash", "rank", F.explode("starts").alias("start"), "size"
        )
        spans_by_text = spans.groupBy("text_hash", "rank").agg(
            F.collect_list(F.struct("start", "size")).alias("spans")
        )
        span_arrays = spans_by_text.withColumns(
            {"starts": F.col("spans.start"), "sizes": F.col("spans.size")}
        ).drop("spans")
        return hashed.join(materialize(span_arrays), ["text_hash", "rank"], "left")


def _remove_spans_column(whole_characters: bool) -> Column:
    return text_udf(partial(_remove_spans, whole_characters), _SPAN_REMOVAL_TYPE)(
        "text", "starts", "sizes"
    )


def _remove_spans(
    whole_characters: bool, texts: pa.Array, starts: pa.Array, sizes: pa.Array
) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    start, span_bounds = flatten_lists(starts)
    text_ids = segment_ids(np.diff(span_bounds))
    start = start + bounds[text_ids]
    stop = start + flatten_lists(sizes)[0]
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[bounds] = False
        for _ in range(3):
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]

    # Spans never cross text boundaries, so sorting by start keeps them aligned with ``text_ids``.
    order = np.argsort(start)
    start = start[order]
    stop = np.maximum.accumulate(stop[order])
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > stop[:-1]) | (text_ids[1:] != text_ids[:-1])
    text_ids = text_ids[is_boundary[:-1]]
    start = start[is_boundary[:-1]]
    stop = stop[is_boundary[1:]]

    span_bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    remaining_bytes = to_binary_array(
        np.delete(data, concat_ranges(start, stop - start)),
        bounds - sizes_to_bounds(stop - start)[span_bounds],
    )
    spans = to_struct_array(
        start=(start - bounds[text_ids]).astype(np.int32),
        stop=(stop - bounds[text_ids]).astype(np.int32),
    )
    return to_struct_array(
        kept=remaining_bytes, spans=to_list_array(spans, span_bounds)
    )
