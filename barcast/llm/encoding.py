"""Byte-level BPE encoding of whole documents in overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk has no preceding
context, so its first pre-token may be wrong. However, the pattern has no lookbehind: once two chunks start
a pre-token at the same offset, they agree from there on. The chunks are merged at these shared boundaries
and then encoded, which gives the same token ids as encoding the text in a single pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName
from barcast.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_lists,
    to_list_array,
    batch_slices,
)
from barcast.llm.byte_pairs import Vocabulary
from barcast.llm.texts import text_batch_slices, text_udf, valid_utf8_text

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Larger batches have a lower proportion of distinct pre-tokens.
_BATCH_BYTES = 1 << 21
_BATCH_IDS = 1 << 18
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each document, without special tokens.

    Null and empty texts produce no ids. Texts that fit in one chunk are encoded without a shuffle.
    Duplicate rows are preserved.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    is_long = F.length("text") > chunk_chars + overlap_chars
    # Use mapInArrow because a UDF would be re-evaluated inside every function applied to the token ids.
    encoded_short = texts.filter(~is_long).mapInArrow(
        partial(_encode_unchunked, vocabulary), _ENCODED_SCHEMA
    )
    return encoded_short.union(
        _encode_in_chunks(texts.filter(is_long), vocabulary, chunk_chars, overlap_chars)
    )


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes. Null lists are treated as empty; null and unknown ids are skipped."""

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        slices = batch_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _BATCH_IDS
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[batch_slice]) for batch_slice in slices]
        )

    return F.arrow_udf(decode_in_batches, "binary")(token_ids)


def id_bytes(token_ids: pa.Array) -> pa.Array:
    """Serialise each list of token ids as little-endian unsigned 32-bit integers."""
    ids, bounds = flatten_lists(token_ids)
    return to_binary_array(ids.astype("<u4"), bounds)


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    split_udf = text_udf(
        partial(_split_into_chunks, chunk_chars, overlap_chars), "array<string>"
    )
    pre_token_lengths_udf = text_udf(
        partial(_pre_token_lengths, vocabulary), "array<int>"
    )

    hashed_texts = texts.withColumn("digest", F.sha2("text", 256))
    chunks = hashed_texts.select(
        "doc_id", "digest", F.posexplode(split_udf("text")).alias("no", "text")
    )
    # The aggregation shuffles each text's chunks across tasks and deduplicates rows in the same step.
    chunks = chunks.groupBy("doc_id", "digest", "no", "text").agg(
        F.count("*").cast("int").alias("n_copies")
    )
    pre_tokenised = chunks.withColumn("lengths", pre_token_lengths_udf("text"))
    chunks_by_doc = pre_tokenised.groupBy("doc_id", "digest", "n_copies").agg(
        F.sort_array(F.collect_list(F.struct("no", "text", "lengths"))).alias("chunks")
    )
    encoded = chunks_by_doc.mapInArrow(
        partial(_merge_and_encode_chunks, vocabulary, chunk_chars),
        f"{_ENCODED_SCHEMA}, n_copies int",
    )
    return encoded.select(
        "doc_id", "token_ids", F.explode(F.array_repeat(F.lit(0), "n_copies"))
    ).drop("col")


def _encode_unchunked(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
            ids = vocabulary.encode(vocabulary.pre_tokens(batch["text"][batch_slice]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][batch_slice], "token_ids": ids}
            )


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, texts: pa.Array
) -> pa.Array:
    chunks = [
        [
            text[start : start + chunk_chars + overlap_chars]
            for start in range(0, len(text), chunk_chars)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(chunks, pa.list_(pa.string()))


def _pre_token_lengths(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    pre_tokens = vocabulary.pre_tokens(chunks)
    return to_list_array(
        pc.binary_length(pre_tokens.flatten()), pre_tokens.offsets.to_numpy()
    )


def _merge_and_encode_chunks(
    vocabulary: Vocabulary, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_slices(
            batch["chunks"].value_lengths().to_numpy(), _BATCH_BYTES // chunk_chars
        ):
            sub_batch = batch[batch_slice]
            pre_tokens = [
                _merge_chunk_pre_tokens(vocabulary, chunk_chars, chunks.values)
                for chunks in sub_batch["chunks"]
            ]
            ids = vocabulary.encode(pa.concat_arrays(pre_tokens))
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "token_ids": ids,
                    "n_copies": sub_batch["n_copies"],
                }
            )


def _merge_chunk_pre_tokens(
    vocabulary: Vocabulary, chunk_chars: int, chunks: pa.StructArray
) -> pa.Array:
    """Merge the pre-tokens of a text's chunks into a single list. Offsets and lengths are in bytes."""
    trimmed_chunks = [
        chunk[:chunk_chars].encode() for chunk in chunks.field("text").to_pylist()
    ]
    text = b"".join(trimmed_chunks)
    merged_starts = []
    current_starts = np.zeros(1, np.int64)
    for offset, lengths in zip(
        accumulate(map(len, trimmed_chunks), initial=0), chunks.field("lengths")
    ):
        bounds = offset + sizes_to_bounds(lengths.values.to_numpy())
        # The last start offset may be an artefact of truncating the text at the end of the chunk.
        starts = bounds if bounds[-1] == len(text) else bounds[:-2]
        merge_offset = _first_common(current_starts, starts)
        if merge_offset is not None:
            merged_starts.append(current_starts[current_starts < merge_offset])
            current_starts = starts[starts >= merge_offset]
    # A pre-token longer than the overlap prevents a merge, so re-split the text from the last confirmed start.
    tail_bounds = current_starts[-1] + vocabulary.split(
        pa.array([text[current_starts[-1] :].decode()])
    )
    merged_bounds = np.concatenate([*merged_starts, current_starts[:-1], tail_bounds])
    return to_list_array(
        to_binary_array(np.frombuffer(text, np.uint8), merged_bounds),
        np.array([0, len(merged_bounds) - 1]),
    )


def _first_common(left: np.ndarray, right: np.ndarray) -> int | None:
    candidates = right[: np.searchsorted(right, left[-1], "right")]
    common = candidates[left[np.searchsorted(left, candidates)] == candidates]
    return int(common[0]) if len(common) else None
