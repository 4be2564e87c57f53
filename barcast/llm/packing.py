"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

Each document is split into full-length sequences and at most one remainder. The packing plan is computed
on the driver from the histogram of lengths alone. The plan is a table of slots, and each remainder is
joined to its slot by its length and its rank among the remainders of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.bin_slack import least_slack_patterns
from barcast.llm.byte_pairs import Vocabulary
from barcast.llm.encoding import id_bytes
from barcast.llm.steps import stored_steps
from barcast.llm.texts import text_udf, valid_utf8_text
from barcast.operators.sizing import get_shuffle_partition_count
from barcast.scratch import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 1
MAX_SLACK = 0.01

_ID_BYTES = 4
_PORTION_BYTES = 1 << 23
_RANKED_PER_TASK = 20_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_window",
    "stride",
    "first_position",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    max_slack: float = MAX_SLACK,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per piece.

    The columns are ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    ``end_id`` is appended to every document, so a null or empty text yields only that id. Every row is
    packed, including duplicates. ``ids`` holds little-endian unsigned 32-bit integers. Sequences are
    numbered from 0, and their pieces are contiguous from offset 0.

    Remainders are not split if their sequence's padding fraction is at most ``max_slack``. The few that
    cannot be packed that tightly are concatenated and split at sequence boundaries.
    """
    tokenise_udf = text_udf(partial(_tokenise, vocabulary), "binary", _PORTION_BYTES)
    ids = F.concat(
        tokenise_udf(valid_utf8_text()), F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    )
    tokenised = docs.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", _token_count()
    )
    with stored_steps(docs.sparkSession):
        pieces = materialize(
            tokenised.withColumn(
                "start",
                F.explode(
                    F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
                ),
            )
            .withColumn("ids", _slice_token_ids(F.col("start"), F.lit(capacity)))
            .withColumns(
                {"length": _token_count(), "piece": F.monotonically_increasing_id()}
            )
        )

    # The histogram has at most ``capacity`` rows, and each pattern at least halves one of its counts.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(
        list(_plan_placements(histogram, capacity, max_slack)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = docs.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slots.T)))
    )
    ranked = _rank_within_length(pieces, sum(histogram.values()))
    with_slots = ranked.join(F.broadcast(slots), "length").filter(
        "first_rank <= rank and rank < stop_rank"
    )
    with_positions = with_slots.withColumn(
        "turn", F.col("rank") - F.col("first_rank")
    ).withColumn(
        "position",
        F.expr(
            "first_position + turn div per_window * stride + turn % per_window * length"
        ),
    )
    return _split_at_sequence_boundaries(with_positions, capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``piece_lengths`` for an attention mask.

    Sequences whose length is a power of two are not padded. All others are padded to ``capacity``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.reduce(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids, padded_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _token_count() -> Column:
    return F.expr(f"length(ids) div {_ID_BYTES}")


def _slice_token_ids(start: Column, length: Column) -> Column:
    return F.substring(
        "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )


def _plan_placements(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that map each piece length and rank range to positions in the concatenated sequences."""
    min_fill = capacity * (1 - max_slack)
    position, n_placed = 0, Counter()
    for pattern in sorted(
        least_slack_patterns(histogram, capacity), key=lambda p: p.fill < min_fill
    ):
        stride = capacity if pattern.fill >= min_fill else pattern.fill
        offset = 0
        for length, count in pattern.counts.items():
            first_rank = n_placed[length]
            n_placed[length] += count * pattern.n_windows
            yield length, first_rank, n_placed[length], count, stride, position + offset
            offset += length * count
        position += stride * pattern.n_windows


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Rank the pieces of each length consecutively from 0, salting frequent lengths to avoid skew."""
    rows_per_salt = min(
        _RANKED_PER_TASK,
        n_pieces // get_shuffle_partition_count(pieces.sparkSession) + 1,
    )
    salt_counts = pieces.groupBy("length").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("n_salts")
    )
    salted = pieces.join(F.broadcast(salt_counts), "length").withColumn(
        "salt", F.pmod(F.xxhash64("piece"), "n_salts")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            F.xxhash64("doc_id", "start"), "piece"
        )
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    head = F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken"))
    tail = F.struct(
        head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
    )
    parts = pieces.select("*", F.inline(F.array(head, tail))).filter("taken > 0")
    return parts.select(
        "doc_id",
        "doc_tokens",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("taken").alias("length"),
        _slice_token_ids(F.col("skipped"), F.col("taken")).alias("ids"),
        F.expr(f"(position + skipped) div {capacity}").alias("sequence_id"),
        ((F.col("position") + F.col("skipped")) % capacity).alias("offset"),
    )


def _tokenise(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return id_bytes(vocabulary.encode(vocabulary.pre_tokens(texts)))
