"""Shard documents with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their
most preferred free slot in round-robin order. Slot counts therefore differ by at most one, and adding or
removing a shard moves few documents between the other shards. Documents are assigned using only built-in
SQL functions.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.texts import text_bytes

N_SHARDS = 64
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def build_shard_lookup(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. With at least 100 slots per shard, slot counts are within 1%."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, got {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"there must be 1 to {size} distinct shards")
    # The size is prime, so any stride visits every slot.
    next_slot = {shard: _hash(f"offset {shard}") % size for shard in shards}
    stride = {shard: _hash(f"stride {shard}") % (size - 1) + 1 for shard in shards}
    table = [None] * size
    for shard in islice(cycle(sorted(shards)), size):
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % size
        table[next_slot[shard]] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[int] = range(N_SHARDS), size: int = TABLE_SIZE
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``slot`` and ``shard``. No shuffle is required.

    The slot is a hash of ``doc_id``, so large sources and groups of duplicates do not cause skew, and rows
    with the same id go to the same shard. Rows with a null id are hashed by their text.
    """
    key = F.when(F.isnull("doc_id"), F.xxhash64(text_bytes())).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    with_slots = docs.select(
        F.struct("*").alias("document"),
        F.pmod(key, F.lit(size)).cast("int").alias("slot"),
    )
    return with_slots.join(
        F.broadcast(
            _shard_lookup_df(docs.sparkSession, build_shard_lookup(shards, size))
        ),
        "slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[int] = range(N_SHARDS),
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory as Parquet partitioned by shard, and read it back.

    A shard that is too large for one task is split across several. Files are sorted by slot, which mixes sources.
    """
    sharded = assign_shards(docs, shards, size)
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash(name: str) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8])


def _shard_lookup_df(spark: SparkSession, table: list[int]) -> DataFrame:
    return spark.range(1).select(
        F.posexplode(_array_literal(table)).alias("slot", "shard")
    )


def _array_literal(values: list[int]) -> Column:
    """Build an integer array column from a single string literal, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
