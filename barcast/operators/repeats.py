"""Operators for hot keys with unbounded duplicates, such as a bar that a stuck producer keeps resending."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName
from barcast.operators.joins import join_dimension
from barcast.operators.sizing import (
    core_count,
    is_large,
    max_block_rows,
    get_shuffle_partition_count,
    get_source_size_bytes,
)
from barcast.scratch import materialize

_COPIES_PER_PIECE = 10_000
_PARTS_PER_CORE = 4
# A key with this many rows in total across both sides of a join produces at most 65,536 pairs.
_HARMLESS_ROWS = 512
_BYTES_PER_COUNTER = 2048


def may_have_hot_keys(df: DataFrame, keys: Sequence[str], weight: ColumnOrName) -> bool:
    """Return False only if no key is frequent enough to overload a task, counting each row ``weight`` times.

    A few dozen keys share each hashed counter. This keeps the shuffle small and can only overestimate a key's count.
    """
    hash_bucket = F.pmod(
        F.xxhash64(*keys), F.lit(get_source_size_bytes(df) // _BYTES_PER_COUNTER + 1)
    )
    totals = df.groupBy(hash_bucket).agg(F.sum(weight).alias("total"))
    return (totals.agg(F.max("total")).first()[0] or 0) > _HARMLESS_ROWS


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_task_rows: int | None = None,
    flooded: bool = True,
) -> DataFrame:
    """Left join two DataFrames that may both be skewed on the join key.

    Adaptive query execution (AQE) only splits the left side of such a join. Here hot keys are salted on both
    sides, and each pair of left and right salts is joined in its own task. Rows must be distinct within each side.
    Both sides are read twice if the input is large or ``max_task_rows``, the maximum number of pairs a task should
    produce for one key, is given. Pass ``flooded=False`` to read them once when they are known to have no hot keys.
    """
    if not flooded or not (max_task_rows or is_large(left) or is_large(right)):
        return left.join(right, list(keys), "left")
    hot_keys = _crowded_keys(
        left, right, keys, max_task_rows or max_block_rows(left.sparkSession)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys), "left")

    hot_keys = materialize(hot_keys)
    left_salted = _dealt(left, hot_keys, keys, own="_left", other="_right")
    right_salted = _dealt(right, hot_keys, keys, own="_right", other="_left")
    right_flagged = right_salted.select(
        *right.columns, "_left", "_right", F.lit(True).alias("_met")
    )
    # Repartition explicitly: AQE would coalesce small partitions into one task however many pairs they produce.
    join_keys = [*keys, "_left", "_right"]
    joined = left_salted.repartition(
        get_shuffle_partition_count(left.sparkSession), *join_keys
    ).join(right_flagged, join_keys, "left")
    # A key with several right salts always has a match, so drop unmatched rows caused by an empty salt bucket.
    return joined.filter("_met OR _right_count = 1").select(
        *dict.fromkeys([*keys, *left.columns, *right.columns])
    )


def _crowded_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_task_rows: int
) -> DataFrame:
    """Return the keys that need salting to stay within ``max_task_rows`` per task, with each side's salt count."""
    rows_per_salt = math.isqrt(max_task_rows)
    max_salts = _PARTS_PER_CORE * core_count(left.sparkSession)
    is_left = F.col("is_left")
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    salt_counts = (
        F.least(F.ceil(F.count_if(on_side) / rows_per_salt), F.lit(max_salts)).alias(
            name
        )
        for name, on_side in (("_left_count", is_left), ("_right_count", ~is_left))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter("_left_count > 1 OR _right_count > 1")
    )


def _dealt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its ``own`` side and replicate it for every salt of the ``other`` side."""
    salt_counts = {
        name: F.greatest(name, F.lit(1)) for name in (f"{own}_count", f"{other}_count")
    }
    return (
        join_dimension(df, hot_keys, keys, "left")
        .withColumns(salt_counts)
        .withColumn(own, F.pmod(F.xxhash64(*df.columns), f"{own}_count"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_count") - 1)))
    )


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Co-locate rows by key, while still allowing AQE to split a hot key over several tasks.

    A partial aggregation emits one row per key per task. If keys are scattered, the number of those rows grows
    quadratically with the input, and for wide aggregates such as moments they cost more than this shuffle.
    """
    # Partition by a hash: a downstream aggregation would rely on partitioning by the key itself and prevent the split.
    return (
        df.withColumn("_hash", F.xxhash64(key)).hint("rebalance", "_hash").drop("_hash")
    )


def repeat_rows(df: DataFrame, count_column: str, flooded: bool = True) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, which must be at least 1.

    The input size does not predict the output size, so the work is distributed over all cores in chunks.
    Pass ``flooded=False`` to skip that repartition when the counts are known to be small.
    """
    count = F.col(count_column)
    chunk_offset = F.col("_done")
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_PIECE)))
    )
    if flooded:
        chunks = chunks.repartition(core_count(df.sparkSession), *chunks.columns)
    copies = F.sequence(
        F.lit(1), F.least(count - chunk_offset, F.lit(_COPIES_PER_PIECE))
    )
    return chunks.withColumn("_copy", F.explode(copies)).drop(
        count_column, "_done", "_copy"
    )
