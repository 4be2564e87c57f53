"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is split into blocks. A tile compares a block with itself or with another block, so each pair of
members belongs to exactly one tile. Pairs exist only inside the task processing a tile and are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import run_bounds

TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def node_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def assign_diagonal_tiles(members: DataFrame, block: Column) -> DataFrame:
    """Add ``block``, ``low_block`` and ``high_block`` columns so that each block is compared only with itself."""
    return members.withColumns(
        dict.fromkeys(["block", "low_block", "high_block"], block)
    )


def replicate_to_cross_part_tiles(
    members: DataFrame, group_cols: Sequence[str], part_col: str, block_load: int
) -> DataFrame:
    """Replicate members (with ``node`` and ``load`` columns) to tiles covering every pair that differs in ``part_col``.

    Members of a group's largest part need not be compared with each other, so a group dominated by one
    part takes linear work regardless of its size.
    """
    part_loads = members.groupBy(*group_cols, part_col).agg(F.sum("load").alias("load"))
    group_stats = part_loads.groupBy(*group_cols).agg(
        F.max(F.struct("load", part_col))[part_col].alias("main"),
        F.ceil(F.max("load") / block_load).alias("n_main"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("n_stray"),
    )
    n_main_blocks = F.col("n_main")
    n_minor_blocks = F.col("n_stray")
    is_minor_part = F.col(part_col) != F.col("main")
    block = F.when(is_minor_part, node_block_id(n_minor_blocks)).otherwise(
        n_minor_blocks + node_block_id(n_main_blocks)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_minor_part, n_minor_blocks + n_main_blocks).otherwise(
                n_minor_blocks
            )
            - 1,
        )
    )
    replicated = members.join(
        group_stats.filter(n_minor_blocks > 0), list(group_cols)
    ).select(
        *group_cols,
        "node",
        part_col,
        block.alias("block"),
        paired_block.alias("partner")
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_cols).drop("partner")


def map_tiles(
    members: DataFrame, group_cols: Sequence[str], func: TileFunction, schema: str
) -> DataFrame:
    """Call ``func(rows, bounds)`` on batches of complete tiles. Most tiles are small, so batching amortizes call overhead.

    ``group_cols`` names the integer columns that identify a group. Rows within a tile are sorted by block.
    """
    keys = [*group_cols, "low_block", "high_block"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_tile = None
        for batch in batches:
            rows = (
                batch
                if pending_tile is None
                else pa.concat_batches([pending_tile, batch])
            )
            bounds = run_bounds(*(rows[key].to_numpy() for key in keys))
            if len(bounds) > 2:
                yield from func(rows.slice(0, bounds[-2]), bounds[:-1])
            pending_tile = rows.slice(bounds[-2])
        if pending_tile is not None:
            yield from func(pending_tile, np.array([0, len(pending_tile)]))

    return (
        members.repartition(*keys)
        .sortWithinPartitions(*keys, "block", "node")
        .mapInArrow(process_partition, schema)
    )
