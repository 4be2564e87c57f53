"""Connected components of pairwise matches within candidate groups, computed without materialising all pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import flatten_bytes, batch_slices
from barcast.llm.components import connected_components
from barcast.llm.tiles import (
    node_block_id,
    map_tiles,
    replicate_to_cross_part_tiles,
    assign_diagonal_tiles,
)
from barcast.scratch import Materializer

# Takes payloads and returns a function that maps a row index and candidate indices to a boolean match mask.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_PIVOTS = 8
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Linker:
    """Links members of the same group whose payloads match.

    ``payloads`` has one row per ``node`` with its string or binary ``payload``. A group whose total
    ``load`` exceeds ``block_load`` is oversized, and is split into blocks of that load.
    """

    payloads: DataFrame
    matcher: Matcher
    block_load: int
    store: Materializer

    def components(
        self,
        members: DataFrame,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return ``node`` and ``component`` for each linked member.

        ``members`` must have ``group``, ``node`` and ``load`` columns. The result is equivalent to comparing
        all pairs within each group. ``prune`` receives the members of oversized groups and may drop those
        that provably match none of the others.
        """
        group_totals = members.groupBy("group").agg(
            F.count("*").alias("size"), F.sum("load").alias("total")
        )
        members = self.store(
            members.join(group_totals.filter(F.col("size") > 1), "group")
        )
        is_oversized = F.col("total") > self.block_load
        small = members.filter(~is_oversized).select(
            "group", "node", F.col("node").alias("component")
        )
        tiles = assign_diagonal_tiles(small, F.lit(0))
        oversized = members.filter(is_oversized).select("group", "node", "load")
        if oversized.isEmpty():
            return connected_components(self._links(tiles), self.store)
        oversized = prune(oversized)
        initial_components = connected_components(
            self._links(self._blocks_with_pivots(oversized)), self.store
        )
        oversized = self.store(
            oversized.join(initial_components, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        cross_tiles = replicate_to_cross_part_tiles(
            oversized, ["group"], "component", self.block_load
        )
        return connected_components(
            self._links(tiles.unionByName(cross_tiles)).union(initial_components),
            self.store,
        )

    def _blocks_with_pivots(self, members: DataFrame) -> DataFrame:
        """Build one tile per block, replicating a few pivot nodes to every block of their group to connect them.

        This takes linear time and resolves nearly all of a group of near duplicates, regardless of its size.
        """
        pivots = F.array(
            *(
                F.min_by("node", F.xxhash64("node", F.lit(seed)))
                for seed in range(_PIVOTS)
            )
        )
        n_blocks = F.ceil(F.sum("load") / self.block_load)
        groups = members.groupBy("group").agg(
            n_blocks.alias("n_blocks"), pivots.alias("pivots")
        )
        block_members = members.join(groups, "group").select(
            "group", "node", node_block_id(F.col("n_blocks")).alias("block")
        )
        replicated_pivots = groups.select(
            "group", "n_blocks", F.explode(F.array_distinct("pivots")).alias("node")
        ).select(
            "group", "node", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        return assign_diagonal_tiles(
            block_members.union(replicated_pivots).withColumn(
                "component", F.col("node")
            ),
            F.col("block"),
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        find_edges = partial(_spanning_edges, self.matcher)
        return map_tiles(
            tiles.join(self.payloads, "node"),
            ["group"],
            find_edges,
            "node long, other long",
        )


def _spanning_edges(
    matcher: Matcher, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest of each tile's matches, skipping pairs that are already connected."""
    edges = []
    for batch_slice in batch_slices(
        np.diff(flatten_bytes(rows["payload"])[1][bounds]), _BATCH_BYTES
    ):
        batch = rows[bounds[batch_slice.start] : bounds[batch_slice.stop]]
        matches = matcher(batch["payload"])
        component = batch["component"].to_numpy().copy()
        block, low_block, high_block = (
            batch[name].to_numpy() for name in ("block", "low_block", "high_block")
        )
        is_low = block == low_block
        is_high = block == high_block
        for start, stop in pairwise(
            (
                bounds[batch_slice.start : batch_slice.stop + 1]
                - bounds[batch_slice.start]
            ).tolist()
        ):
            tile_components = component[start:stop]
            for row in range(start, stop - 1):
                if not is_low[row]:
                    break
                row_component = component[row]
                later_rows = slice(row + 1, stop)
                candidates = (
                    row
                    + 1
                    + np.flatnonzero(
                        is_high[later_rows] & (component[later_rows] != row_component)
                    )
                )
                if len(candidates):
                    for matched_component in set(
                        component[candidates[matches(row, candidates)]].tolist()
                    ):
                        tile_components[tile_components == matched_component] = (
                            row_component
                        )
                        edges.append((row_component, matched_component))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})
