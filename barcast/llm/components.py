"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.scratch import Materializer

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame,
    materialize: Materializer,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` connected to another, with its ``component``: the smallest node id reachable from it.

    ``edges_df`` has integer columns ``node`` and ``other``. Up to ``max_edges_per_task`` edges are contracted in
    a single task. Larger graphs use alternating large-star and small-star rounds (Kiveris et al., 2014), which
    need only min aggregations and joins, so no task has to collect all of a node's neighbours.
    """
    ordered_endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges_df = materialize(
        edges_df.filter(F.col("node") != F.col("other")).select(*ordered_endpoints)
    )
    if edges_df.count() <= max_edges_per_task:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_stars(materialize(_large_stars(edges_df))))
    roots_df = edges_df.select(F.col("other").alias("node"), "other").distinct()
    return materialize(edges_df.union(roots_df).withColumnRenamed("other", "component"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 with the smallest node id in their component, given an in-memory edge list."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        component_ids = nodes[
            local_connected_components(len(nodes), *node_idx.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "component": component_ids})


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. This and the functions below assume ``node > other`` on every edge."""
    return edges_df.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_stars(edges_df: DataFrame) -> DataFrame:
    """Run the large-star step: reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "other")
    return edges_df.join(min_neighbours_df, "other", "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_stars(edges_df: DataFrame) -> DataFrame:
    """Run the small-star step: reconnect each node's smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    rewired_df = edges_df.join(_min_neighbours(edges_df), "node").select(
        source_node.alias("node"), F.col("lowest").alias("other")
    )
    return rewired_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node either has exactly one outgoing edge or is a star centre, but not both."""
    endpoints_df = edges_df.select("node").union(edges_df.select("other").distinct())
    return endpoints_df.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
