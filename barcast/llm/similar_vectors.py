"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine similarity.

Two vectors are a candidate pair when one probes the other's home bucket. A pair may collide in many buckets,
but is counted only in the one with the smallest ID. Each task can determine this from the pair's bucket lists,
so links are counted exactly once without being materialized as rows. Oversized buckets are handled with
:mod:`~barcast.llm.cones`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import flatten_lists, to_list_array
from barcast.llm.components import connected_components, local_connected_components
from barcast.llm.cones import cone_members
from barcast.llm.cross_polytope import CrossPolytopeLsh
from barcast.llm.steps import stored_steps
from barcast.llm.tiles import (
    map_tiles,
    replicate_to_cross_part_tiles,
    assign_diagonal_tiles,
)
from barcast.scratch import Materializer, materialize

MIN_COSINE = 0.98
BLOCK_SIZE = 512

_BUCKET_KEYS = ["scope", "bucket"]
_MATCH_SCHEMA = "node long, other long, n_links long"


def link_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    hashing: CrossPolytopeLsh = CrossPolytopeLsh(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in the component) and ``kept`` for each row.

    Vectors are compared if they have the same dimension and, unless ``within`` is None, the same value in
    that column. Rows where it is null are never linked, nor are vectors that are null, all zero, or contain
    null or non-finite values. Duplicate rows count as separate vectors and are linked to each other.
    Null IDs sort last. ``block_size`` affects only task size, not the result.
    """
    vector = F.col("embedding").cast("array<double>")
    group_key = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = group_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        "vec_id",
        "embedding",
        F.when(is_valid, F.xxhash64(group_key, F.size(vector))).alias("scope"),
    )
    with stored_steps(embeddings.sparkSession) as store:
        grouped = rows.dropna(subset="scope").groupBy("scope", "embedding")
        distinct = grouped.agg(
            F.min("vec_id").alias("least_id"), F.count("*").alias("n_rows")
        )
        buckets = F.arrow_udf(
            lambda vectors: _hash_to_buckets(hashing, vectors), "array<long>"
        )(vector)
        nodes = store(
            distinct.withColumns(
                {"buckets": buckets, "node": F.monotonically_increasing_id()}
            )
        )

        links = store(_links(nodes, min_cosine, hashing, block_size, store))
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labelled = store(
            nodes.select("node", "scope", _vector_digest(), "least_id", "n_rows")
            .join(link_counts, "node", "left")
            .join(connected_components(links, store), "node", "left")
            .withColumn(
                "n_links", F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
            )
            .withColumn("component", F.coalesce("component", "node"))
            .filter("n_links > 0")
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        linked = materialize(
            labelled.join(component_ids, "component").select(
                "scope", "digest", "n_links", "component_id"
            )
        )

    component_id = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", "scope", _vector_digest())
        .join(linked, ["scope", "digest"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _vector_digest() -> Column:
    halves = (
        F.xxhash64(F.lit(seed), "embedding").alias(f"half_{seed}") for seed in range(2)
    )
    return F.struct(*halves).alias("digest")


def _links(
    nodes: DataFrame,
    min_cosine: float,
    hashing: CrossPolytopeLsh,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning each component, with partial ``n_links`` counts to sum per node."""
    # Shuffle only IDs, not vectors, to find the buckets that contain a candidate pair.
    probes = nodes.select(
        "node", "scope", F.posexplode("buckets").alias("place", "bucket")
    )
    is_home = F.col("place") % hashing.probes == 0
    bucket_counts = probes.groupBy(*_BUCKET_KEYS).agg(
        F.count_if(is_home).alias("n_residents"), F.count("*").alias("n_visitors")
    )
    probes = store(
        probes.join(
            bucket_counts.filter("n_residents > 0 and n_visitors > 1"), _BUCKET_KEYS
        ).drop("place")
    )
    vectors = nodes.select("node", "n_rows", "embedding", "buckets")
    is_oversized = F.col("n_visitors") > block_size

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles.join(vectors, "node"),
            _BUCKET_KEYS,
            partial(_verify_candidate_pairs, min_cosine, hashing),
            _MATCH_SCHEMA,
        )

    if probes.filter(is_oversized).isEmpty():
        return verify_tiles(
            assign_diagonal_tiles(
                probes.select(*_BUCKET_KEYS, "node", F.col("node").alias("cone")),
                F.lit(0),
            )
        )

    cones = cone_members(nodes, probes.filter(is_oversized), min_cosine, store)
    probes = probes.join(cones, "node", "left").withColumns(
        {"cone": F.coalesce("cone", "node"), "load": F.lit(1)}
    )
    small_bucket_tiles = assign_diagonal_tiles(
        probes.filter(~is_oversized).select(*_BUCKET_KEYS, "node", "cone"), F.lit(0)
    )
    large_bucket_tiles = replicate_to_cross_part_tiles(
        probes.filter(is_oversized), _BUCKET_KEYS, "cone", block_size
    )
    cone_vectors = cones.join(vectors, "node")
    cone_sizes = cone_vectors.groupBy("cone").agg(F.sum("n_rows").alias("total"))
    intra_cone_links = cone_vectors.join(cone_sizes, "cone").select(
        "node", "cone", F.col("total") - F.col("n_rows")
    )
    return verify_tiles(small_bucket_tiles.unionByName(large_bucket_tiles)).union(
        intra_cone_links
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_to_buckets(hashing: CrossPolytopeLsh, vectors: pa.Array) -> pa.Array:
    values, bounds = flatten_lists(vectors)
    buckets = np.zeros((len(vectors), hashing.tables, hashing.probes), np.int64)
    for dimension in np.unique(np.diff(bounds)):
        indices = np.flatnonzero(np.diff(bounds) == dimension)
        scaled = _rescale_vectors(values[bounds[indices, None] + np.arange(dimension)])
        buckets[indices] = hashing.buckets(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        )
    return to_list_array(
        buckets.reshape(-1),
        np.arange(len(vectors) + 1) * hashing.tables * hashing.probes,
    )


def _verify_candidate_pairs(
    min_cosine: float,
    hashing: CrossPolytopeLsh,
    rows: pa.RecordBatch,
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each matched node's linked row count and local component representative, per tile."""
    values, vector_bounds = flatten_lists(rows["embedding"])
    buckets = flatten_lists(rows["buckets"])[0].reshape(
        len(rows), hashing.tables, hashing.probes
    )
    node, cone, n_rows, bucket, block, low_block, high_block = (
        rows[name].to_numpy()
        for name in (
            "node",
            "cone",
            "n_rows",
            "bucket",
            "block",
            "low_block",
            "high_block",
        )
    )
    representative = node.copy()
    n_links = np.zeros(len(rows), np.int64)
    for start, stop in pairwise(bounds.tolist()):
        tile = slice(start, stop)
        vectors = _rescale_vectors(
            values[vector_bounds[start] : vector_bounds[stop]].reshape(stop - start, -1)
        )
        norms = np.linalg.norm(vectors, axis=1)
        low_rows = np.flatnonzero(block[tile] == low_block[start])
        high_rows = np.flatnonzero(block[tile] == high_block[start])
        cosines = (
            vectors[low_rows]
            @ vectors[high_rows].T
            / np.outer(norms[low_rows], norms[high_rows])
        )
        is_candidate = (low_rows[:, None] < high_rows) & (
            cone[tile][low_rows, None] != cone[tile][high_rows]
        )
        left, right = np.nonzero(is_candidate & (cosines >= min_cosine))
        left, right = _deduplicate_bucket_pairs(
            buckets[tile], bucket[start], low_rows[left], high_rows[right]
        )
        if len(left):
            np.add.at(n_links[tile], left, n_rows[tile][right])
            np.add.at(n_links[tile], right, n_rows[tile][left])
            representative[tile] = node[tile][
                local_connected_components(stop - start, left, right)
            ]
    yield pa.record_batch(
        {"node": node, "other": representative, "n_links": n_links}
    ).filter(n_links > 0)


def _deduplicate_bucket_pairs(
    buckets: np.ndarray, bucket_id: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that collide in ``bucket_id`` and in no bucket with a smaller ID."""
    is_home = (buckets[:, :, 0] == bucket_id).any(axis=1)
    collides = is_home[left] | is_home[right]
    left, right = left[collides], right[collides]
    for table_probes in buckets.transpose(1, 2, 0):
        if not len(left):
            break
        home = table_probes[0]
        if (home < bucket_id).any():
            collides = (home[left] < bucket_id) & (
                table_probes[:, right] == home[left]
            ).any(axis=0)
            collides |= (home[right] < bucket_id) & (
                table_probes[:, left] == home[right]
            ).any(axis=0)
            left, right = left[~collides], right[~collides]
    return left, right
