"""Test embedding similarity links against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from barcast.llm.cross_polytope import CrossPolytopeLsh, hadamard_transform
from barcast.llm.similar_vectors import link_similar_vectors
from barcast.llm.tiles import map_tiles
from tests.llm.support import (
    sort_rows,
    label_connected_components,
    collect_sorted,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hadamard_transform_is_orthogonal_up_to_scale():
    matrix = hadamard_transform(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


@pytest.mark.parametrize("dimensions", [20, 64, 300])
def test_pairs_at_threshold_collide_and_orthogonal_pairs_do_not(dimensions):
    vectors, orthogonal = np.random.default_rng(0).normal(size=(2, 1000, dimensions))
    vectors = normalize(vectors)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(lsh, cosine):
        left = lsh.buckets(vectors)
        right = lsh.buckets(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(CrossPolytopeLsh(), 0.98)
        >= 0.995
        > compute_collision_rate(CrossPolytopeLsh(probes=1), 0.98)
    )
    assert compute_collision_rate(CrossPolytopeLsh(), 0.0) == 0


@pytest.mark.parametrize("block_size", [512, 7])
def test_handles_skewed_cluster_sizes_and_duplicate_vectors(spark, block_size):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 64))[
        np.concatenate([np.zeros(120, int), rng.integers(60, size=200)])
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.05, 0.14, 0.2], size=(len(centroids), 1)
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (
        (normalize(vectors) @ normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = label_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    embeddings_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    expected = sort_rows(
        (vec_id, int(adjacency[vec_id].sum()), component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    )
    assert (
        collect_sorted(link_similar_vectors(embeddings_df, block_size=block_size))
        == expected
    )


def test_dense_cluster_links_are_counted_without_cross_block_comparisons(
    spark, monkeypatch
):
    def map_single_block_tiles(tiles, *args):
        assert tiles.filter("high_block > 0").isEmpty()
        return map_tiles(tiles, *args)

    monkeypatch.setattr("barcast.llm.similar_vectors.map_tiles", map_single_block_tiles)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=64) + 0.03 * rng.normal(size=(1500, 64))
    embeddings_df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())], SCHEMA
    )
    assert collect_sorted(link_similar_vectors(embeddings_df)) == sort_rows(
        (vec_id, 1499, 0, vec_id == 0) for vec_id in range(1500)
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2), ([-1.0, -2.0], 1)]
    parallel_vectors = [
        (50, [1.0, 2.0]),
        (50, [1.0, 2.0]),
        (None, [2.0, 4.0]),
        (51, [1e300, 2e300]),
        (52, [1e-300, 2e-300]),
    ]
    signed_zero_rows = [(60, [0.0, 1.0], 3), (61, [-0.0, 1.0], 3)]
    rows = (
        [(vec_id, *row) for vec_id, row in enumerate(singletons)]
        + [(*row, 1) for row in parallel_vectors]
        + signed_zero_rows
    )
    assert collect_sorted(
        link_similar_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
        + [(vec_id, 4, 50, vec_id == 50) for vec_id, _ in parallel_vectors]
        + [(60, 1, 60, True), (61, 1, 60, False)]
    )


def test_handles_empty_input(spark):
    assert (
        link_similar_vectors(spark.createDataFrame([], SCHEMA), within=None).collect()
        == []
    )
