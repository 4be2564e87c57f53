"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from barcast.llm.arrays import sizes_to_bounds
from barcast.llm.components import connected_components
from barcast.llm.darts import dart_signatures
from barcast.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barcast.llm.steps import stored_steps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sort_rows,
    label_connected_components,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def weighted_shingles(text):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_clusters(texts):
    shingles = list(map(weighted_shingles, texts))
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (shingles[a] & shingles[b]).total() / (shingles[a] | shingles[b]).total()
        >= 0.8
    ]
    cluster_ids = label_connected_components(len(texts), edges)
    return sort_rows(
        (doc_id, cluster_id, cluster_ids.count(cluster_id), cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    )


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 1.0), (200, 0.01), (200, 300.0), (20_000, 1.0)]
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(
    n_elements, scale
):
    weights = np.random.default_rng(0).exponential(scale, (2, n_elements))
    elements = np.tile(np.arange(n_elements), 2)
    first, second = dart_signatures(
        elements, weights.reshape(-1), sizes_to_bounds([n_elements] * 2), 4000
    )
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    elements = np.arange(50)
    weights = np.linspace(0.5, 9, 50)
    batch_signatures = dart_signatures(elements, weights, np.array([0, 10, 50]), 64)
    assert (
        batch_signatures[1]
        == dart_signatures(elements[:9:-1], weights[:9:-1], np.array([0, 40]), 64)
    ).all()


@pytest.mark.parametrize("task_links", [10**6, 0])
def test_connected_components_of_chain_star_and_random_edges(spark, task_links):
    rng = random.Random(0)
    chain = rng.sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, node) for node in range(40, 80)),
        (200, 200),
    ]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(45)]
    component_ids = label_connected_components(201, edges)
    with stored_steps(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, other long"), store, task_links
        )
        assert collect_sorted(components_df) == sort_rows(
            (node, component_id)
            for node, component_id in enumerate(component_ids)
            if component_ids.count(component_id) > 1
        )


@pytest.mark.parametrize("block_size", [512, 8])
def test_clustering_handles_duplicates_chains_near_misses_and_shared_passages(
    spark, block_size
):
    texts = [generate_text(seed, 120) for seed in range(20)]
    texts += (
        [replace_random_words(texts[0], 1 + seed % 5, seed) for seed in range(70)]
        + [texts[1]] * 15
        + [texts[2].title()]
    )
    texts += [
        f"{texts[3]} {generate_text(100 + seed, 10 + seed)}" for seed in range(40)
    ]
    texts.append(texts[4])
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 2, seed))
    random.Random(1).shuffle(texts)
    docs = make_documents(spark, list(enumerate(texts)))
    assert collect_sorted(
        cluster_near_duplicates(docs, NearDuplicateConfig(block_size=block_size))
    ) == brute_force_clusters(texts)


def test_handles_edge_cases_and_pair_at_similarity_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        long_text,
        replace_random_words(long_text, 500, 0),
        "spam " * 9000,
        "spam " * 20,
    ]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    docs = with_conflicting_columns(make_documents(spark, list(enumerate(texts))))
    assert collect_sorted(cluster_near_duplicates(docs)) == brute_force_clusters(texts)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, replace_random_words(text_a, 1, 0)),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert collect_sorted(cluster_near_duplicates(docs)) == sort_rows(
        [(5, 5, 4, True)] * 2
        + [(None, 5, 4, False), (9, 5, 4, False), (5, 5, 1, True)]
        + [(None, None, 2, True)] * 2
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_docs.select("doc_id", "text")) == sort_rows(
        [(5, text_a), (5, text_b), (None, text_c)]
    )


def test_handles_empty_input(spark):
    assert collect_sorted(cluster_near_duplicates(make_documents(spark, []))) == []
