"""Near-duplicate document clustering using DartMinHash on weighted word shingles.

Each text is represented as a set of lower-case five-word shingles, weighted by 1 + ln(occurrences). Two texts
are linked if their weighted Jaccard similarity reaches the threshold, and each connected component is a cluster.

1. Compute a signature for each text without a shuffle, then collapse exact duplicates into one node.
2. Treat nodes that share a whole LSH band as candidates, and group those with sufficiently similar
   signatures into candidate clusters. No text has been shuffled up to this point.
3. Shuffle only the texts in candidate clusters and compute their exact similarity.

Pairs below the threshold are never linked. With the default settings, the false negative rate is about
1 in 10,000 at the threshold and about 1 in a million at a similarity of 0.85.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from barcast.llm.darts import dart_signatures
from barcast.llm.linking import Linker
from barcast.llm.sieve import split_by_bloom_filter
from barcast.llm.steps import stored_steps
from barcast.llm.texts import text_bytes, text_batch_slices, text_udf, valid_utf8_text
from barcast.llm.words import count_shingles, split_words
from barcast.scratch import Materializer, materialize

_SKETCH_TYPE = "signature array<int>, short_signature binary"
# During exact comparison, a text adds one extra unit of load to its block per this many bytes.
_BYTES_PER_MEMBER = 4096


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection. ``block_size`` only affects task size."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 5
    block_size: int = 512

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """Minimum matching signature positions: four standard deviations below the mean at the threshold."""
        expected = self.signature_size * self.threshold
        return math.floor(expected - 4 * math.sqrt(expected * (1 - self.threshold)))


def cluster_near_duplicates(
    docs: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept``.

    A text of fewer than five words is a single shingle, so null, empty and blank texts form one cluster.
    Null ids sort last. Rows are keyed by their text: duplicate rows are each counted and get the same
    result, and if different texts share a cluster's smallest id, only one is kept.
    """
    rows = docs.select("doc_id", _text_digest()).join(
        _find_duplicate_clusters(docs, resemblance), "digest", "left"
    )
    return rows.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        _is_representative().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, with all its columns, even if it is duplicated."""
    clusters = _find_duplicate_clusters(docs, resemblance)
    candidates, unique_docs = split_by_bloom_filter(
        docs.select(F.struct("*").alias("document"), "doc_id", _text_digest()),
        clusters,
        "digest",
    )
    # With partial aggregation, each task shuffles one row per text, however many copies it holds.
    first_doc = F.min_by("document", F.struct(F.isnull("doc_id"), "doc_id"))
    distinct_texts = candidates.groupBy("digest").agg(
        first_doc.alias("document"), F.min("doc_id").alias("doc_id")
    )
    representatives = distinct_texts.join(clusters, "digest", "left").filter(
        _is_representative()
    )
    return unique_docs.select("document.*").union(representatives.select("document.*"))


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16).alias("digest")


def _is_representative() -> Column:
    return F.isnull("class_size") | (
        F.col("is_first_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def _find_duplicate_clusters(
    docs: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``is_first_text`` for texts in multi-row clusters."""
    with stored_steps(docs.sparkSession) as store:
        nodes = store(_build_text_nodes(docs, resemblance))
        candidate_clusters = _find_candidate_clusters(nodes, resemblance, store)
        verified_clusters = _verify_clusters(
            docs, nodes, candidate_clusters, resemblance, store
        )
        duplicates = nodes.join(verified_clusters, "node", "left").filter(
            F.col("component").isNotNull() | (F.col("n_rows") > 1)
        )
        duplicates = store(
            duplicates.select(
                "digest",
                "doc_id",
                "n_rows",
                F.coalesce("component", "node").alias("component"),
            )
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
        clusters = duplicates.groupBy("component").agg(
            representative.alias("first"), F.sum("n_rows").alias("class_size")
        )
        return materialize(
            duplicates.join(clusters, "component").select(
                "digest",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                (F.col("digest") == F.col("first.digest")).alias("is_first_text"),
            )
        )


def _build_text_nodes(docs: DataFrame, resemblance: NearDuplicateConfig) -> DataFrame:
    """Build one node per distinct text. Node ids are only stable once the result is materialised."""
    sketch = text_udf(partial(_compute_signatures, resemblance), _SKETCH_TYPE)(
        valid_utf8_text()
    )
    rows = docs.select(
        "doc_id",
        _text_digest(),
        F.length(text_bytes()).alias("n_bytes"),
        sketch.alias("sketch"),
    )
    distinct_texts = rows.groupBy("digest", "n_bytes").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_rows"),
        F.first("sketch").alias("sketch"),
    )
    return distinct_texts.select(
        F.monotonically_increasing_id().alias("node"), "*", "sketch.*"
    ).drop("sketch")


def _find_candidate_clusters(
    nodes: DataFrame, resemblance: NearDuplicateConfig, store: Materializer
) -> DataFrame:
    band_size = resemblance.band_size
    band_hashes = [
        F.xxhash64(F.lit(band), F.slice("signature", band * band_size + 1, band_size))
        for band in range(resemblance.bands)
    ]
    members = nodes.select(
        F.explode(F.array(*band_hashes)).alias("group"), "node", F.lit(1).alias("load")
    )

    def drop_unmatchable_nodes(oversized: DataFrame) -> DataFrame:
        """Drop nodes with too many unique signature values to match any other node.

        A passage shared by many otherwise different texts can fill an LSH bucket with such nodes.
        """
        darts = nodes.join(oversized, "node", "semi").select(
            "node", F.posexplode("signature").alias("coordinate", "dart")
        )
        dart_counts = darts.groupBy("coordinate", "dart").agg(
            F.min("node").alias("node"), F.count("*").alias("n_nodes")
        )
        unique_counts = (
            dart_counts.filter(F.col("n_nodes") == 1).groupBy("node").count()
        )
        unmatchable = unique_counts.filter(
            F.col("count") > resemblance.signature_size - resemblance.least_agreement
        )
        return store(oversized.join(unmatchable, "node", "anti"))

    payloads = nodes.select("node", F.col("short_signature").alias("payload"))
    linker = Linker(
        payloads,
        partial(_signature_matcher, resemblance),
        resemblance.block_size,
        store,
    )
    return linker.components(members, drop_unmatchable_nodes)


def _verify_clusters(
    docs: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    resemblance: NearDuplicateConfig,
    store: Materializer,
) -> DataFrame:
    load = (1 + F.floor(F.col("n_bytes") / _BYTES_PER_MEMBER)).alias("load")
    candidates = store(
        clusters.join(nodes, "node").select(
            F.col("component").alias("group"),
            "node",
            load,
            "digest",
            F.xxhash64("doc_id").alias("holder"),
        )
    )
    texts = docs.select(
        _text_digest(),
        F.xxhash64("doc_id").alias("holder"),
        valid_utf8_text().alias("payload"),
    )
    candidate_texts = split_by_bloom_filter(texts, candidates, "digest")[0].join(
        candidates, ["digest", "holder"]
    )
    payloads = store(candidate_texts.select("node", "payload").dropDuplicates(["node"]))
    linker = Linker(
        payloads, partial(_text_matcher, resemblance), resemblance.block_size, store
    )
    return linker.components(candidates.select("group", "node", "load"))


def _weighted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word_batches = (
        split_words(texts[batch_slice]) for batch_slice in text_batch_slices(texts)
    )
    shingles, counts, bounds = zip(
        *(
            count_shingles(words.hashes(), words.bounds, shingle_words)
            for words in word_batches
        )
    )
    sizes = np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
    return (
        np.concatenate(shingles),
        1 + np.log(np.concatenate(counts)),
        sizes_to_bounds(sizes),
    )


def _compute_signatures(resemblance: NearDuplicateConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's signature and its low bytes, which are enough to count matches and cheap to shuffle."""
    size = resemblance.signature_size
    darts = dart_signatures(
        *_weighted_shingles(texts, resemblance.shingle_words), size
    ).reshape(-1)
    bounds = np.arange(len(texts) + 1) * size
    short_signatures = to_binary_array(darts.astype(np.uint8), bounds)
    return to_struct_array(
        signature=to_list_array(darts.view(np.int32), bounds),
        short_signature=short_signatures,
    )


def _signature_matcher(
    resemblance: NearDuplicateConfig, signatures: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    matrix = flatten_bytes(signatures)[0].reshape(len(signatures), -1)
    min_matches = resemblance.least_agreement
    return (
        lambda row, candidates: (matrix[candidates] == matrix[row]).sum(axis=1)
        >= min_matches
    )


def _text_matcher(
    resemblance: NearDuplicateConfig, texts: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingles, weights, bounds = _weighted_shingles(texts, resemblance.shingle_words)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(bounds)
    total_weights = np.add.reduceat(weights, bounds[:-1])
    row_weights = np.zeros(shingle_ids.max() + 1)

    def matches(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(bounds[row], bounds[row + 1])
        candidate_positions = concat_ranges(bounds[candidates], sizes[candidates])
        row_weights[shingle_ids[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            row_weights[shingle_ids[candidate_positions]], weights[candidate_positions]
        )
        row_weights[shingle_ids[row_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, sizes_to_bounds(sizes[candidates])[:-1]
        )
        return (
            intersection
            / (total_weights[row] + total_weights[candidates] - intersection)
            >= resemblance.threshold
        )

    return matches
