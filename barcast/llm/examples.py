"""Labelled examples for the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.steps import stored_steps
from barcast.llm.texts import valid_utf8_text


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total untruncated text size of a classifier's training sample."""

    max_docs: int = 8_000
    max_bytes: int = 32 << 20


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per ``doc_id``, ignoring nulls and other values and dropping ties."""
    votes = labels.select("doc_id", F.col(label_col).cast("int").alias("vote"))
    valid_votes = votes.filter("doc_id is not null and vote in (0, 1)")
    positive_rates = (
        valid_votes.groupBy("doc_id")
        .agg(F.avg("vote").alias("share"))
        .filter("share != 0.5")
    )
    return positive_rates.select(
        "doc_id", (F.col("share") > 0.5).cast("int").alias("label")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts with their :func:`majority_labels`.

    Sampling is hash-based, so the result does not depend on partitioning.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        limits.max_docs
    )
    examples = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with stored_steps(docs.sparkSession) as store:
        examples = store(
            examples.select("text", "label", F.xxhash64("text", "label").alias("key"))
        )
        sizes = (
            examples.select("key", F.octet_length("text"))
            .distinct()
            .orderBy("key")
            .limit(limits.max_docs)
        )
        selected_keys, remaining_bytes = [], limits.max_bytes
        for key, size in sizes.collect():
            if size <= remaining_bytes:
                selected_keys.append(key)
                remaining_bytes -= size
        keys = docs.sparkSession.createDataFrame(
            pa.table({"key": pa.array(selected_keys, pa.int64())})
        )
        sample = (
            examples.join(F.broadcast(keys), "key")
            .dropDuplicates(["key"])
            .toArrow()
            .sort_by("key")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
