"""Turn raw documents into packed training sequences using the operators in :mod:`barcast.llm`.

Each stage takes the Spark session, the output of the previous stage, and the directory of input tables.
All stages except the last return the columns of the ``documents`` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.near_duplicates import drop_near_duplicates
from barcast.llm.quality_ranker import filter_by_quality_score
from barcast.llm.quality_rules import filter_by_rules
from barcast.llm.queries import build_packing_manifest, get_trained_ranker
from barcast.llm.repeated_passages import remove_repeated_passages
from barcast.llm.tables import load_documents
from barcast.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality rules."""
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-scoring documents. The ranker is trained on the raw corpus, which still contains low-quality text."""
    return filter_by_quality_score(docs, get_trained_ranker(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences, returning one row per segment."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("minhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
