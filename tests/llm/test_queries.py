"""Test that every query returns the expected schema and one result per input row on edge-case data."""

import pytest
from pyspark.sql import functions as F

from barcast.llm import queries
from barcast.sinks.table import column_types
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

SCORES = "doc_id long, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.license_scan: "doc_id long, licenses array<string>",
    queries.near_duplicate_documents: "doc_id long, class_id long, class_size long, kept boolean",
    queries.byte_pair_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    queries.quality_rule_verdicts: "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean",
    queries.quality_scores: SCORES,
    queries.toxicity_scores: SCORES,
    queries.repeated_passage_removal: "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    queries.document_shards: "doc_id long, shard int",
    queries.near_duplicate_embeddings: "vec_id long, n_links long, component_id long, kept boolean",
    queries.packed_pieces: "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, generate_text(0, 40)),
            (20, generate_text(0, 40)),
            (None, generate_text(1, 40)),
        ],
    )
    nullable_label = F.nullif(F.col("doc_id") % 3, F.lit(2)).cast("int")
    tables = {
        "documents": docs.withColumn("lang", nullable_label.cast("string")),
        "labels": docs.withColumns(
            {"quality": nullable_label, "toxic": nullable_label}
        ),
        "embeddings": docs.select(
            F.col("doc_id").alias("vec_id"),
            F.array(nullable_label.cast("float")).alias("embedding"),
            nullable_label.alias("label"),
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_input(spark, corpus_dir, query):
    result = query(spark, corpus_dir)
    expected_dtypes = list(column_types(LEADING_COLUMNS[query]).items())
    assert result.dtypes[: len(expected_dtypes)] == expected_dtypes
    expected_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id"
    )
    assert sorted(
        (row[:1] for row in collect_sorted(result)), key=repr
    ) == collect_sorted(expected_ids)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_language_column(
    spark, sample_dir, tmp_path, query
):
    scores = query(spark, sample_dir)
    flipped_labels = {
        name: F.when(F.col("held_out"), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels, docs = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    labels.join(scores, "doc_id").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.withColumn("lang", F.lit("other")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        query(spark, str(tmp_path)).select("doc_id", "score")
    ) == collect_sorted(scores.select("doc_id", "score"))
