"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barcast.scratch import materialize
from tests.llm.support import (
    make_documents,
    replace_random_words,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

PASSAGE = generate_text(900, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
# Synthetic low-quality documents that pass every rule, so only the classifier can reject them.
EXCLAMATION_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(" ", "!! ") for doc_id in range(100, 120)
}
EDGE_CASE_DOCS = [
    (200, None),
    (201, "too short"),
    (202, "again and " * 20_000),
    (300, CLEAN_DOCS[1]),
    (301, replace_random_words(CLEAN_DOCS[2], 1, 0)),
    (3, CLEAN_DOCS[3]),
    (None, CLEAN_DOCS[4]),
    (400, f"{generate_text(400, 100)}({PASSAGE})"),
    (401, f"[{PASSAGE}]{generate_text(401, 100)}"),
]


def write_tables(spark, data_dir, rows):
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *EXCLAMATION_DOCS]
        if doc_id % 2
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    results = [
        write_tables(
            spark,
            tmp_path,
            [*CLEAN_DOCS.items(), *EXCLAMATION_DOCS.items(), *EDGE_CASE_DOCS],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    (
        raw_df,
        rule_filtered_df,
        score_filtered_df,
        deduplicated_df,
        trimmed_df,
        packed_df,
    ) = results

    def collect_ids(docs):
        return sorted(
            (row.doc_id for row in docs.collect()),
            key=lambda doc_id: -1 if doc_id is None else doc_id,
        )

    assert all(
        docs.dtypes == raw_df.dtypes
        for docs in (rule_filtered_df, score_filtered_df, deduplicated_df, trimmed_df)
    )
    assert collect_ids(rule_filtered_df) == [
        doc_id for doc_id in collect_ids(raw_df) if doc_id not in (200, 201, 202)
    ]
    assert collect_ids(score_filtered_df) == [
        doc_id
        for doc_id in collect_ids(rule_filtered_df)
        if doc_id not in EXCLAMATION_DOCS
    ]
    assert (
        collect_ids(deduplicated_df)
        == collect_ids(trimmed_df)
        == sorted(set(collect_ids(packed_df)))
        == [*CLEAN_DOCS, 400, 401]
    )
    remaining_text = f"[]{generate_text(401, 100)}"
    assert collect_sorted(
        trimmed_df.exceptAll(deduplicated_df).select("doc_id", "text", "n_chars")
    ) == [(401, remaining_text, len(remaining_text))]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_output_is_empty_when_no_documents_pass_filters(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
