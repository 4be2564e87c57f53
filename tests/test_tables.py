"""Tests for atomic table commits, idempotent micro-batch writes and shared scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barcast import scratch
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import SchemaMismatch, Table
from tests.support import assert_same_rows, make_dataframe

SCHEMA = "part string, n int"


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


@pytest.fixture
def table(spark, target):
    return Table(spark, target, partition_by="part")


def with_failing_task(df):
    """Repartition the DataFrame and inject a task failure on rows where `n` is not below 3."""
    return df.repartition(2).withColumn(
        "n", F.when(F.col("n") < 3, F.col("n")).otherwise(F.raise_error("lost"))
    )


def test_create_is_idempotent_and_rejects_schema_mismatch(table, rows):
    assert table.create(SCHEMA).read().dtypes == [("part", "string"), ("n", "int")]
    assert table.append(rows(("a", 1))).create(SCHEMA).read().count() == 1
    with pytest.raises(SchemaMismatch):
        table.create("part string, n bigint")


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.publish(rows(("a", 1))).read()
    assert_same_rows(table.publish(rows(("b", 2))).read(), [("b", 2)])
    assert_same_rows(snapshot, [("a", 1)])
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(table, rows):
    table.publish(rows(("a", 1)))
    with pytest.raises(PySparkException, match="lost"), table.publishing(
        with_failing_task(rows(("a", 2), ("b", 3)))
    ):
        pass
    assert_same_rows(table.read(), [("a", 1)])


def test_micro_batch_append_is_idempotent_after_compaction(table, rows, monkeypatch):
    monkeypatch.setattr("barcast.sinks.table._MOST_APPENDS_PER_PARTITION", 3)
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", n) for n in range(4)])
    assert len(table.paths()) == 2


def test_merge_rewrites_only_affected_partitions(table, rows):
    original_paths = set(table.publish(rows(("a", 1), ("b", 2), (None, 3))).paths())
    table.merge(
        rows(("b", 4), (None, 5)),
        lambda existing, updates: existing.unionByName(updates),
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 2), (None, 3), ("b", 4), (None, 5)])
    assert [Path(path).name for path in original_paths & set(table.paths())] == [
        "part=a"
    ]


def test_partition_values_support_special_characters(table, rows):
    values = [
        (part, 1)
        for part in (
            "007",
            " a ",
            "A",
            "a",
            "x/y=z",
            "50%25",
            "{a,b}",
            "[*]?",
            "..",
            "_x",
            "Ü+",
        )
    ]
    assert_same_rows(
        table.publish(rows(*values)).replace_partitions(rows(*values)).read(), values
    )


def test_stream_table_appends_are_atomic_and_idempotent(spark, target, rows):
    table = StreamTable(spark, target, SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        table.append(with_failing_task(rows(("a", 2), ("b", 3))), 0)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(SchemaMismatch):
        StreamTable(spark, target, "n int")


def test_keyed_table_upserts_incrementally_with_bounded_storage(
    spark, target, monkeypatch
):
    monkeypatch.setattr("barcast.sinks.keyed_table.MOST_LAYERS", 4)
    total = F.sum("n").alias("n")
    counts = KeyedTable(
        spark, target, "id bigint, n bigint", lambda df: df.groupBy("id").agg(total)
    )
    for batch_id in [0, *range(14)]:
        counts.upsert(
            spark.range(100 if batch_id else 100_000).withColumn(
                "n", F.lit(1).cast("bigint")
            ),
            batch_id,
        )
    assert_same_rows(counts.current().groupBy("n").count(), [(1, 99_900), (14, 100)])
    assert spark.read.parquet(target).count() <= 100_000 + 8 * 100


def test_workspace_is_cleaned_up_on_exit(spark, rows):
    with scratch.workspace(spark) as materialize:
        file_path = Path(
            materialize(rows(("a", 1))).inputFiles()[0].removeprefix("file://")
        )
        assert file_path.exists()
    assert not file_path.parent.parent.exists()


def test_materialize_writes_to_shared_folder(spark, rows):
    shared_uri = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in scratch.materialize(rows(("a", 1))).inputFiles()
    )


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    with pytest.raises(ValueError, match="executors share"):
        scratch.create_scratch_folder(spark)
