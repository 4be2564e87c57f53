"""Test that the shard lookup table is balanced and stable, and that shard assignment follows it."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barcast.llm import sharding
from barcast.llm.sharding import build_shard_lookup, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def test_lookup_table_matches_maglev_paper_example(monkeypatch):
    # The example in the Maglev paper: offsets 3, 0 and 3, and strides 4, 2 and 1.
    hashes = {
        "offset 0": 3,
        "offset 1": 0,
        "offset 2": 3,
        "stride 0": 3,
        "stride 1": 1,
        "stride 2": 0,
    }
    monkeypatch.setattr(sharding, "_hash", hashes.get)
    assert build_shard_lookup([0, 1, 2], 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_shard_lookup([2, 0], 7) == [0, 0, 0, 0, 2, 2, 2]


def test_lookup_is_balanced_and_adding_a_shard_remaps_few_other_slots():
    old_lookup = build_shard_lookup(range(64))
    new_lookup = build_shard_lookup(range(65))
    assert set(Counter(old_lookup).values()) == {1024, 1025}
    assert sum(
        old_shard != new_shard != 64
        for old_shard, new_shard in zip(old_lookup, new_lookup)
    ) < 0.01 * len(old_lookup)


@pytest.mark.parametrize(
    ("shards", "size"),
    [([0], 9), ([0], 1), ([], 7), ([1, 1], 7), (range(8), 7), ([0], 2**31 - 1)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_shard_lookup(shards, size)


def test_duplicate_texts_are_distributed_evenly_without_python_udfs_or_shuffle(spark):
    duplicate_docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    sharded_df = assign_shards(duplicate_docs, range(8))
    assert all(
        4700 < count < 5300
        for _, count in sharded_df.groupBy("shard").count().collect()
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        r"Python|Arrow|ExistingRDD|\bExchange", plan
    )


def test_edge_case_rows_are_written_once_to_their_assigned_shard(spark, target):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, None),
        (None, "text"),
        (-5, generate_text(0, 50_000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    lookup = build_shard_lookup(range(4), 101)
    written_df = write_shards(docs, target, range(4), 101)
    assert collect_sorted(written_df.select("document.*")) == collect_sorted(docs)
    assert all(row.shard == lookup[row.slot] for row in written_df.collect())
    assert (
        written_df.filter("document.doc_id = 3").select("shard").distinct().count() == 1
    )


def test_handles_empty_input(spark, target):
    assert write_shards(make_documents(spark, []), target).collect() == []
