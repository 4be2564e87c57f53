"""Tests that the operators match their plain equivalents and distribute hot keys across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators.buckets import fill_gaps
from barcast.operators.joins import as_of, join_dimension, version_in_force
from barcast.operators.ordered import (
    LastValue,
    Following,
    RowNumber,
    Previous,
    Series,
    SumAfter,
    SumBefore,
    Total,
    with_window_measures,
)
from barcast.operators.repeats import skew_join, may_have_hot_keys, repeat_rows
from barcast.operators.sizing import MAX_BLOCK_ROWS_SETTING
from barcast.scratch import materialize
from barcast.session import configured
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    at,
    make_dataframe,
    physical_plan,
)

# Disable AQE so that small partitions are not coalesced and per-task row counts can be measured.
MANY_PARTITIONS_SETTINGS = {
    **LARGE_INPUT_SETTINGS,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS], ids=["small", "huge"])
@pytest.mark.parametrize("block_length", [None, 7, 100])
def test_window_measures_match_brute_force(spark, settings, block_length):
    rng = random.Random(5)
    series = {
        "sparse": [
            rng.randrange(9) if rng.random() < 0.1 else None for _ in range(150)
        ],
        "dense": [rng.randrange(9) for _ in range(40)],
        "single": [4],
    }
    expected = []
    for key, values in series.items():
        for i, value in enumerate(values):
            before, after = (
                [v for v in part if v is not None]
                for part in (values[:i], values[i + 1 :])
            )
            neighbours = (before[-1] if before else None, after[0] if after else None)
            sums = (sum(before), sum(after), sum(before + after) + (value or 0))
            expected.append((key, i, value, *neighbours, *sums, i + 1, values[-1]))

    measure_types = (Previous, Following, SumBefore, SumAfter, Total)
    measures = {cls.__name__: cls("value") for cls in measure_types} | {
        "position": RowNumber(),
        "final": LastValue("value"),
    }
    df = make_dataframe(
        spark, "key string, place int, value bigint", [row[:3] for row in expected]
    ).repartition(3)
    block = F.floor(F.col("place") / block_length) if block_length else None
    with configured(spark, settings):
        assert_same_rows(
            with_window_measures(df, Series(["key"], ["place"]), measures, block),
            expected,
        )


def test_window_measures_split_oversized_block(spark):
    df = spark.range(1000).withColumn("key", F.lit("hot"))
    with configured(spark, MANY_PARTITIONS_SETTINGS):
        assert (
            largest_partition_fraction(
                with_window_measures(
                    df, Series(["key"], ["id"]), {"before": Previous("id")}, F.lit(0)
                )
            )
            < 0.25
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_dimension_join_matches_plain_join(spark, how):
    facts = make_dataframe(
        spark,
        "symbol string, n int",
        [(symbol, n) for symbol in ("A", "B", "C", None) for n in range(30)],
    )
    sites = make_dataframe(
        spark,
        "symbol string, site int",
        [("A", 1), ("A", 1), ("A", 2), ("B", None), (None, 3)],
    )
    with configured(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            join_dimension(facts, sites, how=how), facts.join(sites, "symbol", how)
        )


def test_join_dimension_broadcasts_small_table_and_salts_otherwise(spark):
    facts = make_dataframe(
        spark, "symbol string, n int", [("A", n) for n in range(1000)]
    )
    models = make_dataframe(spark, "symbol string, model int", [("A", 1)])
    assert "BroadcastHashJoin" in physical_plan(join_dimension(facts, models))
    with configured(spark, MANY_PARTITIONS_SETTINGS):
        assert "Broadcast" not in physical_plan(join_dimension(facts, models))
        assert largest_partition_fraction(join_dimension(facts, models)) < 0.35


@pytest.mark.parametrize("max_block_rows", ["1", "25"])
def test_skew_join_matches_plain_join(spark, max_block_rows):
    def make_join_input(value_column, keys):
        return make_dataframe(
            spark,
            f"key string, {value_column} int",
            [(key, n) for n, key in enumerate(keys)],
        )

    left = make_join_input(
        "a", [*"A" * 40, *"B" * 40, "C", "D", *"E" * 40, "F", "G", None]
    )
    right = make_join_input(
        "b", [*"A" * 30, "B", *"C" * 50, "D", *"GG", *"Z" * 30, None]
    )
    with configured(
        spark, {**LARGE_INPUT_SETTINGS, MAX_BLOCK_ROWS_SETTING: max_block_rows}
    ):
        assert_same_rows(
            skew_join(left, right, ["key"]), left.join(right, "key", "left")
        )


def test_skew_join_distributes_right_side_hot_key(spark):
    left = make_dataframe(spark, "key string, a int", [("hot", 0)])
    right = make_dataframe(
        spark, "key string, b int", [("hot", n) for n in range(1000)]
    )
    with configured(spark, MANY_PARTITIONS_SETTINGS):
        assert largest_partition_fraction(skew_join(left, right, ["key"])) < 0.35


@pytest.mark.parametrize(
    ("counts", "flooded"),
    [([], False), ([3] * 20, False), ([600], True), ([1] * 600, True)],
)
def test_detects_hot_keys_with_many_duplicates_or_versions(spark, counts, flooded):
    uniform_df = spark.range(50_000).selectExpr(
        "string(id) AS key", "1L AS n", "rand(0) AS low", "rand(1) AS high"
    )
    skewed_df = make_dataframe(
        spark,
        "key string, n bigint, low double, high double",
        [("busy", n, 0.0, 0.0) for n in counts],
    )
    assert (
        may_have_hot_keys(materialize(uniform_df.union(skewed_df)), ["key"], "n")
        == flooded
    )


def test_repeat_rows_avoids_shuffle_without_hot_keys(spark):
    df = make_dataframe(spark, "key string, n bigint", [("once", 1), ("thrice", 3)])
    repeated_df = repeat_rows(df, "n", flooded=False)
    assert_same_rows(repeated_df, [("once",), *[("thrice",)] * 3])
    assert "Exchange" not in physical_plan(repeated_df) and not may_have_hot_keys(
        df.limit(0), ["key"], "n"
    )


def test_repeat_rows_splits_large_count_across_tasks(spark):
    counts = {"once": 1, "edge": 10_000, "beyond": 10_001, "flood": 150_000}
    repeated_df = repeat_rows(
        make_dataframe(spark, "name string, times bigint", counts.items()), "times"
    )
    partition_counts = repeated_df.groupBy("name", F.spark_partition_id()).count()
    assert dict(partition_counts.groupBy("name").sum("count").collect()) == counts
    assert partition_counts.agg(F.max("count")).first()[0] <= counts["flood"] / 2


def test_fill_gaps_splits_large_gap_across_tasks(spark):
    filled = fill_gaps(make_dataframe(spark, "slot bigint", [(0,), (1_000_000,)]), [])
    assert (
        filled.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400_000
    )


@pytest.mark.parametrize("join", [as_of, version_in_force])
def test_as_of_joins_find_latest_state_with_unbounded_lookback(spark, join):
    week = 7 * 24 * 60
    states = make_dataframe(
        spark,
        "symbol string, since timestamp_ntz, n int",
        [("A", at(0), 1), ("A", at(week), 2)],
    )
    expected = [
        ("A", at(-1), None),
        ("A", at(0), 1),
        ("A", at(week - 1), 1),
        ("A", at(9 * week), 2),
        ("B", at(5), None),
    ]
    probes = make_dataframe(
        spark, "symbol string, time timestamp_ntz", [row[:2] for row in expected]
    )
    assert_same_rows(
        join(probes, F.col("time"), states, "since", "state").select(
            "symbol", "time", "state.n"
        ),
        expected,
    )


def test_fill_gaps_interpolates_long_gaps_without_extrapolating(spark):
    values = {0: None, 2: 1.0, 5: None, 25_002: 6.0, 25_004: None}
    sparse_df = make_dataframe(spark, "slot bigint, value double", values.items())
    filled = fill_gaps(sparse_df, [], {"line": "value"}).orderBy("slot").toPandas()
    assert filled["slot"].tolist() == list(range(25_005))
    assert filled["value"].count() == 2
    np.testing.assert_allclose(
        filled["line"], np.interp(filled["slot"], [2, 25_002], [1, 6], np.nan, np.nan)
    )
