"""Tests that the retraining loop depends only on event time and replaces only drifted models."""

import numpy as np
import pytest

from barcast.functions.clock import time_bucket_index
from barcast.market import PRICES, DEFAULT_TIMING
from barcast.plans.drift import DriftPolicy
from barcast.queries import live
from barcast.schemas import HISTORY_BARS, WIRE_MESSAGES
from barcast.streaming.retraining import Retrainer, forecast_and_retrain
from barcast.streaming.source import replay
from tests.brute_force import rms
from tests.feeds import (
    read_appended_table,
    simulate_crash_before_last_commit,
    make_message,
    make_offset_models,
    make_symbol_locations,
)
from tests.support import assert_same_rows, at, make_dataframe, select_with_duckdb


def test_only_drifted_model_is_replaced_regardless_of_batch_size(spark, tmp_path):
    closes = (
        (100 + np.random.default_rng(2).normal(0, 0.3, 400).cumsum()).round(4).tolist()
    )
    bars = [
        (symbol, 5 * (step - 200), close)
        for symbol in ("SOUND", "ADRIFT")
        for step, close in enumerate(closes)
    ]
    history_rows = [
        (n, symbol, str(at(minute)), *[close] * 4, 1)
        for n, (symbol, minute, close) in enumerate(bars)
        if minute < 0
    ]
    messages = make_dataframe(
        spark, WIRE_MESSAGES, [make_message(*bar) for bar in bars if bar[1] >= 0]
    )
    models = make_offset_models(spark, SOUND=0.0, ADRIFT=5.0)
    inputs = (
        make_dataframe(spark, HISTORY_BARS, history_rows),
        models,
        make_symbol_locations(spark, "ADRIFT"),
    )
    policy = DriftPolicy(cycle_minutes=360)

    def run_retraining(batch_minutes):
        target = str(tmp_path / str(batch_minutes))
        evaluations = replay(
            messages,
            "wire_messages",
            target,
            lambda stream: forecast_and_retrain(stream, *inputs, target, policy),
            DEFAULT_TIMING.closing_minutes(policy.cycle_minutes),
            time_bucket_index("arrived_at", batch_minutes) if batch_minutes else None,
        )
        documents = (
            read_appended_table(spark, target, "documents")
            .drop("indexed_at")
            .orderBy("original_timestamp")
        )
        return evaluations.orderBy("cycle_start").collect(), documents.collect()

    evaluations, documents = run_retraining(None)
    swaps = [evaluation for evaluation in evaluations if evaluation.swapped]
    # In the second cycle the random walk falls below all earlier prices, so the first replacement model also drifts.
    assert [(swap.symbol, swap.cycle_start) for swap in swaps] == [
        ("ADRIFT", at(0)),
        ("ADRIFT", at(360)),
    ]
    assert swaps[0].live_rmse == pytest.approx(rms(5 - np.diff(closes[200:])[:71]))
    assert [evaluation.n_live_examples for evaluation in evaluations] == [
        71,
        71,
        72,
        72,
        56,
        56,
    ]
    errors = [document.difference for document in documents]
    assert (
        len(errors) == 200
        and min(errors[1:72]) > 3 > errors[72]
        and rms(errors[-56:]) < 0.4
    )

    simulate_crash_before_last_commit(str(tmp_path / "None"))
    for batch_minutes in (None, 720, 240):
        for actual, expected in zip(
            run_retraining(batch_minutes), (evaluations, documents)
        ):
            assert_same_rows(actual, expected, 1e-6)


def test_small_micro_batches_accumulate_into_one_retraining_cycle(spark, target):
    prices_type = f"struct<{', '.join(f'{price}: double' for price in PRICES)}>"
    schema = f"symbol string, bar_time timestamp_ntz, close_price double, earlier {prices_type}"
    retrainer = Retrainer(
        make_dataframe(spark, HISTORY_BARS, []),
        make_offset_models(spark, A=5.0),
        target,
        DriftPolicy(120),
    )
    for batch_id, minutes in enumerate(
        (range(0, 60, 5), range(60, 125, 5), range(125, 130, 5))
    ):
        pairs = make_dataframe(
            spark,
            schema,
            [
                ("A", at(minute), minute + 0.1, (float(minute),) * 4)
                for minute in minutes
            ],
        )
        retrainer.add_examples(pairs, batch_id)
        retrainer.judge_cycles_before(
            max(pairs.select(retrainer.cycle_of("bar_time")).collect())[0]
        )
    assert_same_rows(
        retrainer.cycles.read().select("last_bar", "recent.n", "swapped"),
        [(at(115), 24, True)],
    )
    assert_same_rows(
        retrainer.examples.read().select("bar_time"), [(at(120),), (at(125),)]
    )


def test_retraining_loop_evaluates_every_served_symbol_in_edge_case_tables(
    spark, odd_dir
):
    served_symbols_sql = """
        SELECT DISTINCT b.symbol FROM timely_bars b JOIN current_models USING (symbol)
        JOIN timely_bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES"""
    evaluations = live.live_retraining_loop(spark, odd_dir).collect()
    assert {(evaluation.symbol,) for evaluation in evaluations} == set(
        select_with_duckdb(odd_dir, served_symbols_sql)
    )
    swaps = [evaluation for evaluation in evaluations if evaluation.swapped]
    assert all(
        swap.drifting and swap.challenger_test_rmse < swap.serving_test_rmse
        for swap in swaps
    )
