"""Tests that the training queries match brute-force reference fits on the edge-case tables."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from barcast.jobs.training import (
    train_and_forecast,
    train_models,
    train_on_everything,
    tune_penalties,
)
from barcast.market import PRICES as PRICE_COLUMNS
from barcast.plans.training import fit_pooled, fit_symbols
from barcast.queries import history, live, training
from barcast.schemas import HISTORY_BARS
from barcast.sources.models import read_ml_models
from tests.brute_force import (
    PRICES,
    query_by_symbol,
    fit,
    load_history_examples,
    rms,
    split_by_time,
)
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    select_with_duckdb,
    read_table,
)

TOLERANCE = 1e-6
CLOSE_INDEX = 3
EXAMPLES_SCHEMA = "symbol string, open_price double, high_price double, low_price double, close_price double, label double"
EARLIER_PRICE_COLUMNS = "a.open_price, a.high_price, a.low_price, a.close_price"
NEXT_BAR_JOIN_CONDITION = (
    "a.symbol = b.symbol AND b.bar_time = a.bar_time + INTERVAL 5 MINUTES"
)


def naive_rmse(examples):
    return rms(examples[:, CLOSE_INDEX] - examples[:, -1])


def design_matrix(prices):
    """Build the pooled model's features: an intercept column and open, high and low returns relative to the close."""
    return np.column_stack(
        [np.ones(len(prices)), prices[:, :CLOSE_INDEX] / prices[:, [CLOSE_INDEX]] - 1]
    )


def random_walk_examples(base_price, scale, count=300):
    """Generate examples whose five values closely track one random walk, mimicking correlated bar prices."""
    rng = np.random.default_rng(7)
    return base_price + scale * (
        rng.normal(size=(count, 1)).cumsum(axis=0) + rng.normal(0, 0.2, (count, 5))
    )


def test_converged_models_match_reference(spark, odd_dir):
    expected = [
        (
            symbol,
            len(examples),
            model.coefficients.tolist(),
            model.intercept,
            model.loss,
        )
        for symbol, examples in load_history_examples(odd_dir, "previous_close").items()
        for model in [fit(examples)]
    ]
    assert_same_rows(training.train_converged(spark, odd_dir), expected, TOLERANCE)


def test_next_close_models_match_reference(spark, odd_dir):
    expected = [
        (
            symbol,
            len(train),
            len(test),
            m.coefficients.tolist(),
            m.intercept,
            m.rmse(test),
            naive_rmse(test),
        )
        for symbol, train, test in split_by_time(
            load_history_examples(odd_dir, "following_close")
        )
        for m in [fit(train)]
    ]
    assert_same_rows(training.train_next_close(spark, odd_dir), expected, TOLERANCE)


def test_models_with_volume_feature_match_reference(spark, odd_dir):
    base_cols = [0, 1, 2, 3, 5]
    expected = [
        (
            symbol,
            len(train),
            len(test),
            fit(train[:, base_cols]).rmse(test[:, base_cols]),
            fit(train).rmse(test),
        )
        for symbol, train, test in split_by_time(
            load_history_examples(odd_dir, "following_close", f"{PRICES}, volume")
        )
    ]
    assert_same_rows(training.train_with_volume(spark, odd_dir), expected, TOLERANCE)


def test_penalty_search_matches_reference(spark, odd_dir):
    trials = training.penalty_search(spark, odd_dir).collect()
    expected = [
        (
            symbol,
            reg_param,
            elastic_net_param,
            fit(train, reg_param, elastic_net_param).rmse(test),
        )
        for symbol, train, test in split_by_time(
            load_history_examples(odd_dir, "following_close")
        )
        for reg_param, elastic_net_param in product((0.03, 0.3, 3.0), (0.2, 0.8))
    ]
    assert_same_rows((trial[:-1] for trial in trials), expected, TOLERANCE)
    worst_to_best = sorted(
        trials,
        key=lambda trial: (
            -trial.validation_rmse,
            trial.reg_param,
            trial.elastic_net_param,
        ),
    )
    assert {trial for trial in trials if trial.chosen} == set(
        {trial.symbol: trial for trial in worst_to_best}.values()
    )


def test_best_penalty_is_saved_with_model(spark, odd, target):
    best_trials = tune_penalties(odd("history_bars"), target).where("chosen")
    assert_same_rows(
        read_table(spark, target, "models").select(
            "symbol", "params.reg_param", "params.elastic_net_param", "intercept"
        ),
        best_trials.select("symbol", "reg_param", "elastic_net_param", "intercept"),
    )


def test_walk_forward_backtest_matches_reference(spark, odd_dir):
    examples_by_symbol = query_by_symbol(
        odd_dir,
        f"""SELECT a.symbol, 12 * year(b.bar_time) + month(b.bar_time), {EARLIER_PRICE_COLUMNS}, b.close_price
            FROM settled_stored_bars a JOIN settled_stored_bars b ON {NEXT_BAR_JOIN_CONDITION}""",
    )
    expected = [
        (
            symbol,
            int(month),
            len(train),
            len(test),
            fit(train).rmse(test),
            naive_rmse(test),
        )
        for symbol, rows in examples_by_symbol.items()
        for month in np.unique(rows[:, 0])[1:]
        for train, test in [
            (rows[rows[:, 0] < month, 1:], rows[rows[:, 0] == month, 1:])
        ]
    ]
    folds = training.walk_forward_backtest(spark, odd_dir).collect()
    assert_same_rows(
        ((symbol, 12 * day.year + day.month, *rest) for symbol, day, *rest in folds),
        expected,
        TOLERANCE,
    )


def test_training_job_excludes_holdout_rows_from_fit(spark, odd_dir):
    result = training.model_training_job(spark, odd_dir).collect()
    holdout_ids = [row.bar_id for row in result if row.held_out]
    assert len(holdout_ids) / len(result) == pytest.approx(0.2, abs=0.06)

    expected = []
    labelled_sql = f"SELECT symbol, bar_id, {PRICES}, previous_close FROM labelled_bars WHERE place > 1"
    for symbol, rows in query_by_symbol(odd_dir, labelled_sql).items():
        holdout_mask = np.isin(rows[:, 0], holdout_ids)
        model = None if holdout_mask.all() else fit(rows[~holdout_mask, 1:])
        test_rmse = (
            model.rmse(rows[holdout_mask, 1:]) if model and holdout_mask.any() else None
        )
        for (bar_id, *prices, label), is_holdout in zip(
            rows.tolist(), holdout_mask.tolist()
        ):
            expected.append(
                (
                    int(bar_id),
                    symbol,
                    label,
                    is_holdout,
                    model and float(model.predict(prices)),
                    test_rmse,
                )
            )
    assert_same_rows(result, expected, TOLERANCE)


def test_training_job_saves_params_and_excluded_row_counts(spark, odd, odd_dir, target):
    train_models(odd("history_bars"), target)
    assert_same_rows(
        read_table(spark, target, "models").select("params.*").distinct(),
        [("next_close", 0.3, 0.8, None)],
    )
    counts_sql = """
        SELECT symbol, count(*), count(*) FILTER (bar_time IS NULL), count(bar_time) FILTER (NOT priced)
        FROM history_rows GROUP BY symbol"""
    assert_same_rows(
        read_table(spark, target, "left_out"), select_with_duckdb(odd_dir, counts_sql)
    )


def test_train_and_forecast_matches_reference(spark, odd_dir):
    examples = load_history_examples(odd_dir, "previous_close")
    models = {symbol: fit(rows) for symbol, rows in examples.items()}
    bars = select_with_duckdb(
        odd_dir, f"SELECT message_id, symbol, bar_time, {PRICES} FROM wire_bars"
    )
    expected = [
        (
            message_id,
            symbol,
            bar_time,
            len(examples[symbol]),
            float(models[symbol].predict(prices)),
        )
        for message_id, symbol, bar_time, *prices in bars
        if symbol in models
    ]
    assert_same_rows(
        training.train_and_forecast_job(spark, odd_dir), expected, TOLERANCE
    )


def test_forecasting_restarts_without_retraining(odd, target):
    first_result = train_and_forecast(
        odd("history_bars"), odd("wire_messages"), target
    ).collect()
    history_subset = odd("history_bars").where("bar_id < 500")
    assert_same_rows(
        train_and_forecast(history_subset, odd("wire_messages"), target), first_result
    )


def test_pooled_fallback_matches_reference(spark, odd_dir):
    examples_sql = f"""
        WITH sound AS (SELECT * FROM settled_stored_bars WHERE least({PRICES}) > 0)
        SELECT {EARLIER_PRICE_COLUMNS}, b.close_price / a.close_price - 1 FROM sound a JOIN sound b ON {NEXT_BAR_JOIN_CONDITION}"""
    examples = np.array(select_with_duckdb(odd_dir, examples_sql))
    weights, *_ = np.linalg.lstsq(design_matrix(examples), examples[:, -1])
    bars_without_model_sql = f"""
        SELECT message_id, symbol, bar_time, {PRICES} FROM wire_bars ANTI JOIN usable_models USING (symbol)
        WHERE least({PRICES}) > 0"""
    expected = [
        (
            *bar[:3],
            bar[-1],
            len(examples),
            bar[-1] * (1 + (design_matrix(np.array([bar[3:]])) @ weights).item()),
        )
        for bar in select_with_duckdb(odd_dir, bars_without_model_sql)
    ]
    assert expected
    assert_same_rows(
        training.train_pooled_fallback(spark, odd_dir), expected, TOLERANCE
    )


def test_pooled_model_matches_least_squares_with_collinear_features(spark):
    closes = random_walk_examples(100, 1)[:, 0]
    spreads = np.random.default_rng(4).uniform(0, 1, 300)
    prices = np.column_stack([closes, closes + spreads, closes - spreads, closes])
    schema = f"symbol string, bar_time timestamp_ntz, {PRICES.replace('price', 'price double')}"
    model = fit_pooled(
        make_dataframe(
            spark,
            schema,
            [("A", at(5 * i), *bar) for i, bar in enumerate(prices.tolist())],
        )
    ).first()
    features = design_matrix(prices[:-1])
    weights, *_ = np.linalg.lstsq(features, closes[1:] / closes[:-1] - 1)
    assert features @ [model.intercept, *model.coefficients] == pytest.approx(
        features @ weights, abs=1e-9
    )


def test_streaming_refit_matches_reference(spark, odd_dir):
    examples_sql = f"SELECT a.symbol, {EARLIER_PRICE_COLUMNS}, b.close_price FROM timely_bars a JOIN timely_bars b"
    expected = [
        (
            symbol,
            len(examples),
            model.coefficients.tolist(),
            model.intercept,
            model.loss,
        )
        for symbol, examples in query_by_symbol(
            odd_dir, f"{examples_sql} ON {NEXT_BAR_JOIN_CONDITION}"
        ).items()
        for model in [fit(examples)]
    ]
    assert_same_rows(live.stream_model_refit(spark, odd_dir), expected, TOLERANCE)


def test_models_from_slices_use_all_bars_and_beat_mean_baseline(spark, odd_dir):
    valid_bars = (
        history.history_assembly_job(spark, odd_dir)
        .where("time_text LIKE '2%'")
        .dropna(subset=PRICE_COLUMNS)
    )
    closes = valid_bars.toPandas().groupby("symbol")["close_price"]
    models = training.slices_to_models_job(spark, odd_dir).collect()
    assert {model.symbol: model.n_train + model.n_test for model in models} == (
        closes.size() - 1
    ).to_dict()
    assert all(model.test_rmse < closes.std()[model.symbol] for model in models)


def test_fit_matches_saved_spark_ml_model(spark, tmp_path):
    examples = make_dataframe(
        spark,
        EXAMPLES_SCHEMA,
        [("A", *row) for row in random_walk_examples(100, 1).tolist()],
    )
    params = {"regParam": 0.3, "elasticNetParam": 0.8, "maxIter": 1000, "tol": 1e-14}
    assembled = VectorAssembler(
        inputCols=list(PRICE_COLUMNS), outputCol="features"
    ).transform(examples)
    LinearRegression(**params).fit(assembled).save(str(tmp_path / "Amodel"))

    saved_models = read_ml_models(spark, str(tmp_path))
    model_cols = ["symbol", "coefficients", "intercept"]
    assert_same_rows(
        fit_symbols(examples).select(model_cols), saved_models.select(model_cols), 1e-5
    )
    assert_same_rows(saved_models.select("params.*"), [("label", 0.3, 0.8, 1000)])


def test_fit_is_numerically_stable_for_large_prices_with_low_variance(spark):
    rows = random_walk_examples(6e8, 0.5)
    model = fit_symbols(
        make_dataframe(spark, EXAMPLES_SCHEMA, [("A", *row) for row in rows.tolist()])
    ).first()
    assert model.coefficients == pytest.approx(fit(rows).coefficients, abs=1e-5)


def test_convergence_failure_is_logged_and_does_not_affect_other_symbols(
    spark, target, caplog
):
    closes = [
        (symbol, step, scale * (1 + step % 3))
        for symbol, scale in (("A", 9.0), ("B", 1e300))
        for step in range(9)
    ]
    bars = [
        (i, symbol, str(at(5 * step)), *[close] * 4, 1)
        for i, (symbol, step, close) in enumerate(closes)
    ]
    models = train_on_everything(make_dataframe(spark, HISTORY_BARS, bars), target)
    assert_same_rows(models.select("symbol", "converged"), [("A", True), ("B", False)])
    assert "1 models did not converge, among them B" in caplog.text
