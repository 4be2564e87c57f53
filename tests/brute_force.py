"""Brute-force reference linear models, fitted on full example arrays with a different solver from the library's."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tests.support import select_with_duckdb

PRICES = "open_price, high_price, low_price, close_price"


class Model(NamedTuple):
    coefficients: np.ndarray
    intercept: float
    loss: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.asarray(features) @ self.coefficients + self.intercept

    def rmse(self, examples: np.ndarray) -> float:
        return rms(self.predict(examples[:, :-1]) - examples[:, -1])


def rms(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def fit(examples: np.ndarray, reg_param: float = 0.3, l1_ratio: float = 0.8) -> Model:
    """Fit an elastic net using ADMM. Each row of ``examples`` holds the features followed by the label."""
    x, y = examples[:, :-1], examples[:, -1]
    has_variance = np.ptp(x, axis=0) > 0
    if np.ptp(y) == 0:
        return Model(np.zeros(x.shape[1]), float(y[0]), 0.0)
    scale = np.where(has_variance, x.std(axis=0), 1.0)
    x_scaled = has_variance * (x - x.mean(axis=0)) / scale
    l1_reg = reg_param * l1_ratio
    l2_reg = reg_param * (1 - l1_ratio) / y.std()

    rho = np.sqrt(l2_reg)
    system_inverse = np.linalg.inv(
        x_scaled.T @ x_scaled / len(y) + (l2_reg + rho) * np.eye(x.shape[1])
    )
    xy_covariance = x_scaled.T @ (y - y.mean()) / len(y)
    weights = scaled_dual = np.zeros(x.shape[1])
    for _ in range(4000):
        prox_input = (
            system_inverse @ (xy_covariance + rho * (weights - scaled_dual))
            + scaled_dual
        )
        weights = np.sign(prox_input) * np.maximum(np.abs(prox_input) - l1_reg / rho, 0)
        scaled_dual = prox_input - weights

    coefficients = weights / scale
    intercept = y.mean() - coefficients @ x.mean(axis=0)
    penalty = l1_reg * np.abs(weights).sum() + l2_reg / 2 * weights @ weights
    return Model(
        coefficients,
        float(intercept),
        float(rms(x @ coefficients + intercept - y) ** 2 / 2 + penalty),
    )


def query_by_symbol(data_dir: str, query: str) -> dict[str, np.ndarray]:
    """Run a DuckDB query and group its rows by the first column, returning one array per group."""
    rows_by_symbol = defaultdict(list)
    for symbol, *values in select_with_duckdb(data_dir, query):
        rows_by_symbol[symbol].append(values)
    return {
        symbol: np.array(rows, dtype=float) for symbol, rows in rows_by_symbol.items()
    }


def load_history_examples(
    data_dir: str, label: str, features: str = PRICES
) -> dict[str, np.ndarray]:
    """Return each symbol's examples in time order, excluding rows with missing values."""
    indexed_rows = query_by_symbol(
        data_dir, f"SELECT symbol, place, {features}, {label} FROM labelled_bars"
    )
    complete_rows = {
        symbol: rows[~np.isnan(rows).any(axis=1)]
        for symbol, rows in indexed_rows.items()
    }
    return {
        symbol: rows[rows[:, 0].argsort(), 1:]
        for symbol, rows in complete_rows.items()
        if len(rows)
    }


def split_by_time(
    examples: dict[str, np.ndarray],
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Return a chronological 80/20 split as ``(symbol, train, test)`` for each symbol with at least two examples."""
    return [
        (symbol, *np.split(rows, [4 * len(rows) // 5]))
        for symbol, rows in examples.items()
        if len(rows) > 1
    ]
