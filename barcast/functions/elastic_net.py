"""Exact elastic-net fitting from moments, vectorised over the models in each Arrow batch.

The loss matches Spark ML's ``LinearRegression`` with standardisation. With regularisation strength L,
L1 ratio A, weights w and population standard deviations sx (features) and sy (label) it is::

    MSE / 2 + L * A * sum(|w * sx|) + L * (1 - A) / 2 * sum((w * sx) ** 2) / sy

A bar's OHLC prices are almost collinear, so iterative solvers converge slowly. However, once the sign
of each weight (negative, zero, positive) is fixed, the minimiser solves a small linear system. With
few features it is faster to solve every sign pattern and select the one that meets the KKT optimality
conditions (Zou and Hastie, 2005).
"""

import sys
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

FIT_TYPE = "struct<coefficients: array<double>, intercept: double, loss: double, converged: boolean>"
MAX_FEATURES = 8

_OPTIMALITY_TOLERANCE = 1e-8
# Keeps the systems non-singular when there is no ridge penalty and features are perfectly collinear.
_MIN_RIDGE = 1e-13

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Penalty(NamedTuple):
    """Elastic-net regularisation strength and L1 ratio (0 for ridge, 1 for lasso)."""

    reg_param: float = 0.3
    elastic_net_param: float = 0.8


def fit(
    moments: str,
    reg_param: str = "reg_param",
    elastic_net_param: str = "elastic_net_param",
) -> Column:
    """Fit the minimum-loss model for each row's non-null moments and penalty, and return it as a struct.

    Constant features get a zero coefficient and a constant label is predicted exactly. ``converged`` indicates
    whether the optimality conditions hold; moments that overflowed give NaN coefficients and ``false``.
    """
    return F.arrow_udf(_fit_batch, FIT_TYPE)(moments, reg_param, elastic_net_param)


def _fit_batch(
    moments: pa.Array, reg_param: pa.Array, elastic_net_param: pa.Array
) -> pa.Array:
    n_models = len(moments)
    mean, low, high = (
        moments.field(name).flatten().to_numpy().reshape(n_models, -1)
        for name in ("mean", "low", "high")
    )
    n_vars = mean.shape[1]
    if n_vars - 1 > MAX_FEATURES:
        raise ValueError(
            f"at most {MAX_FEATURES} features can be fitted, got {n_vars - 1}"
        )
    covariance = (
        moments.field("covariance")
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(n_models, n_vars, n_vars)
    )
    is_finite = np.isfinite(covariance).all(axis=(1, 2)) & np.isfinite(mean).all(axis=1)

    variance = np.diagonal(covariance, axis1=1, axis2=2)
    has_variance = (low < high) & (variance > 0) & is_finite[:, None]
    std = np.sqrt(np.where(has_variance, variance, 1.0))
    both_have_variance = has_variance[:, :, None] & has_variance[:, None, :]
    correlation = (
        np.where(both_have_variance, covariance, 0.0)
        / std[:, :, None]
        / std[:, None, :]
    )
    gram = correlation[:, :-1, :-1]
    target = correlation[:, :-1, -1]

    label_std = std[:, -1]
    scaled_reg = reg_param.to_numpy() / label_std
    l1_ratio = elastic_net_param.to_numpy()
    lasso = scaled_reg * l1_ratio
    ridge = scaled_reg * (1 - l1_ratio)
    hessian = gram + np.maximum(ridge, _MIN_RIDGE)[:, None, None] * np.eye(n_vars - 1)
    weights, violation = _minimise(hessian, target, lasso)

    scaled_mse = correlation[:, -1, -1] + np.einsum(
        "ni,ni->n", weights, np.einsum("nij,nj->ni", gram, weights) - 2 * target
    )
    penalty = lasso * np.abs(weights).sum(axis=1) + ridge / 2 * np.square(weights).sum(
        axis=1
    )
    loss = np.where(
        is_finite, (np.maximum(scaled_mse, 0) / 2 + penalty) * label_std**2, np.nan
    )
    coefficients = np.where(
        is_finite[:, None], weights * label_std[:, None] / std[:, :-1], np.nan
    )
    intercept = np.where(low[:, -1] == high[:, -1], low[:, -1], mean[:, -1])
    intercept = intercept - np.einsum("ni,ni->n", coefficients, mean[:, :-1])

    offsets = np.arange(n_models + 1, dtype=np.int32) * (n_vars - 1)
    converged = is_finite & (violation <= _OPTIMALITY_TOLERANCE)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(offsets, coefficients.ravel()),
            intercept,
            loss,
            converged,
        ],
        names=["coefficients", "intercept", "loss", "converged"],
    )


def _minimise(
    hessian: np.ndarray, target: np.ndarray, lasso: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``w'Hw / 2 - t'w + lasso * |w|`` for a batch of problems; return the weights and KKT violations."""
    best_weights = np.zeros_like(target)
    min_violation = np.full(len(target), np.inf)
    for sign_pattern in product((0.0, 1.0, -1.0), repeat=target.shape[1]):
        signs = np.array(sign_pattern)
        active = np.flatnonzero(signs)
        weights = np.zeros_like(target)
        rhs = target[:, active] - lasso[:, None] * signs[active]
        weights[:, active] = np.linalg.solve(
            hessian[:, active[:, None], active], rhs[..., None]
        )[..., 0]

        excess_gradient = (
            np.abs(target - np.einsum("nij,nj->ni", hessian, weights)) - lasso[:, None]
        )
        violation = np.where(signs == 0, excess_gradient, -signs * weights).max(
            axis=1, initial=0.0
        )
        improved = violation < min_violation
        best_weights[improved], min_violation[improved] = (
            weights[improved],
            violation[improved],
        )
    return best_weights, min_violation
