"""A document quality classifier based on Bradley-Terry ranking.

A document's strength is a weighted sum of its features, and the probability that one is preferred to another
is the logistic function of the difference in strength. The weights are learnt from preference pairs.
Strengths only define an ordering, so the rejection threshold is set at a quantile of the corpus.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import logistic
from barcast.llm.examples import SampleLimits, sample_labelled_texts, majority_labels
from barcast.llm.quality_features import FEATURES, extract_quality_features
from barcast.llm.texts import text_batch_slices, text_udf, valid_utf8_text
from barcast.scratch import materialize

SCORE_CUTOFF = 0.7
PAIRS_PER_DOCUMENT = 8

_RIDGE, _BORDER_RIDGE = 0.05, 1e-5
_NEWTON_STEPS = 50
# Strengths are clipped and binned to bound the size of the histogram used to compute the quantile.
_STEPS_PER_UNIT, _STRENGTH_LIMIT = 64, 256


class QualityRanker(NamedTuple):
    """A linear model over the quality features. ``offset`` puts the decision boundary at strength 0."""

    weights: np.ndarray
    offset: float = 0.0

    def strength(self, text: Column) -> Column:
        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                (extract_quality_features(texts) * self.weights).sum(axis=1)
                + self.offset
            )

        return text_udf(compute_strengths, "double")(text)


def fit_pairwise_weights(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit weights that minimise logistic loss on pairwise feature differences, with a small ridge penalty."""
    return _fit_logistic(winners - losers, _RIDGE)


def train_ranker(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
    pairs_per_doc: int = PAIRS_PER_DOCUMENT,
) -> QualityRanker:
    """Train on a bounded sample of labelled documents, pairing each with ``pairs_per_doc`` of the opposite label.

    If either class is missing, no pairs can be formed and all documents get the same strength: the minimum
    if the sample has only negative labels, and the maximum otherwise.
    """
    texts, targets = sample_labelled_texts(
        docs, majority_labels(labels, label_column), sample_limits
    )
    positives = np.flatnonzero(targets == 1)
    negatives = np.flatnonzero(targets == 0)
    if not len(positives) or not len(negatives):
        return QualityRanker(
            np.zeros(len(FEATURES)),
            -_STRENGTH_LIMIT if len(negatives) else _STRENGTH_LIMIT,
        )
    features = np.vstack(
        [extract_quality_features(texts[batch]) for batch in text_batch_slices(texts)]
    )
    sample = np.random.default_rng(0).choice
    winners = np.concatenate(
        [
            np.tile(positives, pairs_per_doc),
            sample(positives, len(negatives) * pairs_per_doc),
        ]
    )
    losers = np.concatenate(
        [
            sample(negatives, len(positives) * pairs_per_doc),
            np.tile(negatives, pairs_per_doc),
        ]
    )
    weights = fit_pairwise_weights(features[winners], features[losers])
    # Calibrate the strengths against the labels (Platt scaling). This fits a scale and an intercept that
    # put the decision boundary at 0 without changing the ranking.
    calibration_inputs = (2.0 * targets - 1)[:, None] * np.column_stack(
        [features @ weights, np.ones(len(targets))]
    )
    scale, offset = _fit_logistic(calibration_inputs, _BORDER_RIDGE)
    return QualityRanker(scale * weights, float(offset))


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    cutoff: float = SCORE_CUTOFF,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1, and ``kept`` for each document.

    The threshold is the ``reject_share`` quantile of all strengths. By default that is the expected fraction
    of low-quality documents under the model, so a clean corpus keeps nearly everything. Documents that tie
    at the threshold are kept. The score increases with strength and equals ``cutoff`` at the threshold.
    Null and empty texts have all-zero features, so their strength is the ranker's ``offset``.
    """
    strengths = materialize(
        docs.select("doc_id", ranker.strength(valid_utf8_text()).alias("strength"))
    )
    score = _build_score_scaler(strengths, reject_share, cutoff)(F.col("strength"))
    return strengths.withColumns({"score": score, "kept": score >= cutoff})


def filter_by_quality_score(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows :func:`score_quality` keeps, with all columns. Texts are read twice but not shuffled."""
    strength = ranker.strength(valid_utf8_text())
    return docs.filter(
        _build_score_scaler(
            docs.select(strength.alias("strength")), reject_share, SCORE_CUTOFF
        )(strength)
        >= SCORE_CUTOFF
    )


def _build_score_scaler(
    strengths: DataFrame, reject_share: float | None, cutoff: float
) -> Callable[[Column], Column]:
    shift = _find_reject_threshold(strengths, reject_share) - math.log(
        cutoff / (1 - cutoff)
    )
    return lambda strength: 1 / (1 + F.exp(shift - _clip_strength(strength)))


def _clip_strength(strength: Column) -> Column:
    return F.greatest(
        F.least(strength, F.lit(_STRENGTH_LIMIT)), F.lit(-_STRENGTH_LIMIT)
    )


def _find_reject_threshold(strengths: DataFrame, reject_share: float | None) -> float:
    """Return the threshold closest to 0 that rejects as many documents as ``reject_share`` allows."""
    strength_bin = F.floor(_clip_strength(F.col("strength")) * _STEPS_PER_UNIT)
    bins, counts = (
        np.array(sorted(strengths.groupBy(strength_bin).count().collect()))
        .reshape(-1, 2)
        .T
    )
    lower_edges = bins / _STEPS_PER_UNIT
    max_rejected = (
        counts @ logistic(-lower_edges)
        if reject_share is None
        else reject_share * counts.sum()
    )
    n_rejected_bins = np.searchsorted(np.cumsum(counts), round(max_rejected), "right")
    min_threshold = np.append(-np.inf, lower_edges + 1 / _STEPS_PER_UNIT)[
        n_rejected_bins
    ]
    max_threshold = np.append(lower_edges, np.inf)[n_rejected_bins]
    # The epsilon prevents rounding error in the score from rejecting a strength exactly at the threshold.
    return float(np.clip(0.0, min_threshold, max_threshold)) - 1e-9


def _fit_logistic(inputs: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -inputs @ weights).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = logistic(-inputs @ weights)
        hessian = inputs.T * (residuals * (1 - residuals)) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, inputs.T @ residuals - ridge * weights)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
