"""Sufficient statistics for linear regression.

A *moments* struct summarises a set of examples by their count and the means, minima, maxima and
population covariances of their variables (the features, then the label). These are sufficient to fit
or evaluate a linear model, so training is an ordinary aggregation: each task partially aggregates its
rows, and a skewed symbol with a third of the data shuffles no more than any other.

The statistics are centred: prices are large relative to their spread, so raw sums of squares would
suffer catastrophic cancellation.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, alias_columns, as_column
from barcast.functions.linear import get_model_params
from barcast.functions.values import squared

MOMENTS_TYPE = (
    "struct<n: bigint, mean: array<double>, low: array<double>, high: array<double>, "
    "covariance: array<array<double>>>"
)


def aggregate_moments(variables: Sequence[ColumnOrName]) -> Column:
    """Aggregate variables into a moments struct. In each row they must be all non-null or all null."""
    values = [as_column(variable).cast("double") for variable in variables]
    return _moments_struct(
        n=F.count(values[0]),
        mean=F.array(*map(F.avg, values)),
        low=F.array(*map(F.min, values)),
        high=F.array(*map(F.max, values)),
        covariance=_symmetric_matrix(
            len(values), lambda i, j: F.covar_pop(values[i], values[j])
        ),
    )


def merge_moments(partials: ColumnOrName) -> Column:
    """Merge a short array of partial moments into one struct. Returns null for an empty array."""
    return F.reduce(F.slice(partials, 2, F.size(partials)), F.get(partials, 0), merged)


def merged(a: Column, b: Column) -> Column:
    """Merge two moments structs using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = a["n"] + b["n"]
    weight_a, weight_b = a["n"] / n, b["n"] / n

    def mean_delta(i: Column) -> Column:
        return b["mean"][i] - a["mean"][i]

    def covariance(i: Column, j: Column) -> Column:
        within_cov = weight_a * a["covariance"][i][j] + weight_b * b["covariance"][i][j]
        return within_cov + weight_a * weight_b * (mean_delta(i) * mean_delta(j))

    return _moments_struct(
        n=n,
        mean=F.transform(a["mean"], lambda mean, i: mean + mean_delta(i) * weight_b),
        low=F.zip_with(a["low"], b["low"], lambda x, y: F.least(x, y)),
        high=F.zip_with(a["high"], b["high"], lambda x, y: F.greatest(x, y)),
        covariance=F.transform(
            a["mean"],
            lambda _, i: F.transform(a["mean"], lambda _, j: covariance(i, j)),
        ),
    )


def aggregate_paired_moments(
    features: Sequence[str], label_moments: str, weight: str
) -> Column:
    """Aggregate the moments of the examples formed by pairing each row's features with each of its labels.

    ``label_moments`` holds the moments of those labels. ``weight`` is the number of examples a row represents
    and must be constant within a group. Of the covariances, only the label variance needs more than the label mean.
    """
    means = [*features, F.col(label_moments)["mean"][0]]

    def covariance(i: int, j: int) -> Column:
        between_cov = F.covar_pop(means[i], means[j])
        return (
            between_cov + F.avg(F.col(label_moments)["covariance"][0][0])
            if i == len(features)
            else between_cov
        )

    return _moments_struct(
        n=F.sum(weight),
        mean=F.array(*map(F.avg, means)),
        low=F.array(*map(F.min, [*features, F.col(label_moments)["low"][0]])),
        high=F.array(*map(F.max, [*features, F.col(label_moments)["high"][0]])),
        covariance=_symmetric_matrix(len(means), covariance),
    )


def model_rmse(moments: ColumnOrName, model: str | None = None) -> Column:
    """Compute a linear model's RMSE from ``moments``, without another pass over the examples."""
    moments = as_column(moments)
    coefficients, intercept = get_model_params(model)
    # The prediction error is the intercept plus this linear combination of the features and the label.
    weights = F.array_append(coefficients, -1.0)

    def weighted_sum(values: Column) -> Column:
        return F.reduce(
            F.zip_with(weights, values, lambda w, v: w * v),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    bias = intercept + weighted_sum(moments["mean"])
    variance = weighted_sum(F.transform(moments["covariance"], weighted_sum))
    return F.sqrt(squared(bias) + F.greatest(variance, F.lit(0.0)))


def _moments_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def _symmetric_matrix(size: int, entry_fn: Callable[[int, int], Column]) -> Column:
    """Build a symmetric matrix as an array of arrays from its upper triangle (``i <= j``)."""
    upper = {
        (i, j): entry_fn(i, j) for i, j in combinations_with_replacement(range(size), 2)
    }
    return F.array(
        *(
            F.array(*(upper[min(i, j), max(i, j)] for j in range(size)))
            for i in range(size)
        )
    )
