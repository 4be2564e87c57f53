"""Linear model scoring with column expressions.

A model consists of ``coefficients`` and ``intercept``, stored as top-level columns or as struct fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, as_column, sum_of
from barcast.market import PRICES


def get_model_params(model: str | None = None) -> tuple[Column, Column]:
    """Return the coefficients and intercept from the struct column ``model``, or from top-level columns if omitted."""
    prefix = f"{model}." if model else ""
    return F.col(f"{prefix}coefficients"), F.col(f"{prefix}intercept")


def linear_prediction(
    features: Sequence[ColumnOrName] = PRICES, model: str | None = None
) -> Column:
    """Return the intercept plus the dot product of the coefficients and features."""
    coefficients, intercept = get_model_params(model)
    return intercept + sum_of(
        coefficients[i] * as_column(feature) for i, feature in enumerate(features)
    )
