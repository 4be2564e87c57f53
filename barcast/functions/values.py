"""Strict numeric parsing and error metric aggregates. Invalid input becomes null instead of raising."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, all_of, as_column
from barcast.market import PRICES

# A plain cast would also accept "NaN", "1d", "0x1p3" and surrounding control characters.
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"

# The relative rank error of a quantile sketch is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def is_nan_or_infinite(value: ColumnOrName) -> Column:
    """Check for NaN or infinity, propagating nulls. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) >= math.inf


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Never returns null."""
    return all_of(F.isnotnull(value) & ~is_nan_or_infinite(value) for value in values)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(~is_nan_or_infinite(value), as_column(value))


def all_not_null(*values: ColumnOrName) -> Column:
    return all_of(F.isnotnull(value) for value in values)


def parse_price(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal number, allowing leading and trailing spaces."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_volume(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing leading and trailing spaces."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_bar_values(raw_values: Sequence[ColumnOrName]) -> dict[str, Column]:
    """Parse five string columns, in OHLCV order, into numeric columns keyed by name."""
    *raw_prices, raw_volume = raw_values
    prices = {
        name: parse_price(text) for name, text in zip(PRICES, raw_prices, strict=True)
    }
    return {**prices, "volume": parse_volume(raw_volume)}


def squared(value: ColumnOrName) -> Column:
    value = as_column(value)
    return value * value


def rms(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into their root mean square."""
    return F.sqrt(F.avg(squared(value)))


def quantiles(value: ColumnOrName, **probabilities: float) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch, with a rank error of at most 0.05%."""
    sketch = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [sketch[i].alias(name) for i, name in enumerate(probabilities)]
