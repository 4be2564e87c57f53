"""Skew-resistant window functions: lag, lead, row numbers and running aggregates.

A window partitioned by symbol sorts each symbol in a single task. :func:`with_window_measures` instead splits
every series into consecutive blocks and runs the window within each block. It also aggregates each block to one
summary row, runs the same window over the summaries, and joins back the contribution of the other blocks.
The result is identical to that of the plain window.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, alias_columns
from barcast.operators.sizing import is_large, max_block_rows
from barcast.scratch import materialize

_BLOCK_COLUMN = "_block"


class Series(NamedTuple):
    """The partition keys and ordering columns of a series. All must be non-null."""

    keys: Sequence[str]
    order: Sequence[str]

    def window(self, descending: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *map(F.desc if descending else F.asc, self.order)
        )


class WindowMeasure:
    """Base class for the window calculations that :func:`with_window_measures` evaluates for every row."""

    def __init__(self, value: ColumnOrName) -> None:
        self.value = value

    def within(self, series: Series) -> Column:
        """Return the measure as a plain window function."""
        raise NotImplementedError

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a block, whose rows are ordered by ``sort_key``, to a single summary value."""
        return F.sum(self.value)

    def across(self, summary: str, blocks: Series) -> Column:
        """Return the contribution of the other blocks, as a window function over the summaries."""
        return type(self)(summary).within(blocks)

    def combine(self, within: Column, across: Column) -> Column:
        return within + across


class Previous(WindowMeasure):
    """The previous non-null value of a column, which must be given by name."""

    def within(self, series: Series) -> Column:
        return F.expr(f"lag({self.value}) IGNORE NULLS").over(series.window())

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def combine(self, within: Column, across: Column) -> Column:
        return F.coalesce(within, across)


class Following(WindowMeasure):
    """The next non-null value of a column, which must be given by name."""

    def within(self, series: Series) -> Column:
        return F.expr(f"lead({self.value}) IGNORE NULLS").over(series.window())

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def combine(self, within: Column, across: Column) -> Column:
        return F.coalesce(within, across)


class SumBefore(WindowMeasure):
    """The sum over all preceding rows, or 0 if there are none."""

    backwards = False

    def within(self, series: Series) -> Column:
        frame = series.window(self.backwards).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(self.value).over(frame), F.lit(0))


class SumAfter(SumBefore):
    """The sum over all following rows, or 0 if there are none."""

    backwards = True


class MaxBefore(WindowMeasure):
    """The maximum over all preceding rows, or null if there are none."""

    def within(self, series: Series) -> Column:
        return F.max(self.value).over(
            series.window().rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def combine(self, within: Column, across: Column) -> Column:
        return F.greatest(within, across)


class RowNumber(WindowMeasure):
    """The 1-based row number within the series."""

    def __init__(self) -> None:
        super().__init__(F.lit(1))

    def within(self, series: Series) -> Column:
        return F.row_number().over(series.window()).cast("bigint")

    def across(self, summary: str, blocks: Series) -> Column:
        return SumBefore(summary).within(blocks)


class Total(WindowMeasure):
    """The sum over the whole series."""

    def within(self, series: Series) -> Column:
        return F.sum(self.value).over(_unbounded_window(series))

    def combine(self, within: Column, across: Column) -> Column:
        return across


class LastValue(WindowMeasure):
    """The value in the last row of the series."""

    def within(self, series: Series) -> Column:
        return F.last(self.value).over(_unbounded_window(series))

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def combine(self, within: Column, across: Column) -> Column:
        return across


def with_window_measures(
    df: DataFrame,
    series: Series,
    measures: Mapping[str, WindowMeasure],
    block: Column | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add a column for each measure.

    ``block`` suggests how to split each series: an integer that is non-decreasing in series order, such as the day.
    Without it, each series is one block. Block sizes are checked first, and if any exceeds
    ``spark.barcast.maxBlockRows``, the data is range-partitioned into equal-sized blocks instead, which balances even
    millions of duplicates of one bar. Set ``bounded`` to skip that check when the calendar limits the block size.
    """
    may_be_skewed = not bounded and is_large(df)
    if block is None:
        if may_be_skewed and (
            n_ranges := _required_range_count(df.groupBy(*series.keys).count())
        ):
            return _scan_ranges(df, series, measures, n_ranges)
        return df.withColumns(
            {name: measure.within(series) for name, measure in measures.items()}
        )

    # A non-nullable block column adds no null filters to the two branches that read ``df``. Their plans stay
    # identical, so they reuse any shuffle upstream of ``df``.
    blocked = df.withColumn(_BLOCK_COLUMN, F.coalesce(block, F.lit(0)))
    summaries = _summarise_blocks(blocked, series, measures)
    if may_be_skewed:
        summaries = materialize(summaries)
        if n_ranges := _required_range_count(summaries):
            return _scan_ranges(df, series, measures, n_ranges)
    return _scan_blocks(blocked, summaries, series, measures)


def _scan_ranges(
    df: DataFrame, series: Series, measures: Mapping[str, WindowMeasure], n_ranges: int
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give both consumers the same partitioning.
    partitioned = df.repartitionByRange(n_ranges, *series.keys, *series.order)
    blocked = materialize(partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))
    return _scan_blocks(
        blocked, _summarise_blocks(blocked, series, measures), series, measures
    )


def _summarise_blocks(
    blocked: DataFrame, series: Series, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    sort_key = (
        F.struct(*series.order) if len(series.order) > 1 else F.col(series.order[0])
    )
    summaries = {
        f"_summary_{name}": measure.summary(sort_key)
        for name, measure in measures.items()
    }
    return blocked.groupBy(*series.keys, _BLOCK_COLUMN).agg(
        F.count("*").alias("count"), *alias_columns(summaries)
    )


def _scan_blocks(
    blocked: DataFrame,
    summaries: DataFrame,
    series: Series,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    block_keys = [*series.keys, _BLOCK_COLUMN]
    within, across, combined = {}, {}, {}
    for name, measure in measures.items():
        within[f"_within_{name}"] = measure.within(Series(block_keys, series.order))
        across[f"_across_{name}"] = measure.across(
            f"_summary_{name}", Series(series.keys, [_BLOCK_COLUMN])
        )
        combined[name] = measure.combine(
            F.col(f"_within_{name}"), F.col(f"_across_{name}")
        )
    joined = blocked.withColumns(within).join(
        summaries.select(*block_keys, *alias_columns(across)), block_keys
    )
    return joined.select(
        *(name for name in blocked.columns if name != _BLOCK_COLUMN),
        *alias_columns(combined),
    )


def _unbounded_window(series: Series) -> WindowSpec:
    return series.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _required_range_count(block_sizes: DataFrame) -> int:
    """Return a range partition count that keeps blocks within the row limit, or 0 if no block exceeds it."""
    limit = max_block_rows(block_sizes.sparkSession)
    largest, row_count = block_sizes.agg(F.max("count"), F.sum("count")).first()
    return 2 * row_count // limit + 1 if largest and largest > limit else 0
