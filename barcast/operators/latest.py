"""Per-key deduplication and top-N selection, applied both before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, alias_columns


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key, plus any named aggregates over the key's rows.

    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    grouped = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_latest"), *alias_columns(totals)
    )
    return grouped.select(*keys, "_latest.*", *totals)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= n)
