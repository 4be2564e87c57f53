"""Gap filling and linear interpolation for bucketed series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.ordered import Following, Previous, Series, with_window_measures
from barcast.operators.sizing import core_count

# An outlier timestamp can create a huge gap, so gaps are generated in chunks of this size across all cores.
_SLOTS_PER_CHUNK = 10_000


def fill_gaps(
    df: DataFrame, keys: Sequence[str], interpolate: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row for every integer ``slot`` from the first to the last of each series.

    Added rows have null value columns. ``interpolate`` maps output columns to source columns. Each output is
    the source value if present, else the linear interpolation between the nearest non-null values, else null.

    Neighbours are computed on the input rows, so even the largest series is bounded by the number of calendar
    slots. Each row then generates the gap that follows it, so the added rows are never sorted or shuffled.
    """
    interpolate = interpolate or {}
    slot = F.col("slot")
    points = {}
    neighbours = {"_next_slot": Following("slot")}
    for target, source in interpolate.items():
        points[f"_at_{target}"] = F.when(
            F.isnotnull(source), F.struct(slot.alias("x"), F.col(source).alias("y"))
        )
        neighbours[f"_before_{target}"] = Previous(f"_at_{target}")
        neighbours[f"_after_{target}"] = Following(f"_at_{target}")

    gap_end = F.coalesce(F.col("_next_slot") - 1, slot)
    chunk_start = F.col("_piece")
    filled = (
        with_window_measures(
            df.withColumns(points), Series(keys, ["slot"]), neighbours, bounded=True
        )
        .withColumn(
            "_piece", F.explode(F.sequence(slot, gap_end, F.lit(_SLOTS_PER_CHUNK)))
        )
        .repartition(core_count(df.sparkSession), *keys, chunk_start)
        .withColumn(
            "_slot",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (_SLOTS_PER_CHUNK - 1), gap_end)
                )
            ),
        )
    )
    x = F.col("_slot")
    value_columns = [name for name in df.columns if name not in (*keys, "slot")]
    return filled.select(
        *keys,
        x.alias("slot"),
        *(F.when(x == slot, F.col(name)).alias(name) for name in value_columns),
        *(
            _interpolate_linear(
                x, F.coalesce(f"_at_{n}", f"_before_{n}"), F.col(f"_after_{n}")
            ).alias(n)
            for n in interpolate
        ),
    )


def _interpolate_linear(x: Column, start: Column, end: Column) -> Column:
    """Interpolate linearly between two points at ``x``. ``end`` may be null when ``x`` is at ``start``."""
    fraction = (x - start["x"]) / (end["x"] - start["x"])
    return F.when(x == start["x"], start["y"]).otherwise(
        start["y"] + (end["y"] - start["y"]) * fraction
    )
