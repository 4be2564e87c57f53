"""Dimension, lagged and as-of joins used in forecasting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import epoch_days, add_minutes, timestamp_ntz_literal
from barcast.functions.columns import ColumnOrName
from barcast.operators.ordered import Previous, Series, with_window_measures
from barcast.operators.sizing import core_count, fits_broadcast

JOIN_SALTS_SETTING = "spark.barcast.joinSalts"

_MIN_JOIN_SALTS = 16
_ROW_ID_COLUMNS = ("message_id", "bar_id", "doc_id")
_MAX_LISTED_VERSIONS = 32


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str] = ("symbol",),
    how: str = "inner",
) -> DataFrame:
    """Join batch or streaming facts to a static dimension table with few rows per key.

    The dimension is broadcast if its estimated size allows, which avoids shuffling the facts. Otherwise each key
    is salted over ``spark.barcast.joinSalts`` tasks. The salt is a hash of the row ID, or of the whole row if there
    is none, so it is deterministic across task retries. In batch, adaptive query execution (AQE) splits any partition
    that is still too large. Streaming has no AQE, so the default there is at least one salt per three cores, which
    lets a key with a third of the rows use a third of the cluster. ``how`` is inner, left, semi or anti.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    spark = facts.sparkSession
    default_salts = max(
        _MIN_JOIN_SALTS, core_count(spark) // 3 if facts.isStreaming else 0
    )
    n_salts = int(spark.conf.get(JOIN_SALTS_SETTING, str(default_salts)))
    hash_columns = [
        name for name in facts.columns if name in _ROW_ID_COLUMNS
    ] or facts.columns
    # A nullable salt would add a null filter that evaluates every fact column a second time.
    salted = facts.withColumn(
        "_salt", F.coalesce(F.pmod(F.hash(*hash_columns), F.lit(n_salts)), F.lit(0))
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_lagged(
    later: DataFrame,
    earlier: DataFrame,
    minutes: ColumnOrName | int,
    how: str = "inner",
    time: str = "bar_time",
) -> DataFrame:
    """Join each row to its symbol's rows exactly ``minutes`` earlier; a gap leaves the row unmatched.

    The time is part of the join key, so a hot symbol is spread over all tasks. Times must not be null.
    Apart from ``symbol`` and ``time``, the two sides must not share column names.
    """
    # A nullable join key would add a null filter to this side only, which would stop the two sides of a
    # self-join from reusing the same upstream shuffle.
    shifted_time = F.coalesce(
        add_minutes(time, minutes), timestamp_ntz_literal(datetime.max)
    )
    return later.join(earlier.withColumn(time, shifted_time), ["symbol", time], how)


def as_of(
    probes: DataFrame,
    at: Column,
    states: DataFrame,
    since: str,
    name: str,
    bounded: bool = False,
) -> DataFrame:
    """Join each probe row to its symbol's latest state with ``since <= at``, added as the struct column ``name``.

    ``states`` must have at most one row per symbol and ``since``. Both sides are unioned into one series and
    scanned in daily blocks, so the cost is linear regardless of the number of states per symbol. Set ``bounded``
    only if the number of rows per symbol and day is known to be limited.
    """
    state = F.struct(*(column for column in states.columns if column != "symbol"))
    state_rows = states.select(
        "symbol",
        F.col(since).alias("_at"),
        F.lit(False).alias("_probe"),
        state.alias("_state"),
    )
    merged = state_rows.unionByName(
        probes.withColumns({"_at": at, "_probe": F.lit(True)}), allowMissingColumns=True
    )
    series = Series(["symbol"], ["_at", "_probe"])
    with_state = with_window_measures(
        merged, series, {name: Previous("_state")}, epoch_days("_at"), bounded
    )
    return with_state.filter("_probe").select(*probes.columns, name)


def version_in_force(
    probes: DataFrame, at: Column, versions: DataFrame, since: str, name: str
) -> DataFrame:
    """Like :func:`as_of`, but use :func:`join_dimension` on version arrays if every symbol has few versions."""
    if (
        not versions.groupBy("symbol")
        .count()
        .filter(F.col("count") > _MAX_LISTED_VERSIONS)
        .isEmpty()
    ):
        return as_of(probes, at, versions, since, name)
    version = F.struct(
        since,
        *(column for column in versions.columns if column not in ("symbol", since))
    )
    version_arrays = versions.groupBy("symbol").agg(
        F.sort_array(F.collect_list(version), asc=False).alias("_versions")
    )
    effective_version = F.get(
        F.filter("_versions", lambda candidate: candidate[since] <= at), 0
    )
    return join_dimension(probes, version_arrays, how="left").select(
        *probes.columns, effective_version.alias(name)
    )
