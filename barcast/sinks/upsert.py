"""Keyed upserts into a table, with audit columns that record the outcome for each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.sinks.table import Table

AUDIT_SCHEMA = "changed_in int, outcome string"


def upsert(
    table: Table, incoming: DataFrame, keys: Sequence[str], seed_rows: DataFrame
) -> DataFrame:
    """Insert or update rows by key, rewriting only the affected partitions. Keys must be unique on each side.

    The table has the columns of ``incoming`` plus those of ``AUDIT_SCHEMA``. If it is empty, ``seed_rows`` is
    used as its existing content. Returns the full table, where ``outcome`` is this call's effect on each row:
    "inserted", "updated", "unchanged" (matched with identical values) or "kept" (not in ``incoming``).
    """
    next_version = table.version().number + 1
    values = F.struct(*(name for name in incoming.columns if name not in keys))
    old_values, new_values, changed_in, outcome = map(
        F.col, ("_held", "_fresh", "changed_in", "outcome")
    )
    change_type = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == new_values, "unchanged")
        .otherwise("updated")
    )

    def merge_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        joined = existing.select(
            *keys, values.alias("_held"), changed_in, outcome
        ).join(changes.select(*keys, values.alias("_fresh")), list(keys), "full")
        return joined.withColumn("_values", F.coalesce(new_values, old_values)).select(
            *keys,
            "_values.*",
            F.when(new_values.isNull(), changed_in)
            .otherwise(next_version)
            .alias("changed_in"),
            F.when(new_values.isNull(), outcome)
            .otherwise(change_type)
            .alias("outcome"),
        )

    if table.paths():
        table.merge(incoming, merge_changes)
    else:
        table.publish(
            merge_changes(
                seed_rows.withColumns(
                    {"changed_in": F.lit(0), "outcome": F.lit("inserted")}
                ),
                incoming,
            )
        )
    current_outcome = F.when(changed_in == next_version, outcome).otherwise("kept")
    return table.read().select(*incoming.columns, current_outcome.alias("outcome"))
