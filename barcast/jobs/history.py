"""Jobs that build the stored history from downloaded slices."""

from pyspark.sql import DataFrame

from barcast.functions.clock import month_start
from barcast.market import BAR_KEY
from barcast.plans.history import (
    assemble_history_lines,
    get_latest_slice_bars,
    order_slices,
)
from barcast.scratch import cached, workspace
from barcast.sinks.history_files import HistoryFiles
from barcast.sinks.table import Table
from barcast.sinks.upsert import AUDIT_SCHEMA, upsert
from barcast.sources.history import get_deduplicated_history_bars
from barcast.sources.slices import (
    find_invalid_lines,
    parse_slice_lines,
    find_unreadable_slices,
)

STORED_BARS_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, low_price double, "
    f"close_price double, volume int, month date, {AUDIT_SCHEMA}"
)


def assemble_histories(slices: DataFrame, target: str) -> DataFrame:
    """Concatenate each symbol's slices into its CSV history, and return the numbered lines of all stored files.

    ``histories`` has one directory per symbol whose files, sorted by name, form the history. A rerun overwrites
    only the symbols that have readable slices. Unreadable slices are written to ``quarantine``.
    """
    spark = slices.sparkSession
    history_files = HistoryFiles(spark, f"{target}/histories")
    with Table(spark, f"{target}/quarantine").publishing(
        find_unreadable_slices(slices)
    ), workspace(spark) as materialise:
        ordered_slices = materialise(order_slices(slices))
        history_files.replace(
            materialise(assemble_history_lines(slices, ordered_slices)), ordered_slices
        )
    return history_files.numbered_lines()


def upsert_history(history: DataFrame, slices: DataFrame, target: str) -> DataFrame:
    """Upsert bars from downloaded slices into the ``bars`` table, which is initialised from ``history``.

    Only the affected month partitions are rewritten. Unreadable slices and invalid lines are written to
    ``quarantine``. Returns every stored bar with the ``outcome`` of this run.
    """
    spark = slices.sparkSession
    partition_cols = {"month": month_start("bar_time")}
    bars_table = Table(spark, f"{target}/bars", partition_by="month").create(
        STORED_BARS_SCHEMA
    )
    initial_df = get_deduplicated_history_bars(history).withColumns(partition_cols)
    with cached(parse_slice_lines(slices)) as lines:
        Table(spark, f"{target}/quarantine").publish(
            find_unreadable_slices(slices).unionByName(find_invalid_lines(lines))
        )
        return upsert(
            bars_table,
            get_latest_slice_bars(lines).withColumns(partition_cols),
            BAR_KEY,
            initial_df,
        ).drop(*partition_cols)
