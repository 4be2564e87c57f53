"""Historical bars for training, read from the history table or from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import parse_time, seconds_between
from barcast.functions.paths import extract_from_file_path
from barcast.functions.values import is_finite
from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS, PRICES
from barcast.operators.latest import keep_latest
from barcast.operators.ordered import Series
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.scratch import materialize
from barcast.sinks.history_files import CSV_COLUMN_NAMES, CSV_SCHEMA, HistoryFiles

HISTORY_SERIES = Series(keys=["symbol"], order=["bar_time", "bar_id"])

_ID_HASH_BITS = 36


def with_bar_time(history: DataFrame) -> DataFrame:
    """Add ``bar_time`` by parsing ``time_text``. Invalid timestamps become null."""
    return select_with_pushdown_barrier(
        history, history.columns, {"bar_time": parse_time("time_text")}
    )


def history_bars(history: DataFrame) -> DataFrame:
    """Return rows with a symbol, a valid timestamp and four finite prices, including duplicates."""
    parsed = with_bar_time(history.filter(F.isnotnull("symbol") & is_finite(*PRICES)))
    return parsed.filter("bar_time IS NOT NULL").select(
        "bar_id", *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def get_deduplicated_history_bars(history: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and time, keeping the most recently stored (highest ``bar_id``)."""
    return keep_latest(history_bars(history), BAR_KEY, ["bar_id"]).drop("bar_id")


def as_history_rows(bars: DataFrame) -> DataFrame:
    """Convert typed bars, such as those archived from the topic, to history rows, truncating times to seconds.

    If ``arrived_at`` is present, IDs increase with arrival delay, so corrections take precedence in deduplication.
    """
    time_text = F.substring_index(F.col("bar_time").cast("string"), ".", 1)
    bar_id = F.xxhash64(*BAR_KEY, *BAR_VALUE_COLUMNS)
    if "arrived_at" in bars.columns:
        delay_millis = (1000 * seconds_between("bar_time", "arrived_at")).cast("bigint")
        bar_id = F.shiftleft(delay_millis, _ID_HASH_BITS) + F.pmod(
            bar_id, F.lit(1 << _ID_HASH_BITS)
        )
    return bars.select(
        bar_id.alias("bar_id"),
        "symbol",
        time_text.alias("time_text"),
        *BAR_VALUE_COLUMNS
    )


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV histories with an explicit schema. The files have no symbol column, so it is derived from the path.

    ``path`` is either the assembly job's output or a folder of ``<SYMBOL>_history.csv`` files.
    """
    history_files = HistoryFiles(spark, path)
    if history_files.exists():
        return history_files.lines().select("symbol", *CSV_COLUMN_NAMES)
    csv_rows = spark.read.csv(
        path, CSV_SCHEMA, header=True, pathGlobFilter="*_history.csv"
    )
    symbol = extract_from_file_path(r"([^/]*)_history\.csv$").alias("symbol")
    return csv_rows.select(
        symbol, *(F.col(field).alias(name) for name, field in CSV_COLUMN_NAMES.items())
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the output of :func:`read_history_lines` as history table rows, each with a generated ``bar_id``."""
    # The IDs depend on how the scan is partitioned, so materialize them before any downstream use.
    return materialize(
        read_history_lines(spark, path).select(
            F.monotonically_increasing_id().alias("bar_id"), "*"
        )
    )
