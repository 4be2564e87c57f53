"""CSV histories partitioned by symbol, with an index mapping each symbol to the run that wrote its current files::

    run-<id>/symbol=BRK-B/part-*.csv
    index/

Publishing the index commits a run atomically. Readers join the files with the index, so the list of
symbols is never collected to the driver.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.market import BAR_VALUE_COLUMNS, PLAIN_FIELDS
from barcast.operators.joins import join_dimension
from barcast.operators.ordered import RowNumber, Series, with_window_measures
from barcast.operators.sizing import get_write_partition_count
from barcast.scratch import materialize_if_large
from barcast.sinks.table import Table, limit_listing_parallelism

CSV_SCHEMA = (
    "time string, open double, high double, low double, close double, volume int"
)
CSV_COLUMN_NAMES = {"time_text": "time", **dict(zip(BAR_VALUE_COLUMNS, PLAIN_FIELDS))}

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INDEX_SCHEMA = "symbol string, slices array<struct<lines_before: bigint, slice_name: string>>, run string"
_SAFE_NAME_CHARACTERS = "A-Za-z0-9._-"
_MAX_SAFE_NAME_LENGTH = 100


def folder_name() -> Column:
    """Return the symbol if it is a safe name on any file system, otherwise a sanitized name with a hash suffix."""
    symbol = F.col("symbol")
    sanitized = F.substring(
        F.regexp_replace(symbol, f"[^{_SAFE_NAME_CHARACTERS}]", ""),
        1,
        _MAX_SAFE_NAME_LENGTH,
    )
    hashed_name = F.concat(sanitized, F.lit("~"), F.sha2(symbol, 256))
    return F.when((sanitized == symbol) & (symbol != ""), symbol).otherwise(hashed_name)


class HistoryFiles:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._index = Table(spark, f"{path}/index")

    def exists(self) -> bool:
        return self._index.exists()

    def replace(self, lines: DataFrame, slices: DataFrame) -> None:
        """Overwrite the history of each symbol in ``slices`` with its numbered ``lines``, even if it has none.

        ``slices`` holds each slice's line count (``n_lines``) and offset (``lines_before``). A long history is
        split across multiple tasks; sorting its files by name preserves line order.
        """
        run = f"run-{uuid4().hex}"
        sort_columns = ["symbol", "line_no"]
        sanitized = lines.withColumn("symbol", folder_name())
        sorted_lines = sanitized.repartitionByRange(
            get_write_partition_count(lines), *sort_columns
        ).sortWithinPartitions(*sort_columns)
        csv_rows = sorted_lines.select(*CSV_COLUMN_NAMES, "symbol").withColumnsRenamed(
            CSV_COLUMN_NAMES
        )
        csv_rows.write.partitionBy("symbol").csv(f"{self._path}/{run}", **_CSV_OPTIONS)
        offsets = F.collect_list(
            F.when(F.col("n_lines") > 0, F.struct("lines_before", "slice_name"))
        )
        entries = slices.groupBy("symbol").agg(
            F.sort_array(offsets).alias("slices"), F.lit(run).alias("run")
        )
        self._index.create(_INDEX_SCHEMA).merge(
            entries, lambda old, new: new.union(old.join(new, "symbol", "anti"))
        )

    def lines(self) -> DataFrame:
        """Read the current lines with their file position and their symbol, derived from the file path."""
        index = self._index.read()
        run_paths = [
            f"{self._path}/{run}" for (run,) in index.select("run").distinct().collect()
        ]
        with limit_listing_parallelism(self._spark):
            csv_rows = self._spark.read.csv(
                run_paths, CSV_SCHEMA, recursiveFileLookup=True, **_CSV_OPTIONS
            )
        rows_with_metadata = csv_rows.select(
            *(F.col(field).alias(name) for name, field in CSV_COLUMN_NAMES.items()),
            F.substring_index(
                F.substring_index("_metadata.file_path", "/", -3), "/", 2
            ).alias("folder"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("read_no"),
        )
        folder = F.concat("run", F.lit("/symbol="), folder_name()).alias("folder")
        return join_dimension(
            rows_with_metadata, index.select(folder, "symbol"), ["folder"]
        ).drop("folder")

    def numbered_lines(self) -> DataFrame:
        """Read the current lines with their per-symbol line number and source slice name."""
        file_order = Series(["symbol"], ["file_name", "file_block_start", "read_no"])
        numbered = with_window_measures(
            materialize_if_large(self.lines()), file_order, {"line_no": RowNumber()}
        )
        candidate_slices = F.filter(
            "slices", lambda entry: entry["lines_before"] < F.col("line_no")
        )
        slice_name = F.element_at(candidate_slices, -1)["slice_name"].alias(
            "slice_name"
        )
        return join_dimension(numbered, self._index.read()).select(
            "symbol", "line_no", slice_name, *CSV_COLUMN_NAMES
        )
