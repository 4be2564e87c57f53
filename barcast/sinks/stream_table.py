"""A schema-enforced, append-only table that a single stream writes to with exactly-once semantics."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barcast.folders import StorageFolder
from barcast.sinks.table import SchemaMismatch, column_types

_COLUMNS_FILE = "_columns.json"


def read_stream_table_columns(folder: StorageFolder) -> dict[str, str] | None:
    """Return the column names and types of the stream table in ``folder``, or None if there is no such table."""
    return (
        json.loads(folder.read_text(_COLUMNS_FILE))
        if folder.has(_COLUMNS_FILE)
        else None
    )


def has_batch_folders(folder: StorageFolder) -> bool:
    """Return whether reads need recursive file lookup.

    Batch folders avoid Hive-style names because partition discovery would add a column.
    """
    return folder.has(_COLUMNS_FILE) and not folder.has("_spark_metadata")


class StreamTable:
    """A plain Parquet table that downstream streams can use as a source. Created if it does not exist.

    Write to a table through either :meth:`writer` or :meth:`append`, never both.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.folder = StorageFolder(spark, path)
        self._spark = spark
        self._schema = schema
        if not self.folder.has(_COLUMNS_FILE):
            self.folder.create_text(_COLUMNS_FILE, json.dumps(column_types(schema)))
        self._columns = read_stream_table_columns(self.folder)
        self._check(schema)

    def writer(self, df: DataFrame, *partition_by: str) -> DataStreamWriter:
        """Return a stream writer that writes ``df`` to this table using Spark's file sink."""
        self._check(df.schema)
        return (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.folder.path)
        )

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Atomically append a ``foreachBatch`` micro-batch, unless it was already committed before a restart."""
        self._check(df.schema)
        staging_folder = f"_draft-{uuid4().hex}"
        batch_folder = f"batch-{batch_id}"
        if not self.folder.has(batch_folder):
            df.write.parquet(self.folder / staging_folder)
            self.folder.rename(staging_folder, batch_folder)

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        reader = self._spark.read.schema(self._schema).options(
            recursiveFileLookup=has_batch_folders(self.folder)
        )
        return reader.parquet(self.folder.path).select(*self._columns)

    def follow(self) -> DataFrame:
        """Read the table as a stream that consumes whole micro-batches in order. The table may still be empty."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(
            self.folder.path, recursiveFileLookup=has_batch_folders(self.folder)
        )

    def _check(self, schema: StructType | str) -> None:
        if (columns := column_types(schema)) != self._columns:
            raise SchemaMismatch(
                f"{self.folder.path} has columns {self._columns}, not {columns}"
            )
