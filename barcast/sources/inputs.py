"""Format detection for input tables, so that one job can read the output of another."""

from pyspark.sql import DataFrame, SparkSession

from barcast.folders import StorageFolder
from barcast.schemas import INPUT_TABLES
from barcast.sinks.history_files import HistoryFiles
from barcast.sinks.stream_table import has_batch_folders, read_stream_table_columns
from barcast.sinks.table import Table, column_types, to_schema_ddl
from barcast.sources.documents import as_indexed_documents
from barcast.sources.history import as_history_rows, read_history_csv
from barcast.sources.locations import read_locations_csv
from barcast.sources.models import read_ml_models
from barcast.sources.payloads import read_payload_files


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the input table ``table_name`` from Parquet or from a table written by this library.

    Also supports JSON files for payloads, CSV files for history, a single CSV file for locations, and
    Spark ML model folders for models.
    """
    folder = StorageFolder(spark, path)
    table = Table(spark, path)
    if table_name == "vendor_payloads" and folder.matches("[!_]*.json"):
        return read_payload_files(spark, path)
    if table_name == "history_bars" and (
        HistoryFiles(spark, path).exists() or folder.matches("*_history.csv")
    ):
        return read_history_csv(spark, path)
    if table_name == "symbol_locations" and path.endswith(".csv"):
        return read_locations_csv(spark, path)
    if table_name == "saved_models" and folder.matches("*model/metadata"):
        return read_ml_models(spark, path)
    if table.exists():
        return conform_to_schema(table.read(), table_name)
    reader = spark.read.schema(resolve_parquet_schema(folder, table_name))
    return conform_to_schema(
        reader.parquet(path, recursiveFileLookup=has_batch_folders(folder)), table_name
    )


def resolve_parquet_schema(folder: StorageFolder, table_name: str) -> str:
    """Return the schema a streaming job declared for the folder, falling back to the input table's schema."""
    columns = read_stream_table_columns(folder)
    return to_schema_ddl(columns) if columns else INPUT_TABLES[table_name]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Conform the output of a batch or streaming job to the columns of the input table ``table_name``."""
    if table_name == "history_bars" and "bar_id" not in df.columns:
        df = as_history_rows(df)
    if table_name == "forecast_docs" and "doc_id" not in df.columns:
        df = as_indexed_documents(df)
    return df.select(*column_types(INPUT_TABLES[table_name]))
