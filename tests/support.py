"""Shared test helpers for comparing results and building small inputs."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.functions.clock import EPOCH
from barcast.market import PLAIN_FIELDS
from barcast.operators.sizing import MAX_BLOCK_ROWS_SETTING
from barcast.queries.definitions import with_shared_ctes
from barcast.schemas import INPUT_TABLES
from barcast.sinks.table import Table

NOON = datetime(2023, 6, 13, 12)

# Force the small test tables through the code paths intended for large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BLOCK_ROWS_SETTING: "25",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def _arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(schema, rows), path)


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    return Table(spark, f"{target}/{name}").read()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def select_with_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the shared CTEs, such as ``wire_bars``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes]
        assert columns == [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats within a relative tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [repr(value) for value in row if not _contains_floats(value)]
        return non_float_values, [_float_key(value) for value in row]

    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=sort_key,
    )


def _contains_floats(value: object) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list | tuple)
        and any(map(_contains_floats, value))
    )


def _float_key(value: object) -> str:
    if isinstance(value, list | tuple):
        return ",".join(map(_float_key, value))
    return f"{value + 0.0:.6e}" if isinstance(value, float) else ""


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=10 * tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def make_wire_body(
    symbol: str,
    time: datetime,
    close: float,
    spread: float = 0.0,
    /,
    **overrides: object,
) -> str:
    """Build a JSON message in the shipper's format for a bar whose prices are within ``spread`` of its close."""
    prices = (close - spread / 3, close + spread, close - spread / 2, close)
    ohlcv_fields = dict(
        zip(PLAIN_FIELDS, (*(f"{price:.4f}" for price in prices), "10"))
    )
    bar = {
        "@timestamp": (time - EPOCH).total_seconds(),
        **ohlcv_fields,
        "symbol": symbol,
    }
    return json.dumps(bar | overrides, separators=(",", ":"), ensure_ascii=False)
