"""Synthetic messages and models for the streaming tests, with helpers to publish messages and simulate failures."""

import time
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import INPUT_TABLES, SAVED_MODELS, SYMBOL_LOCATIONS
from barcast.streaming.source import read_input_stream
from tests import odd_tables
from tests.support import at, make_dataframe, make_wire_body, write_table

HEARTBEAT_MESSAGE = (None, None, None, at(9 * odd_tables.DAY), None)
LAST_CLOSE_WEIGHTS = [0.0, 0.0, 0.0, 1.0]

_message_ids = count()


class FileTopic:
    """A directory-backed topic to which tests publish rows of an input table, one file at a time."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, table: str = "wire_messages"
    ) -> None:
        self._spark = spark
        self.folder = base_dir / "topic"
        self._table = table

    def deliver(self, rows: Iterable[Sequence]) -> DataFrame:
        staging_path = self.folder / "_draft"
        write_table(staging_path, INPUT_TABLES[self._table], rows)
        staging_path.rename(self.folder / f"{next(_message_ids)}.parquet")
        return read_input_stream(self._spark, str(self.folder), self._table)


def make_message(
    symbol: str, minute: float, close_price: float, delay: float = 0
) -> tuple:
    return (
        next(_message_ids),
        symbol,
        0,
        at(minute + delay),
        make_wire_body(symbol, at(minute), close_price),
    )


def make_offset_models(spark: SparkSession, **intercepts: float) -> DataFrame:
    """Build models that forecast the last close plus a constant."""
    models = [
        (next(_message_ids), symbol, at(-60), LAST_CLOSE_WEIGHTS, intercept, None)
        for symbol, intercept in intercepts.items()
    ]
    return make_dataframe(spark, SAVED_MODELS, models)


def simulate_crash_before_last_commit(target: str) -> None:
    """Delete each query's latest commit file, as if it had crashed between writing and committing that batch."""
    for commits_dir in Path(target).glob("checkpoints/*/commits"):
        for last_commit in sorted(
            commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
        )[-1:]:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_symbol_locations(spark: SparkSession, *symbols: str) -> DataFrame:
    return make_dataframe(
        spark, SYMBOL_LOCATIONS, [(symbol, "9q9hr") for symbol in symbols]
    )


def read_appended_table(spark: SparkSession, target: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{table_name}", recursiveFileLookup=True)


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.5)
