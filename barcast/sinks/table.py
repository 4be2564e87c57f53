"""A versioned, schema-enforced table with atomic commits.

Spark's overwrite mode deletes before it writes, so a reader, or a rerun after a crash, can see a partially
written table. Here every write goes to a new subfolder and is then committed by a small numbered version
file that lists the folders making up the table::

    _version-00000002.json
    write=<id>/bar_date=2023-06-12/part-*.parquet

Files are immutable. A long-running writer may delete its own superseded writes; for all others,
:meth:`Table.unused_folders` lists what a retention job can delete. A table supports one writer at a time
and any number of readers.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.folders import StorageFolder
from barcast.operators.sizing import core_count
from barcast.scratch import cached
from barcast.session import configured, meanwhile

# Spark's folder name for a partition value that is null or empty.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_PARALLEL_LISTING_THRESHOLD = 32
_MOST_APPENDS_PER_PARTITION = 50
_VERSION_FILE = "_version-{:08d}.json"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema or a declared schema does not match the existing table."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``batch_id`` is the last streaming micro-batch it includes."""

    columns: dict[str, str]
    file_format: str
    partition_by: str | None
    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1


def column_types(schema: StructType | str) -> dict[str, str]:
    """Map column names to types, ignoring nullability because files do not preserve it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {column.name: column.dataType.simpleString() for column in fields}


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types. The inverse of :func:`column_types`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism. By default, Spark starts one task per folder to list."""
    return configured(spark, {_LISTING_PARALLELISM_SETTING: str(4 * core_count(spark))})


class Table:
    """A versioned table at ``path``. ``partition_by`` and ``file_format`` apply only when it is first created."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.folder = StorageFolder(spark, path)
        self._spark = spark
        self._partition_by = partition_by
        self._file_format = file_format
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        return self.folder.has(_VERSION_FILE.format(1))

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table if none exists. An existing table must match ``schema``."""
        version = self._version_for(schema)
        if version.number == 0:
            self._commit(version, [], None)
        return self

    def version(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        latest = self.folder.last_number(_VERSION_FILE)
        return (
            Version(**json.loads(self.folder.read_text(_VERSION_FILE.format(latest))))
            if latest
            else None
        )

    def last_batch_id(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        version = self.version()
        return version.batch_id if version else -1

    def read(
        self, partition_filter: Callable[[str], bool] = lambda value: True
    ) -> DataFrame:
        """Read the partitions whose string value matches ``partition_filter``. Later writes are not visible."""
        version = self._existing_version()
        return self._read_folders(
            version,
            [
                name
                for name in version.folders
                if partition_filter(_parse_partition_value(name))
            ],
        )

    def read_touched(self, changes: DataFrame) -> DataFrame:
        """Read the current rows of the partitions affected by ``changes``."""
        version = self._existing_version()
        if version.partition_by is None or not version.folders:
            return self.read()
        partition_col = F.coalesce(
            F.col(version.partition_by).cast("string"), F.lit("")
        )
        affected_partitions = {
            value for (value,) in changes.select(partition_col).distinct().collect()
        }
        return self.read(lambda value: value in affected_partitions)

    def partitions(self) -> set[str]:
        """Return the current partition values as strings."""
        return set(map(_parse_partition_value, self._existing_version().folders))

    def paths(self) -> list[str]:
        """Return the paths of the current data folders, for external readers."""
        version = self.version()
        return [self.folder / name for name in version.folders] if version else []

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes. Call only while no job is writing."""
        referenced = self._used_writes()
        return [
            self.folder / name for name in self.folder.names() if name not in referenced
        ]

    def remove_superseded(self) -> None:
        """Delete this instance's writes that were superseded as of the previous call, giving readers a grace period."""
        for name in self._superseded:
            self.folder.remove_own(name)
        self._superseded = self.folder.own_names - self._used_writes()

    def publish(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Overwrite the entire table."""
        return self.replace_partitions(df, batch_id, also=lambda value: True)

    def publishing(self, df: DataFrame) -> AbstractContextManager[None]:
        """:meth:`publish` a side output in the background while the ``with`` block runs."""
        return meanwhile(self._spark, lambda: self.publish(df))

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        dropping: Callable[[str], bool] = lambda value: False,
    ) -> "Table":
        """Append ``df`` and drop the existing rows of partitions whose value matches the ``dropping`` predicate.

        As with all writes, an already committed ``batch_id`` is skipped. Partitions fragmented by many appends
        are first compacted into a few large files.
        """
        version = self._version_for(df.schema)
        append_counts = Counter(map(_parse_partition_value, version.folders))
        if fragmented := {
            value
            for value, count in append_counts.items()
            if count >= _MOST_APPENDS_PER_PARTITION
        }:
            version = self.replace_partitions(
                self.read(lambda value: value in fragmented)
            ).version()
        if _is_new_batch(batch_id, version):
            retained = [
                name
                for name in version.folders
                if not dropping(_parse_partition_value(name))
            ]
            self._commit(version, retained + self._write(df, version), batch_id)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        also: Callable[[str], bool] = lambda value: False,
    ) -> "Table":
        """Overwrite the partitions present in ``df`` and drop any others whose value matches the ``also`` predicate."""
        version = self._version_for(df.schema)
        if _is_new_batch(batch_id, version):
            written = self._write(df, version)
            replaced = {_parse_partition_value(name) for name in written}
            partition_values = {
                name: _parse_partition_value(name) for name in version.folders
            }
            retained = [
                name
                for name, value in partition_values.items()
                if value not in replaced and not also(value)
            ]
            self._commit(version, retained + written, batch_id)
        return self

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> "Table":
        """Upsert ``changes`` by rewriting the affected partitions with ``merge_fn(existing, changes)``."""
        version = self._existing_version()
        if not _is_new_batch(batch_id, version):
            return self
        with cached(changes) if version.folders else nullcontext():
            return self.replace_partitions(
                merge_fn(self.read_touched(changes), changes), batch_id
            )

    def _existing_version(self) -> Version:
        if (version := self.version()) is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return version

    def _version_for(self, schema: StructType | str) -> Version:
        columns = column_types(schema)
        version = self.version() or Version(
            columns, self._file_format, self._partition_by
        )
        if columns != version.columns:
            raise SchemaMismatch(
                f"{self.folder.path} has columns {version.columns}, not {columns}"
            )
        return version

    def _read_folders(self, version: Version, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in version.columns.items()
            )
            return self._spark.range(1).select(*null_columns).limit(0)
        paths = [self.folder / name for name in folders]
        schema = to_schema_ddl(version.columns)
        with (
            limit_listing_parallelism(self._spark)
            if len(paths) > _PARALLEL_LISTING_THRESHOLD
            else nullcontext()
        ):
            df = self._spark.read.load(
                paths, version.file_format, schema, basePath=self.folder.path
            )
        return df.select(*version.columns)

    def _used_writes(self) -> set[str]:
        version = self.version()
        return (
            {name.partition("/")[0] for name in version.folders} if version else set()
        )

    def _write(self, df: DataFrame, version: Version) -> list[str]:
        name = self.folder.new_name("write=w")
        if version.partition_by is None:
            df.write.save(self.folder / name, version.file_format)
            return [name]
        # Rebalance so small partitions produce few files and large ones are split across many tasks.
        rebalanced = df.hint("rebalance", version.partition_by)
        rebalanced.write.save(
            self.folder / name, version.file_format, partitionBy=version.partition_by
        )
        return [f"{name}/{partition}" for partition in self.folder.names(name)]

    def _commit(
        self, version: Version, folders: list[str], batch_id: int | None
    ) -> None:
        last_batch_id = version.batch_id if batch_id is None else batch_id
        next_version = replace(
            version, number=version.number + 1, folders=folders, batch_id=last_batch_id
        )
        self.folder.create_text(
            _VERSION_FILE.format(next_version.number), json.dumps(asdict(next_version))
        )


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.partition("/")[2].partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


def _is_new_batch(batch_id: int | None, version: Version) -> bool:
    return batch_id is None or batch_id > version.batch_id
