"""A merge-on-read table with one row per key, updated incrementally by a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.sinks.table import Table

MOST_LAYERS = 16


class KeyedTable(Table):
    """A table that appends a delta layer per micro-batch. ``resolve`` merges any set of layers to one row per key.

    At ``MOST_LAYERS`` layers, the newest are compacted into one. An older layer is included only if it is at
    most twice their combined size, so each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self._resolve = resolve
        self.create(schema)

    def current(self) -> DataFrame:
        return self._resolved(self.read())

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's changes, unless the batch was already committed before a restart."""
        version = self.append(changes, batch_id).version()
        if len(version.folders) < MOST_LAYERS:
            return
        layer_sizes = [self.folder.size_of(layer) for layer in version.folders]
        n_retained = len(layer_sizes) // 2
        while n_retained and layer_sizes[n_retained - 1] <= 2 * sum(
            layer_sizes[n_retained:]
        ):
            n_retained -= 1
        compacted = self._write(
            self._resolved(self._read_folders(version, version.folders[n_retained:])),
            version,
        )
        self._commit(version, version.folders[:n_retained] + compacted, None)
        self.remove_superseded()

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._resolve(df).select(df.columns)
