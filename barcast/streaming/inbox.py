"""A staging folder that delivers input to a streaming job in order.

Rows are split into ordered partitions, which are moved to the job's source folder in sequence. The job therefore
always sees a prefix of the ordered input, regardless of file modification times or batch sizes::

    inbox/_load-00000001.json
    inbox/staged/<id>/part=7/
    inbox/delivered/<id>-6/
"""

import json
import logging
from collections import deque
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from threading import Lock
from time import monotonic
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.folders import StorageFolder
from barcast.functions.clock import timestamp_ntz_literal
from barcast.operators.sizing import MEBIBYTE, core_count, get_source_size_bytes
from barcast.sinks.stream_table import StreamTable
from barcast.sources.documents import INDEX_ORDER
from barcast.sources.payloads import FETCH_ORDER
from barcast.sources.wire import ARRIVAL_ORDER

Preprocessor = Callable[[DataFrame], DataFrame]

# Ordering columns for each input table: a timestamp, and an ID as the tiebreaker.
ROW_ORDER = {
    "wire_messages": ARRIVAL_ORDER,
    "vendor_payloads": FETCH_ORDER,
    "shipper_posts": ("received_at", "post_id"),
    "forecast_docs": INDEX_ORDER,
}

# Bytes of stored input per core in one micro-batch. Bounds state growth while processing a backlog.
BATCH_BYTES_PER_CORE = 32 * MEBIBYTE

_LOAD_FILE = "_load-{:08d}.json"
# Estimated row size for sources without size statistics, such as a topic.
_ASSUMED_ROW_BYTES = 256
_UNKNOWN_BYTES = 1 << 55

log = logging.getLogger(__name__)


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * core_count(spark)


@dataclass(frozen=True)
class _StagedBatch:
    """Manifest of a staged batch.

    ``last_row`` is the latest timestamp so far excluding heartbeats; ``reached`` includes them.
    """

    number: int = 0
    source_batch: int = -1
    last_row: datetime = datetime.min
    reached: datetime = datetime.min
    name: str = ""
    parts: list[int] = field(default_factory=list)


class Inbox:
    """Staging area under a job's ``target`` for rows of the input table ``name``.

    A heartbeat is a row with only a timestamp, used to advance the job's watermark. A heartbeat
    ``closing_minutes`` after the last row must be enough to flush all of the job's state. ``prepare`` is applied before
    rows are stored, so a job with several queries doesn't repeat that work in each.
    """

    def __init__(
        self,
        source: DataFrame,
        name: str,
        target: str,
        closing_minutes: int,
        prepare: Preprocessor = unchanged,
    ) -> None:
        self._spark = source.sparkSession
        self._order = ROW_ORDER[name]
        self._schema = source.schema
        self._target = target
        self._closing_minutes = closing_minutes
        self._prepare = prepare
        self._stored_schema = prepare(source).schema
        self._folder = StorageFolder(self._spark, f"{target}/inbox")
        self._folder.make("delivered")
        self._last = self._load(self._folder.last_number(_LOAD_FILE))
        self._waiting = self._undelivered_parts()
        self._turn = Lock()
        self._silent_since = monotonic()

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._stored_schema)
        return reader.parquet(self._folder / "delivered", recursiveFileLookup=True)

    def stage(
        self,
        rows: DataFrame,
        source_batch: int,
        part: Column | None = None,
        is_last: bool = False,
    ) -> None:
        """Stage a source batch as ordered partitions, skipping it if it was already staged before a restart.

        The last batch includes the closing heartbeat. Rows older than previously staged ones are still delivered, but
        a watermark may drop them, so they are also written to the ``overtaken`` table for repairing the job's output.
        """
        if source_batch <= self._last.source_batch:
            return
        time_column = F.col(self._order[0])
        n_rows, min_time, max_time = rows.agg(
            F.count("*"), F.min(time_column), F.max(time_column)
        ).first()
        if not n_rows:
            return
        if min_time < self._last.reached:
            log.warning(
                "rows from %s on came after later ones; see %s/overtaken",
                min_time,
                self._target,
            )
            late_rows_table = StreamTable(
                self._spark, f"{self._target}/overtaken", self._schema
            )
            late_rows_table.append(
                rows.filter(time_column < timestamp_ntz_literal(self._last.reached)),
                source_batch,
            )

        size_bytes = get_source_size_bytes(rows)
        n_parts = (
            size_bytes if size_bytes < _UNKNOWN_BYTES else n_rows * _ASSUMED_ROW_BYTES
        ) // get_max_batch_bytes(self._spark) + 1
        max_time = high_water_mark = max(max_time, self._last.last_row)
        if is_last and self._closing_minutes:
            high_water_mark += timedelta(minutes=self._closing_minutes)
            rows = rows.union(self._heartbeat(high_water_mark))
        n_cores = core_count(self._spark)
        if part is None:
            range_partitioned = rows.repartitionByRange(n_parts * n_cores, *self._order)
            partitioned = range_partitioned.withColumn(
                "part", F.floor(F.spark_partition_id() / n_cores)
            )
        else:
            partitioned = rows.withColumn("part", part).repartition(
                n_parts * n_cores, *self._order
            )
        self._add(
            partitioned,
            source_batch=source_batch,
            last_row=max_time,
            reached=max(high_water_mark, self._last.reached),
        )

    def close(self) -> None:
        """Stage a closing heartbeat to flush the job's state. Rows with later timestamps can still follow."""
        self._let_pass(self._closing_minutes)

    def work_off[Result](self, job: Callable[[DataFrame], Result]) -> Result:
        """Run ``job`` once per pending partition and return its last result. It must drain its input and then stop."""
        # Process any partition delivered before a restart first, so that it remains a separate micro-batch.
        if not self._waiting or self._folder.matches("delivered/*"):
            result = job(self.stream())
        while self._waiting:
            self._deliver_next()
            result = job(self.stream())
        return result

    def pass_on(self, rows: DataFrame, source_batch: int) -> None:
        """Stage rows and deliver them immediately to a running job."""
        with self._turn:
            self.stage(rows, source_batch)
            self._deliver_all()
            self._silent_since = monotonic()

    def note_silence(self) -> None:
        """Advance event time by the whole minutes the source has been idle, minus one to allow for in-flight rows."""
        with self._turn:
            self._let_pass(
                min(
                    int(monotonic() - self._silent_since) // 60 - 1,
                    self._closing_minutes,
                )
            )
            self._deliver_all()

    def _let_pass(self, minutes: int) -> None:
        if (
            self._last.number
            and (time := self._last.last_row + timedelta(minutes=minutes))
            > self._last.reached
        ):
            self._add(self._heartbeat(time).withColumn("part", F.lit(0)), reached=time)

    def _heartbeat(self, time: datetime) -> DataFrame:
        null_columns = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self._schema
        )
        return (
            self._spark.range(1, numPartitions=1)
            .select(*null_columns)
            .withColumn(self._order[0], timestamp_ntz_literal(time))
        )

    def _add(self, partitioned: DataFrame, **progress: object) -> None:
        name = uuid4().hex
        self._prepare(partitioned).write.partitionBy("part").parquet(
            self._folder / f"staged/{name}"
        )
        parts = sorted(
            int(folder.removeprefix("part="))
            for folder in self._folder.names(f"staged/{name}")
        )
        manifest = replace(
            self._last, number=self._last.number + 1, name=name, parts=parts, **progress
        )
        self._folder.create_text(
            _LOAD_FILE.format(manifest.number),
            json.dumps(asdict(manifest), default=datetime.isoformat),
        )
        self._last = manifest
        self._waiting.extend((name, part) for part in parts)

    def _load(self, number: int) -> _StagedBatch:
        if not number:
            return _StagedBatch()
        metadata = json.loads(self._folder.read_text(_LOAD_FILE.format(number)))
        return _StagedBatch(
            **metadata
            | {
                key: datetime.fromisoformat(metadata[key])
                for key in ("last_row", "reached")
            }
        )

    def _undelivered_parts(self) -> deque[tuple[str, int]]:
        pending = deque()
        for manifest in map(self._load, range(self._last.number, 0, -1)):
            for part in reversed(manifest.parts):
                if not self._folder.has(f"staged/{manifest.name}/part={part}"):
                    return pending
                pending.appendleft((manifest.name, part))
        return pending

    def _deliver_next(self) -> None:
        name, part = self._waiting.popleft()
        self._folder.rename(f"staged/{name}/part={part}", f"delivered/{name}-{part}")

    def _deliver_all(self) -> None:
        while self._waiting:
            self._deliver_next()
