"""Finalize bars in the micro-batch they arrive in, so that only pending bars are stored as state.

Spark advances the watermark after each micro-batch, so a streaming aggregation writes every bar of a backlog to its
state store, only to evict nearly all of them. This module advances the watermark first, using the same rule.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.clock import add_minutes, timestamp_ntz_literal
from barcast.market import BAR_KEY, PRICES, Timing
from barcast.scratch import cached
from barcast.sinks.table import Table
from barcast.sources.wire import ARRIVAL_ORDER
from barcast.streaming.event_time import (
    aggregate_finalized_versions,
    is_heartbeat,
    get_on_time_messages,
)
from barcast.streaming.runner import for_each_batch

log = logging.getLogger(__name__)


def for_each_finalized_batch(
    messages: DataFrame,
    target: str,
    timing: Timing,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch's finalized versions, if there are any.

    The callback receives the cached output of :func:`aggregate_finalized_versions`. Messages the watermark has not yet
    passed are buffered in the ``open_bars`` table. It always includes the latest message, so the watermark can be
    recovered from it. ``process_batch`` must be idempotent, skipping micro-batches it has already processed.
    """
    on_time = get_on_time_messages(messages, timing).select(
        *ARRIVAL_ORDER, *BAR_KEY, *PRICES, "is_object", "is_bar"
    )
    state_table = Table(messages.sparkSession, f"{target}/open_bars").create(
        on_time.schema
    )
    bar_time = F.col("bar_time")
    event_time = F.coalesce("bar_time", "arrived_at")

    def finalize_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state_table.last_batch_id():
            return
        pending = state_table.read()
        previous_watermark = _compute_watermark(
            pending.agg(F.max(event_time)).first()[0], timing
        )
        is_late = bar_time <= timestamp_ntz_literal(previous_watermark)
        max_event_time, n_late = batch.agg(
            F.max(event_time), F.count_if(is_late & ~is_heartbeat())
        ).first()
        if n_late:
            log.warning(
                "%s dropped %d bars in batch %d that came out of arrival order",
                target,
                n_late,
                batch_id,
            )
        watermark = timestamp_ntz_literal(
            max(previous_watermark, _compute_watermark(max_event_time, timing))
        )

        combined = batch.unionByName(pending)
        with cached(
            aggregate_finalized_versions(combined, timing).filter(
                ~is_late & (bar_time <= watermark)
            )
        ) as finalized:
            if finalized.count():
                process_batch(finalized, batch_id)
        state_table.publish(
            combined.filter(add_minutes(event_time, timing.bar_minutes) > watermark),
            batch_id,
        ).remove_superseded()

    return for_each_batch(on_time, finalize_batch)


def _compute_watermark(max_event_time: datetime | None, timing: Timing) -> datetime:
    """Return the maximum event time minus the allowed lateness, truncated to milliseconds like Spark's watermark."""
    if max_event_time is None:
        return datetime.min
    return max_event_time - timedelta(
        minutes=timing.lateness_minutes, microseconds=max_event_time.microsecond % 1000
    )
