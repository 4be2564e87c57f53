"""Event-time processing for the topic's bars.

A bar is *on time* if it arrived at or after its bar time, with a delay below the allowed lateness. Only
on-time bars reach stateful operators. As long as messages are read in arrival order, a watermark with that same
delay never drops one, so results don't depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.clock import from_instant, add_minutes, to_instant
from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS, PRICES, DEFAULT_TIMING, Timing
from barcast.operators.repeats import skew_join
from barcast.sinks.stream_table import StreamTable
from barcast.sources.wire import ARRIVAL_ORDER, decode_messages, rejection_reason

QUARANTINE_SCHEMA = (
    "message_id bigint, reason string, arrived_at timestamp_ntz, body string"
)


def is_heartbeat() -> Column:
    """Return whether a message is a heartbeat, which carries only an arrival time to advance the watermark."""
    return F.isnull("message_id")


def decoded_once(messages: DataFrame, timing: Timing = DEFAULT_TIMING) -> DataFrame:
    """Decode messages once for all of a job's queries, keeping the raw body only for those to be quarantined."""
    is_rejected = rejection_reason(timing.lateness_minutes).isNotNull()
    return decode_messages(messages).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )


def get_on_time_messages(messages: DataFrame, timing: Timing) -> DataFrame:
    """Return the decoded messages that advance the watermark: on-time bars and heartbeats."""
    return decode_messages(messages).filter(
        is_heartbeat() | rejection_reason(timing.lateness_minutes).isNull()
    )


def get_on_time_bars(
    messages: DataFrame, timing: Timing, leads: Sequence[int] = (0,)
) -> DataFrame:
    """Return one row per on-time bar and ``lead``, with a watermarked ``event_time`` shifted by ``lead`` minutes.

    A lead of one interval aligns a bar with the target time of its forecast. Heartbeats advance the
    watermark and are then dropped.
    """
    watermarked = (
        get_on_time_messages(messages, timing)
        .withColumn("lead", F.explode(F.lit(list(leads))))
        .select(
            *ARRIVAL_ORDER,
            *BAR_VALUE_COLUMNS,
            "lead",
            F.coalesce("symbol", F.lit("")).alias("symbol"),
            to_instant(add_minutes(F.coalesce("bar_time", "arrived_at"), "lead")).alias(
                "event_time"
            ),
        )
        .withWatermark("event_time", f"{timing.lateness_minutes + max(leads)} minutes")
    )
    # Event times are never negative. Referencing the column prevents predicate pushdown below
    # the watermark, which would drop heartbeats before they advance it.
    return watermarked.filter(~is_heartbeat() | (F.unix_micros("event_time") < 0))


def aggregate_finalized_versions(
    messages: DataFrame, timing: Timing, own_prices: Sequence[str] = PRICES
) -> DataFrame:
    """Return the distinct prices of the current and previous bars for each ``bar_time`` the watermark has passed.

    Current bars have ``lead`` 0. Duplicates are pre-aggregated into ``n_copies`` before the shuffle and each version
    has its own state key, so resent or corrected bars cause no skew. Batch input has no watermark to wait for, so
    each version is counted once and then exploded to both leads.

    ``own_prices`` lists the price columns the caller needs at ``lead`` 0. For streaming input the others are set to
    null there, which keeps them out of the shuffle and the state store.
    """
    leads = [0, timing.bar_minutes]
    n_copies = F.count("*").alias("n_copies")
    if messages.isStreaming:
        masked_prices = {
            price: F.when(F.col("lead") > 0, F.col(price))
            for price in PRICES
            if price not in own_prices
        }
        bars = get_on_time_bars(messages, timing, leads).withColumns(masked_prices)
        versions = bars.groupBy("symbol", "event_time", "lead", *PRICES).agg(n_copies)
        bar_time = from_instant("event_time")
    else:
        bars = get_on_time_messages(messages, timing).filter(~is_heartbeat())
        versions = (
            bars.groupBy(*BAR_KEY, *PRICES)
            .agg(n_copies)
            .withColumn("lead", F.explode(F.lit(leads)))
        )
        bar_time = add_minutes("bar_time", "lead")
    return versions.select(
        "symbol", bar_time.alias("bar_time"), "lead", *PRICES, "n_copies"
    )


def pair_versions(finalized: DataFrame, may_be_skewed: bool = True) -> DataFrame:
    """Join each close in a micro-batch of :func:`aggregate_finalized_versions` to every bar one interval earlier.

    The earlier prices are in the ``earlier`` struct, which is null after a gap. ``n_copies`` is the number of
    message pairs a row represents. Set ``may_be_skewed`` to false to skip hot key detection for a batch without skew.
    """
    closes = finalized.filter("lead = 0").select(*BAR_KEY, "close_price", "n_copies")
    earlier = finalized.filter("lead > 0").select(
        *BAR_KEY,
        F.struct(*PRICES).alias("earlier"),
        F.col("n_copies").alias("n_earlier"),
    )
    n_pairs = F.col("n_copies") * F.coalesce("n_earlier", F.lit(1))
    pairs = (
        skew_join(closes, earlier, BAR_KEY)
        if may_be_skewed
        else closes.join(earlier, list(BAR_KEY), "left")
    )
    return pairs.select(*BAR_KEY, "close_price", "earlier", n_pairs.alias("n_copies"))


def pair_by_self_join(messages: DataFrame, timing: Timing, salts: int) -> DataFrame:
    """Return the same pairs as :func:`pair_versions`, one row per pair, using a salted stream-stream self-join.

    A bar is emitted as soon as it matches. An unmatched bar is emitted with a null ``earlier`` once the watermark
    passes its time, which also evicts the state on both sides. Duplicate closes are distributed over
    ``salts`` buckets, and the earlier prices are replicated to every bucket.
    """
    join_keys = ["symbol", "event_time"]
    salt = F.pmod(F.hash("message_id"), F.lit(salts)).alias("salt")
    closes = get_on_time_bars(messages, timing).select(*join_keys, salt, "close_price")
    earlier = get_on_time_bars(messages, timing, [timing.bar_minutes]).select(
        *join_keys,
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
        F.struct(*PRICES).alias("earlier"),
    )
    return closes.join(earlier, [*join_keys, "salt"], "left").select(
        "symbol", from_instant("event_time").alias("bar_time"), "close_price", "earlier"
    )


def quarantine_writer(
    messages: DataFrame, target: str, timing: Timing
) -> DataStreamWriter:
    """Return a writer that appends messages without an on-time bar to ``quarantine``, with the rejection reason."""
    rejected = (
        decode_messages(messages.filter(~is_heartbeat()))
        .select(
            "message_id",
            rejection_reason(timing.lateness_minutes).alias("reason"),
            "arrived_at",
            "body",
        )
        .filter("reason IS NOT NULL")
    )
    return StreamTable(
        messages.sparkSession, f"{target}/quarantine", QUARANTINE_SCHEMA
    ).writer(rejected)
