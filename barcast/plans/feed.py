"""Build a timeline of bars from vendor payloads, and audit what the vendor and the topic delivered.

``entries`` arguments are the result of :func:`barcast.sources.payloads.parse_payload_entries`. Functions that
don't read prices also accept the result of ``parse_entry_times``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import (
    epoch_days,
    epoch_seconds,
    floor_time,
    hhmm,
    add_minutes,
    time_bucket_index,
)
from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS, PRICES, RAW_VALUE_COLUMNS
from barcast.operators.buckets import fill_gaps
from barcast.operators.latest import keep_latest
from barcast.operators.ordered import (
    RowNumber,
    Previous,
    Series,
    SumBefore,
    with_window_measures,
)
from barcast.scratch import materialize, materialize_if_large
from barcast.sources.payloads import FETCH_ORDER, filter_payload_bars
from barcast.sources.posts import encode_record
from barcast.sources.wire import get_deduplicated_wire_bars


def get_latest_revisions(entries: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per symbol and time, flagged as ``revised`` if payloads disagree."""
    values = F.struct(*BAR_VALUE_COLUMNS)
    latest = keep_latest(
        filter_payload_bars(entries),
        BAR_KEY,
        FETCH_ORDER,
        n_payloads=F.count("*"),
        revised=F.min(values) != F.max(values),
    )
    return latest.select(
        *BAR_KEY, "payload_id", *BAR_VALUE_COLUMNS, "n_payloads", "revised"
    )


def audit_payloads(entries: DataFrame) -> DataFrame:
    """Report each payload's status, its valid bar count, and whether its metadata matches the request."""
    metadata_columns = ("symbol_agrees", "last_refreshed")
    bar_time = F.when(F.col("is_bar"), F.col("bar_time"))
    payload_stats = entries.groupBy(
        "payload_id", "symbol", "defect", *metadata_columns
    ).agg(
        F.count("time_text").alias("n_entries"),
        F.count(bar_time).alias("n_bars"),
        F.min(bar_time).alias("first_bar"),
        F.max(bar_time).alias("last_bar"),
    )
    n_entries = F.col("n_entries")
    n_bars = F.col("n_bars")
    status = F.coalesce(
        "defect",
        F.when(n_entries == 0, "empty")
        .when(n_bars < n_entries, "partial")
        .otherwise("ok"),
    )
    return payload_stats.select(
        "payload_id",
        "symbol",
        status.alias("status"),
        n_entries,
        n_bars,
        "first_bar",
        "last_bar",
        *metadata_columns,
    )


def sequence_entries(entries: DataFrame) -> DataFrame:
    """Assign a publishing order to entries with a valid time: time of day (``hhmm``), then ``seq_no``.

    The date is ignored, so one 24-hour cycle publishes all days. Values remain unvalidated strings.
    """
    timed_entries = entries.filter("bar_time IS NOT NULL").select(
        hhmm("bar_time").alias("hhmm"),
        *FETCH_ORDER,
        (-epoch_seconds("bar_time")).alias("newest_first"),
        "symbol",
        *RAW_VALUE_COLUMNS,
    )
    series_spec = Series(["hhmm"], [*FETCH_ORDER, "newest_first"])
    numbered = with_window_measures(
        timed_entries,
        series_spec,
        {"seq_no": RowNumber()},
        block=time_bucket_index("fetched_at", 60),
    )
    seconds = (-F.col("newest_first")).cast("double").alias("epoch_seconds")
    return numbered.select(
        "hhmm", "seq_no", "payload_id", "symbol", seconds, *RAW_VALUE_COLUMNS
    )


def group_bars_by_minute(entries: DataFrame) -> DataFrame:
    """Collect the symbols and closes to replay in each minute that has bars, numbering minutes chronologically.

    Arrays are built after deduplication, so a symbol adds at most 60 elements to each. The minutes are
    numbered separately to avoid shuffling the arrays again.
    """
    minute_start = floor_time("bar_time", 1).alias("minute_start")
    bars = materialize(
        get_latest_revisions(entries).select(minute_start, *BAR_KEY, "close_price")
    )
    minutes = bars.select("minute_start").distinct()
    series_spec = Series([], ["minute_start"])
    numbered_minutes = with_window_measures(
        minutes,
        series_spec,
        {"tick_no": RowNumber()},
        epoch_days("minute_start"),
        bounded=True,
    )
    sorted_bars = F.sort_array(F.collect_list(F.struct(*BAR_KEY, "close_price")))
    bars_by_minute = bars.groupBy("minute_start").agg(sorted_bars.alias("bars"))
    return bars_by_minute.join(numbered_minutes, "minute_start").select(
        "minute_start",
        "tick_no",
        hhmm("minute_start").alias("hhmm"),
        F.size("bars").cast("bigint").alias("n_bars"),
        F.col("bars.symbol").alias("symbols"),
        F.col("bars.close_price").alias("closes"),
    )


def build_minute_posts(entries: DataFrame, records_per_post: int = 500) -> DataFrame:
    """Build log shipper requests, each a JSON array of one minute's records, due at the end of that minute.

    Each bar is sent once, using the raw vendor strings of its latest revision. A minute's records are sorted
    by symbol and time, then split into batches of at most ``records_per_post``.
    """
    raw_bars = entries.filter("is_bar").select(
        *BAR_KEY, *FETCH_ORDER, "time_text", *RAW_VALUE_COLUMNS
    )
    latest = keep_latest(raw_bars, BAR_KEY, FETCH_ORDER).withColumn(
        "minute_start", floor_time("bar_time", 1)
    )
    numbered = with_window_measures(
        materialize_if_large(latest),
        Series(["minute_start"], BAR_KEY),
        {"place": RowNumber()},
    )
    post_no = F.ceil(F.col("place") / records_per_post).cast("int")
    return (
        numbered.groupBy("minute_start", post_no.alias("post_no"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", encode_record().alias("record")))
            ).alias("records")
        )
        .select(
            F.xxhash64("minute_start", "post_no").alias("post_id"),
            add_minutes("minute_start", 1).alias("received_at"),
            "post_no",
            F.size("records").alias("n_records"),
            F.to_json("records.record").alias("body"),
        )
    )


def count_entries_per_minute(entries: DataFrame) -> DataFrame:
    """Count entries per minute of the day, zero-filling gaps between the first and last non-empty minutes."""
    minute_of_day = F.col("slot")
    minute_counts = (
        entries.filter("bar_time IS NOT NULL")
        .groupBy((60 * F.hour("bar_time") + F.minute("bar_time")).alias("slot"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_distinct(F.to_date("bar_time")).alias("n_dates"),
        )
    )
    # The unpartitioned window has at most 1440 rows, one per minute of the day.
    running_counts = with_window_measures(
        fill_gaps(minute_counts, []).fillna(0),
        Series([], ["slot"]),
        {"before": SumBefore("n_entries")},
        bounded=True,
    )
    return running_counts.select(
        (100 * F.floor(minute_of_day / 60) + minute_of_day % 60)
        .cast("int")
        .alias("hhmm"),
        "n_entries",
        "n_symbols",
        "n_dates",
        (F.col("before") + F.col("n_entries")).alias("entries_so_far"),
    )


def reconcile_feed(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Count vendor bars that are delivered, missing, duplicated or changed on the topic, per symbol and day."""
    prices = F.struct(*PRICES)
    vendor_bars = get_latest_revisions(entries).select(
        *BAR_KEY, prices.alias("offered")
    )
    topic_bars = get_deduplicated_wire_bars(messages).select(
        *BAR_KEY, "n_messages", prices.alias("delivered")
    )
    return (
        vendor_bars.join(topic_bars, list(BAR_KEY), "left")
        .groupBy("symbol", F.to_date("bar_time").alias("bar_date"))
        .agg(
            F.count("*").alias("n_offered"),
            F.count("n_messages").alias("n_delivered"),
            F.count_if(F.isnull("n_messages")).alias("n_missing"),
            F.count_if(F.col("n_messages") > 1).alias("n_repeated"),
            F.count_if(F.col("offered") != F.col("delivered")).alias("n_changed"),
        )
    )


def detect_bar_changes(bars: DataFrame, known: DataFrame) -> DataFrame:
    """Return the payload bars that are new or differ from their previous version.

    ``known`` holds versions from earlier fetches, with the same columns as ``bars``.
    """
    current_values = F.col("now")
    previous_values = F.col("before")
    last_known = keep_latest(
        known.select(bars.columns), BAR_KEY, FETCH_ORDER
    ).withColumn("fresh", F.lit(False))
    versions = (
        bars.withColumn("fresh", F.lit(True))
        .unionByName(last_known)
        .withColumn("now", F.struct(*BAR_VALUE_COLUMNS))
    )
    return (
        with_window_measures(
            versions, Series(BAR_KEY, FETCH_ORDER), {"before": Previous("now")}
        )
        .filter(F.col("fresh") & ~previous_values.eqNullSafe(current_values))
        .select(
            *bars.columns,
            F.when(previous_values.isNull(), "new")
            .otherwise("revised")
            .alias("change_kind"),
        )
    )
