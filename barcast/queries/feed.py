"""Queries for ingesting vendor payloads and log shipper posts into the topic."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.feed import flatten_payloads, publish_feed, publish_posts
from barcast.plans import feed
from barcast.queries.definitions import sql_time, with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.payloads import parse_payload_entries, parse_entry_times
from barcast.sources.tables import load, read_table, table_path
from barcast.streaming.feed import publish_changes, relay_posts
from barcast.streaming.source import replay, read_input_stream


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payload_entries(load(spark, data_dir, "vendor_payloads"))


def feed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payload entries as wire messages, ordered by time of day."""
    return publish_feed(
        load(spark, data_dir, "vendor_payloads"), create_scratch_folder(spark)
    )


FEED_PUBLISH_JOB_SQL = with_shared_ctes("""
    SELECT (100 * hour(bar_time) + minute(bar_time))::INTEGER AS hhmm,
           row_number() OVER (PARTITION BY hhmm ORDER BY fetched_at, payload_id, bar_time DESC) AS seq_no,
           payload_id, symbol, epoch(bar_time) AS epoch_seconds,
           open_text, high_text, low_text, close_text, volume_text
    FROM payload_entries WHERE bar_time IS NOT NULL
""")


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping payloads, keeping the latest revision of each bar."""
    return flatten_payloads(
        load(spark, data_dir, "vendor_payloads"), create_scratch_folder(spark)
    )


PAYLOAD_FLATTEN_SQL = with_shared_ctes("""
    WITH versions AS (
        SELECT symbol, bar_time, count(*) AS n_payloads,
               count(DISTINCT (open_price, high_price, low_price, close_price, volume)) > 1 AS revised
        FROM payload_bars GROUP BY ALL)
    SELECT symbol, bar_time, payload_id, open_price, high_price, low_price, close_price, volume, n_payloads, revised
    FROM settled_payload_bars JOIN versions USING (symbol, bar_time)
""")


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor response as rejected (no series), malformed, empty, partially valid or OK."""
    return feed.audit_payloads(_load_entries(spark, data_dir))


PAYLOAD_AUDIT_SQL = with_shared_ctes(f"""
    WITH counts AS (
        SELECT payload_id, count(*) AS entries, count(*) FILTER (is_bar) AS bars,
               min(bar_time) FILTER (is_bar) AS first_bar, max(bar_time) FILTER (is_bar) AS last_bar
        FROM payload_entries GROUP BY ALL),
    stated AS (SELECT *, fields ->> '$."Meta Data"."3. Last Refreshed"' AS refreshed FROM payload_series)
    SELECT payload_id, symbol,
           CASE WHEN fields IS NULL THEN 'malformed' WHEN series IS NULL THEN 'no_series'
                WHEN entries IS NULL THEN 'empty' WHEN bars < entries THEN 'partial' ELSE 'ok' END AS status,
           coalesce(entries, 0) AS n_entries, coalesce(bars, 0) AS n_bars, first_bar, last_bar,
           (fields ->> '$."Meta Data"."2. Symbol"') = symbol AS symbol_agrees,
           {sql_time("refreshed")} AS last_refreshed
    FROM stated LEFT JOIN counts USING (payload_id)
""")


def minute_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the bars of all symbols into one ordered list per date and minute."""
    return feed.group_bars_by_minute(_load_entries(spark, data_dir))


MINUTE_TIMELINE_SQL = with_shared_ctes("""
    SELECT minute_start, row_number() OVER (ORDER BY minute_start) AS tick_no,
           (100 * hour(minute_start) + minute(minute_start))::INTEGER AS hhmm, count(*) AS n_bars,
           list(symbol ORDER BY symbol, bar_time) AS symbols, list(close_price ORDER BY symbol, bar_time) AS closes
    FROM (SELECT *, date_trunc('minute', bar_time) AS minute_start FROM settled_payload_bars)
    GROUP BY minute_start
""")


def feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timeline for the log shipper as one JSON array of bars per minute."""
    return publish_posts(
        load(spark, data_dir, "vendor_payloads"), create_scratch_folder(spark)
    )


def tick_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed entries per minute of the day, including minutes with no entries."""
    return feed.count_entries_per_minute(
        parse_entry_times(load(spark, data_dir, "vendor_payloads"))
    )


TICK_GRID_SQL = with_shared_ctes("""
    WITH timed AS (
        SELECT *, 60 * hour(bar_time) + minute(bar_time) AS tick FROM payload_entries WHERE bar_time IS NOT NULL),
    ticks AS (SELECT unnest(range(min(tick), max(tick) + 1)) AS tick FROM timed)
    SELECT (tick // 60 * 100 + tick % 60)::INTEGER AS hhmm, count(bar_time) AS n_entries,
           count(DISTINCT symbol) AS n_symbols, count(DISTINCT bar_time::DATE) AS n_dates,
           (sum(count(bar_time)) OVER (ORDER BY tick))::BIGINT AS entries_so_far
    FROM ticks LEFT JOIN timed USING (tick) GROUP BY tick
""")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor bars against the topic, counting delivered, missing, duplicated and changed bars."""
    return feed.reconcile_feed(
        _load_entries(spark, data_dir), load(spark, data_dir, "wire_messages")
    )


FEED_RECONCILIATION_SQL = with_shared_ctes("""
    WITH copies AS (SELECT symbol, bar_time, count(*) AS n FROM wire_bars GROUP BY ALL)
    SELECT symbol, bar_time::DATE AS bar_date, count(*) AS n_offered, count(n) AS n_delivered,
           count(*) - count(n) AS n_missing, count(*) FILTER (n > 1) AS n_repeated,
           count(*) FILTER (p.open_price <> w.open_price OR p.high_price <> w.high_price
                            OR p.low_price <> w.low_price OR p.close_price <> w.close_price) AS n_changed
    FROM settled_payload_bars p
    LEFT JOIN settled_wire_bars w USING (symbol, bar_time) LEFT JOIN copies USING (symbol, bar_time)
    GROUP BY ALL
""")


def shipper_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream shipper posts and publish their records with renamed fields and parsed timestamps."""
    posts = read_input_stream(
        spark, table_path(data_dir, "shipper_posts"), "shipper_posts", in_any_order=True
    )
    return relay_posts(posts, create_scratch_folder(spark))


SHIPPER_RELAY_JOB_SQL = with_shared_ctes(f"""
    WITH lists AS (
        SELECT post_id, CASE WHEN json_valid(body) THEN
                   CASE json_type(body) WHEN 'OBJECT' THEN [body::JSON] WHEN 'ARRAY' THEN body -> '$[*]' END
               END AS records
        FROM shipper_posts),
    records AS (
        SELECT post_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS r
        FROM lists WHERE len([r FOR r IN records IF json_type(r) = 'OBJECT']) = len(records))
    SELECT post_id, record_no, r ->> 'symbol' AS symbol, epoch({sql_time("(r ->> 'event_time')")}) AS epoch_seconds,
           coalesce(r ->> 'open', r ->> '$."1. open"') AS open_text,
           coalesce(r ->> 'high', r ->> '$."2. high"') AS high_text,
           coalesce(r ->> 'low', r ->> '$."3. low"') AS low_text,
           coalesce(r ->> 'close', r ->> '$."4. close"') AS close_text,
           coalesce(r ->> 'volume', r ->> '$."5. volume"') AS volume_text
    FROM records
""")


def stream_payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream overlapping vendor payloads in fetch order, emitting only new and revised bars."""
    output_dir = create_scratch_folder(spark)
    payloads = read_table(
        spark, table_path(data_dir, "vendor_payloads"), "vendor_payloads"
    )
    return replay(
        payloads,
        "vendor_payloads",
        output_dir,
        lambda stream: publish_changes(stream, output_dir),
    )


STREAM_PAYLOAD_CHANGES_SQL = with_shared_ctes("""
    WITH compared AS (
        SELECT *, [open_price, high_price, low_price, close_price, volume] AS latest,
               lag(latest) OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at, payload_id) AS earlier
        FROM payload_bars)
    SELECT payload_id, bar_time, symbol, if(earlier IS NULL, 'new', 'revised') AS change_kind,
           open_price, high_price, low_price, close_price, volume
    FROM compared WHERE latest IS DISTINCT FROM earlier
""")
