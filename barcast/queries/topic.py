"""Queries on topic messages: decoding, quarantine and traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.feed import quarantine_messages
from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.plans import topic
from barcast.queries.definitions import with_shared_ctes
from barcast.scratch import create_scratch_folder
from barcast.sources.tables import load, load_all
from barcast.sources.wire import decode_messages


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed bar, with nulls for fields that cannot be parsed."""
    decoded = decode_messages(load(spark, data_dir, "wire_messages"))
    return decoded.select("message_id", *BAR_KEY, *BAR_VALUE_COLUMNS, "is_bar")


WIRE_DECODE_SQL = with_shared_ctes("""
    SELECT message_id, symbol, bar_time, open_price, high_price, low_price, close_price, volume, is_bar
    FROM decoded_messages
""")


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that produce no live document, with their rejection reason."""
    inputs = load_all(
        spark, data_dir, "wire_messages", "saved_models", "symbol_locations"
    )
    return quarantine_messages(*inputs, create_scratch_folder(spark))


WIRE_QUARANTINE_SQL = with_shared_ctes("""
    WITH judged AS (
        SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                       WHEN symbol IS NULL THEN 'no_symbol'
                       WHEN bar_time IS NULL THEN 'bad_time'
                       WHEN NOT is_bar THEN 'bad_price'
                       WHEN arrived_at < bar_time THEN 'early'
                       WHEN arrived_at >= bar_time + INTERVAL 10 MINUTES THEN 'late'
                       WHEN symbol NOT IN (SELECT symbol FROM usable_models) THEN 'no_model'
                       WHEN symbol NOT IN (SELECT symbol FROM valid_locations) THEN 'no_location' END AS reason
        FROM decoded_messages)
    SELECT message_id, reason, arrived_at, body FROM judged WHERE reason IS NOT NULL
""")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol has live bars, history, a model and locations."""
    tables = ("wire_messages", "history_bars", "saved_models", "symbol_locations")
    return topic.check_symbol_readiness(*load_all(spark, data_dir, *tables))


SYMBOL_COVERAGE_SQL = with_shared_ctes("""
    SELECT symbol, coalesce(w.n, 0) AS n_wire_bars, coalesce(h.n, 0) AS n_history_bars,
           coalesce(m.n, 0) AS n_models, coalesce(l.n, 0) AS n_locations,
           CASE WHEN n_wire_bars = 0 THEN 'silent' WHEN n_models = 0 AND n_history_bars < 2 THEN 'needs_history'
                WHEN n_models = 0 THEN 'needs_model' WHEN n_locations = 0 THEN 'needs_location'
                ELSE 'served' END AS status
    FROM (SELECT symbol, count(*) AS n FROM wire_bars GROUP BY ALL) w
    FULL JOIN (SELECT symbol, count(*) AS n FROM stored_bars GROUP BY ALL) h USING (symbol)
    FULL JOIN (SELECT symbol, count(*) AS n FROM usable_models GROUP BY ALL) m USING (symbol)
    FULL JOIN (SELECT symbol, count(*) AS n FROM valid_locations GROUP BY ALL) l USING (symbol)
""")


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bar arrival delays per hour and topic partition."""
    return topic.summarize_arrival_delays(load(spark, data_dir, "wire_messages"))


def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per day that the live job would retain and predict under each of seven lateness limits."""
    return topic.evaluate_lateness_limits(
        *load_all(spark, data_dir, "wire_messages", "saved_models")
    )


LATENESS_LIMIT_TRADEOFF_SQL = with_shared_ctes("""
    WITH judged AS (
        SELECT symbol, bar_time, limit_minutes, bool_or(arrived_at < bar_time + to_minutes(limit_minutes)) AS kept
        FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60, 240]) AS limit_minutes FROM wire_bars)
        SEMI JOIN current_models USING (symbol) WHERE arrived_at >= bar_time GROUP BY ALL)
    SELECT b.bar_time::DATE AS bar_date, b.limit_minutes, count(*) AS n_bars, count(*) FILTER (b.kept) AS n_kept,
           count(a.kept) AS n_predictable, count(*) FILTER (a.kept AND b.kept) AS n_predicted
    FROM judged b LEFT JOIN judged a
        ON a.symbol = b.symbol AND a.limit_minutes = b.limit_minutes AND a.bar_time = b.bar_time - INTERVAL 5 MINUTES
    GROUP BY ALL
""")


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active symbols and distinct bars per hour and per day."""
    return topic.estimate_distinct_bars(load(spark, data_dir, "wire_messages"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for at least 1% of a day's bars."""
    return topic.find_heavy_hitters(load(spark, data_dir, "wire_messages"))


APPROX_HEAVY_SYMBOLS_SQL = with_shared_ctes("""
    SELECT arrival_date, symbol, (sum(count(*)) OVER (PARTITION BY arrival_date))::BIGINT AS n_total,
           count(*) AS n_estimated
    FROM (SELECT arrived_at::DATE AS arrival_date, symbol FROM wire_bars)
    GROUP BY arrival_date, symbol QUALIFY 100 * n_estimated >= n_total
""")
