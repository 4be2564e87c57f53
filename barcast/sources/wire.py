"""The live topic's message format: one JSON object per bar, with numbers as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import from_epoch_seconds, add_minutes
from barcast.functions.columns import alias_columns
from barcast.functions.values import all_not_null, parse_bar_values
from barcast.market import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    LATENESS_MINUTES,
    PLAIN_FIELDS,
    PRICES,
    RAW_VALUE_COLUMNS,
)
from barcast.operators.latest import keep_latest
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.sources.json_text import (
    unquote_numbers,
    quote_numbers,
    string_fields_ddl,
    with_json,
)

WIRE_BODY_FIELDS = f"`@timestamp`: double, {string_fields_ddl(*PLAIN_FIELDS, 'symbol')}"
ARRIVAL_ORDER = ("arrived_at", "message_id")

# Valid ranges for ``@timestamp``. The default range rejects timestamps sent in milliseconds.
PLAUSIBLE_EPOCH_RANGE = (0, 10**10)
CALENDAR_EPOCH_RANGE = (-(10**12), 10**12)

# Fast path: nearly all messages use the shipper's standard layout and have valid values. Splitting them on
# commas takes half as long as parsing the JSON and validating each field.
_FAST_PATH_PRICES_PATTERN = "".join(
    rf'"{field}":"\d{{1,15}}+\.\d{{1,15}}+",' for field in PLAIN_FIELDS[:-1]
)
_FAST_PATH_BODY_PATTERN = (
    rf'^\{{"@timestamp":[1-9]\d{{9}}\.\d{{1,6}}+,{_FAST_PATH_PRICES_PATTERN}'
    r'"volume":"\d{1,9}+","symbol":"[^",\\\x00-\x1f]*+"\}\z'
)


def extract_wire_fields(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``epoch_seconds`` and the raw value columns from each ``body``, without validation."""
    raw_values = {
        name: F.coalesce(_fast_path_text(field), F.col("_parsed")[field])
        for name, field in zip(RAW_VALUE_COLUMNS, PLAIN_FIELDS)
    }
    return _with_members(_parse_body(messages)).select(
        *messages.columns, "symbol", "epoch_seconds", *alias_columns(raw_values)
    )


def decode_messages(
    messages: DataFrame, epoch_range: tuple[int, int] = PLAUSIBLE_EPOCH_RANGE
) -> DataFrame:
    """Add typed bar columns to every message. Invalid fields are null, and ``is_bar`` flags complete bars.

    Fast-path values are known to be valid, so they are cast last, and only if a query uses them.
    Already decoded messages are returned unchanged.
    """
    if "is_bar" in messages.columns:
        return messages
    epoch_seconds, is_fast_path, (start_epoch, end_epoch) = (
        F.col("epoch_seconds"),
        F.col("_usual"),
        epoch_range,
    )
    validated_columns = {
        "is_object": is_fast_path.eqNullSafe(True) | F.isnotnull("_parsed"),
        "symbol": F.col("symbol"),
        "bar_time": F.when(
            (epoch_seconds >= start_epoch) & (epoch_seconds < end_epoch),
            from_epoch_seconds(epoch_seconds),
        ),
        **parse_bar_values([F.col("_parsed")[field] for field in PLAIN_FIELDS]),
        "_usual": is_fast_path,
    }
    values = {
        name: F.coalesce(
            _fast_path_text(field).cast("double" if name in PRICES else "int"), name
        )
        for name, field in zip(BAR_VALUE_COLUMNS, PLAIN_FIELDS)
    }
    is_bar = all_not_null(*BAR_KEY) & (is_fast_path | all_not_null(*PRICES))
    return _with_members(
        select_with_pushdown_barrier(
            _parse_body(messages), messages.columns, validated_columns
        )
    ).select(
        *messages.columns,
        "is_object",
        *BAR_KEY,
        *alias_columns(values),
        is_bar.alias("is_bar"),
    )


def _parse_body(messages: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``epoch_seconds``. Flag fast-path messages as ``_usual`` and parse the rest into ``_parsed``."""
    body, is_fast_path, parsed = map(F.col, ("body", "_usual", "_parsed"))
    flagged_messages = messages.withColumn(
        "_usual", body.rlike(_FAST_PATH_BODY_PATTERN)
    )
    fast_path_symbol = F.substring_index(F.substring_index(body, '"', -2), '"', 1)
    fast_path_epoch = F.substring_index(F.substring_index(body, ",", 1), ":", -1).cast(
        "double"
    )
    return with_json(
        flagged_messages,
        "_parsed",
        F.when(~is_fast_path, quote_numbers(body, ["symbol"])),
        WIRE_BODY_FIELDS,
    ).withColumns(
        {
            "symbol": F.when(is_fast_path, fast_path_symbol).otherwise(
                unquote_numbers(parsed["symbol"])
            ),
            "epoch_seconds": F.when(is_fast_path, fast_path_epoch).otherwise(
                parsed["@timestamp"]
            ),
        }
    )


def _with_members(parsed_messages: DataFrame) -> DataFrame:
    return parsed_messages.withColumn(
        "_members", F.when(F.col("_usual"), F.split("body", ","))
    )


def _fast_path_text(field: str) -> Column:
    """Extract a raw OHLCV value from the ``_members`` of a fast-path message. Null for other messages."""
    member = F.col("_members")[PLAIN_FIELDS.index(field) + 1]
    return F.substring_index(F.substr(member, F.lit(len(f'"{field}":"') + 1)), '"', 1)


def get_wire_bars(messages: DataFrame) -> DataFrame:
    """Return the messages that have a symbol, a time and four prices, including late arrivals and duplicates."""
    bars = decode_messages(messages).filter("is_bar")
    return bars.select(*ARRIVAL_ORDER, "topic_partition", *BAR_KEY, *BAR_VALUE_COLUMNS)


def get_deduplicated_wire_bars(messages: DataFrame) -> DataFrame:
    """Return the last received prices for each symbol and bar time, applying corrections and removing duplicates."""
    bars = get_wire_bars(messages).select(*BAR_KEY, *ARRIVAL_ORDER, *PRICES)
    return keep_latest(bars, BAR_KEY, ARRIVAL_ORDER, n_messages=F.count("*"))


def is_future_dated() -> Column:
    """Flag bars timestamped after their arrival, which would advance the watermark past bars yet to arrive."""
    return F.col("arrived_at") < F.col("bar_time")


def rejection_reason(lateness_minutes: int = LATENESS_MINUTES) -> Column:
    """Return the reason the live jobs reject a decoded message, or null if it is accepted."""
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("bar_time"), "bad_time")
        .when(~F.col("is_bar"), "bad_price")
        .when(is_future_dated(), "early")
        .when(F.col("arrived_at") >= add_minutes("bar_time", lateness_minutes), "late")
    )


def encode_body(extra_fields_col: str | None = None) -> Column:
    """Serialize ``epoch_seconds``, the raw value columns and ``symbol`` to a JSON message body, omitting nulls.

    ``extra_fields_col`` names a map column whose entries are added to the object.
    """
    timestamp = F.col("epoch_seconds").cast("decimal(18, 6)").alias("@timestamp")
    values = (
        F.col(raw_col).alias(field)
        for raw_col, field in zip(RAW_VALUE_COLUMNS, PLAIN_FIELDS)
    )
    body = F.to_json(F.struct(timestamp, *values, "symbol"))
    if extra_fields_col is None:
        return body
    members = F.concat_ws(
        ",", _strip_braces(body), _strip_braces(F.to_json(extra_fields_col))
    )
    return F.when(
        F.size(extra_fields_col) > 0, F.concat(F.lit("{"), members, F.lit("}"))
    ).otherwise(body)


def _strip_braces(json_object: Column) -> Column:
    """Return the text between a JSON object's outer braces, or null if the object is empty."""
    return F.nullif(json_object.substr(F.lit(2), F.length(json_object) - 2), F.lit(""))
