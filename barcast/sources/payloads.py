"""Quote vendor responses, each containing metadata and a map from timestamp string to bar fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import to_exchange_time, parse_time
from barcast.functions.paths import extract_from_file_path
from barcast.functions.values import all_not_null, parse_bar_values
from barcast.market import (
    BAR_KEY,
    BAR_MINUTES,
    BAR_VALUE_COLUMNS,
    PRICES,
    RAW_VALUE_COLUMNS,
    VENDOR_FIELDS,
)
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.sources.json_text import (
    STRICT_JSON_OPTIONS,
    unquote_numbers,
    quote_numbers,
    string_fields_ddl,
    with_json,
)

FETCH_ORDER = ("fetched_at", "payload_id")

_META_TYPE = f"struct<{string_fields_ddl('2. Symbol', '3. Last Refreshed')}>"
_ENTRY_TYPE = f"struct<{string_fields_ddl(*VENDOR_FIELDS)}>"


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<path>/<SYMBOL>.json`` responses as payloads, using the file modification time as ``fetched_at``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "payload_id"
        ),
        extract_from_file_path(r"([^/]*)\.json$").alias("symbol"),
        to_exchange_time("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_payload_entries(
    payloads: DataFrame, bar_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Return one row per entry (an object-valued series member) with its raw strings, typed values and ``is_bar``.

    Each row also has its payload's ``symbol_agrees`` and ``last_refreshed``. Rows with a null ``time_text`` are
    placeholders that keep payloads without entries in the result. If the series is missing entirely,
    ``defect`` is "malformed" or "no_series" and ``unread_body`` holds the raw body.
    """
    raw_entries = _extract_raw_entries(payloads, bar_minutes)
    typed_columns = {
        "bar_time": parse_time("time_text"),
        **parse_bar_values(RAW_VALUE_COLUMNS),
    }
    return select_with_pushdown_barrier(
        raw_entries, raw_entries.columns, typed_columns
    ).withColumn("is_bar", all_not_null("bar_time", *PRICES))


def parse_entry_times(payloads: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Like :func:`parse_payload_entries`, but parse only ``bar_time``, for jobs that accept unvalidated values."""
    raw_entries = _extract_raw_entries(payloads, bar_minutes)
    return select_with_pushdown_barrier(
        raw_entries, raw_entries.columns, {"bar_time": parse_time("time_text")}
    )


def _extract_raw_entries(payloads: DataFrame, bar_minutes: int) -> DataFrame:
    series_key = f"Time Series ({bar_minutes}min)"
    schema = f"`Meta Data`: {_META_TYPE}, `{series_key}`: map<string, {_ENTRY_TYPE}>"
    payload = F.col("payload")
    members = F.col("members")
    metadata = payload["Meta Data"]
    fallback_members = _parse_mixed_type_members(F.col("quoted"), series_key)
    quoted_payloads = payloads.withColumn(
        "quoted", quote_numbers(F.col("body"), VENDOR_FIELDS)
    )
    parsed_payloads = (
        with_json(quoted_payloads, "payload", F.col("quoted"), schema)
        .withColumn(
            "members",
            F.coalesce(
                F.map_entries(payload[series_key]),
                F.when(payload.isNotNull(), fallback_members),
            ),
        )
        .select(
            *FETCH_ORDER,
            "symbol",
            (metadata["2. Symbol"] == F.col("symbol")).alias("symbol_agrees"),
            parse_time(metadata["3. Last Refreshed"]).alias("last_refreshed"),
            F.when(payload.isNull(), "malformed")
            .when(members.isNull(), "no_series")
            .alias("defect"),
            F.when(members.isNull(), F.col("body")).alias("unread_body"),
            members,
        )
    )
    payload_columns = parsed_payloads.columns[:-1]
    entry = F.col("value")
    return parsed_payloads.select(
        *payload_columns, F.inline_outer(_deduplicate_keys(members))
    ).select(
        *payload_columns,
        F.when(entry.isNotNull(), F.col("key")).alias("time_text"),
        *(
            unquote_numbers(entry[field]).alias(raw_col)
            for field, raw_col in zip(VENDOR_FIELDS, RAW_VALUE_COLUMNS)
        ),
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep the first map entry for each key, since Spark's JSON parser preserves duplicate keys."""
    keys = members["key"]
    distinct_keys = F.array_distinct(keys)
    first_per_key = F.transform(
        distinct_keys, lambda key: members[F.array_position(keys, key) - 1]
    )
    return F.when(F.size(distinct_keys) == F.size(members), members).otherwise(
        first_per_key
    )


def _parse_mixed_type_members(body: Column, series_key: str) -> Column:
    """Parse series members individually when some are not objects, which makes Spark's typed map parsing fail.

    When read as text, an object is indistinguishable from a string containing a serialized object. A second
    parse, with the opening brace of each such string masked, tells them apart.
    """

    def parse_raw_members(text: Column) -> Column:
        return F.map_entries(
            F.from_json(
                text,
                f"struct<`{series_key}`: map<string, string>>",
                STRICT_JSON_OPTIONS,
            )[series_key]
        )

    def parse_member(member: Column, masked_member: Column) -> Column:
        entry = F.when(
            masked_member["value"].startswith("{"),
            F.from_json(member["value"], _ENTRY_TYPE, STRICT_JSON_OPTIONS),
        )
        return F.struct(member["key"].alias("key"), entry.alias("value"))

    masked_body = F.regexp_replace(body, r'"(?:\{|\\u007[bB])', '" ')
    return F.zip_with(
        parse_raw_members(body), parse_raw_members(masked_body), parse_member
    )


def filter_payload_bars(entries: DataFrame) -> DataFrame:
    """Return entries with a symbol, a valid time and four valid prices. Overlapping payloads produce duplicates."""
    return entries.filter("is_bar AND symbol IS NOT NULL").select(
        *BAR_KEY, *FETCH_ORDER, *BAR_VALUE_COLUMNS
    )


def validate_payload_bars(payloads: DataFrame) -> DataFrame:
    """Validate entries, keeping only the columns :func:`filter_payload_bars` and :func:`get_payload_rejects` need.

    Intended for jobs that cache the result and write both outputs.
    """
    reason = _time_rejection_reason().when(~F.col("is_bar"), "bad_price")
    return _with_rejection_reason(
        parse_payload_entries(payloads), reason, *BAR_VALUE_COLUMNS, "is_bar"
    )


def validate_payload_times(payloads: DataFrame) -> DataFrame:
    """Like :func:`validate_payload_bars`, but validate only entry times and leave the values as raw strings."""
    return _with_rejection_reason(
        parse_entry_times(payloads), _time_rejection_reason(), *RAW_VALUE_COLUMNS
    )


def get_payload_rejects(validated_entries: DataFrame) -> DataFrame:
    """Return invalid entries and payloads without a series, each with its rejection reason and content."""
    return validated_entries.filter("reason IS NOT NULL").select(
        "payload_id", "symbol", "reason", "content"
    )


def _time_rejection_reason() -> Column:
    return F.when(F.isnull("time_text"), F.col("defect")).when(
        F.isnull("bar_time"), "bad_time"
    )


def _with_rejection_reason(
    entries: DataFrame, reason: Column, *value_columns: str
) -> DataFrame:
    content = F.when(F.isnull("time_text"), F.col("unread_body"))
    content = content.when(
        F.isnotnull("reason"), F.to_json(F.struct("time_text", *RAW_VALUE_COLUMNS))
    )
    validated_entries = entries.withColumn("reason", reason).withColumn(
        "content", content
    )
    return validated_entries.select(
        *BAR_KEY, *FETCH_ORDER, *value_columns, "reason", "content"
    )
