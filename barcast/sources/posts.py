"""Requests posted to the log shipper: arrays of records that still use the vendor's field names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import epoch_seconds, parse_time
from barcast.market import PLAIN_FIELDS, RAW_VALUE_COLUMNS, VENDOR_FIELDS
from barcast.operators.projection import select_with_pushdown_barrier
from barcast.sources.json_text import (
    STRICT_JSON_OPTIONS,
    unquote_numbers,
    quote_numbers,
    string_fields_ddl,
    with_json,
)

_KNOWN_FIELDS = (*VENDOR_FIELDS, *PLAIN_FIELDS, "symbol", "event_time", "@timestamp")


def parse_post_records(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per record, numbered from 1, with normalized field names.

    Plain field names take precedence over vendor field names. ``epoch_seconds`` is null unless
    ``event_time`` is valid, and ``other_fields`` maps all remaining fields to their JSON values. A body
    that is neither an object nor an array of objects produces one row with a null ``record_no`` and
    the raw body in ``unread_body``.
    """
    records = F.col("records")
    known_fields = F.col("record.known")
    exploded = (
        _with_records(posts)
        .filter(records.isNull() | (F.size(records) > 0))
        .withColumn("unread_body", F.when(records.isNull(), F.col("body")))
        .select(
            "post_id",
            "received_at",
            "unread_body",
            F.posexplode_outer(records).alias("place", "record"),
        )
    )
    return exploded.select(
        "post_id",
        "received_at",
        "unread_body",
        (F.col("place") + 1).alias("record_no"),
        unquote_numbers(known_fields["symbol"]).alias("symbol"),
        unquote_numbers(known_fields["event_time"]).alias("event_time"),
        *(
            unquote_numbers(
                F.coalesce(known_fields[plain_field], known_fields[vendor_field])
            ).alias(raw_col)
            for plain_field, vendor_field, raw_col in zip(
                PLAIN_FIELDS, VENDOR_FIELDS, RAW_VALUE_COLUMNS
            )
        ),
        F.map_filter("record.fields", lambda name, _: ~name.isin(*_KNOWN_FIELDS)).alias(
            "other_fields"
        ),
        epoch_seconds(parse_time(known_fields["event_time"]))
        .cast("double")
        .alias("epoch_seconds"),
    )


def _with_records(posts: DataFrame) -> DataFrame:
    """Add ``records``, each with its ``known`` fields as strings and a map of all ``fields``. Null for invalid bodies."""
    body, array_body, known_fields = map(F.col, ("body", "as_array", "known"))
    is_single_object = body.rlike(r"^[ \t\r\n]*\{")
    normalized_posts = posts.withColumn(
        "as_array",
        F.when(is_single_object, F.concat(F.lit("["), body, F.lit("]"))).otherwise(
            body
        ),
    )
    quoted_posts = normalized_posts.withColumn(
        "quoted", quote_numbers(array_body, _KNOWN_FIELDS)
    )
    parsed_posts = with_json(
        quoted_posts,
        "known",
        F.col("quoted"),
        string_fields_ddl(*_KNOWN_FIELDS),
        listed=True,
    )
    is_valid_body = F.forall(known_fields, lambda record: record.isNotNull()) & (
        ~is_single_object | (F.size(known_fields) == 1)
    )
    # Variants preserve value types but reject nested objects with duplicate keys, so fall back to strings for those.
    all_fields = F.coalesce(
        F.from_json(array_body, "array<map<string, variant>>", STRICT_JSON_OPTIONS),
        F.from_json(array_body, "array<map<string, string>>", STRICT_JSON_OPTIONS).cast(
            "array<map<string, variant>>"
        ),
    )
    records = F.when(
        is_valid_body, F.arrays_zip(known_fields, all_fields.alias("fields"))
    )
    return select_with_pushdown_barrier(
        parsed_posts, posts.columns, {"records": records}
    )


def encode_record() -> Column:
    """Build a record in the feed's request format from the raw value columns, ``symbol`` and ``time_text``."""
    values = (
        F.col(raw_col).alias(field)
        for raw_col, field in zip(RAW_VALUE_COLUMNS, VENDOR_FIELDS)
    )
    return F.struct(*values, "symbol", F.col("time_text").alias("event_time"))
