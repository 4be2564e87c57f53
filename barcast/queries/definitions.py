"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB reference queries."""

from barcast.market import PLAIN_FIELDS, PRICES, RAW_VALUE_COLUMNS, VENDOR_FIELDS


def sql_price(expr: str) -> str:
    number = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({number}) THEN {number} END"


def sql_volume(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INTEGER) END"


def sql_time(expr: str) -> str:
    timestamp = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {expr} AND isfinite({timestamp}) THEN {timestamp} END"


def sql_iso_text(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def sql_finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def sql_forecast(bar_alias: str, model_alias: str) -> str:
    terms = " + ".join(
        f"{model_alias}.coefficients[{i}] * {bar_alias}.{price}"
        for i, price in enumerate(PRICES, start=1)
    )
    return f"({model_alias}.intercept + ({terms}))"


def sql_is_geohash(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9b-hjkmnp-z]{{1,12}}'), false)"


def _sql_bar_values(exprs: list[str] | tuple[str, ...]) -> str:
    prices = (f"{sql_price(expr)} AS {name}" for expr, name in zip(exprs, PRICES))
    return ", ".join([*prices, f"{sql_volume(exprs[-1])} AS volume"])


_HAS_PRICES = " AND ".join(f"{price} IS NOT NULL" for price in PRICES)
_FINITE_PRICES = " AND ".join(f"coalesce(isfinite({price}), false)" for price in PRICES)
_JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"
_VENDOR_TEXTS = ", ".join(
    f"""value ->> '$."{field}"' AS {alias}"""
    for field, alias in zip(VENDOR_FIELDS, RAW_VALUE_COLUMNS)
)

_SHARED_CTES = rf"""
wire_objects AS (SELECT *, {_JSON_OBJECT} AS fields FROM wire_messages),
wire_seconds AS (
    SELECT *, CASE WHEN json_type(fields, '$."@timestamp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN try_cast(fields ->> '$."@timestamp"' AS DECIMAL(30, 6)) END AS seconds
    FROM wire_objects),
decoded_messages AS (
    SELECT message_id, arrived_at, topic_partition, body, fields IS NOT NULL AS is_object,
           fields ->> 'symbol' AS symbol,
           CASE WHEN seconds >= 0 AND seconds < 1e10 THEN make_timestamp((seconds * 1000000)::BIGINT) END AS bar_time,
           {_sql_bar_values([f"(fields ->> '{field}')" for field in PLAIN_FIELDS])},
           symbol IS NOT NULL AND bar_time IS NOT NULL AND {_HAS_PRICES} AS is_bar
    FROM wire_seconds),
wire_bars AS (SELECT * EXCLUDE (body) FROM decoded_messages WHERE is_bar),
timely_bars AS (
    SELECT * FROM wire_bars WHERE arrived_at >= bar_time AND arrived_at < bar_time + INTERVAL 10 MINUTES),
settled_wire_bars AS (
    SELECT * FROM wire_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY arrived_at DESC, message_id DESC) = 1),

payload_objects AS (SELECT *, {_JSON_OBJECT} AS fields FROM vendor_payloads),
payload_series AS (
    SELECT *, CASE WHEN json_type(fields, '$."Time Series (5min)"') = 'OBJECT'
                   THEN fields -> '$."Time Series (5min)"' END AS series
    FROM payload_objects),
payload_members AS (
    SELECT payload_id, symbol, fetched_at, unnest(json_keys(series)) AS key, unnest(series -> '$.*') AS value
    FROM payload_series),
payload_texts AS (
    SELECT payload_id, symbol, fetched_at, {sql_time("key")} AS bar_time, {_VENDOR_TEXTS}
    FROM payload_members WHERE json_type(value) = 'OBJECT'),
payload_entries AS (
    SELECT *, {_sql_bar_values(RAW_VALUE_COLUMNS)}, bar_time IS NOT NULL AND {_HAS_PRICES} AS is_bar FROM payload_texts),
payload_bars AS (SELECT * FROM payload_entries WHERE is_bar),
settled_payload_bars AS (
    SELECT * FROM payload_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, payload_id DESC) = 1),

split_slices AS (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n') AS lines FROM history_slices),
readable_slices AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS header,
           [line FOR line IN lines[2:] IF line <> ''] AS data_lines
    FROM split_slices WHERE list_contains(string_split(lines[1], ','), 'time')),
slice_names AS (
    SELECT 'year' || (i // 12 + 1) || 'month' || (i % 12 + 1) AS slice_name, i AS slice_no FROM range(24) t(i)),
chosen_slices AS (
    SELECT * FROM readable_slices JOIN slice_names USING (slice_name)
    QUALIFY row_number() OVER (PARTITION BY symbol, slice_name ORDER BY fetched_at DESC, slice_id DESC) = 1),
slice_fields AS (
    SELECT * EXCLUDE (data_lines), generate_subscripts(data_lines, 1) AS place,
           string_split(unnest(data_lines), ',') AS fields
    FROM readable_slices),
slice_lines AS (
    SELECT slice_id, symbol, slice_name, fetched_at, place,
           nullif(fields[list_position(header, 'time')], '') AS time_text, {sql_time("time_text")} AS bar_time,
           {_sql_bar_values([f"fields[list_position(header, '{field}')]" for field in PLAIN_FIELDS])},
           bar_time IS NOT NULL AND {_HAS_PRICES} AS is_bar
    FROM slice_fields),

history_rows AS (SELECT *, {sql_time("time_text")} AS bar_time, {_FINITE_PRICES} AS priced FROM history_bars),
stored_bars AS (SELECT * FROM history_rows WHERE bar_time IS NOT NULL AND priced),
settled_stored_bars AS (
    SELECT * FROM stored_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1),
labelled_bars AS (
    SELECT *, lag(close_price) OVER series AS previous_close, lead(close_price) OVER series AS following_close,
           row_number() OVER series AS place
    FROM stored_bars WINDOW series AS (PARTITION BY symbol ORDER BY bar_time, bar_id)),

usable_models AS (
    SELECT * FROM saved_models
    WHERE len(coefficients) = 4 AND len([c FOR c IN coefficients IF isfinite(c)]) = 4 AND isfinite(intercept)),
current_models AS (
    SELECT * FROM usable_models
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC, model_id DESC) = 1),

valid_locations AS (SELECT * FROM symbol_locations WHERE symbol IS NOT NULL AND {sql_is_geohash("geohash")}),

finite_documents AS (
    SELECT * REPLACE ({sql_finite("close_price")} AS close_price, {sql_finite("prediction")} AS prediction,
                      {sql_finite("difference")} AS difference)
    FROM forecast_docs),
located_documents AS (SELECT * FROM finite_documents WHERE {sql_is_geohash("geohash")}),
document_bars AS (
    SELECT *, original_timestamp::DATE AS bar_date FROM finite_documents WHERE original_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, original_timestamp ORDER BY indexed_at DESC, doc_id DESC) = 1),
scored_bars AS (SELECT * FROM document_bars WHERE difference IS NOT NULL),

cell_names AS (
    SELECT DISTINCT left(geohash, unnest(range(1, length(geohash) + 1))) AS geohash
    FROM (SELECT geohash FROM located_documents UNION SELECT geohash FROM valid_locations)),
cell_bits AS (
    SELECT geohash, i % 2 = 0 AS is_lon, pow(0.5, i // 2 + 1) AS share,
           ((instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[i // 5 + 1]) - 1) >> (4 - i % 5)) & 1 AS upper
    FROM (SELECT geohash, unnest(range(5 * length(geohash))) AS i FROM cell_names)),
cells AS (
    SELECT geohash,
           180 * sum(upper * share) FILTER (NOT is_lon) - 90 AS min_lat,
           min_lat + 180 * min(share) FILTER (NOT is_lon) AS max_lat,
           360 * sum(upper * share) FILTER (is_lon) - 180 AS min_lon,
           min_lon + 360 * min(share) FILTER (is_lon) AS max_lon,
           (min_lat + max_lat) / 2 AS lat, (min_lon + max_lon) / 2 AS lon
    FROM cell_bits GROUP BY geohash)
"""


def with_shared_ctes(query: str) -> str:
    """Build a complete DuckDB statement by prepending the shared CTEs to ``query``."""
    return f"WITH {_SHARED_CTES} SELECT * FROM ({query})"
