"""Schemas of the input tables and of the stored forecast documents."""

WIRE_MESSAGES = "message_id bigint, message_key string, topic_partition int, arrived_at timestamp_ntz, body string"

VENDOR_PAYLOADS = (
    "payload_id bigint, symbol string, fetched_at timestamp_ntz, body string"
)

SHIPPER_POSTS = "post_id bigint, received_at timestamp_ntz, body string"

HISTORY_SLICES = "slice_id bigint, symbol string, slice_name string, fetched_at timestamp_ntz, body string"

HISTORY_BARS = (
    "bar_id bigint, symbol string, time_text string, "
    "open_price double, high_price double, low_price double, close_price double, volume int"
)

MODEL_PARAMS = "struct<label_col: string, reg_param: double, elastic_net_param: double, max_iter: int>"

SAVED_MODELS = (
    "model_id bigint, symbol string, saved_at timestamp_ntz, "
    f"coefficients array<double>, intercept double, params {MODEL_PARAMS}"
)

SYMBOL_LOCATIONS = "symbol string, geohash string"

FORECAST_DOCS = (
    "doc_id bigint, symbol string, original_timestamp timestamp_ntz, indexed_at timestamp_ntz, "
    "close_price double, prediction double, difference double, geohash string"
)

DASHBOARD_PANELS = (
    "panel_id bigint, kind string, symbol_query string, time_from timestamp_ntz, time_to timestamp_ntz, "
    "bucket_minutes int, viewport struct<min_lat: double, max_lat: double, min_lon: double, max_lon: double>"
)

INPUT_TABLES = {
    "wire_messages": WIRE_MESSAGES,
    "vendor_payloads": VENDOR_PAYLOADS,
    "shipper_posts": SHIPPER_POSTS,
    "history_slices": HISTORY_SLICES,
    "history_bars": HISTORY_BARS,
    "saved_models": SAVED_MODELS,
    "symbol_locations": SYMBOL_LOCATIONS,
    "forecast_docs": FORECAST_DOCS,
    "dashboard_panels": DASHBOARD_PANELS,
}

DOCUMENTS = (
    "symbol string, original_timestamp timestamp_ntz, geohash string, "
    "close_price double, prediction double, difference double"
)

LIVE_DOCUMENTS = (
    "symbol string, original_timestamp string, geohash string, "
    "close_price double, prediction double, difference double, indexed_at string"
)
