"""Tests for reading and parsing the source formats of bars, locations and models."""

import json
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from barcast.market import BAR_KEY, BAR_VALUE_COLUMNS, RAW_VALUE_COLUMNS, VENDOR_FIELDS
from barcast.schemas import SHIPPER_POSTS, VENDOR_PAYLOADS, WIRE_MESSAGES
from barcast.sources.inputs import read_input
from barcast.sources.kafka import from_records, read_topic, to_records, topic_writer
from barcast.sources.models import filter_usable_models
from barcast.sources.payloads import filter_payload_bars, parse_payload_entries
from barcast.sources.posts import parse_post_records
from barcast.sources.wire import decode_messages
from tests.support import NOON, assert_same_rows, at, make_dataframe, make_wire_body

bars = st.tuples(st.text(max_size=6), st.floats(-11, 1).map(at), st.floats(0, 1e16))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(bars, min_size=60, max_size=60))
def test_decode_fast_path_matches_json_parser(spark, bars):
    def decode_with_padding(padding):
        messages = [
            (i, None, 0, NOON, padding + make_wire_body(*bar))
            for i, bar in enumerate(bars)
        ]
        return decode_messages(make_dataframe(spark, WIRE_MESSAGES, messages))

    assert_same_rows(
        decode_with_padding("").drop("body"),
        decode_with_padding(" ").drop("body"),
        tolerance=0,
    )


def test_payload_with_custom_interval_deduplicates_timestamps(spark):
    entry = '"2023-06-13 12:00:00": {"1. open": "1", "2. high": "3", "3. low": "1", "4. close": "2"}'
    payloads = make_dataframe(
        spark,
        VENDOR_PAYLOADS,
        [(1, "A", NOON, f'{{"Time Series (1min)": {{{entry}, {entry}}}}}')],
    )
    actual = filter_payload_bars(parse_payload_entries(payloads, bar_minutes=1)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    assert_same_rows(actual, [("A", NOON, 1.0, 3.0, 1.0, 2.0, None)])


def test_unquoted_numbers_preserve_raw_text(spark):
    numbers = ("0.00050", "12345678.5", "1e2", "-0", "7")
    record = (
        "{"
        + ", ".join(
            f'"{field}": {number}' for field, number in zip(VENDOR_FIELDS, numbers)
        )
        + "}"
    )
    payloads = make_dataframe(
        spark,
        VENDOR_PAYLOADS,
        [(1, "A", NOON, f'{{"Time Series (5min)": {{"{NOON}": {record}}}}}')],
    )
    assert_same_rows(
        parse_payload_entries(payloads).select(*RAW_VALUE_COLUMNS), [numbers]
    )
    posts = make_dataframe(
        spark,
        SHIPPER_POSTS,
        [(1, NOON, record), (2, NOON, record.replace(": 7", ": 007"))],
    )
    assert_same_rows(
        parse_post_records(posts).select(*RAW_VALUE_COLUMNS), [numbers, (None,) * 5]
    )


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_corrupted_bodies(body):
    """Return (index, body) pairs fuzzed with random edits and suffixes that try to escape a JSON wrapper."""
    suffixes = [
        '],"x":[1',
        '],"closed":true}garbage',
        ',"x":1',
        ",null",
        ",{}",
        "}",
        "]",
        " ",
        '}{"a":1',
    ]
    suffixes.append('],"items":[{}')
    tokens = [
        *'{}[]",:\\ 0-e.\n',
        "",
        "null",
        "NaN",
        '"x"',
        "[1]",
        '{"a":1}',
        "]}",
        "'",
    ]
    rng = random.Random(0)
    variants = [body + suffix for suffix in suffixes]
    for _ in range(1500):
        variant = rng.choice([body] * 8 + variants[: len(suffixes)])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(variant))
            variant = (
                variant[:position]
                + rng.choice(tokens)
                + variant[position + rng.choice([0, 1, 3]) :]
            )
        variants.append(variant)
    return list(enumerate(variants))


@pytest.mark.parametrize("stamp", ["1", '"x"', "[1]"])
def test_corrupted_message_validation_matches_python_json(spark, stamp):
    bodies = generate_corrupted_bodies(
        f'{{"@timestamp":{stamp},"open":"1","more":[{{}}],"symbol":"A"}}'
    )
    decoded = decode_messages(
        make_dataframe(
            spark, WIRE_MESSAGES, [(n, None, 0, NOON, body) for n, body in bodies]
        )
    )
    expected = [(body, isinstance(parse_strict_json(body), dict)) for _, body in bodies]
    assert_same_rows(decoded.select("body", "is_object"), expected)


@pytest.mark.parametrize("entry", ['{"1. open":"1"}', "[5]", '"x"'])
def test_corrupted_payload_validation_matches_python_json(spark, entry):
    bodies = generate_corrupted_bodies(
        f'{{"Meta Data":{entry},"Time Series (5min)":{{"t":{entry}}}}}'
    )
    entries = parse_payload_entries(
        make_dataframe(
            spark, VENDOR_PAYLOADS, [(n, body, NOON, body) for n, body in bodies]
        )
    )
    malformed = entries.filter("defect = 'malformed'").select("symbol")
    assert_same_rows(
        malformed,
        [
            (body,)
            for _, body in bodies
            if not isinstance(parse_strict_json(body), dict)
        ],
    )


@pytest.mark.parametrize(
    "body", ['{"symbol":"A","open":1}', '[{"symbol":"A"},{"open":[1]}]']
)
def test_corrupted_post_validation_matches_python_json(spark, body):
    def is_valid_post(value):
        return (
            isinstance(value, dict)
            or isinstance(value, list)
            and all(isinstance(item, dict) for item in value)
        )

    bodies = generate_corrupted_bodies(body)
    records = parse_post_records(
        make_dataframe(spark, SHIPPER_POSTS, [(n, NOON, text) for n, text in bodies])
    )
    unparsed = records.filter("record_no IS NULL").select("unread_body")
    assert_same_rows(
        unparsed,
        [(text,) for _, text in bodies if not is_valid_post(parse_strict_json(text))],
    )


def test_object_in_string_field_keeps_numbers_unquoted(spark):
    nested = '{"symbol":5,"open":[{"open":0.5}]}'
    body = f'{{"symbol":{nested}}}'
    assert (
        decode_messages(
            make_dataframe(spark, WIRE_MESSAGES, [(1, None, 0, NOON, body)])
        )
        .first()
        .symbol
        == nested
    )
    assert (
        parse_post_records(make_dataframe(spark, SHIPPER_POSTS, [(1, NOON, body)]))
        .first()
        .symbol
        == nested
    )


def test_payload_symbol_is_parsed_from_file_name(spark, tmp_path):
    payload = {"Time Series (5min)": {str(NOON): dict(zip(VENDOR_FIELDS, "13127"))}}
    for symbol in ("A", "BRK.B"):
        (tmp_path / f"{symbol}.json").write_text(json.dumps(payload, indent=4))
    actual = filter_payload_bars(
        parse_payload_entries(read_input(spark, "vendor_payloads", str(tmp_path)))
    )
    assert_same_rows(
        actual.select("symbol", "close_price", "volume"),
        [("A", 2.0, 7), ("BRK.B", 2.0, 7)],
    )


def test_history_csv_symbol_is_parsed_from_file_name(spark, tmp_path):
    for symbol in ("BRK-B", "A+ 1"):
        (tmp_path / f"{symbol}_history.csv").write_text(
            f"time,open,high,low,close,volume\n{NOON},1,3,oops,2,7\n"
        )
    history = read_input(spark, "history_bars", str(tmp_path))
    assert_same_rows(
        history.drop("bar_id"),
        [(name, str(NOON), 1.0, 3.0, None, 2.0, 7) for name in ("BRK-B", "A+ 1")],
    )
    assert history.select("bar_id").distinct().count() == 2


def test_location_reader_skips_blank_lines(spark, tmp_path):
    csv_path = tmp_path / "sites.csv"
    csv_path.write_text("symbol,location\nA,9q9hr\n\nB,\n\n")
    assert_same_rows(
        read_input(spark, "symbol_locations", str(csv_path)),
        [("A", "9q9hr"), ("B", None)],
    )


def test_metadata_only_model_is_listed_but_not_usable(spark, tmp_path):
    metadata_dir = tmp_path / "Amodel" / "metadata"
    metadata_dir.mkdir(parents=True)
    (metadata_dir / "part-00000").write_text(
        json.dumps({"timestamp": 0, "paramMap": {"maxIter": 10}})
    )
    models = read_input(spark, "saved_models", str(tmp_path))
    assert_same_rows(models.select("symbol", "params.max_iter"), [("A", 10)])
    assert filter_usable_models(models).isEmpty()


def test_kafka_options_are_passed_to_reader_and_writer(spark, monkeypatch):
    captured_options = []
    records = (
        spark.readStream.format("rate")
        .load()
        .selectExpr("*", "'k' key", "0 partition", "value offset")
    )
    for cls in (DataStreamReader, DataStreamWriter):
        monkeypatch.setattr(
            cls,
            "options",
            lambda self, **options: captured_options.append(options) or self,
        )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: records)
    topic_writer(
        read_topic(spark, "broker:1", "bars", maxOffsetsPerTrigger="9"),
        "broker:2",
        "copy",
    )
    assert captured_options == [
        {
            "kafka.bootstrap.servers": "broker:1",
            "subscribe": "bars",
            "maxOffsetsPerTrigger": "9",
        },
        {"kafka.bootstrap.servers": "broker:2", "topic": "copy"},
    ]


def test_kafka_records_round_trip_through_messages_in_exchange_timezone(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    timestamp = datetime(2023, 6, 13, 16, tzinfo=UTC)
    messages = from_records(
        make_dataframe(
            spark,
            schema,
            [(b"A", b"{}", partition, 7, timestamp) for partition in (0, 1)],
        )
    )
    assert_same_rows(
        messages, [(7, "A", 0, NOON, "{}"), (2**48 + 7, "A", 1, NOON, "{}")]
    )
    assert_same_rows(to_records(messages), [("A", "{}")] * 2)
