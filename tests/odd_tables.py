"""Small input tables with malformed data and edge cases.

All data is synthetic, and the malformed bodies are intentional. Each table has some
regular rows, a large group of duplicates of one of them, and a list of edge cases.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from math import inf, nan

from barcast.market import VENDOR_FIELDS
from tests.support import at, make_wire_body

DAY = 24 * 60
COPIES = 60
SERIES = "Time Series (5min)"

# "LOST" has no model and "HOME" has no valid location.
SYMBOLS = ("A", "BRK-B", "Ünï/x+y", "LOST", "HOME")

_MISSING_BARS = (7, 12, 13, 20, 21, 22)


def _random_walk(seed: str, steps: int) -> Iterator[tuple[int, float, float]]:
    """Yield the step, close and spread of each bar in a random walk with gaps."""
    rng = random.Random(seed)
    close = 40.0 + 7 * len(seed)
    for step in range(steps):
        close = round(close + rng.gauss(0, 0.8), 2)
        if step not in _MISSING_BARS:
            yield step, close, round(rng.uniform(0.1, 1.5), 2)


def _with_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend a unique ID to each row. IDs are unrelated to row order."""
    ids = random.Random(len(rows)).sample(range(-50, 10 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _wire_messages() -> list[tuple]:
    messages = [
        (
            at(day * DAY + 5 * step + spread),
            make_wire_body(symbol, at(day * DAY + 5 * step), close, spread),
        )
        for symbol in SYMBOLS
        for day in (0, 1)
        for step, close, spread in _random_walk(f"{symbol}{day}", 30)
    ]
    messages += [
        (at(11 + i / COPIES), make_wire_body("A", at(10), 55.5, 0.3))
        for i in range(COPIES)
    ]
    messages += [
        (at(17), make_wire_body("A", at(15), close, 0.2))
        for close in (56.0, 56.0, 57.0)
    ]
    messages += [
        (at(minute + 1), make_wire_body("A", at(minute + 0.25 / 60), 50.0 + minute))
        for minute in (1, 6, 11)
    ]
    valid_body = make_wire_body("A", at(40), 51.0, 0.5)
    bodies = [
        *(
            None,
            "",
            "garbage",
            "null",
            "17",
            f"[{valid_body}]",
            valid_body[:-9],
            valid_body + "x",
            valid_body + valid_body,
            f" {valid_body}\n",
        ),
        valid_body.replace('"', "'"),
        valid_body.replace(":", ": "),
        make_wire_body(
            "A", at(40), 51.0, open=" 5e1 ", high=52, low="+.5", volume=" -7 "
        ),
        *(
            make_wire_body("A", at(40), 51.0, close=text)
            for text in (None, "", "abc", "NaN", "1e999", "0x10", "1d", "٣")
        ),
        *(
            make_wire_body("A", at(40), 51.0, volume=text)
            for text in (None, "1.0", "2147483648", "9999999999", 12)
        ),
        *(
            make_wire_body("A", at(40), 51.0, **{"@timestamp": timestamp})
            for timestamp in (None, "1686660000", -1, 1e13, {})
        ),
        *(
            make_wire_body(symbol, at(40), 51.0)
            for symbol in (None, "", "a", " A", 'say "A"', 7)
        ),
        make_wire_body("LOST", at(40), -3.0),
        make_wire_body("A", at(40), 51.0, note={"symbol": "Z", "list": [1, "}"]}),
    ]
    messages += [(at(41), body) for body in bodies]
    # Arrivals within the lateness limit, exactly at it (late), a day late, and before the event time.
    messages += [
        (at(60 + delay), make_wire_body("BRK-B", at(60), 70.0))
        for delay in (0, 10 - 1e-6, 10, DAY, -1e-6, -300)
    ]
    return _with_ids(
        [
            ("key", i % 2, arrived_at, body)
            for i, (arrived_at, body) in enumerate(messages)
        ]
    )


def _vendor_entry(close: object, volume: object = "5") -> dict:
    return dict(zip(VENDOR_FIELDS, ("10.5", "99.0", "1.25", close, volume)))


def _make_payload(
    series: object, symbol: object = "A", last_refreshed: str = "2023-06-13 12:00:00"
) -> str:
    return json.dumps(
        {
            "Meta Data": {"2. Symbol": symbol, "3. Last Refreshed": last_refreshed},
            SERIES: series,
        }
    )


def _vendor_payloads() -> list[tuple]:
    polls = [
        (
            symbol,
            _make_payload(
                {
                    str(at(day * DAY + 5 * step)): _vendor_entry(f"{close:.4f}")
                    for step, close, _ in walk
                },
                symbol,
            ),
        )
        for symbol in SYMBOLS
        for day, steps in ((0, 10), (0, 25), (1, 9))
        for walk in [_random_walk(f"{symbol}{day}", steps)]
    ]
    noon = str(at(0))
    polls += [("A", _make_payload({noon: _vendor_entry("54.0")}))] * COPIES
    polls += [
        ("A", _make_payload({noon: _vendor_entry(close, volume)}))
        for close, volume in (("54", "5"), ("1", "x"), (54, 5))
    ]
    invalid_times = (
        "",
        "yesterday",
        "2023-02-30 12:00:00",
        "2023-06-13 24:00:00",
        "2023-06-13T12:00:00",
        f" {noon}",
    )
    bodies = [
        *(
            None,
            "",
            "[]",
            "{}",
            '{"Note": "Too many calls"}',
            _make_payload({noon: _vendor_entry("1")})[:-5],
        ),
        *(_make_payload(series) for series in ({}, [], None, "text")),
        _make_payload(
            {time: _vendor_entry("1") for time in invalid_times}, "a", "soon"
        ),
        _make_payload(
            {
                str(at(1)): _vendor_entry("abc"),
                str(at(2)): {},
                str(at(2.5)): _vendor_entry(" 2e1 ", None),
            },
            None,
        ),
        _make_payload(
            {
                str(at(3)): 5,
                str(at(4)): None,
                str(at(6)): json.dumps(_vendor_entry("1")),
                str(at(7)): _vendor_entry("3"),
            }
        ),
        _make_payload({"2023-03-12 02:30:00": _vendor_entry("2")}),
        json.dumps({"Meta Data": "none", SERIES: {str(at(8)): _vendor_entry("4")}}),
        json.dumps({"Time Series (1min)": {noon: _vendor_entry("1")}}),
    ]
    polls += [("A", body) for body in bodies]
    return _with_ids(
        [
            (symbol, at(2 * DAY + 25 * (i // 3)), body)
            for i, (symbol, body) in enumerate(polls)
        ]
    )


def _shipper_posts() -> list[tuple]:
    record = {**_vendor_entry("20.5"), "symbol": "A", "event_time": str(at(0))}
    payloads = [
        [record, {**record, "symbol": "BRK-B", "event_time": str(at(DAY))}],
        [
            {
                **record,
                "close": "21",
                "open": None,
                "exchange": "X",
                "tags": [1, {"a": True}],
            }
        ],
        [
            {**record, "event_time": time}
            for time in (None, "noon", "2023-06-31 12:00:00", "2023-03-12 02:30:00")
        ],
        [
            {
                **record,
                "4. close": 7,
                "5. volume": "many",
                "symbol": None,
                "@timestamp": 1,
                "Close": "0",
            },
            {},
        ],
        *([record] for _ in range(COPIES)),
        *([], record, [record, 5], [None], [[record]], "text"),
    ]
    valid_body = json.dumps([record])
    bodies = [
        *map(json.dumps, payloads),
        None,
        "",
        valid_body[:-3],
        valid_body + "]",
        json.dumps(record) + "," + json.dumps(record),
    ]
    return _with_ids([(at(i / 10), body) for i, body in enumerate(bodies)])


def _history_slices() -> list[tuple]:
    header = "time,open,high,low,close,volume"

    def make_csv(seed: str, first_day: int, line_ending: str = "\n") -> str:
        lines = [
            f"{at(first_day * DAY + 5 * step)},{close - 0.1:.2f},{close + spread:.2f},{close - spread:.2f},{close},9"
            for step, close, spread in _random_walk(seed, 40)
        ]
        return line_ending.join([header, *reversed(lines), ""])

    downloads = [
        (
            symbol,
            slice_name,
            make_csv(symbol + slice_name, -30 * months_ago, line_ending),
        )
        for symbol in SYMBOLS[:3]
        for slice_name, months_ago, line_ending in (
            ("year1month1", 1, "\n"),
            ("year1month10", 10, "\r\n"),
            ("year1month2", 2, "\n"),
        )
    ]
    time = at(-30 * DAY)
    downloads += [("A", "year2month1", f"{header}\n{time},1,2,0.5,1.5,3\n")] * COPIES
    downloads += [
        ("A", "year1month2", "Too many calls"),
        ("A", "year1month3", None),
        ("A", "year1month4", header),
        (
            "A",
            "year1month5",
            f"close,x,time,close,low,high,open\n\n2,y,{time},3,1,2,1\n \n4\n5,y,never,,,,\n,,,\n",
        ),
        (
            "A",
            "year1month6",
            f'{header}\n"{time},NaN,1e999, 2 ,abc,2147483648\n {time},1,1,1,1,1\n{time},1,1,1,1,\n',
        ),
        ("A", "year3month1", make_csv("old", -900)),
        ("ONLY", "Year1Month1", f"Time,open\n{time},1"),
    ]
    return _with_ids(
        [
            (symbol, slice_name, at(i // 4), body)
            for i, (symbol, slice_name, body) in enumerate(downloads)
        ]
    )


def _history_bars() -> list[tuple]:
    def make_bar(
        symbol: str,
        time: object,
        close: float,
        spread: float = 0.0,
        volume: int | None = 9,
    ) -> tuple:
        return (
            symbol,
            time and str(time),
            close - spread**2,
            close + spread,
            close - spread**0.5,
            close,
            volume,
        )

    bars = [
        make_bar(
            symbol,
            at(day * DAY + 5 * step),
            close,
            spread,
            None if step == 4 else int(1000 * spread),
        )
        for symbol in SYMBOLS[:4]
        for day in (-90, -60, -30, -29)
        for step, close, spread in _random_walk(f"{symbol}{day}", 26)
    ]
    time = at(-30 * DAY + 10)
    midnight = datetime(2023, 5, 1)
    bars += [make_bar("A", time, 68.0, 0.5)] * COPIES + [make_bar("A", time, 69.0, 0.5)]
    bars += [
        make_bar("FLAT", at(day * DAY + 5 * step), 0.1)
        for day in (-60, -30)
        for step in range(8)
    ]
    bars += [
        make_bar("ONE", time, 5.0),
        make_bar("TWO", time, 5.0),
        make_bar("TWO", time, 6.0),
        make_bar("NONE", None, 1.0),
    ]
    bars += [
        make_bar("BRK-B", midnight + timedelta(seconds=s), 95.0 + s / 99, 0.4)
        for s in (-300, -7, 0, 60, 293, 300)
    ]
    bars += [
        make_bar("A", text, 60.0)
        for text in ("", "2023-13-01 12:00:00", "2023-05-01", f"{time}.5", f"{time} ")
    ]
    bars += [
        make_bar("A", text, 60.0)
        for text in (
            "2023-03-12 02:30:00",
            "2022-11-06 01:30:00",
            "2022-11-06 02:00:00",
        )
    ]
    bars += [
        ("A", str(at(-20 * DAY)), 60.0, 61.0, 59.0, close, -1)
        for close in (None, nan, inf, -inf)
    ]
    bars += [
        ("LOST", str(at(-60 * DAY + 35)), 90.0, 80.0, 100.0, 0.0, 1),
        make_bar("A", at(-60 * DAY + 35), 120.0),
    ]
    return _with_ids(bars)


def _saved_models() -> list[tuple]:
    params = {
        "label_col": "next_close",
        "reg_param": 0.3,
        "elastic_net_param": 0.8,
        "max_iter": 10,
    }
    weights = [0.1, 0.2, 0.3, 0.4]
    models = [
        (symbol, at(-DAY), weights, 0.5, params)
        for symbol in ("BRK-B", "Ünï/x+y", "HOME", "FLAT", "ONE", "")
    ]
    models += [("A", at(-2 * DAY), weights, 1.0, params)] * COPIES
    models += [
        ("A", at(41), [0.0, 0.0, 0.0, 1.0], intercept, None)
        for intercept in (0.25, -0.5)
    ]
    models += [("BRK-B", at(DAY + 30), [0.25] * 4, 9.0, {**params, "max_iter": None})]
    models += [
        ("HOME", at(3 * version), weights, version / 7, params) for version in range(40)
    ]
    invalid_weights = (
        None,
        [],
        weights[:3],
        [*weights, 0.0],
        [None, *weights[1:]],
        [nan, *weights[1:]],
        [inf, *weights[1:]],
    )
    models += [
        (symbol, at(2 * DAY), coefficients, 0.0, params)
        for symbol in ("A", "LOST")
        for coefficients in invalid_weights
    ]
    models += [("LOST", at(0), weights, intercept, params) for intercept in (None, nan)]
    return _with_ids(models)


_VALID_GEOHASHES = ("9q9hr", "9q9hv", "u09tg", "0", "zzzzzzzzzzzz", "xbpb", "8000")
_INVALID_GEOHASHES = (
    None,
    "",
    "9Q9HR",
    " 9q9hr",
    "9q9hr\n",
    "9q9ha",
    "0123456789bcd",
    "37.3,-122.0",
)


def _symbol_locations() -> list[tuple]:
    return [
        *(
            ("A", geohash)
            for geohash in (
                *_VALID_GEOHASHES[:2],
                _VALID_GEOHASHES[0],
                *_INVALID_GEOHASHES,
            )
        ),
        *(
            (symbol, geohash)
            for symbol, geohash in zip(
                ("BRK-B", "Ünï/x+y", "LOST", "a", "", None, "FLAT"), _VALID_GEOHASHES
            )
        ),
        ("HOME", "nowhere"),
        (None, None),
    ]


def _forecast_docs() -> list[tuple]:
    documents = [
        (
            symbol,
            time,
            time + timedelta(minutes=spread),
            close,
            prediction,
            prediction and prediction - close,
            geohash,
        )
        for i, symbol in enumerate(("A", "BRK-B", "b", "Ünï/x+y"))
        for day in (-4, -1, 0)
        for step, close, spread in _random_walk(f"{symbol}{day}", 26)
        for time, prediction in [
            (at(day * DAY + 5 * step), None if step in (0, 8) else close + spread - 0.8)
        ]
        for geohash in _VALID_GEOHASHES[i : i + 2]
    ]
    time = at(-DAY + 10)
    documents += [("A", time, at(-DAY + 12), 60.0, 61.0, 1.0, _VALID_GEOHASHES[0])] * (
        2 * COPIES
    )
    documents += [
        ("A", at(-DAY + 15), at(DAY), 60.0, 160.0, 100.0, _VALID_GEOHASHES[0])
    ]
    documents += [
        ("A", at(-DAY + m + 1e-4), at(-DAY + 70), 60.0, 60.5, 0.5, _VALID_GEOHASHES[5])
        for m in (1, 6, 61)
    ]
    documents += [
        ("A", time, time, 60.0, 61.0, 1.0, geohash)
        for geohash in (*_INVALID_GEOHASHES, None, *_VALID_GEOHASHES[5:])
    ]
    documents += [("A", None, time, 60.0, 61.0, 1.0, _VALID_GEOHASHES[0])] * 2
    documents += [
        ("BRK-B", at(-DAY + 200 + i), at(-DAY + 210), *values, _VALID_GEOHASHES[2])
        for i, values in enumerate(
            ((None, 1.0, None), (nan, nan, nan), (0.0, inf, inf), (-2.0, 1.0, 3.0))
        )
    ]
    documents += [
        ("FLAT", at(minute), at(minute), 0.1, 0.2, 0.1, _VALID_GEOHASHES[3])
        for minute in range(0, 90, 5)
    ]
    documents += [
        ("EDGE", time, time, 1.0, 2.0, 1.0, _VALID_GEOHASHES[4])
        for time in (at(-DAY - 90), at(-DAY + 480))
    ]
    documents += [
        (
            "NIGHT",
            datetime(2023, 3, 12, 2, 30, 0, 999_999),
            at(0),
            1.0,
            2.0,
            1.0,
            _VALID_GEOHASHES[0],
        )
    ]
    return _with_ids(documents)


def _dashboard_panels() -> list[tuple]:
    def make_viewport(*bounds: float | None) -> dict:
        return dict(zip(("min_lat", "max_lat", "min_lon", "max_lon"), bounds))

    start, end = at(-DAY), at(-DAY + 100)
    charts = [
        ("a", start, end, 1),
        ("B", None, None, 60),
        ("üNÏ", start, None, 7),
        ("y", None, end, DAY),
    ]
    charts += [
        ("a", start, end, 1),
        ("BRK-B", None, None, 5),
        ("a", end, start, 5),
        ("BR", None, None, 5),
    ]
    charts += [
        (None, None, None, 5),
        ("", None, None, 5),
        ("a", None, None, 0),
        ("a", None, None, None),
    ]
    viewports = [
        None,
        make_viewport(-90, 90, -900, 900),
        make_viewport(0, 60, 170, 240),
        make_viewport(None, 40, -130, None),
        make_viewport(40, -40, -9, 9),
    ]
    viewports += [
        make_viewport(-90, 90, 10, -10),
        make_viewport(-67.5, -67.5, 202.5, 202.5),
    ]
    return _with_ids(
        [
            *(("chart", *chart, None) for chart in charts),
            *(("map", None, None, None, None, viewport) for viewport in viewports),
            ("map", "a", start, end, 1, None),
            ("table", "a", None, None, 1, None),
        ]
    )


TABLES = {
    "wire_messages": _wire_messages(),
    "vendor_payloads": _vendor_payloads(),
    "shipper_posts": _shipper_posts(),
    "history_slices": _history_slices(),
    "history_bars": _history_bars(),
    "saved_models": _saved_models(),
    "symbol_locations": _symbol_locations(),
    "forecast_docs": _forecast_docs(),
    "dashboard_panels": _dashboard_panels(),
}
