"""Small test datasets in which nearly every row is an edge case.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import math
from datetime import timedelta
from itertools import count
from random import Random

from chandlery.functions.intervals import INTERVAL_LABELS
from chandlery.schema import CANDLE_COLUMNS, REQUIRED_COLUMNS
from chandlery.sources import datasets
from tests.rows import (
    DAY,
    EPOCH,
    HOUR,
    MILLISECOND,
    MINUTE,
    START,
    candle,
    epoch_ms,
    fetched,
    with_load_metadata,
    page,
    request,
    response,
)

MICROSECOND = timedelta(microseconds=1)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_SYMBOLS = (
    "",
    "007",
    "aaadovx",
    " PADDED ",
    "a/b=c%20{d,e}*'",
    "__HIVE_DEFAULT_PARTITION__",
    "L" * 300,
    "～",
    "\U0001f600",
)

_MARKETS = {
    "ZELQDOVX": ("ZELQ", "DOVX"),
    "ZELQDOVX2": ("ZELQ", "DOVX"),
    "AAADOVX": ("AAA", "DOVX"),
    "AAAZELQ": ("AAA", "ZELQ"),
    "BBBAAA": ("BBB", "AAA"),
    "BBBCCC": ("BBB", "CCC"),
    "DOVXDDD": ("DOVX", "DDD"),
    "EEEFFF": ("EEE", "FFF"),
    "AAAAAA": ("AAA", "AAA"),
    "～": ("GGG", "DOVX"),
    "\U0001f600": ("GGG", "DOVX"),
    "007": ("HHH", "UNKNOWN"),
}

_CANDLE_ANOMALIES = (
    {"close": 0.0},
    {"close": -3.0},
    {"open": 0.0},
    {"low": 0.0},
    {"close": 500.0, "high": 500.0},
    {"high": 0.5},
    {"volume": -1.0},
    {"taker_buy_base_volume": 1e6},
    {"number_of_trades": 2**31 - 1},
    {"close_time": START},
    {"close_time": START + 9 * DAY},
    *({name: None} for name in CANDLE_COLUMNS[len(REQUIRED_COLUMNS) :]),
)


def _generate_candle(rng: Random, period: float, interval: str, symbol: str) -> dict:
    close = round(10 + math.sin(period * (1 + len(symbol) % 3)) + rng.random() / 2, 2)
    volume = 0.0 if period % 17 < 4 else float(rng.randint(1, 40))
    derived_volumes = {
        "quote_asset_volume": volume * close,
        "taker_buy_base_volume": volume // 3,
    }
    return candle(
        period, interval, symbol=symbol, close=close, volume=volume, **derived_volumes
    )


def _generate_series(
    rng: Random, symbol: str, interval: str, periods: range
) -> list[dict]:
    rows = []
    for period in periods:
        row = _generate_candle(rng, period, interval, symbol)
        if rng.random() < 0.08:
            row |= rng.choice(_CANDLE_ANOMALIES)
        misaligned_row = row | {
            "open_time": row["open_time"] + rng.choice((MICROSECOND, MINUTE / 3))
        }
        variants = (
            [],
            [row, row],
            [row, row | rng.choice(_CANDLE_ANOMALIES)],
            [row, misaligned_row],
        )
        rows += rng.choice(variants) if rng.random() < 0.15 else [row]
    return rows


def _generate_candles(rng: Random) -> list[dict]:
    series_specs = [(symbol, "1h", range(20, 70)) for symbol in (*_MARKETS, "")]
    series_specs += [(symbol, "1m", range(-4, 4)) for symbol in EDGE_CASE_SYMBOLS]
    series_specs += [
        ("AAAZELQ", label, range(-3, 5)) for label in (*INTERVAL_LABELS, "2m", "1H", "")
    ]
    series_specs += [
        ("ZELQDOVX", "1m", range(1380, 1520)),
        ("ZELQDOVX", "1m", range(1540, 1545)),
        ("ZELQDOVX", "1m", range(1566, 1570)),
        ("ZELQDOVX", "1m", range(2810, 2830)),
        ("ZELQDOVX", "1s", range(86_340, 86_470)),
        ("ZELQDOVX", "1d", range(-3, 7)),
    ]
    days_to_epoch = (EPOCH - START).days
    series_specs += [
        ("ANCIENT", "1d", range(days_to_epoch - 9, days_to_epoch + 3)),
        ("ANCIENT", "1h", range(days_to_epoch * 24 - 30, days_to_epoch * 24 + 5)),
        ("ANCIENT", "1m", range(days_to_epoch * 1440 - 70, days_to_epoch * 1440 + 5)),
    ]
    flat_rows = [
        candle(hour, "1h", symbol="FLAT", close=0.1, low=0.1) for hour in range(20, 70)
    ]
    full_hour_rows = [candle(minute, symbol="WHOLE") for minute in range(120)]
    full_hour_rows += [
        candle(0, "1h", symbol="WHOLE", volume=240.0),
        candle(1, "1h", symbol="WHOLE"),
    ]
    return (
        [row for spec in series_specs for row in _generate_series(rng, *spec)]
        + flat_rows
        + full_hour_rows
    )


def _generate_loads(rng: Random, candles: list[dict]) -> list[dict]:
    loads = []
    for _ in range(70):
        symbol = rng.choice(("ZELQDOVX", "ZELQDOVX", *EDGE_CASE_SYMBOLS))
        interval = rng.choice(("1m", "1m", "1m", "1h", "1w", "1M", "2m"))
        first_period = rng.choice((-6, 0, 5, 60))
        periods = range(first_period, first_period + rng.randint(1, 8))
        loads.append(
            [_generate_candle(rng, period, interval, symbol) for period in periods]
        )
    loads += [rng.choice(loads) for _ in range(20)]
    loads += [rng.sample(candles, 4) for _ in range(20)]
    loads += [[candle(1), candle(2) | anomaly] for anomaly in _CANDLE_ANOMALIES]
    loads += [[candle(1) | {name: None}] * 2 for name in REQUIRED_COLUMNS]
    loads += [
        [candle(1, high=None, low=10.5)],
        [candle(3), candle(3), candle(3, volume=1.0)],
    ]
    rng.shuffle(loads)
    load_ids = (-(2**62), 2**62, *range(-3, len(loads)))
    load_times = (
        START + MINUTE - MILLISECOND,
        START,
        START + DAY + MICROSECOND,
        START + 2 * DAY,
    )
    return [
        row
        for load_id, rows in zip(load_ids, loads)
        for row in with_load_metadata(load_id, *rows, loaded_at=rng.choice(load_times))
    ]


_EDGE_CASE_REQUEST_OPTIONS = (
    {"symbol": None},
    {"symbol": "straße"},
    {"symbol": "zelqdovx", "end_date": "2024-03-01", "batch_size": 700},
    {"symbol": "ZELQDOVX", "start_date": "2024-03-02", "end_date": "2024-03-02"},
    {"symbol": "ZELQDOVX", "start_date": "2024-03-04", "end_date": "2024-03-05"},
    {
        "symbol": "ANCIENT",
        "interval": "1h",
        "start_date": "1969-12-30",
        "end_date": "1970-01-01",
    },
    {"interval": "1M", "start_date": "0001-01-01", "end_date": "0001-03-01"},
    {"start_date": "2024-03-09"},
    *(
        {"symbol": "AAAZELQ", "interval": label, "end_date": "2024-04-01"}
        for label in INTERVAL_LABELS[6:]
    ),
    *({"interval": text} for text in ("2m", "1H", "", " 1m")),
    *({"write_mode": text} for text in ("APPEND", "")),
    *({"batch_size": size} for size in (0, -1, 1001)),
    *({"start_date": text} for text in (None, "2023-02-29", "2024-2-28", "0000-01-01")),
    *({"end_date": text} for text in (None, "2024-02-28\n", "2024-02-28T00:00")),
)


def _make_edge_case_fetches(request_ids: count) -> list[list[dict]]:
    def make_responses(*response_specs: tuple) -> list[dict]:
        request_id = next(request_ids)
        return [
            response(request_id, call_no, body, cursor, http_status=status)
            for call_no, (cursor, status, body) in enumerate(response_specs, start=1)
        ]

    first_page = (0, 200, page(candle(0), candle(1)))
    second_page = (2, 200, page(candle(2)))
    timeout = (0, None, None)
    throttled = (0, 429, "{}")
    empty_page = (3, 200, "[]")
    malformed_bodies = (
        None,
        "",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        first_page[2][:-9],
        first_page[2] + "x",
    )
    return [
        make_responses(first_page, second_page, empty_page),
        make_responses(
            timeout, throttled, timeout, timeout, first_page, second_page, empty_page
        ),
        make_responses(*[timeout] * 5, first_page, second_page, empty_page),
        make_responses(*[throttled] * 5),
        make_responses(first_page, (1, 200, page(candle(1))), second_page, empty_page),
        make_responses(first_page, first_page, second_page, empty_page),
        make_responses(first_page, (2, 200, page(candle(0)))),
        make_responses(first_page, second_page),
        make_responses(first_page, (2, None, None)),
        make_responses((0, 400, "No such market"), first_page, second_page, empty_page),
        make_responses((0, 200, "[]")),
        make_responses((0, 200, page(candle(1438), candle(1439)))),
        make_responses(
            (0, 200, json.dumps(json.loads(first_page[2]), indent=1)), (2, 200, " [ ] ")
        ),
        make_responses(
            (0, 200, page(candle(0), candle(1, open="ten"), candle(2, low=None)))
        ),
        *(make_responses((0, 200, body)) for body in malformed_bodies),
    ]


def _generate_runs(rng: Random) -> tuple[list[dict], list[dict]]:
    request_ids = count(1)
    fetches = _make_edge_case_fetches(request_ids)
    for _ in range(60):
        symbol = rng.choice(("ZELQDOVX", *EDGE_CASE_SYMBOLS[:5]))
        periods = range(rng.randint(0, 3), rng.randint(4, 9))
        rows = [_generate_candle(rng, period, "1m", symbol) for period in periods]
        if rng.random() < 0.25:
            rows[0] |= rng.choice(_CANDLE_ANOMALIES)
        delay = rng.choice(
            (-MICROSECOND, MINUTE, 10 * MINUTE, 10 * MINUTE + MICROSECOND)
        )
        fetches.append(
            fetched(
                next(request_ids), *rows, symbol=symbol, sent_at=START + DAY + delay
            )
        )
    failure_offsets = (
        0 * DAY,
        5 * MINUTE,
        10 * MINUTE + MICROSECOND,
        HOUR,
        -89 * DAY,
        -90 * DAY,
    )
    fetches += [
        [
            response(
                next(request_ids),
                1,
                None,
                http_status=429,
                symbol="",
                sent_at=START + DAY + offset,
            )
        ]
        for offset in failure_offsets
    ]
    requests = [
        request(
            calls[0]["request_id"],
            write_mode=rng.choice(("append", "upsert", None)),
            dry_run=rng.choice((True, *[False, None] * 4)),
        )
        for calls in fetches[:-1]
    ]
    requests += [
        request(next(request_ids), **options) for options in _EDGE_CASE_REQUEST_OPTIONS
    ]
    responses = [call for calls in fetches for call in calls]
    return requests, responses + rng.sample(responses, 40)


def _make_records() -> list[dict]:
    valid_record = candle() | {
        "open_time": epoch_ms(START),
        "close_time": "2024-02-28T05:45:59.999+05:45",
    }
    overrides = (
        {},
        {"open": "1e2"},
        {"symbol": 7},
        {"low": None},
        {"number_of_trades": 1.5},
    )
    payloads = [
        *(json.dumps(valid_record | override) for override in overrides),
        None,
        "",
        "[]",
        '{"open": ',
    ]
    return [
        {"record_id": record_id, "source_file": "made-up.jsonl", "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]


def generate_datasets(seed: int = 1) -> dict[datasets.Dataset, list[dict]]:
    """Generate edge-case rows for every dataset."""
    rng = Random(seed)
    candles = _generate_candles(rng)
    requests, responses = _generate_runs(rng)
    markets = [
        {"symbol": symbol, "base_asset": base, "quote_asset": quote, "listed_at": START}
        | {"delisted_at": START + 2 * DAY if base == "BBB" else None}
        for symbol, (base, quote) in _MARKETS.items()
    ]
    return {
        datasets.CANDLES: candles,
        datasets.LOADS: _generate_loads(rng, candles),
        datasets.RECORDS: _make_records(),
        datasets.REQUESTS: requests,
        datasets.RESPONSES: responses,
        datasets.MARKETS: markets,
    }
