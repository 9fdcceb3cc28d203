"""Tests for parsing JSON records into the candle schema by field name. Invalid records are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from chandlery.jobs.loads import upsert_records
from chandlery.operators import records
from chandlery.schema import (
    CANDLE_COLUMNS,
    CANDLE_TYPES,
    RECORD_SCHEMA,
    REQUIRED_COLUMNS,
)
from chandlery.sources.candle_table import CandleTable
from tests.rows import (
    MINUTE,
    START,
    to_candle_multiset,
    candle,
    collect,
    epoch_ms,
    create_df,
)

VALID_RECORD = candle() | {
    "open_time": epoch_ms(START),
    "close_time": epoch_ms(START + MINUTE) - 1,
}


def _make_payload(**changes) -> str:
    return json.dumps(VALID_RECORD | changes)


def _bind(spark, payloads, **options):
    rows = [
        {"record_id": record_id, "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]
    parsed_df = records.parse_records(create_df(spark, rows, RECORD_SCHEMA), **options)
    return collect(parsed_df.orderBy("record_id"))


EQUIVALENT_PAYLOADS = [
    _make_payload(),
    json.dumps(dict(reversed(VALID_RECORD.items())), indent=2),
    _make_payload(open="10", high="1.2e1", low=9),
    _make_payload(
        open_time="2024-02-28T00:00:00Z", close_time="2024-02-27T18:30:59.999-05:30"
    ),
    _make_payload(
        note='He said "open": 1, \\ ' * 400, nested={"open": 1}, OPEN=1, mark=[1]
    ),
    '{"open": "wrong", ' + _make_payload()[1:],
    _make_payload().replace('"open"', '"\\u006fpen"'),
    f" {_make_payload()}\n",
]

REJECTED_PAYLOADS = {
    "bad_json": [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{_make_payload()}]",
            _make_payload()[:-1],
        ),
        *(
            _make_payload() + "}",
            _make_payload() * 2,
            f"{_make_payload()},{_make_payload()}",
            _make_payload()[:-1] + ",}",
        ),
        *(_make_payload().replace('"', "'"), _make_payload(open=float("nan"))),
    ],
    "missing_value": [
        "{}",
        _make_payload(low=None, open="wrong"),
        _make_payload()[:-1] + ', "open": null}',
        *(_make_payload(**{name: None}) for name in REQUIRED_COLUMNS),
    ],
    "bad_type": [
        *(
            _make_payload(open=value)
            for value in ("", " 1", "NaN", "1e999", "s1", True, [1], {})
        ),
        *(_make_payload(symbol=value) for value in (7, False, ["AAA"], {})),
        *(_make_payload(number_of_trades=value) for value in ("7", 7.0, 2**31)),
        *(
            _make_payload(open_time=value)
            for value in (-1, 1.5e12, "1709078400000", 10**15)
        ),
        _make_payload(open_time="2024-02-28T00:00:00"),
        _make_payload(open_time="2024-02-28 00:00:00Z"),
        _make_payload(open_time="2023-02-29T00:00:00Z"),
        _make_payload(open_time="2024-02-28T24:00:00Z"),
        _make_payload(open_time="2024-02-28T00:00:00.5Z"),
        _make_payload(open_time="1969-12-31T00:00:00Z"),
    ],
}


def test_equivalent_payloads_parse_to_same_candle(spark):
    assert to_candle_multiset(_bind(spark, EQUIVALENT_PAYLOADS)) == to_candle_multiset(
        [candle()] * len(EQUIVALENT_PAYLOADS)
    )


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS)
def test_rejected_record_has_reason_and_null_candle_columns(spark, reason):
    for payload, row in zip(
        REJECTED_PAYLOADS[reason], _bind(spark, REJECTED_PAYLOADS[reason]), strict=True
    ):
        assert row["reason"] == reason, payload
        assert all(row[name] is None for name in CANDLE_COLUMNS)


def test_preserves_strings_and_allows_missing_optional_fields(spark):
    symbols = ["", "007", 'a"b\\', " ü\n", "s"]
    required_fields = {name: VALID_RECORD[name] for name in REQUIRED_COLUMNS}
    parsed_rows = _bind(
        spark, [json.dumps(required_fields | {"symbol": symbol}) for symbol in symbols]
    )
    assert [row["symbol"] for row in parsed_rows] == symbols
    assert all(row["number_of_trades"] is None for row in parsed_rows)


def test_strict_mode_fails_on_any_rejected_record(spark):
    assert len(_bind(spark, [_make_payload()], strict=True)) == 1
    with pytest.raises(PySparkException, match="Record 1 was rejected: missing_value"):
        _bind(spark, [_make_payload(), "{}"], strict=True)


def test_upserts_valid_records_and_returns_rejects(spark, tmp_path):
    payloads = [
        _make_payload(close=9.5),
        _make_payload(),
        "{",
        _make_payload(volume=-1),
    ]
    rows = [
        {"record_id": record_id, "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]
    table = CandleTable(spark, str(tmp_path))
    rejected_df = upsert_records(create_df(spark, rows, RECORD_SCHEMA), table)
    assert dict(rejected_df.collect()) == {2: "bad_json", 3: "non_negative_volume"}
    assert to_candle_multiset(table.read()) == to_candle_multiset([candle()])


def test_from_dicts_maps_fields_by_name(spark):
    reordered_record = dict(reversed(candle(note="not a column").items()))
    assert to_candle_multiset(
        records.from_dicts(spark, [reordered_record])
    ) == to_candle_multiset([candle()])
    with pytest.raises(TypeError):
        records.from_dicts(spark, [candle(open="ten")])


def test_calendar_parts_use_utc(spark):
    leap_day_end_df = create_df(spark, [candle(2 * 1440 - 1)])
    date_parts_df = records.with_calendar_parts(leap_day_end_df).select(
        "year", "month", "day"
    )
    assert tuple(date_parts_df.first()) == (2024, 2, 29)


def test_storage_rows_match_schema_column_order_and_types(spark):
    df = create_df(spark, [candle()]).select(*reversed(CANDLE_COLUMNS))
    df = df.withColumns(
        {"open": lit(Decimal("10.00")), "low": lit("9"), "year": lit(1)}
    )
    storage_df = records.to_storage_rows(df)
    assert storage_df.dtypes == list(CANDLE_TYPES.items())
    assert to_candle_multiset(storage_df) == to_candle_multiset([candle()])
