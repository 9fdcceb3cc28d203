"""Tests for decoding response pages. Malformed bodies and values are synthetic."""

import json
import math
import re
from random import Random

import pytest

from chandlery.functions.clock import LAST_EPOCH_MS
from chandlery.functions.wire import WIRE_FIELDS
from chandlery.jobs.landing import save_well_formed_rows
from chandlery.operators import pages
from chandlery.schema import CANDLE_TYPES, RESPONSE_SCHEMA
from tests.rows import (
    to_candle_multiset,
    candle,
    collect,
    epoch_ms,
    create_df,
    page,
    response,
    to_wire_row,
)

ROW = json.dumps(to_wire_row(candle()))

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    "{}",
    '{"code": -1, "msg": "Busy"}',
    "[1]",
    "[null]",
    '[""]',
    "[{}]",
    f"[{ROW}, 5]",
    f"[{ROW}, null]",
    f"[{ROW},]",
    f"[{ROW}",
    f"[{ROW}]]",
    f"[{ROW}] []",
    f"[{ROW}],[{ROW}]",
    f"[{ROW}] tail",
    "[['1']]",
    "[[NaN]]",
    "[[01]]",
    "[[+1]]",
    "[[.5]]",
    "[[1] /* note */]",
]

CELLS = (
    *(
        "0",
        "-0",
        "7",
        "-7",
        "1.0",
        "1e3",
        "1E-3",
        "0.1",
        "1e400",
        "-1e400",
        "1" + "0" * 400,
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "0.30000000000000004"),
    *(str(LAST_EPOCH_MS), str(LAST_EPOCH_MS + 1), "9223372036854775808", "4.9e-324"),
)
EDGE_CASE_CELLS = (
    *(
        "null",
        "true",
        "[1]",
        "{}",
        '""',
        '" 1"',
        '"1 "',
        '"1\\n"',
        '"+1"',
        '"01"',
        '"1."',
        '".5"',
    ),
    *('"1d"', '"0x10"', '"NaN"', '"Infinity"', '"1,2"', '"],["', '"\\u0031"', '"١"'),
)


def _calls(spark, bodies):
    rows = [response(1, call_no, body) for call_no, body in enumerate(bodies)]
    return create_df(spark, rows, RESPONSE_SCHEMA)


def _parse_cell(cell, data_type):
    """Parse a cell in plain Python, returning None if it is invalid for the data type."""
    if not isinstance(cell, str):
        return None
    if data_type == "double":
        is_number = re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", cell
        )
        return float(cell) if is_number and math.isfinite(float(cell)) else None
    valid_range = (
        range(-(2**31), 2**31) if data_type == "int" else range(LAST_EPOCH_MS + 1)
    )
    return (
        int(cell)
        if re.fullmatch("-?(0|[1-9][0-9]*)", cell) and int(cell) in valid_range
        else None
    )


@pytest.fixture(scope="module")
def varied_bodies():
    """Build a body per test cell and position, with valid surrounding rows and varied whitespace."""
    rng, bodies = Random(3), []
    for cell in (*CELLS, *(f'"{number}"' for number in CELLS), *EDGE_CASE_CELLS):
        for position in range(len(WIRE_FIELDS) + 1):
            cells = [json.dumps(value) for value in to_wire_row(candle())]
            cells[position] = cell
            separator = rng.choice((",", ",", " , ", ",\n\t"))
            bodies.append(
                f"{rng.choice(('', ' '))}[{ROW},[{separator.join(cells)}],{ROW}]"
            )
    return bodies


def _reference_parse_bodies(bodies):
    for call_no, body in enumerate(bodies):
        for row_no, cells in enumerate(
            json.loads(body, parse_int=str, parse_float=str), start=1
        ):
            values = [
                _parse_cell(cell, CANDLE_TYPES[name])
                for cell, name in zip(cells, WIRE_FIELDS)
            ]
            yield (call_no, row_no), values


def test_candles_round_trip_through_wire_format(spark):
    candles = [
        candle(0, open=42000.12345678),
        candle(1, volume=1e-8),
        candle(2, high=1.5e300),
    ]
    assert to_candle_multiset(
        pages.readable(pages.decode(_calls(spark, [page(*candles)])))
    ) == to_candle_multiset(candles)


def test_decoded_values_match_python_reference_parser(spark, varied_bodies):
    def get_wire_values(row):
        timestamps_ms = {
            name: epoch_ms(row[name]) for name in ("open_time", "close_time")
        }
        return [(row | timestamps_ms)[name] for name in WIRE_FIELDS]

    decoded_rows = collect(pages.readable(pages.decode(_calls(spark, varied_bodies))))
    expected = {
        row_key: row
        for row_key, row in _reference_parse_bodies(varied_bodies)
        if None not in row
    }
    assert {
        (row["call_no"], row["row_no"]): get_wire_values(row) for row in decoded_rows
    } == expected


def test_invalid_value_is_rejected_with_its_position(spark, varied_bodies):
    rejected_rows = collect(pages.get_rejected_rows(_calls(spark, varied_bodies)))
    expected = {
        row_key: row.index(None)
        for row_key, row in _reference_parse_bodies(varied_bodies)
        if None in row
    }
    assert {
        (row["call_no"], row["row_no"]): row["bad_position"] for row in rejected_rows
    } == expected


def test_entire_malformed_body_is_rejected_with_raw_text(spark):
    rejected_rows = (
        pages.get_rejected_rows(_calls(spark, MALFORMED_BODIES))
        .orderBy("call_no")
        .collect()
    )
    assert [row.raw_text for row in rejected_rows] == MALFORMED_BODIES
    errors = {(row.row_no, row.reason, row.bad_position) for row in rejected_rows}
    assert errors == {(0, "bad_body", None)}


def test_short_row_is_rejected_with_its_length(spark):
    rejected_df = pages.get_rejected_rows(
        _calls(spark, [f'[[],{ROW},[1,"x"]]'])
    ).orderBy("row_no")
    assert [tuple(row)[2:] for row in rejected_df.collect()] == [
        (1, "short_row", 0, "[]"),
        (3, "short_row", 2, '[1,"x"]'),
    ]


def test_empty_page_produces_no_candles_or_rejects(spark):
    responses_df = _calls(spark, ["[]", " [\n] "])
    assert (
        pages.decode(responses_df).isEmpty()
        and pages.get_rejected_rows(responses_df).isEmpty()
    )


def test_save_counts_malformed_records_once_per_call(spark, tmp_path):
    responses_df = _calls(spark, ["{}", f"[{ROW},[1],[2]]"])
    result = save_well_formed_rows(
        responses_df.union(responses_df), str(tmp_path / "decoded")
    )
    assert (result.candles.count(), result.malformed_bodies, result.malformed_rows) == (
        1,
        1,
        2,
    )


def test_rejected_rows_preserve_exact_raw_text(spark):
    rows = [
        "[ 1e400 ,\t1.10, 0.1234567890123456789012345,-0\n]",
        r'["],[", "\"]", "\\", "\u0031😀", [[1], {"a": [ ]}]]',
        "[]",
        f'["{"x" * 300_000}"]',
        *["[1.0]"] * 30_000,
    ]
    rejected_df = pages.get_rejected_rows(
        _calls(spark, [f" [ {ROW} ,{' , '.join(rows)}] "])
    ).orderBy("row_no")
    assert rejected_df.toArrow()["raw_text"].to_pylist() == rows
