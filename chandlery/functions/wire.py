"""The feed's wire format: a page is a JSON array of rows, and each row is an array of values."""

from chandlery.functions.clock import from_epoch_ms
from chandlery.functions.json_text import (
    END_SENTINEL,
    parse_json_strict,
    to_finite_double,
    to_integer,
)
from chandlery.functions.sql import let
from chandlery.schema import CANDLE_TYPES

# Fields of a wire row, in positional order. Extra elements are ignored.
WIRE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
)
_FIELD_TYPES = [CANDLE_TYPES[name] for name in WIRE_FIELDS]

# Patterns for simple numeric values with too few digits to overflow their type.
_SAFE_VALUE_PATTERNS = {
    "timestamp": "[1-9][0-9]{0,13}+",
    "int": "(?:0|[1-9][0-9]{0,8}+)",
    "double": "(?:0|[1-9][0-9]{0,30}+)(?:[.][0-9]++)?+",
}
_SAFE_ROW_PATTERN = ",".join(
    rf'\s*+(?:"{_SAFE_VALUE_PATTERNS[dtype]}"|{_SAFE_VALUE_PATTERNS[dtype]})\s*+'
    for dtype in _FIELD_TYPES
)

# Matches any opening bracket, except the outermost, that is not followed by eleven safe values.
_SUSPECT_ROW_PATTERN = rf"\[(?<!^.)(?!{_SAFE_ROW_PATTERN}[,\]])"


def page_rows(body: str) -> str:
    """Build SQL to parse a page into string arrays, or null if it is not an array of arrays."""
    parsed = parse_json_strict(body, "array<array<string>>", f'[["{END_SENTINEL}"]]')
    return let(
        "page", parsed, "IF(forall(page, cells -> cells IS NOT NULL), page, NULL)"
    )


def extract_field(row: str, name: str) -> str:
    """Build SQL to extract and cast a wire row field. Only meaningful for well-formed rows."""
    raw_value = f"get({row}, {WIRE_FIELDS.index(name)})"
    if CANDLE_TYPES[name] == "timestamp":
        return from_epoch_ms(f"try_cast({raw_value} AS bigint)")
    return f"try_cast({raw_value} AS {CANDLE_TYPES[name]})"


def _safe_cast(text: str, dtype: str) -> str:
    if dtype == "timestamp":
        return from_epoch_ms(to_integer(text, "bigint"))
    return to_integer(text, dtype) if dtype == "int" else to_finite_double(text)


def first_invalid_index(row: str) -> str:
    """Build SQL for the index of the first missing or invalid value, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN {_safe_cast(f'get({row}, {index})', dtype)} IS NULL THEN {index}"
        for index, dtype in enumerate(_FIELD_TYPES)
    )
    return f"CASE {when_clauses} END"


def parse_rows_permissive(body: str) -> str:
    """Build SQL to parse a page like ``page_rows``, replacing malformed rows with null.

    A single regex search validates typical pages. Only suspect pages are validated field by field.
    """
    rows = page_rows(body)
    validated = f"transform({rows}, cells -> IF({first_invalid_index('cells')} IS NULL, cells, NULL))"
    return f"IF({body} RLIKE r'{_SUSPECT_ROW_PATTERN}', {validated}, {rows})"


def parse_rows_strict(body: str) -> str:
    """Build SQL to parse a page into rows, or null if the body or any row is malformed."""
    all_valid = "forall(checked, cells -> cells IS NOT NULL)"
    return let(
        "checked", parse_rows_permissive(body), f"IF({all_valid}, checked, NULL)"
    )
