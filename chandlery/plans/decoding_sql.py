"""DuckDB SQL reference queries for ``chandlery.plans.decoding``."""

from chandlery.plans.shared_sql import CANDLE, JSON_NUMBER, WIRE
from chandlery.schema import CANDLE_TYPES, REQUIRED_COLUMNS

DECODE_WIRE_PAGES = f"WITH {WIRE} SELECT * FROM wire"

PARSE_POSITIONAL_ROWS = f"WITH {WIRE} SELECT {CANDLE} FROM wire"

PROJECT_STORAGE_ROW = PARSE_POSITIONAL_ROWS

DECODE_JSON_PAGES = f"""
WITH {WIRE} SELECT request_id, call_no, row_no, len(cells)::INT AS elements FROM texts"""

EPOCH_MS_TIMESTAMPS = f"""
WITH {WIRE}
SELECT request_id, call_no, row_no, open_time, close_time,
       epoch_ms(open_time) AS open_ms, epoch_ms(close_time) AS close_ms
FROM wire"""

QUARANTINE_WIRE_ROWS = f"""
WITH {WIRE}
SELECT request_id, call_no, 0 AS row_no, 'bad_body' AS reason, NULL::INT AS bad_position
FROM bodies WHERE NOT body_fits
UNION ALL
SELECT request_id, call_no, row_no, 'short_row', len(cells)::INT
FROM wire_rows WHERE len(cells) < 11
UNION ALL
SELECT request_id, call_no, row_no, 'bad_value', misfit::INT
FROM wire_rows WHERE len(cells) >= 11 AND misfit IS NOT NULL"""

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d([.]\d{3})?(Z|[+-]\d\d:\d\d)"


def _cast_field_sql(name: str, data_type: str) -> str:
    text = f"(document ->> '{name}')"
    json_type = f"json_type(document, '$.{name}')"
    is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    if data_type == "string":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    if data_type == "int":
        return f"CASE WHEN {is_integer} THEN try_cast({text} AS INT) END"
    if data_type == "double":
        number = f"try_cast({text} AS DOUBLE)"
        return f"CASE WHEN {text} ~ '{JSON_NUMBER}' AND isfinite({number}) THEN {number} END"
    epoch_ms = f"""CASE WHEN {is_integer} THEN try_cast({text} AS BIGINT)
        WHEN {text} ~ '{_ISO_INSTANT}' THEN epoch_ms(try_cast({text} AS TIMESTAMPTZ)) END"""
    return f"CASE WHEN {epoch_ms} BETWEEN 0 AND 253402300799999 THEN epoch_ms({epoch_ms})::TIMESTAMPTZ END"


_TYPED_COLUMNS = ", ".join(
    f'{_cast_field_sql(name, data_type)} AS "{name}"'
    for name, data_type in CANDLE_TYPES.items()
)
_MISSING_REQUIRED = " OR ".join(
    f"(document ->> '{name}') IS NULL" for name in REQUIRED_COLUMNS
)
_TYPE_MISMATCH = " OR ".join(
    f"""((document ->> '{name}') IS NOT NULL AND "{name}" IS NULL)"""
    for name in CANDLE_TYPES
)

_RECORDS = f"""
payloads AS (
    SELECT record_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM candle_records),
typed AS (SELECT *, {_TYPED_COLUMNS} FROM payloads),
records AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN {_MISSING_REQUIRED} THEN 'missing_value'
                   WHEN {_TYPE_MISMATCH} THEN 'bad_type' END AS reason
    FROM typed)"""

_CALENDAR = ", ".join(
    f"{part}(open_time)::INT AS {part}" for part in ("year", "month", "day")
)

LOAD_TYPED = f"""
WITH {_RECORDS}
SELECT record_id, reason, {CANDLE}, {_CALENDAR} FROM records WHERE reason IS NULL
UNION ALL BY NAME
SELECT record_id, reason FROM records WHERE reason IS NOT NULL"""

CALENDAR_PARTS = f"SELECT *, {_CALENDAR} FROM candle_loads"

CONCAT_BATCHES = f"""
WITH {WIRE}, {_RECORDS}
SELECT {CANDLE} FROM wire
UNION ALL
SELECT {CANDLE} FROM records WHERE reason IS NULL
UNION ALL
SELECT {CANDLE} FROM candle_loads"""
