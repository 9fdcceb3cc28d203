"""Common table expressions (CTEs) shared by the DuckDB queries.

All queries require each dataset to be registered as a view of the same name, and a UTC time zone.
"""

KEY = 'symbol, "interval", open_time'
VALUE_NAMES = (
    "close_time open high low close volume quote_asset_volume number_of_trades "
    "taker_buy_base_volume taker_buy_quote_volume"
).split()
VALUES = ", ".join(VALUE_NAMES)
CANDLE = f'open_time, close_time, symbol, "interval", {", ".join(VALUE_NAMES[1:])}'

BAD_OHLC = "(high < open OR high < close OR high < low OR low > open OR low > close)"
BAD_VALUES = f"({BAD_OHLC} OR open_time >= close_time OR volume < 0)"
NULL_CRITICAL = """(open_time IS NULL OR close_time IS NULL OR symbol IS NULL
    OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)"""
NULL_REQUIRED = f'({NULL_CRITICAL} OR "interval" IS NULL OR volume IS NULL)'

JSON_INTEGER = "-?(0|[1-9][0-9]*)"
JSON_NUMBER = JSON_INTEGER + "([.][0-9]+)?([eE][+-]?[0-9]+)?"

_DEDUP_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in ["volume", *VALUE_NAMES])

DEDUPLICATED = f"""
kept AS (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {_DEDUP_ORDER}) = 1)"""

LAST_LOADED = f"""
last_loaded AS (
    SELECT * FROM candle_loads WHERE NOT {NULL_REQUIRED}
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY load_id DESC, {_DEDUP_ORDER}, loaded_at DESC) = 1)"""

ACCEPTED = f"""
accepted AS (
    SELECT * FROM candle_loads
    WHERE load_id NOT IN (
        SELECT load_id FROM candle_loads WHERE {NULL_REQUIRED} OR {BAD_VALUES}
        UNION
        SELECT load_id FROM candle_loads GROUP BY load_id, {KEY} HAVING count(*) > 1))"""

INTERVAL_LABELS = """
labels AS (
    SELECT label AS "interval", seconds::BIGINT * 1000 AS length
    FROM (VALUES ('1s', 1), ('1m', 60), ('3m', 180), ('5m', 300), ('15m', 900), ('30m', 1800),
                 ('1h', 3600), ('2h', 7200), ('4h', 14400), ('6h', 21600), ('8h', 28800),
                 ('12h', 43200), ('1d', 86400), ('3d', 259200), ('1w', 604800), ('1M', 2419200)
    ) AS lengths (label, seconds))"""


def period_index_sql(timestamp_expr: str) -> str:
    """Build the SQL expression for a timestamp's period index. Requires a join to ``labels``."""
    return f"""CASE "interval"
        WHEN '1M' THEN year({timestamp_expr}) * 12 + month({timestamp_expr}) - 1
        WHEN '1w' THEN floor((epoch_ms({timestamp_expr}) + 3 * 86400000) / length)::BIGINT
        ELSE floor(epoch_ms({timestamp_expr}) / length)::BIGINT END"""


def period_start_sql(period_expr: str) -> str:
    """Build the SQL expression for a period index's start time. Requires a join to ``labels``."""
    return f"""CASE "interval"
        WHEN '1M' THEN make_timestamp(({period_expr}) // 12, ({period_expr}) % 12 + 1, 1, 0, 0, 0)
        WHEN '1w' THEN epoch_ms(({period_expr}) * length - 3 * 86400000)
        ELSE epoch_ms(({period_expr}) * length) END::TIMESTAMPTZ"""


def find_gaps_sql(table: str) -> str:
    """Build a complete query that finds ranges of missing periods between a table's rows."""
    return f"""
WITH {INTERVAL_LABELS},
filled AS (
    SELECT DISTINCT symbol, "interval", length, {period_index_sql("open_time")} AS period
    FROM {table} JOIN labels USING ("interval")
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL),
neighbours AS (
    SELECT *, lead(period) OVER (PARTITION BY symbol, "interval" ORDER BY period) AS next_period
    FROM filled)
SELECT symbol, "interval", {period_start_sql("period + 1")} AS gap_start,
       {period_start_sql("next_period")} AS gap_end, next_period - period - 1 AS missing
FROM neighbours WHERE next_period > period + 1"""


def _midnight_ms_sql(date_col: str, digits: str) -> str:
    return f"""CASE WHEN regexp_full_match({date_col}, '[0-9]{{4}}-[0-9]{{{digits}}}-[0-9]{{{digits}}}')
        AND {date_col} >= '0001' THEN epoch_ms(try_cast({date_col} AS DATE)::TIMESTAMP) END"""


def _requests_cte(digits: str) -> str:
    # DuckDB's upper() maps characters one-to-one, but full Unicode casing expands sharp s to "SS".
    return f"""{INTERVAL_LABELS},
with_defaults AS (
    SELECT request_id, submitted_at,
           upper(replace(coalesce(symbol, 'BTCUSDT'), 'ß', 'SS')) AS symbol,
           coalesce("interval", '1m') AS "interval", coalesce(write_mode, 'upsert') AS write_mode,
           coalesce(dry_run, false) AS dry_run, coalesce(batch_size, 1000) AS batch_size,
           {_midnight_ms_sql("start_date", digits)} AS start_ms,
           {_midnight_ms_sql("end_date", digits)} + 86399000 AS end_ms
    FROM ingest_requests),
requests AS (
    SELECT *, CASE WHEN write_mode NOT IN ('append', 'upsert') THEN 'bad_mode'
                   WHEN batch_size < 1 OR batch_size > 1000 THEN 'bad_batch_size'
                   WHEN start_ms IS NULL THEN 'bad_start_date'
                   WHEN end_ms IS NULL THEN 'bad_end_date'
                   WHEN length IS NULL THEN 'bad_interval' END AS reason
    FROM with_defaults LEFT JOIN labels USING ("interval")),
valid AS (SELECT * FROM requests WHERE reason IS NULL)"""


REQUESTS = _requests_cte(digits="2")
LENIENT_REQUESTS = _requests_cte(digits="1,2")

WIRE = f"""
calls AS (SELECT DISTINCT * FROM feed_responses),
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM calls WHERE http_status = 200),
bodies AS (
    SELECT request_id, call_no, symbol, "interval", json_extract(document, '$[*]') AS elements,
           coalesce(json_type(document) = 'ARRAY'
                    AND list_has_all(['ARRAY'], json_type(document, '$[*]')), false) AS body_fits
    FROM documents),
texts AS (
    SELECT request_id, call_no, symbol, "interval", generate_subscripts(elements, 1)::INT AS row_no,
           json_extract_string(unnest(elements), '$[*]') AS cells
    FROM bodies WHERE body_fits),
wire_rows AS (
    SELECT *, list_min(list_filter(range(11), lambda place: NOT coalesce(CASE
        WHEN place IN (0, 6) THEN regexp_full_match(cells[place + 1], '{JSON_INTEGER}')
             AND try_cast(cells[place + 1] AS BIGINT) BETWEEN 0 AND 253402300799999
        WHEN place = 8 THEN regexp_full_match(cells[place + 1], '{JSON_INTEGER}')
             AND try_cast(cells[place + 1] AS INT) IS NOT NULL
        ELSE regexp_full_match(cells[place + 1], '{JSON_NUMBER}')
             AND isfinite(try_cast(cells[place + 1] AS DOUBLE)) END, false))) AS misfit
    FROM texts),
wire AS MATERIALIZED (
    SELECT request_id, call_no, row_no, epoch_ms(cells[1]::BIGINT)::TIMESTAMPTZ AS open_time,
           epoch_ms(cells[7]::BIGINT)::TIMESTAMPTZ AS close_time, symbol, "interval",
           cells[2]::DOUBLE AS open, cells[3]::DOUBLE AS high, cells[4]::DOUBLE AS low,
           cells[5]::DOUBLE AS close, cells[6]::DOUBLE AS volume,
           cells[8]::DOUBLE AS quote_asset_volume, cells[9]::INT AS number_of_trades,
           cells[10]::DOUBLE AS taker_buy_base_volume, cells[11]::DOUBLE AS taker_buy_quote_volume
    FROM wire_rows WHERE misfit IS NULL),
malformed AS (
    SELECT request_id, call_no FROM bodies WHERE NOT body_fits
    UNION
    SELECT request_id, call_no FROM wire_rows WHERE misfit IS NOT NULL),
page_rows AS (SELECT * FROM wire ANTI JOIN malformed USING (request_id, call_no))"""


def upsert_cte(source: str, order_by: str, stored: str = "candles") -> str:
    """Build the ``upserted`` CTE, which merges the latest source row per key into ``stored``."""
    return f"""
winners AS (
    SELECT {CANDLE} FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by} DESC) = 1),
upserted AS (
    SELECT {CANDLE} FROM {stored} ANTI JOIN winners USING ({KEY})
    UNION ALL
    SELECT winners.* FROM winners LEFT JOIN {stored} USING ({KEY}))"""
