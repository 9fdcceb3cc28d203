"""The candle data model and explicit schemas for all inputs.

A candle aggregates the trades of one market over one period. A *series* is a symbol and an
interval; a candle's *key* is its series and its ``open_time``. Schemas are never inferred.
"""

CANDLE_TYPES = {
    "open_time": "timestamp",
    "close_time": "timestamp",
    "symbol": "string",
    "interval": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "quote_asset_volume": "double",
    "number_of_trades": "int",
    "taker_buy_base_volume": "double",
    "taker_buy_quote_volume": "double",
}

SERIES = ("symbol", "interval")
KEY = (*SERIES, "open_time")
CANDLE_COLUMNS = tuple(CANDLE_TYPES)
REQUIRED_COLUMNS = CANDLE_COLUMNS[:9]
VALUE_COLUMNS = tuple(name for name in CANDLE_COLUMNS if name not in KEY)

# Keys identifying a load of typed candles and an ingestion run. Higher ids are more recent.
LOAD_KEY = ("load_id",)
RUN_KEY = ("request_id",)

# Identifies one feed call. Landed responses with the same key are duplicates.
CALL_KEY = ("request_id", "call_no")

CANDLE_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for name, data_type in CANDLE_TYPES.items()
)

LOAD_SCHEMA = f"load_id bigint, loaded_at timestamp, {CANDLE_SCHEMA}"

RECORD_SCHEMA = "record_id bigint, source_file string, payload string"

REQUEST_SCHEMA = (
    "request_id bigint, submitted_at timestamp, symbol string, `interval` string, "
    "start_date string, end_date string, write_mode string, dry_run boolean, batch_size int"
)

RESPONSE_SCHEMA = (
    "request_id bigint, call_no int, sent_at timestamp, symbol string, `interval` string, "
    "start_ms bigint, end_ms bigint, page_limit int, http_status int, retry_after_s int, "
    "elapsed_ms int, body string"
)

MARKET_SCHEMA = (
    "symbol string, base_asset string, quote_asset string, "
    "listed_at timestamp, delisted_at timestamp"
)
