"""Row builders and helpers for tests. All markets, prices and feed responses are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.intervals import INTERVAL_MS
from chandlery.functions.wire import WIRE_FIELDS
from chandlery.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from chandlery.sources.datasets import Dataset

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2024, 2, 28, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SYMBOL = "AAADOVX"

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def candle(period: float = 0, interval: str = "1m", **changes) -> dict:
    """Build a valid candle that opens ``period`` intervals after ``START``."""
    duration = INTERVAL_MS.get(interval, 60_000) * MILLISECOND
    open_time = START + period * duration
    values = (
        open_time,
        open_time + duration - MILLISECOND,
        SYMBOL,
        interval,
        10.0,
        12.0,
        9.0,
        11.0,
    )
    return dict(zip(CANDLE_COLUMNS, (*values, 4.0, 42.0, 7, 2.0, 21.0))) | changes


def with_load_metadata(
    load_id: int, *candles: dict, loaded_at: datetime = START + DAY
) -> list[dict]:
    return [{"load_id": load_id, "loaded_at": loaded_at, **row} for row in candles]


def request(request_id: int = 1, **changes) -> dict:
    """Build a request for one-minute candles on the ``START`` date."""
    day = START.date().isoformat()
    base_fields = {
        "request_id": request_id,
        "submitted_at": START + DAY,
        "symbol": SYMBOL,
    }
    return base_fields | {"start_date": day, "end_date": day} | changes


def to_wire_row(row: dict) -> list:
    def serialize_value(value: object) -> object:
        if isinstance(value, datetime):
            return epoch_ms(value)
        return repr(value) if isinstance(value, float) else value

    return [*(serialize_value(row[name]) for name in WIRE_FIELDS), "0"]


def page(*candles: dict) -> str:
    return json.dumps([to_wire_row(row) for row in candles], separators=(",", ":"))


def response(
    request_id: int, call_no: int, body: str | None, cursor: int = 0, **changes
) -> dict:
    """Build a response to ``request`` whose page starts ``cursor`` minutes after ``START``."""
    return {
        "request_id": request_id,
        "call_no": call_no,
        "sent_at": START + DAY + timedelta(seconds=call_no),
        "symbol": SYMBOL,
        "interval": "1m",
        "start_ms": epoch_ms(START + cursor * MINUTE),
        "end_ms": epoch_ms(START + DAY) - 1000,
        "page_limit": 1000,
        "http_status": 200,
        "elapsed_ms": 50 + call_no,
        "body": body,
    } | changes


def fetched(request_id: int, *candles: dict, **changes) -> list[dict]:
    """Build the responses for a complete fetch: one page of candles, then a final empty page."""
    next_cursor = {"start_ms": epoch_ms(candles[-1]["close_time"]) + 1}
    return [
        response(request_id, 1, page(*candles), **changes),
        response(request_id, 2, "[]", **changes | next_cursor),
    ]


def to_arrow(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    fields = [(name.strip("`"), _ARROW_TYPES[dtype]) for name, dtype in columns]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = CANDLE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema))


def collect(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_candle_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    """Return the candles as a multiset, ignoring row order but preserving duplicates."""
    records = collect(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[name] for name in CANDLE_COLUMNS) for row in records)


def write_file(path: Path, rows: Iterable[dict], dataset: Dataset) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, dataset.schema), path)
    return str(path)


def write_datasets(directory: Path, tables: Mapping[Dataset, Iterable[dict]]) -> str:
    for dataset, rows in tables.items():
        write_file(Path(dataset.path_in(str(directory))), rows, dataset)
    return str(directory)


def list_parquet_files(directory: Path) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}
