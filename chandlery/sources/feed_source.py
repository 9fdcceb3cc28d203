"""Spark data source for the live feed, supporting ``spark.read`` and ``spark.readStream``.

    spark.dataSource.register(FeedSource)
    pages = spark.read.format("candle_feed").options(
        url=endpoint, symbol="AAABBB,CCCBBB", interval="1m",
        start_date="2024-01-01", end_date="2024-01-31", batch_size=1000,
    ).load()
    candles = parse_feed_candles(pages)

The range can also be given in epoch milliseconds, as ``start_ms`` and ``end_ms``. Other options
are ``api_key``, ``timeout_s``, ``lanes`` (the number of parallel readers) and ``pause_folder``, a
shared directory that a throttled reader uses to pause the others; without it, ``lanes`` defaults
to 1. A stream with no end tails the feed, reading candles once they have closed. It processes a
backlog in micro-batches of ``max_batch_pages``; with the ``availableNow`` trigger, Spark runs only
one micro-batch.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from chandlery.functions.clock import DAY_MS, LAST_EPOCH_MS, SECOND_MS
from chandlery.functions.intervals import INTERVAL_MS, INTERVAL_LABELS
from chandlery.operators.pages import extract_page_candles, with_parsed_page
from chandlery.operators.requests import DEFAULT_INTERVAL, DEFAULT_SYMBOL
from chandlery.protocol import CALLS_PER_MINUTE, MAX_PAGE_SIZE, STATUS_OK, TIMEOUT_S
from chandlery.sources.feed_client import (
    DEFAULT_LANES,
    Clock,
    HttpTransport,
    PageQuery,
    Pager,
    SharedPause,
    Transport,
)

MAX_BATCH_PAGES = 60 * CALLS_PER_MINUTE

_LONGEST_MONTH_MS = 31 * DAY_MS


class FeedError(RuntimeError):
    """Raised when the feed rejects a call, retries are exhausted, or pagination cannot continue."""


def _midnight_ms(day: str) -> int:
    if not re.fullmatch("[0-9]{4}(-[0-9]{1,2}){2}", day):
        raise ValueError(f"Invalid date {day!r}; write it as YYYY-MM-DD")
    return int(datetime(*map(int, day.split("-")), tzinfo=UTC).timestamp()) * SECOND_MS


@dataclass
class _FeedPartition(InputPartition):
    ranges: list[PageQuery]
    lanes: int


class _RangeReader(DataSourceReader):
    """Batch reader that partitions each symbol's time range and fetches pages on the executors."""

    def __init__(self, options: Mapping[str, str], transport: Transport, clock: Clock):
        self.transport, self.clock = transport, clock
        self.symbols = options.get("symbol", DEFAULT_SYMBOL).upper().split(",")
        self.interval = options.get("interval", DEFAULT_INTERVAL)
        self.page_size = int(options.get("batch_size", MAX_PAGE_SIZE))
        self.pause = (
            SharedPause(options["pause_folder"]) if "pause_folder" in options else None
        )
        self.lanes = int(options.get("lanes", DEFAULT_LANES if self.pause else 1))
        self.start_ms = int(
            options.get("start_ms") or _midnight_ms(options["start_date"])
        )
        self.end_ms = int(options.get("end_ms", LAST_EPOCH_MS))
        if "end_date" in options and "end_ms" not in options:
            self.end_ms = _midnight_ms(options["end_date"]) + DAY_MS - SECOND_MS
        if self.interval not in INTERVAL_LABELS:
            raise ValueError(
                f"Invalid interval {self.interval!r}; use one of {INTERVAL_LABELS}"
            )
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"batch_size must be from 1 to {MAX_PAGE_SIZE}")

    def lanes_for(self, start_ms: int, end_ms: int) -> list[_FeedPartition]:
        """Split a range into page-aligned queries per symbol and assign them to partitions."""
        page_ms = self.page_size * INTERVAL_MS[self.interval]
        step_ms = (max(end_ms - start_ms, 0) // (page_ms * self.lanes) + 1) * page_ms
        queries = [
            PageQuery(
                symbol,
                self.interval,
                start,
                min(start + step_ms - 1, end_ms),
                self.page_size,
            )
            for symbol in self.symbols
            for start in range(start_ms, end_ms + 1, step_ms)
        ]
        parallelism = max(1, min(self.lanes, len(queries)))
        return [
            _FeedPartition(queries[i::parallelism], parallelism)
            for i in range(parallelism)
        ]

    def partitions(self) -> list[_FeedPartition]:
        return self.lanes_for(self.start_ms, self.end_ms)

    def read(self, partition: _FeedPartition) -> Iterator[tuple]:
        pager = Pager(self.transport, partition.lanes, self.clock, self.pause)
        for call in (call for query in partition.ranges for call in pager.calls(query)):
            status, body, _ = call.reply
            if call.fatal:
                raise FeedError(
                    f"Feed answered {status or 'nothing'} to {call.query}: {body}"
                )
            if status == STATUS_OK:
                yield call.query.symbol, call.query.interval, call.query.start_ms, status, body


class _CursorReader(DataSourceStreamReader):
    """Stream reader whose checkpointed offset is the first unread ``open_time``.

    Spark requests a batch's end offset without passing its start offset, so the reader tracks the
    end of the last planned batch. After a restart, Spark replans that batch first.
    """

    def __init__(self, reader: _RangeReader, max_batch_pages: int):
        self._ranges = reader
        self._cursor_ms = reader.start_ms
        pages_per_symbol = max(1, max_batch_pages // len(reader.symbols))
        self._batch_ms = (
            pages_per_symbol * reader.page_size * INTERVAL_MS[reader.interval]
        )

    def initialOffset(self) -> dict:
        return {"cursor_ms": self._ranges.start_ms}

    def latestOffset(self) -> dict:
        reader = self._ranges
        period_ms = (
            _LONGEST_MONTH_MS
            if reader.interval == "1M"
            else INTERVAL_MS[reader.interval]
        )
        last_closed_ms = int(reader.clock.now() * SECOND_MS) - period_ms
        batch_end_ms = min(
            min(reader.end_ms, last_closed_ms) + 1, self._cursor_ms + self._batch_ms
        )
        return {"cursor_ms": max(self._cursor_ms, batch_end_ms)}

    def partitions(self, start: dict, end: dict) -> list[_FeedPartition]:
        if end["cursor_ms"] < start["cursor_ms"]:
            raise FeedError(f"The cursor would go back from {start} to {end}")
        self._cursor_ms = end["cursor_ms"]
        return self._ranges.lanes_for(start["cursor_ms"], end["cursor_ms"] - 1)

    def read(self, partition: _FeedPartition) -> Iterator[tuple]:
        return self._ranges.read(partition)


class FeedSource(DataSource):
    """Data source that returns one row per page of the requested series and time range."""

    @classmethod
    def name(cls) -> str:
        return "candle_feed"

    def schema(self) -> str:
        return "symbol string, `interval` string, start_ms bigint, http_status int, body string"

    def transport(self) -> Transport:
        """Create the transport for feed calls. Override to use a different client."""
        timeout_s = float(self.options.get("timeout_s", TIMEOUT_S))
        return HttpTransport(
            self.options["url"], self.options.get("api_key"), timeout_s
        )

    def clock(self) -> Clock:
        """Return the clock used to get the current time and to sleep."""
        return Clock()

    def reader(self, schema: StructType) -> _RangeReader:
        return _RangeReader(self.options, self.transport(), self.clock())

    def streamReader(self, schema: StructType) -> _CursorReader:
        max_batch_pages = int(self.options.get("max_batch_pages", MAX_BATCH_PAGES))
        return _CursorReader(self.reader(schema), max_batch_pages)


def parse_feed_candles(pages_df: DataFrame) -> DataFrame:
    """Parse feed pages into candle rows. A malformed page fails the job."""
    error = "raise_error(concat('Malformed page of ', symbol, ' at ', start_ms))"
    parsed_df = with_parsed_page(pages_df).withColumn(
        "page", expr(f"coalesce(page, {error})")
    )
    return extract_page_candles(parsed_df, keep=()).drop("row_no")
