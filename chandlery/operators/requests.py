"""Defaults, validation and time range handling for ingestion requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, expr, lit, regexp_replace

from chandlery.functions.clock import (
    DAY_MS,
    SECOND_MS,
    epoch_day_to_date,
    midnight_ms,
    parse_iso_date,
)
from chandlery.functions.intervals import INTERVAL, INTERVAL_LABELS, length_ms
from chandlery.functions.sql import floor_div, alias_exprs, is_in, quote_columns
from chandlery.operators.spans import merge_spans
from chandlery.protocol import MAX_PAGE_SIZE
from chandlery.schema import SERIES

APPEND = "append"
UPSERT = "upsert"
WRITE_MODES = (APPEND, UPSERT)

DEFAULT_SYMBOL = "BTCUSDT"
DEFAULT_INTERVAL = "1m"

_SLICES_PER_TASK = 50_000


@dataclass(frozen=True)
class Request:
    """Options for a single ingestion run.

    Each range bound is either a UTC date or epoch milliseconds. Both bounds are inclusive.
    """

    start_date: str | None = None
    end_date: str | None = None
    symbol: str = DEFAULT_SYMBOL
    interval: str = DEFAULT_INTERVAL
    write_mode: str = UPSERT
    dry_run: bool = False
    batch_size: int = MAX_PAGE_SIZE
    request_id: int = 1
    start_ms: int | None = None
    end_ms: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return this request as a single-row DataFrame."""
        df = spark.range(0, 1, numPartitions=1).select(
            lit(self.request_id).cast("bigint").alias("request_id"),
            current_timestamp().alias("submitted_at"),
            lit(self.symbol).alias("symbol"),
            lit(self.interval).alias("interval"),
            lit(self.start_date).cast("string").alias("start_date"),
            lit(self.end_date).cast("string").alias("end_date"),
            lit(self.write_mode).alias("write_mode"),
            lit(self.dry_run).alias("dry_run"),
            lit(self.batch_size).alias("batch_size"),
            lit(self.start_ms).cast("bigint").alias("start_ms"),
            lit(self.end_ms).cast("bigint").alias("end_ms"),
        )
        return normalize_dates(df)


def normalize_dates(requests: DataFrame) -> DataFrame:
    """Zero-pad single-digit months and days, so ``2024-2-5`` becomes ``2024-02-05``."""
    single_digit_pattern = "-([0-9])(?![0-9])"
    date_columns = ("start_date", "end_date")
    return requests.withColumns(
        {
            name: regexp_replace(name, single_digit_pattern, "-0$1")
            for name in date_columns
        }
    )


def with_range_bounds(requests: DataFrame) -> DataFrame:
    """Add ``start_ms`` (00:00:00 on the start date) and ``end_ms`` (23:59:59 on the end date).

    If these columns already exist, their non-null values take precedence over the dates.
    """
    bounds = {
        "start_ms": expr(midnight_ms(parse_iso_date("start_date"))),
        "end_ms": expr(
            f"{midnight_ms(parse_iso_date('end_date'))} + {DAY_MS - SECOND_MS}"
        ),
    }
    for name in bounds.keys() & requests.columns:
        bounds[name] = coalesce(name, bounds[name])
    return requests.withColumns(bounds)


def validate(requests: DataFrame) -> DataFrame:
    """Apply defaults, uppercase the symbol, and add a rejection ``reason`` to invalid requests.

    A reversed range is valid but contains no candles.
    """
    with_defaults = with_range_bounds(requests).selectExpr(
        "request_id",
        "submitted_at",
        f"upper(coalesce(symbol, '{DEFAULT_SYMBOL}')) AS symbol",
        f"coalesce({INTERVAL}, '{DEFAULT_INTERVAL}') AS {INTERVAL}",
        f"coalesce(write_mode, '{UPSERT}') AS write_mode",
        "coalesce(dry_run, false) AS dry_run",
        f"coalesce(batch_size, {MAX_PAGE_SIZE}) AS batch_size",
        "start_ms",
        "end_ms",
    )
    return with_defaults.selectExpr(
        "*",
        f"""CASE
            WHEN NOT {is_in("write_mode", WRITE_MODES)} THEN 'bad_mode'
            WHEN batch_size NOT BETWEEN 1 AND {MAX_PAGE_SIZE} THEN 'bad_batch_size'
            WHEN start_ms IS NULL THEN 'bad_start_date'
            WHEN end_ms IS NULL THEN 'bad_end_date'
            WHEN NOT {is_in(INTERVAL, INTERVAL_LABELS)} THEN 'bad_interval'
        END AS reason""",
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests in normalized form."""
    return validate(requests).filter("reason IS NULL").drop("reason")


def _with_slice_counts(requests: DataFrame, pages_per_slice: int) -> DataFrame:
    """Return valid, non-empty requests with their slice ``width`` and number of ``slices``."""
    return (
        get_valid_requests(requests)
        .filter("start_ms <= end_ms")
        .selectExpr("*", f"batch_size * {length_ms()} * {pages_per_slice} AS width")
        .selectExpr("*", "(end_ms - start_ms) div width + 1 AS slices")
    )


def count_pages(requests: DataFrame) -> int:
    """Count the pages needed for all valid requests, assuming no candles are missing."""
    return (
        _with_slice_counts(requests, 1)
        .selectExpr("coalesce(sum(slices), 0)")
        .first()[0]
    )


def split_into_slices(requests: DataFrame, pages_per_slice: int = 1) -> DataFrame:
    """Split each valid request's range into disjoint slices that can be fetched independently.

    Slices are repartitioned in chunks before being exploded, so that a request for years of
    one-second candles is not expanded by a single task.
    """
    chunks = _with_slice_counts(requests, pages_per_slice).selectExpr(
        "*", f"explode(sequence(1L, slices, {_SLICES_PER_TASK}L)) AS first_slice"
    )
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    last_slice = f"least(first_slice + {_SLICES_PER_TASK - 1}, slices)"
    return (
        chunks.repartition(num_partitions, "request_id", "first_slice")
        .selectExpr("*", f"explode(sequence(first_slice, {last_slice})) AS slice_no")
        .selectExpr(
            "request_id",
            "slice_no",
            *quote_columns(SERIES),
            "start_ms + (slice_no - 1) * width AS start_ms",
            "least(start_ms + slice_no * width - 1, end_ms) AS end_ms",
            "batch_size AS page_limit",
        )
    )


def merge_date_ranges(requests: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent requested date ranges per series, excluding dry runs.

    Requests are pre-aggregated by start day, so the window processes at most one row per
    calendar day, regardless of how many requests a series has.
    """
    by_first_day = (
        get_valid_requests(requests)
        .filter("NOT dry_run AND start_ms <= end_ms")
        .selectExpr(
            *quote_columns(SERIES),
            f"{floor_div('start_ms', DAY_MS)} AS first_day",
            f"{floor_div('end_ms', DAY_MS)} AS last_day",
        )
        .groupBy(*SERIES, "first_day")
        .agg(
            *alias_exprs(
                requests="count(*)",
                days_asked="sum(last_day - first_day + 1)",
                last_day="max(last_day)",
            )
        )
    )
    return merge_spans(
        by_first_day,
        SERIES,
        start="first_day",
        reach="last_day + 1",
        first_date=epoch_day_to_date("min(first_day)"),
        last_date=epoch_day_to_date("max(last_day)"),
        requests="sum(requests)",
        days_saved="sum(days_asked) - (max(last_day) - min(first_day) + 1)",
    )
