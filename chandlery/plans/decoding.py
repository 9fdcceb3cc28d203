"""Queries that parse JSON pages and records into typed candles, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import wire
from chandlery.functions.sql import quote_columns
from chandlery.jobs.landing import save_well_formed_rows
from chandlery.operators import pages, records
from chandlery.operators.versions import union_batches
from chandlery.schema import CALL_KEY, CANDLE_TYPES, SERIES
from chandlery.sources.datasets import LOADS, RECORDS, RESPONSES
from chandlery.workspace import new_shared_path, save


def _read_successful_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_successful_calls(RESPONSES.read(spark, data_dir))


def decode_wire_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed wire rows and save them as candles, logging what is skipped."""
    return save_well_formed_rows(
        RESPONSES.read(spark, data_dir), new_shared_path(spark, "decoded")
    ).candles


def quarantine_wire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed response bodies and wire rows, writing their raw text to quarantine."""
    rejected_rows = pages.get_rejected_rows(_read_successful_calls(spark, data_dir))
    return save(rejected_rows, new_shared_path(spark, "quarantined-wire-rows")).drop(
        "raw_text"
    )


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON record into a candle with UTC date parts, or report its rejection reason."""
    return records.with_calendar_parts(
        records.parse_records(RECORDS.read(spark, data_dir))
    )


def decode_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into untyped wire rows and return the element count of each row."""
    raw_rows = pages.parse_raw_rows(_read_successful_calls(spark, data_dir))
    return raw_rows.filter("row_no > 0").selectExpr(
        *CALL_KEY, "row_no", "size(cells) AS elements"
    )


def parse_positional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map well-formed wire rows to the candle schema by field position."""
    return pages.readable(pages.decode(_read_successful_calls(spark, data_dir))).drop(
        *CALL_KEY, "row_no"
    )


def epoch_ms_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed wire row's open and close times as timestamps and epoch millis."""
    return pages.readable(
        pages.decode(_read_successful_calls(spark, data_dir))
    ).selectExpr(
        *CALL_KEY,
        "row_no",
        "open_time",
        "close_time",
        "unix_millis(open_time) AS open_ms",
        "unix_millis(close_time) AS close_ms",
    )


def project_storage_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast wire rows with decimal string amounts to the table's types and column order."""
    field_exprs = (
        (
            f"{wire.extract_field('cells', name)} AS {name}"
            if CANDLE_TYPES[name] == "timestamp"
            else f"cells[{position}] AS {name}"
        )
        for position, name in enumerate(wire.WIRE_FIELDS)
    )
    valid_rows = pages.parse_validated_rows(
        _read_successful_calls(spark, data_dir)
    ).filter("cells IS NOT NULL")
    return records.to_storage_rows(
        valid_rows.selectExpr(*field_exprs, *quote_columns(SERIES))
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC year, month and day columns to the loaded candles."""
    return records.with_calendar_parts(LOADS.read(spark, data_dir))


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the candles from pages, records and loads into one batch, keeping duplicates."""
    valid_records = records.parse_records(RECORDS.read(spark, data_dir)).filter(
        "reason IS NULL"
    )
    return union_batches(
        parse_positional_rows(spark, data_dir),
        valid_records,
        LOADS.read(spark, data_dir),
    )
