"""Parse landed feed responses into typed candles. All parsing uses built-in Spark expressions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import wire
from chandlery.functions.json_text import extract_inner_arrays
from chandlery.functions.sql import evaluate_once, quote_columns
from chandlery.protocol import IS_PAGE
from chandlery.schema import CALL_KEY, CANDLE_COLUMNS, SERIES

# The 13 candle columns, parsed from the wire row in ``cells``. Series keys come from the response.
_CANDLE_EXPRS = [
    (
        f"`{name}`"
        if name in SERIES
        else f"{wire.extract_field('cells', name)} AS `{name}`"
    )
    for name in CANDLE_COLUMNS
]

# Expressions over ``page`` from ``with_parsed_page``. The first two are null for an empty page.
_LAST_ROW = "try_element_at(page, -1)"
LAST_OPEN_TIME = wire.extract_field(_LAST_ROW, "open_time")
NEXT_CURSOR_MS = f"(unix_millis({wire.extract_field(_LAST_ROW, 'close_time')}) + 1)"
TYPED_PAGE = "transform(page, cells -> struct({}))".format(
    ", ".join(
        f"{wire.extract_field('cells', name)} AS {name}" for name in wire.WIRE_FIELDS
    )
)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        call_keys = np.column_stack([batch[name].to_numpy() for name in CALL_KEY])
        yield batch.take(np.unique(call_keys, axis=0, return_index=True)[1])


def deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Deduplicate landed responses to one row per call.

    This triggers a shuffle, so apply any step that shrinks the response bodies first. Streaming
    callers should drop the bodies entirely.
    """
    if responses.isStreaming:
        # Spark deduplicates before the shuffle only in batch queries. A streaming query would
        # send all duplicates of a call to one task.
        responses = responses.mapInArrow(_deduplicate_within_batches, responses.schema)
    return responses.dropDuplicates(list(CALL_KEY))


def get_successful_calls(responses: DataFrame) -> DataFrame:
    """Return one row per call with a status 200 response."""
    return deduplicate_calls(responses.filter(IS_PAGE))


def explode_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each ``page`` into wire rows, each with a 1-based ``row_no`` and its ``cells``.

    An empty page produces no rows. A null page produces one row with ``row_no`` 0 and null
    ``cells``, so that malformed bodies are not silently dropped.
    """
    passthrough_columns = quote_columns((*CALL_KEY, *SERIES, *keep))
    return (
        pages.filter("page IS NULL OR size(page) > 0")
        .selectExpr(*passthrough_columns, "posexplode_outer(page) AS (place, cells)")
        .selectExpr(*passthrough_columns, "coalesce(place + 1, 0) AS row_no", "cells")
    )


def parse_raw_rows(calls: DataFrame) -> DataFrame:
    """Parse response bodies into wire rows of unvalidated strings. See ``explode_pages``."""
    return explode_pages(
        calls.selectExpr("*", f"{evaluate_once(wire.page_rows('body'))} AS page")
    )


def parse_validated_rows(calls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse like ``parse_raw_rows``, but set ``cells`` to null for malformed wire rows."""
    return explode_pages(
        calls.selectExpr(
            "*", f"{evaluate_once(wire.parse_rows_permissive('body'))} AS page"
        ),
        keep,
    )


def cast_to_candles(wire_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the ``cells`` of validated wire rows with the 13 typed candle columns."""
    return wire_rows.selectExpr(
        *CALL_KEY, "row_no", *_CANDLE_EXPRS, *quote_columns(keep)
    )


def decode(calls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each wire row into a candle. Rows flagged ``malformed`` have all-null values."""
    wire_rows = parse_validated_rows(calls, keep).selectExpr(
        "*", "cells IS NULL AS malformed"
    )
    return cast_to_candles(wire_rows, ("malformed", *keep))


def readable(decoded: DataFrame) -> DataFrame:
    """Filter decoded rows to well-formed candles."""
    return decoded.filter("NOT malformed").drop("malformed")


def get_rejected_rows(calls: DataFrame) -> DataFrame:
    """Return each unparseable body and wire row with its rejection reason and exact raw text."""
    is_short = f"size(cells) < {len(wire.WIRE_FIELDS)}"
    raw_texts_expr = f"IF(has_rows, {extract_inner_arrays('body')}, array(body))"
    cells_expr = "from_json(IF(has_rows, raw_text, NULL), 'array<string>')"
    return (
        calls.filter(f"{wire.parse_rows_strict('body')} IS NULL")
        .selectExpr(
            *CALL_KEY, "body", f"{wire.page_rows('body')} IS NOT NULL AS has_rows"
        )
        .selectExpr(
            *CALL_KEY, "has_rows", f"posexplode({raw_texts_expr}) AS (place, raw_text)"
        )
        .selectExpr("*", f"{evaluate_once(cells_expr)} AS cells")
        .selectExpr("*", f"{wire.first_invalid_index('cells')} AS misfit")
        .filter("misfit IS NOT NULL")
        .selectExpr(
            *CALL_KEY,
            "IF(has_rows, place + 1, 0) AS row_no",
            f"IF(has_rows, IF({is_short}, 'short_row', 'bad_value'), 'bad_body') AS reason",
            f"IF(has_rows, IF({is_short}, size(cells), misfit), NULL) AS bad_position",
            "raw_text",
        )
    )


def with_parsed_page(calls: DataFrame) -> DataFrame:
    """Add ``page``: the wire rows of a fully well-formed status 200 response, otherwise null."""
    page_expr = f"IF({IS_PAGE}, {wire.parse_rows_strict('body')}, NULL)"
    return calls.selectExpr("*", f"{evaluate_once(page_expr)} AS page")


def extract_page_candles(pages: DataFrame, keep: Sequence[str] = CALL_KEY) -> DataFrame:
    """Explode each ``page`` into typed candles, with their 1-based position in ``row_no``."""
    return pages.selectExpr(
        *quote_columns((*keep, *SERIES)), "posexplode(page) AS (place, cells)"
    ).selectExpr(*quote_columns(keep), "place + 1 AS row_no", *_CANDLE_EXPRS)
