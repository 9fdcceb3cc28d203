"""Parse and cast records with named fields to the candle schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.clock import ISO_DATE_PATTERN, from_epoch_ms, utc_date
from chandlery.functions.json_text import (
    END_SENTINEL,
    parse_json_strict,
    to_finite_double,
    to_integer,
)
from chandlery.functions.sql import let, full_match, evaluate_once, quote_columns
from chandlery.schema import (
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    CANDLE_TYPES,
    REQUIRED_COLUMNS,
)

_ISO_INSTANT = (
    ISO_DATE_PATTERN + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{3})?"
    "(?:Z|[+-][0-9]{2}:[0-5][0-9])"
)

# Parsed as strings, the number 5 and the string "5" are indistinguishable, so every JSON string,
# including field names, gets this prefix before parsing. No other JSON value can start with it.
_FIELD_PREFIX = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _fields(payload: str) -> str:
    """Return SQL that parses candle fields as tagged strings; null if not a single JSON object."""
    tagged_json = (
        f"""regexp_replace({payload}, r'{_JSON_STRING}', '"{_FIELD_PREFIX}$1"')"""
    )
    fields_ddl = ", ".join(f"{_FIELD_PREFIX}{name}: string" for name in CANDLE_COLUMNS)
    return parse_json_strict(
        tagged_json,
        f"struct<{fields_ddl}, mark: string>",
        f'{{"mark": "{END_SENTINEL}"}}',
    )


def _field_sql(name: str) -> str:
    return f"fields.{_FIELD_PREFIX}{name}"


def _cast_field_sql(name: str) -> str:
    """Return SQL that casts a field to its column type; null if it is missing or invalid."""
    raw_value = _field_sql(name)
    data_type = CANDLE_TYPES[name]
    string_value = (
        f"IF(startswith({raw_value}, '{_FIELD_PREFIX}'), substr({raw_value}, 2), NULL)"
    )
    if data_type == "string":
        return string_value
    if data_type == "int":
        return to_integer(raw_value, data_type)
    if data_type == "double":
        return let(
            "digits",
            f"coalesce({string_value}, {raw_value})",
            to_finite_double("digits"),
        )
    iso_timestamp = f"IF({full_match(string_value, _ISO_INSTANT)}, try_cast({string_value} AS timestamp_ltz), NULL)"
    epoch_ms = (
        f"coalesce({to_integer(raw_value, 'bigint')}, unix_millis({iso_timestamp}))"
    )
    return let("ms", epoch_ms, from_epoch_ms("ms"))


def parse_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the JSON object in each record's ``payload`` using the candle schema.

    Timestamps may be epoch milliseconds or ISO strings with an offset, and amounts may be numbers
    or strings. An invalid record keeps only its ``record_id`` and a ``reason``: ``bad_json``,
    ``missing_value`` or ``bad_type``. With ``strict``, it fails the job instead.
    """
    has_missing_value = " OR ".join(
        f"{_field_sql(name)} IS NULL" for name in REQUIRED_COLUMNS
    )
    has_type_mismatch = " OR ".join(
        f"({_field_sql(name)} IS NOT NULL AND candle.`{name}` IS NULL)"
        for name in CANDLE_COLUMNS
    )
    candle_fields = ", ".join(
        f"{_cast_field_sql(name)} AS `{name}`" for name in CANDLE_COLUMNS
    )
    validated = (
        records.selectExpr(
            "record_id", f"{evaluate_once(_fields('payload'))} AS fields"
        )
        .selectExpr("*", f"{evaluate_once(f'struct({candle_fields})')} AS candle")
        .selectExpr(
            "record_id",
            "candle",
            f"""CASE WHEN fields IS NULL THEN 'bad_json'
                     WHEN {has_missing_value} THEN 'missing_value'
                     WHEN {has_type_mismatch} THEN 'bad_type' END AS reason""",
        )
    )
    if strict:
        error_expr = (
            "raise_error(concat('Record ', record_id, ' was rejected: ', reason))"
        )
        validated = validated.filter(f"IF(reason IS NULL, true, {error_expr})")
    return validated.selectExpr(
        "record_id",
        "reason",
        *(
            f"IF(reason IS NULL, candle.{name}, NULL) AS {name}"
            for name in quote_columns(CANDLE_COLUMNS)
        ),
    )


def from_dicts(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a candle DataFrame from a small collection of dicts, matching fields by name."""
    return to_storage_rows(spark.createDataFrame(list(records), CANDLE_SCHEMA))


def with_calendar_parts(candles: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month`` and ``day`` of ``open_time``."""
    date = utc_date("open_time")
    return candles.selectExpr(
        "*", f"year({date}) AS year", f"month({date}) AS month", f"day({date}) AS day"
    )


def to_storage_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 13 candle columns in storage order and type, followed by ``extra_columns``.

    Decimals and decimal strings are narrowed to doubles. Parquet does not enforce NOT NULL, so a
    null in a required column fails the job here.
    """

    def cast_column_sql(name: str, data_type: str) -> str:
        value = f"CAST(`{name}` AS {data_type})"
        if name in REQUIRED_COLUMNS:
            value = f"coalesce({value}, raise_error('Required column {name} is null'))"
        return f"{value} AS `{name}`"

    return df.selectExpr(
        *(cast_column_sql(*column) for column in CANDLE_TYPES.items()),
        *quote_columns(extra_columns),
    )
