"""A candle table in a format with native ``MERGE`` support, such as Apache Iceberg.

The deployment provides the catalog. Unlike with plain Parquet directories, every write is a
single atomic commit and old snapshots remain readable.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chandlery.functions.clock import utc_date
from chandlery.functions.sql import column_list_sql, quote_columns, text_literal
from chandlery.operators import merge
from chandlery.operators.merge import REVISION
from chandlery.operators.records import to_storage_rows
from chandlery.operators.requests import UPSERT
from chandlery.schema import CANDLE_COLUMNS, CANDLE_TYPES, KEY, REQUIRED_COLUMNS
from chandlery.sources.candle_sink import (
    CandleSink,
    ensure_namespace,
    filter_symbol_range,
    compute_partition_stats,
)
from chandlery.workspace import stage

# Iceberg table properties: Snappy compression, 7-day snapshot retention, 10 old metadata files.
ICEBERG_PROPERTIES = {
    "write.parquet.compression-codec": "snappy",
    "history.expire.max-snapshot-age-ms": "604800000",
    "write.metadata.delete-after-commit.enabled": "true",
    "write.metadata.previous-versions-max": "10",
}

_COLUMNS_DDL = ", ".join(
    (
        f"`{name}` {data_type} NOT NULL"
        if name in REQUIRED_COLUMNS
        else f"`{name}` {data_type}"
    )
    for name, data_type in CANDLE_TYPES.items()
)


def _pruning_predicate(df: DataFrame, time_column: str) -> str:
    """Build a predicate covering the ``open_time`` range of ``df`` to enable partition pruning."""
    min_us, max_us = df.selectExpr(
        *(f"unix_micros({f}(open_time))" for f in ("min", "max"))
    ).first()
    if min_us is None:
        return "false"
    return f"{time_column} BETWEEN timestamp_micros({min_us}) AND timestamp_micros({max_us})"


def _merge_statement(changes_df: DataFrame) -> str:
    columns = [
        name for name in changes_df.columns if name not in ("overwrites", "adds")
    ]
    update_columns = quote_columns(name for name in columns if name not in KEY)
    revision_check = (
        f"coalesce(change.{REVISION} >= stored.{REVISION}, stored.{REVISION} IS NULL)"
    )
    return f"""
        MERGE INTO IDENTIFIER(:name) AS stored
        USING {{changes}} AS change
        ON {" AND ".join(f"stored.{name} = change.{name}" for name in quote_columns(KEY))}
            AND change.overwrites AND {_pruning_predicate(changes_df, "stored.open_time")}
        WHEN MATCHED {f"AND {revision_check}" if REVISION in columns else ""} THEN
            UPDATE SET {", ".join(f"{name} = change.{name}" for name in update_columns)}
        WHEN NOT MATCHED AND change.adds THEN
            INSERT ({column_list_sql(columns)})
            VALUES ({", ".join(f"change.{name}" for name in quote_columns(columns))})"""


class CatalogCandleTable(CandleSink):
    """The candle table under a full ``name`` like ``lake.market.candles``.

    With a ``revision_type`` it is revised, as queues and streams need it to be.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        provider: str = "iceberg",
        properties: Mapping[str, str] = ICEBERG_PROPERTIES,
        revision_type: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.revised = revision_type is not None
        self._provider = provider
        self._properties = properties
        self._revision = f"{REVISION} {revision_type}"

    def create(self) -> None:
        ensure_namespace(self.spark, self.name)
        columns_ddl = (
            f"{_COLUMNS_DDL}, {self._revision}" if self.revised else _COLUMNS_DDL
        )
        props = ", ".join(
            " = ".join(map(text_literal, pair)) for pair in self._properties.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns_ddl}) USING `{self._provider}`
                PARTITIONED BY (days(open_time), symbol)
                {f"TBLPROPERTIES ({props})" if props else ""}""",
            [self.name],
        )
        if self.revised and REVISION not in self.spark.table(self.name).columns:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMN {self._revision}", [self.name]
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).selectExpr(*quote_columns(CANDLE_COLUMNS))

    def read_range(
        self, symbol: str | None, start: datetime, end: datetime
    ) -> DataFrame:
        return filter_symbol_range(self.spark.table(self.name), symbol, start, end)

    def read_around(self, df: DataFrame) -> DataFrame:
        return self.spark.table(self.name).filter(_pruning_predicate(df, "open_time"))

    def describe_partitions(self) -> DataFrame:
        return compute_partition_stats(
            self.read().withColumn("open_date", expr(utc_date("open_time")))
        )

    def append(self, df: DataFrame) -> None:
        df = self._as_stored(df)
        table_schema = self.spark.table(self.name).schema
        revision_columns = [REVISION] if REVISION in table_schema.names else []
        if revision_columns and REVISION not in df.columns:
            df = df.withColumn(
                REVISION, lit(None).cast(table_schema[REVISION].dataType)
            )
        to_storage_rows(df, *revision_columns).writeTo(self.name).append()

    def upsert(self, writes_df: DataFrame) -> None:
        changes_df = self._as_stored(merge.get_latest_writes(writes_df))
        self._merge(changes_df.selectExpr("*", "true AS overwrites", "true AS adds"))

    def apply(self, writes_df: DataFrame) -> None:
        changes_df = self._as_stored(merge.compute_net_changes(writes_df))
        if self.revised:
            changes_df = merge.flag_inserts(self.read_around(writes_df), changes_df)
        else:
            changes_df = changes_df.selectExpr("*", "added_by IS NOT NULL AS adds")
        self._merge(
            changes_df.selectExpr("*", f"write_mode = '{UPSERT}' AS overwrites")
        )

    def _merge(self, df: DataFrame) -> None:
        extra_columns = [
            name for name in (REVISION, "overwrites", "adds") if name in df.columns
        ]
        staged_df = stage(to_storage_rows(df, *extra_columns), "catalog-changes")
        if not staged_df.isEmpty():
            staged_df.sparkSession.sql(
                _merge_statement(staged_df), {"name": self.name}, changes=staged_df
            )
