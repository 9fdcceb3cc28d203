"""The candle table: Snappy Parquet, partitioned by UTC day and symbol.

Data files contain all 13 columns, and the two partition columns are derived from them. Symbols
therefore round-trip exactly, even if they are all digits or are not valid directory names.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from chandlery.functions.clock import as_utc
from chandlery.functions.sql import column_list_sql, quote_columns
from chandlery.operators import merge
from chandlery.operators.merge import REVISION
from chandlery.operators.records import to_storage_rows
from chandlery.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from chandlery.sources.candle_sink import (
    CandleSink,
    ensure_namespace,
    filter_symbol_range,
    compute_partition_stats,
)
from chandlery.sources.folders import Folder
from chandlery.sources.partitioned import (
    MAX_NAMED_PARTITIONS,
    Combine,
    PartitionedTable,
    by_day,
    partition_by_symbol,
    symbol_dir,
)
from chandlery.workspace import pinned

# Prefix of an empty marker file. The suffix is the hex-encoded type of the revision column.
_REVISIONS_MARK = "_revisions-"


def _stored_revision_type(spark: SparkSession, path: str) -> str | None:
    """Read the revision type from the marker file, falling back to a data file's schema."""
    folder = Folder(spark, path)
    for marker in folder.find(f"{_REVISIONS_MARK}*"):
        return bytes.fromhex(marker.removeprefix(_REVISIONS_MARK)).decode()
    for day_dir in folder.find("open_date=*"):
        for file in folder.find(f"{day_dir}/*/*.parquet"):
            return dict(spark.read.parquet(f"{folder.path}/{file}").dtypes).get(
                REVISION
            )
    return None


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of a table in the session catalog, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    details_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name])
    return details_df.filter("col_name = 'Location'").first().data_type


class CandleTable(PartitionedTable, CandleSink):
    """A path-based candle table, optionally registered under a ``name`` like ``market.candles``."""

    _revision_type: str | None = None
    _plain_columns = tuple(
        name for name in CANDLE_COLUMNS if name.endswith(("time", "volume"))
    )

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self._revision_type = _stored_revision_type(spark, path) or self._revision_type
        revision_ddl = (
            f", {REVISION} {self._revision_type}" if self._revision_type else ""
        )
        partitions = (by_day("open_time", "open_date"), partition_by_symbol())
        sort_columns = ("interval", "open_time")
        super().__init__(
            spark, path, CANDLE_SCHEMA + revision_ddl, partitions, sort_columns
        )
        self.name = name

    def create(self) -> None:
        """Create the table and its namespace if missing. Existing rows are preserved."""
        super().create()
        if self.name is None:
            return
        if location := get_table_location(self.spark, self.name):
            if Folder(self.spark, location).path != self.folder.path:
                raise ValueError(
                    f"{self.name} is at {location}, not at {self.folder.path}"
                )
            return
        ensure_namespace(self.spark, self.name)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.stored_schema})
                USING parquet OPTIONS (compression 'snappy')
                PARTITIONED BY ({column_list_sql(self.partition_names)}) LOCATION :path""",
            {"name": self.name, "path": self.folder.path},
        )
        if self.outer_partitions():
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read all stored candles."""
        return self.scan().selectExpr(*quote_columns(CANDLE_COLUMNS))

    def read_range(
        self, symbol: str | None, start: datetime, end: datetime
    ) -> DataFrame:
        first_day = as_utc(start).date()
        last_day = (as_utc(end) - timedelta.resolution).date()
        subdirs = [] if symbol is None else [symbol_dir(symbol)]
        if self.name is None:
            days = map(date.fromisoformat, self.outer_partitions())
            df = self.scan_partitions(
                (day, *subdirs) for day in days if first_day <= day <= last_day
            )
        else:
            df = self.spark.table(self.name)
        df = df.filter(f"open_date BETWEEN '{first_day}' AND '{last_day}'")
        if subdirs:
            df = df.filter(col("symbol_dir").isin(subdirs))
        return filter_symbol_range(df, symbol, start, end)

    def describe_partitions(self) -> DataFrame:
        return compute_partition_stats(
            self.scan() if self.name is None else self.spark.table(self.name)
        )

    def append(self, df: DataFrame) -> None:
        with self._registering(df):
            super().append(self._as_stored(df))

    def replace_partitions(self, df: DataFrame) -> None:
        super().replace_partitions(df)
        if self.name is not None:
            self.spark.catalog.refreshTable(self.name)

    def merge(self, df: DataFrame, merge_fn: Combine) -> None:
        with (
            pinned(df) if self.outer_partitions() else nullcontext()
        ), self._registering(df):
            super().merge(df, merge_fn)

    def upsert(self, writes_df: DataFrame) -> None:
        self.merge(self._as_stored(merge.get_latest_writes(writes_df)), merge.upsert)

    def apply(self, writes_df: DataFrame) -> None:
        self.merge(
            self._as_stored(merge.compute_net_changes(writes_df)), merge.apply_changes
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._revision_type is None:
            return to_storage_rows(df)
        revision = col(REVISION) if REVISION in df.columns else lit(None)
        versioned_df = df.withColumn(REVISION, revision.cast(self._revision_type))
        return to_storage_rows(versioned_df, REVISION)

    @contextmanager
    def _registering(self, df: DataFrame) -> Iterator[None]:
        """Register the partitions of ``df`` in the catalog after the block has written them.

        Only an initial or very large write triggers a full partition recovery.
        """
        if self.name is None:
            yield
            return
        affected_partitions = None
        if self.outer_partitions():
            affected_partitions = self.partitions_of(df).take(MAX_NAMED_PARTITIONS + 1)
        yield
        if (
            affected_partitions is None
            or len(affected_partitions) > MAX_NAMED_PARTITIONS
        ):
            self.spark.catalog.recoverPartitions(self.name)
        elif affected_partitions:
            specs = " ".join(
                f"PARTITION (open_date = '{day}', symbol_dir = '{dir_name}')"
                for day, dir_name in affected_partitions
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {specs}", [self.name]
            )


class VersionedCandleTable(CandleTable):
    """A candle table that also stores each row's ``revision``.

    An older write never overwrites a newer one, so writes can be replayed or arrive out of order.
    All jobs that write revisions to the table must use the same revision ordering.
    """

    revised = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        revision_type: str = "bigint",
    ):
        self._revision_type = expected = DataType.fromDDL(revision_type).simpleString()
        super().__init__(spark, path, name)
        if self._revision_type != expected:
            raise ValueError(
                f"The revisions at {path} are {self._revision_type}, not {expected}"
            )

    def read_revised(self) -> DataFrame:
        """Read all stored candles, including the revision column."""
        return self.scan().selectExpr(*quote_columns(self.columns))

    def _write(self, df: DataFrame, mode: str) -> None:
        if not self.folder.exists(
            marker := _REVISIONS_MARK + self._revision_type.encode().hex()
        ):
            self.folder.mark(marker)
        super()._write(df, mode)
