"""The target table interface used by the ingestion and load jobs."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chandlery.functions.clock import timestamp_literal
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators.merge import REVISION
from chandlery.operators.quality import UNIQUE_KEYS, enforce_checks
from chandlery.operators.records import to_storage_rows
from chandlery.operators.requests import APPEND, UPSERT, WRITE_MODES
from chandlery.schema import CANDLE_COLUMNS
from chandlery.workspace import pinned


def check_write_mode(mode: str) -> None:
    """Raise ``ValueError`` unless the mode is ``append`` or ``upsert``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"Unknown write mode {mode!r}; use one of {WRITE_MODES}")


def ensure_namespace(spark: SparkSession, table_name: str) -> None:
    """Create the namespace of a qualified table name if it does not exist."""
    namespace = table_name.rpartition(".")[0]
    if namespace:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])


def filter_symbol_range(
    df: DataFrame, symbol: str | None, start: datetime, end: datetime
) -> DataFrame:
    """Filter stored candles by symbol and time range for ``CandleSink.read_range``."""
    if symbol is not None:
        df = df.filter(col("symbol") == symbol)
    in_range_df = df.filter(
        f"open_time >= {timestamp_literal(start)} AND open_time < {timestamp_literal(end)}"
    )
    return in_range_df.selectExpr(*quote_columns(CANDLE_COLUMNS))


def compute_partition_stats(df: DataFrame) -> DataFrame:
    """Aggregate stored rows for ``CandleSink.describe_partitions``. Requires ``open_date``."""
    return df.groupBy("open_date", "symbol").agg(
        *alias_exprs(
            row_count="count(*)",
            intervals="count(DISTINCT `interval`)",
            first_open_time="min(open_time)",
            last_open_time="max(open_time)",
            volume="sum(volume)",
        )
    )


class CandleSink(ABC):
    """A candle table that supports appends and upserts.

    A versioned table (``revised`` is true) stores each row's revision and never overwrites a row
    with an older one. An unversioned table leaves any existing revisions unchanged and applies
    writes unconditionally.
    """

    revised = False

    def require_revisions(self) -> None:
        """Raise ``ValueError`` unless the table supports replayed and out-of-order writes."""
        if not self.revised:
            raise ValueError("A job that restarts needs a table that stores revisions")

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all stored candles."""

    @abstractmethod
    def read_range(
        self, symbol: str | None, start: datetime, end: datetime
    ) -> DataFrame:
        """Read candles with ``open_time`` in ``[start, end)`` for one symbol, or all if None.

        Partitions that cannot contain matching rows are pruned.
        """

    @abstractmethod
    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows matching the keys in ``df``, with any revisions."""

    @abstractmethod
    def describe_partitions(self) -> DataFrame:
        """Return the row count, time range and volume for each day and symbol."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, even if their keys already exist."""

    @abstractmethod
    def upsert(self, writes_df: DataFrame) -> None:
        """Upsert rows that have a ``revision``, keeping the highest revision for each key."""

    @abstractmethod
    def apply(self, writes_df: DataFrame) -> None:
        """Apply each row using its ``write_mode``, as if sequentially in ``revision`` order."""

    def write(
        self, candles_df: DataFrame, mode: str = UPSERT, revision: int | None = None
    ) -> int:
        """Append or upsert one batch, creating the table first if needed.

        Returns the number of input rows. An upsert raises ``QualityError`` if the batch has
        duplicate keys. Without a ``revision`` the batch is applied unconditionally; with one, a
        versioned table keeps rows that have a newer revision.
        """
        check_write_mode(mode)
        self.create()
        with pinned(to_storage_rows(candles_df)) as writes_df:
            row_count = writes_df.count()
            if revision is not None:
                writes_df = writes_df.selectExpr("*", f"{revision:d}L AS {REVISION}")
            if mode == APPEND:
                self.append(writes_df)
            else:
                self.upsert(enforce_checks(writes_df, [UNIQUE_KEYS]))
        return row_count

    def _as_stored(self, writes_df: DataFrame) -> DataFrame:
        return writes_df if self.revised else writes_df.drop(REVISION)
