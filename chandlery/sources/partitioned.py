"""Partitioned Parquet tables that read and rewrite only the partitions affected by a change."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.clock import utc_date
from chandlery.functions.sql import full_match, quote_columns
from chandlery.sources.folders import Folder
from chandlery.workspace import PARQUET_SETTINGS, create_empty_df, pinned, settings

# Up to this many affected partitions are read by path. Above that, a semi join selects them.
MAX_NAMED_PARTITIONS = 20_000

MAX_ROWS_PER_FILE = 5_000_000

# Minimum number of shuffle partitions per write; AQE coalesces them into evenly sized tasks.
# An oversized one is split, and each table partition in it then gets one file per split.
_FEWEST_WRITE_SHARES = 2000

_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    # The rebalance hint requires AQE, which a stateful streaming query disables in its session.
    "spark.sql.adaptive.enabled": "true",
    # With many small partitions, write time depends on file count, not size, so use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    "compression": "snappy",
    # Skip Hadoop's checksum sidecar files on mounted disks. Parquet has its own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Matching symbols are used as directory names. Others (e.g. empty, long or lowercase) are hashed.
_PLAIN_SYMBOL = "[A-Z0-9]{1,64}"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class Partitioning(NamedTuple):
    """A partition column. ``value`` is a SQL expression that must yield a safe directory name."""

    name: str
    kind: str
    value: str


def by_day(timestamp: str, name: str) -> Partitioning:
    """Partition by UTC day."""
    return Partitioning(name, "date", utc_date(timestamp))


def by_month(date: str, name: str) -> Partitioning:
    """Partition by calendar month."""
    return Partitioning(name, "date", f"trunc({date}, 'MONTH')")


def partition_by_symbol() -> Partitioning:
    """Partition by ``symbol``."""
    dir_expr = (
        f"IF({full_match('symbol', _PLAIN_SYMBOL)}, symbol, concat('x-', md5(symbol)))"
    )
    return Partitioning("symbol_dir", "string", dir_expr)


def symbol_dir(symbol: str) -> str:
    """Return the partition value that ``partition_by_symbol`` produces for a symbol."""
    if re.fullmatch(_PLAIN_SYMBOL, symbol):
        return symbol
    return "x-" + hashlib.md5(symbol.encode(), usedforsecurity=False).hexdigest()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory."""
    return settings(spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)})


def _get_write_partition_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    can_coalesce = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )
    return (
        max(shuffle_partitions, _FEWEST_WRITE_SHARES)
        if can_coalesce
        else shuffle_partitions
    )


class PartitionedTable:
    """A Snappy Parquet table whose partition columns are derived from its data columns.

    Spark's commit protocol makes each write safe against executor loss. Partition overwrites are
    not atomic for readers, and concurrent writers are not supported.
    """

    # High-cardinality columns, for which Parquet would build a dictionary only to discard it.
    _plain_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitions: Sequence[Partitioning],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partitions = tuple(partitions)
        self.partition_names = [spec.name for spec in partitions]
        self.stored_schema = ", ".join(
            [schema, *(f"{p.name} {p.kind}" for p in partitions)]
        )
        self._sort_by = tuple(sort_by)
        self._nothing = create_empty_df(spark, self.stored_schema)
        self.columns = self._nothing.columns[: -len(partitions)]

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        self.folder.create()

    def scan(self) -> DataFrame:
        """Read all rows, including the partition columns."""
        return self._scan_folders([""] if self.folder.exists() else [])

    def read(self) -> DataFrame:
        """Read all rows, excluding the partition columns."""
        return self.scan().drop(*self.partition_names)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition values of ``df``."""
        return self._with_partitions(df).select(*self.partition_names).distinct()

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read all stored rows in the partitions affected by ``df``."""
        columns = self.partition_names
        if not self.outer_partitions():
            return self._nothing.drop(*columns)
        affected_df = self.partitions_of(df)
        partition_values = affected_df.take(MAX_NAMED_PARTITIONS + 1)
        if len(partition_values) <= MAX_NAMED_PARTITIONS:
            return self.scan_partitions(partition_values).drop(*columns)
        top_level_values = affected_df.select(columns[0]).distinct().collect()
        return (
            self.scan_partitions(top_level_values)
            .join(affected_df, columns, "left_semi")
            .drop(*columns)
        )

    def outer_partitions(self) -> list[str]:
        """List the values of the top-level partition directories as strings."""
        prefix = f"{self.partition_names[0]}="
        return [
            folder.removeprefix(prefix) for folder in self.folder.find(f"{prefix}*")
        ]

    def scan_partitions(self, partitions: Iterable[Sequence]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        children = defaultdict(list)
        for values in partitions:
            *parents, child = (
                f"{name}={v}" for name, v in zip(self.partition_names, values)
            )
            children["".join(f"{parent}/" for parent in parents)].append(child)
        return self._scan_folders(
            [
                folder
                for parent, names in children.items()
                for folder in self.folder.find(f"{parent}{{{','.join(names)}}}")
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite")

    def merge(self, df: DataFrame, merge_fn: Combine) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        with pinned(df) if self.outer_partitions() else nullcontext():
            self.replace_partitions(merge_fn(self.read_around(df), df))

    def replace_keys(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows, replacing existing rows that have the same key."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(key), "left_anti").unionByName(
                updates_df
            )

        self.merge(df, upsert)

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._nothing
        root = self.folder.path
        reader = self.spark.read.schema(self.stored_schema).option("basePath", root)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(f"{root}/{folder}" for folder in folders))

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.partition_names).selectExpr(
            "*", *(f"{spec.value} AS {spec.name}" for spec in self.partitions)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` before writing."""
        return df.selectExpr(*quote_columns(self.columns))

    def _write(self, df: DataFrame, mode: str) -> None:
        partition_columns = self.partition_names
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self._plain_columns
        }
        with settings(df.sparkSession, _WRITE_SETTINGS):
            # Rebalancing gives each partition one write task, or several if it is too large.
            (
                self._with_partitions(self._conform(df))
                .hint(
                    "rebalance",
                    _get_write_partition_count(df.sparkSession),
                    *partition_columns,
                )
                .sortWithinPartitions(*partition_columns, *self._sort_by)
                .write.options(**_WRITE_OPTIONS, **encoding_options)
                .parquet(self.folder.path, mode=mode, partitionBy=partition_columns)
            )
