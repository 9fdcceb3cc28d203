"""Candle table maintenance: compaction and daily rollup refresh."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.resample import DAILY_SCHEMA, compute_daily_summary
from chandlery.functions.clock import utc_date
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators.merge import REVISION
from chandlery.operators.versions import RANKING_COLUMNS, max_row_per_group
from chandlery.schema import CANDLE_COLUMNS, KEY, SERIES
from chandlery.sources.candle_table import CandleTable
from chandlery.sources.partitioned import PartitionedTable, by_month
from chandlery.workspace import pinned, stage

SMALL_FILE_BYTES = 4 * 1024 * 1024
MAX_SMALL_FILES = 4


def _find_partitions_to_compact(table: CandleTable, max_small_files: int) -> DataFrame:
    """Return one representative row per partition with duplicate keys or too many small files."""
    is_small = f"_metadata.file_size < {SMALL_FILE_BYTES}"
    small_file_hash = f"IF({is_small}, xxhash64(_metadata.file_name), NULL)"
    return (
        table.scan()
        .selectExpr(
            "open_date", *quote_columns(KEY), f"{small_file_hash} AS small_file"
        )
        .groupBy("open_date", *KEY)
        .agg(*alias_exprs(copies="count(*)", small_file="max(small_file)"))
        .groupBy("open_date", "symbol")
        .agg(
            *alias_exprs(
                open_time="min(open_time)",
                untidy=f"max(copies) > 1 OR count(DISTINCT small_file) > {max_small_files}",
            )
        )
        .filter("untidy")
    )


def compact(table: CandleTable, max_small_files: int = MAX_SMALL_FILES) -> None:
    """Rewrite only the partitions that have duplicate keys or too many small files.

    Deduplication keeps the most complete row per key, without mixing values from different rows.
    """
    if not table.folder.exists():
        return
    ranking_cols = (
        *RANKING_COLUMNS,
        *(name for name in table.columns if name not in CANDLE_COLUMNS),
    )
    with pinned(_find_partitions_to_compact(table, max_small_files)) as partitions:
        table.replace_partitions(
            max_row_per_group(table.read_around(partitions), KEY, ranking_cols)
        )


class DailyRollup(PartitionedTable):
    """A table with one summary row for each series and UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        month_partition = by_month("open_date", "open_month")
        super().__init__(
            spark, path, DAILY_SCHEMA, [month_partition], (*SERIES, "open_date")
        )

    def build(self, candles: DataFrame) -> None:
        """Build the rollup from all the given candles."""
        self.replace_partitions(compute_daily_summary(candles))

    def refresh(self, candles: DataFrame, writes: DataFrame) -> None:
        """Recompute the symbols and days affected by upserts. ``writes`` must include a revision.

        ``candles`` is the table before or after those upserts, or any subset that fully covers the
        affected days, such as ``table.read_around(writes)``. Days are recomputed rather than
        adjusted incrementally, because a correction may lower a high.
        """
        day_key = ["symbol", "open_date"]
        open_date = f"{utc_date('open_time')} AS open_date"
        affected_days = stage(
            writes.selectExpr("symbol", open_date).distinct(), "touched-days"
        )
        stored = candles.selectExpr("*", open_date).join(
            affected_days, day_key, "left_semi"
        )
        versions = stored.drop("open_date").unionByName(
            writes, allowMissingColumns=True
        )
        self.replace_keys(compute_daily_summary(versions, first_by=[REVISION]), day_key)
