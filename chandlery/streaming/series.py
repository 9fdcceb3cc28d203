"""Per-series materialized views, updated incrementally from a stream of loads.

Every table is partitioned by symbol, so a micro-batch only processes the symbols it contains.
"""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.resample import PRICE_AGGREGATIONS
from chandlery.functions.clock import HOUR_MS, floor_timestamp
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators import coverage
from chandlery.operators.quality import IS_COMPLETE
from chandlery.operators.versions import RANKING_COLUMNS, max_row_per_group, last_loaded
from chandlery.schema import CANDLE_SCHEMA, KEY, LOAD_SCHEMA, SERIES
from chandlery.sources.datasets import LOADS
from chandlery.sources.partitioned import PartitionedTable, by_day, partition_by_symbol
from chandlery.streaming.base import StreamJob
from chandlery.workspace import pinned


class HourlyRollup(StreamJob):
    """Aggregate one-minute loads into hourly candles.

    A corrected minute replaces its earlier version in the hourly aggregate. This requires the
    latest version of every minute, which is stored in a separate table.
    """

    inputs = (LOADS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partitions = [by_day("open_time", "open_date"), partition_by_symbol()]
        self.minutes = PartitionedTable(
            spark, f"{folder}/minutes", LOAD_SCHEMA, partitions, KEY
        )
        self.hours = PartitionedTable(
            spark,
            f"{folder}/hours",
            "symbol string, hour_start timestamp, pieces bigint, "
            "open double, high double, low double, close double, volume double",
            [by_day("hour_start", "open_date"), partition_by_symbol()],
            ("symbol", "hour_start"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(f"`interval` = '1m' AND {IS_COMPLETE}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with pinned(
            last_loaded(self.minutes.read_around(batch_df).unionByName(batch_df))
        ) as minutes_df:
            hourly_groups = minutes_df.groupBy(
                "symbol", *alias_exprs(hour_start=floor_timestamp("open_time", HOUR_MS))
            )
            # Write the minutes table last, because both writes are computed from its existing files.
            self.hours.replace_partitions(
                hourly_groups.agg(
                    *alias_exprs(
                        pieces="count(*)", **PRICE_AGGREGATIONS, volume="sum(volume)"
                    )
                )
            )
            self.minutes.replace_partitions(minutes_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class LatestCandles(StreamJob):
    """Maintain the latest candle per series. Corrections replace it, but backfills never do."""

    inputs = (LOADS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PartitionedTable(
            spark,
            f"{folder}/latest",
            f"load_id bigint, {CANDLE_SCHEMA}",
            [partition_by_symbol()],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(IS_COMPLETE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_candles(df: DataFrame) -> DataFrame:
            return max_row_per_group(
                df, SERIES, ("open_time", "load_id", *RANKING_COLUMNS)
            )

        self.table.merge(
            get_latest_candles(batch_df),
            lambda stored_df, new_df: get_latest_candles(stored_df.unionByName(new_df)),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class OpenGaps(StreamJob):
    """Track the gaps in each series, which later loads may split or fill.

    Only the boundaries of covered ranges are stored, so state size grows with the number of gaps
    rather than the number of candles.
    """

    inputs = (LOADS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outline = PartitionedTable(
            spark,
            f"{folder}/outline",
            "symbol string, `interval` string, period bigint, step bigint, empty_since bigint",
            [partition_by_symbol()],
            (*SERIES, "period"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(*quote_columns(KEY)).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_coverage(stored_df: DataFrame, steps_df: DataFrame) -> DataFrame:
            return coverage.outline(stored_df.drop("empty_since").unionByName(steps_df))

        self.outline.merge(coverage.steps(batch_df), merge_coverage)

    def result(self) -> DataFrame:
        return coverage.find_gaps(self.outline.read())
