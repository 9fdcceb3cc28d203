"""Queries that write, read and maintain the candle table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.jobs import loads, upkeep
from chandlery.jobs.landing import ResponseArchive
from chandlery.operators import merge, versions
from chandlery.operators.requests import APPEND, WRITE_MODES
from chandlery.operators.splits import compute_split_points, part_no
from chandlery.plans.scratch import save_report, new_table_name, create_seeded_table
from chandlery.sources.datasets import CANDLES, LOADS, RECORDS, RESPONSES
from chandlery.sources.shared_table import SharedCandleTable
from chandlery.workspace import new_shared_path, clone_session, pinned, save

SYMBOL = "ZELQDOVX"


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed a catalog table, call ``create`` again, and count the rows per symbol."""
    table = create_seeded_table(spark, data_dir, new_table_name(spark))
    table.create()
    return spark.table(table.name).groupBy("symbol").count().toDF("symbol", "row_count")


def table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date and symbol partitions of a seeded catalog table, with their row counts."""
    table = create_seeded_table(spark, data_dir, new_table_name(spark))
    table.create()
    return table.describe_partitions().drop("volume")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candles to a table and read them back."""
    return create_seeded_table(spark, data_dir).read()


def scan_pruned(
    spark: SparkSession,
    data_dir: str,
    symbol: str = SYMBOL,
    start: datetime = datetime(2024, 2, 28, 12, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Read a time range for one symbol using partition pruning."""
    return create_seeded_table(spark, data_dir).read_range(symbol, start, end)


def earliest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's earliest stored candle, which shows how far back its history goes."""
    return versions.get_earliest_candles(CANDLES.read(spark, data_dir))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every load that passes the quality gate and return the resulting table."""
    table = create_seeded_table(spark, data_dir)
    save_report(loads.apply_loads(LOADS.read(spark, data_dir), table), "loads")
    return table.read()


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every load that passes the quality gate and return the resulting table."""
    table = create_seeded_table(spark, data_dir)
    save_report(loads.apply_loads(LOADS.read(spark, data_dir), table, APPEND), "loads")
    return table.read()


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every JSON record that is a valid candle and return the resulting table."""
    table = create_seeded_table(spark, data_dir)
    save_report(
        loads.upsert_records(RECORDS.read(spark, data_dir), table), "rejected-records"
    )
    return table.read()


def sink_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and then upsert one batch of the latest accepted candles, and return the row counts.

    Both modes report all input rows as written, but only the append adds rows to the table.
    """
    table = create_seeded_table(spark, data_dir)
    accepted_df = loads.filter_accepted_loads(LOADS.read(spark, data_dir))
    with pinned(
        merge.get_latest_writes(loads.with_load_revision(accepted_df))
    ) as batch_df:
        counts = [
            (mode, table.write(batch_df, mode), table.read().count())
            for mode in WRITE_MODES
        ]
    schema = "write_mode string, rows_written bigint, table_rows bigint"
    return spark.createDataFrame(counts, schema)


def corrected_symbol_week(
    spark: SparkSession,
    data_dir: str,
    symbol: str = SYMBOL,
    start: datetime = datetime(2024, 2, 26, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Run end to end: store all candles, apply late corrections, and read one week of a symbol."""
    table = create_seeded_table(spark, data_dir)
    loads.apply_loads(LOADS.read(spark, data_dir), table)
    return table.read_range(symbol, start, end)


def concurrent_upserts(
    spark: SparkSession, data_dir: str, num_writers: int = 4
) -> DataFrame:
    """Split the loads across concurrent writers, upsert them, and return the resulting table.

    The result is the same as upserting the loads sequentially.
    """
    path = new_shared_path(spark, "shared-candles")
    table = SharedCandleTable(spark, path)
    table.base.append(CANDLES.read(spark, data_dir))
    writer_id_expr = part_no(
        "load_id",
        compute_split_points(LOADS.read(spark, data_dir), "load_id", num_writers),
    )

    def upsert_split(writer_id: int, session: SparkSession) -> None:
        split_df = LOADS.read(session, data_dir).filter(
            f"{writer_id_expr} = {writer_id}"
        )
        SharedCandleTable(session, path).upsert(
            loads.with_load_revision(loads.filter_accepted_loads(split_df))
        )

    with ThreadPoolExecutor(num_writers) as pool:
        list(
            pool.map(
                upsert_split,
                range(num_writers),
                [clone_session(spark) for _ in range(num_writers)],
            )
        )
    return table.read()


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged rows for each accepted load."""
    return loads.change_counts(
        CANDLES.read(spark, data_dir), LOADS.read(spark, data_dir)
    )


def candle_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each loaded candle, with its validity range, as an SCD Type 2 table."""
    history_df = loads.revision_history(LOADS.read(spark, data_dir))
    return save(history_df, new_shared_path(spark, "revision-history"))


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time table snapshot, to reproduce results despite later corrections."""
    return loads.get_snapshot_as_of(
        CANDLES.read(spark, data_dir), LOADS.read(spark, data_dir), as_of
    )


def table_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the keys inserted or corrected between two timestamps, for incremental consumers."""
    candles_df = CANDLES.read(spark, data_dir)
    loads_df = LOADS.read(spark, data_dir)
    return loads.get_changes_between(candles_df, loads_df, start, end)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table to one row per key and return the result."""
    table = create_seeded_table(spark, data_dir)
    upkeep.compact(table)
    return table.read()


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rollup from the candles and refresh it incrementally with accepted loads."""
    candles_df = CANDLES.read(spark, data_dir)
    rollup = upkeep.DailyRollup(spark, new_shared_path(spark, "daily-rollup"))
    rollup.build(candles_df)
    accepted_df = loads.filter_accepted_loads(LOADS.read(spark, data_dir))
    rollup.refresh(candles_df, loads.with_load_revision(accepted_df))
    return rollup.read()


def archive_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw responses into archive and live storage tiers and return the manifest."""
    archive = ResponseArchive(spark, new_shared_path(spark, "raw-responses"))
    archive.add(RESPONSES.read(spark, data_dir))
    return archive.manifest()
