"""Tests for Parquet table layout, partition pruning, maintenance and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chandlery.analytics.resample import compute_daily_summary
from chandlery.jobs import upkeep
from chandlery.sources import candle_table, partitioned
from chandlery.sources.candle_table import CandleTable, VersionedCandleTable
from chandlery.sources.folders import Folder
from chandlery.sources.shared_table import SharedCandleTable
from chandlery.workspace import clone_session, settings
from tests.awkward import EDGE_CASE_SYMBOLS
from tests.compare import assert_tables_equal
from tests.rows import (
    DAY,
    MINUTE,
    START,
    SYMBOL,
    to_candle_multiset,
    candle,
    create_df,
    list_parquet_files,
)
from tests.writes import (
    LAST_REVISION,
    WRITE_SCHEMA,
    apply_writes_sequentially,
    generate_write_history,
)

FIRST_DAY_PARTITION = f"open_date=2024-02-28/symbol_dir={SYMBOL}"
SECOND_DAY_PARTITION = f"open_date=2024-02-29/symbol_dir={SYMBOL}"


@pytest.fixture
def table(spark, tmp_path):
    return CandleTable(spark, str(tmp_path))


def _get_partitions(files):
    return {"/".join(Path(file).parts[-3:-1]) for file in files}


def test_writes_one_snappy_file_per_utc_day_and_symbol(spark, table, tmp_path):
    table.append(
        create_df(spark, [candle(0), candle(1439), candle(1440)]).repartition(3)
    )
    files = list_parquet_files(tmp_path)
    assert len(files) == 2 and _get_partitions(files) == {
        FIRST_DAY_PARTITION,
        SECOND_DAY_PARTITION,
    }
    open_time_metadata = pq.read_metadata(tmp_path / files.pop()).row_group(0).column(0)
    assert (
        open_time_metadata.compression == "SNAPPY"
        and open_time_metadata.statistics.has_min_max
    )


def test_large_write_produces_one_file_per_small_partition(spark, table, tmp_path):
    rows = [candle(minute, symbol=f"S{i}") for i in range(40) for minute in range(100)]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        table.append(create_df(spark, rows).repartition(4))
    assert len(list_parquet_files(tmp_path)) == 40
    assert to_candle_multiset(table.read()) == to_candle_multiset(rows)


def test_edge_case_symbols_round_trip(spark, table):
    table.append(
        create_df(spark, [candle(symbol=symbol) for symbol in EDGE_CASE_SYMBOLS])
    )
    for symbol in EDGE_CASE_SYMBOLS:
        assert to_candle_multiset(
            table.read_range(symbol, START, START + DAY)
        ) == to_candle_multiset([candle(symbol=symbol)])


def test_read_range_prunes_partitions(spark, table):
    minutes = (-1, 0, 1, 2879, 2880)
    table.append(
        create_df(
            spark, [candle(m, symbol=s) for m in minutes for s in (SYMBOL, "OTHER")]
        )
    )
    start = (START + MINUTE).astimezone(timezone(timedelta(hours=-9)))
    result_df = table.read_range(SYMBOL, start, START + 2 * DAY)
    assert to_candle_multiset(result_df) == to_candle_multiset(
        [candle(1), candle(2879)]
    )
    assert _get_partitions(result_df.inputFiles()) == {
        FIRST_DAY_PARTITION,
        SECOND_DAY_PARTITION,
    }


@pytest.mark.parametrize("max_named", [0, partitioned.MAX_NAMED_PARTITIONS])
def test_upsert_rewrites_only_affected_partitions(
    spark, table, tmp_path, monkeypatch, max_named
):
    monkeypatch.setattr(partitioned, "MAX_NAMED_PARTITIONS", max_named)
    unchanged_rows = [candle(1), candle(1440), candle(0, symbol="OTHER")]
    table.append(create_df(spark, [candle(0), *unchanged_rows]))
    files_before = list_parquet_files(tmp_path)
    table.write(create_df(spark, [candle(0, close=9.5)]))
    assert _get_partitions(files_before ^ list_parquet_files(tmp_path)) == {
        FIRST_DAY_PARTITION
    }
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        [candle(0, close=9.5), *unchanged_rows]
    )


def test_path_allows_special_characters_but_not_glob_patterns(spark, tmp_path):
    table = CandleTable(spark, f"{tmp_path}/my table, 100%25 a=b/")
    for minute in (0, 1):
        table.write(create_df(spark, [candle(minute)]))
    assert to_candle_multiset(
        table.read_range(SYMBOL, START, START + DAY)
    ) == to_candle_multiset([candle(0), candle(1)])
    with pytest.raises(ValueError, match="must not contain"):
        CandleTable(spark, f"{tmp_path}/candles[1]")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_df(spark, [candle(0), candle(1440)]))
    writes = [candle(0, close=9.5, revision=1), candle(1440, close=None, revision=1)]
    with pytest.raises(Exception, match="Required column close is null"):
        table.upsert(create_df(spark, writes, WRITE_SCHEMA))
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        [candle(0), candle(1440)]
    )


@pytest.mark.parametrize("max_named", [0, partitioned.MAX_NAMED_PARTITIONS])
def test_registered_table_reflects_every_write(
    spark, table, tmp_path, monkeypatch, max_named
):
    monkeypatch.setattr(candle_table, "MAX_NAMED_PARTITIONS", max_named)
    table.append(create_df(spark, [candle(0, symbol="007")]))
    registered_table = CandleTable(spark, str(tmp_path), f"market.followed_{max_named}")
    registered_table.create()
    assert to_candle_multiset(spark.table(registered_table.name)) == to_candle_multiset(
        [candle(0, symbol="007")]
    )
    registered_table.write(create_df(spark, [candle(1440)]), "append")
    upserted_rows = [candle(0, symbol="007", close=9.5), candle(2880, symbol="007")]
    registered_table.write(create_df(spark, upserted_rows))
    assert to_candle_multiset(spark.table(registered_table.name)) == to_candle_multiset(
        [candle(1440), *upserted_rows]
    )
    registered_table.append(create_df(spark, [candle(1440)]))
    assert spark.table(registered_table.name).count() == 4
    upkeep.compact(registered_table)
    assert to_candle_multiset(spark.table(registered_table.name)) == to_candle_multiset(
        [candle(1440), *upserted_rows]
    )
    with pytest.raises(ValueError, match="not at"):
        CandleTable(spark, f"{tmp_path}/elsewhere", registered_table.name).create()


def test_upsert_into_registered_table_evaluates_input_once(spark, tmp_path):
    registered_table = CandleTable(spark, str(tmp_path), "market.computed_once")
    registered_table.write(create_df(spark, [candle(0)]), "append")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    rows = [candle(0, close=9.5, revision=1), candle(1440, revision=1)]
    registered_table.upsert(
        create_df(spark, rows, WRITE_SCHEMA).mapInArrow(count_rows, WRITE_SCHEMA)
    )
    assert to_candle_multiset(spark.table(registered_table.name)) == to_candle_multiset(
        rows
    )
    assert row_counter.value == len(rows)


def test_write_preserves_session_config(spark, table):
    original_conf = spark.conf.getAll
    table.write(create_df(spark, [candle()]))
    assert spark.conf.getAll == original_conf


def test_rejects_mismatched_revision_type(spark, tmp_path):
    VersionedCandleTable(spark, str(tmp_path)).write(
        create_df(spark, [candle()]), revision=1
    )
    with pytest.raises(ValueError, match="are bigint, not string"):
        VersionedCandleTable(spark, str(tmp_path), revision_type="string")


def test_compaction_rewrites_only_partitions_with_duplicates_or_excess_small_files(
    spark, table, tmp_path
):
    max_volume_candle = candle(0, volume=9.0, number_of_trades=None)
    table.append(
        create_df(spark, [candle(0), max_volume_candle, candle(1440), candle(2880)])
    )
    table.append(create_df(spark, [candle(1441)]))
    files_before = list_parquet_files(tmp_path)
    upkeep.compact(table, max_small_files=1)
    files_after = list_parquet_files(tmp_path)
    assert len(files_after) == 3 and _get_partitions(files_before ^ files_after) == {
        FIRST_DAY_PARTITION,
        SECOND_DAY_PARTITION,
    }
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        [max_volume_candle, candle(1440), candle(1441), candle(2880)]
    )
    upkeep.compact(table, max_small_files=1)
    assert list_parquet_files(tmp_path) == files_after


def test_incremental_rollup_refresh_matches_full_rebuild(spark, tmp_path):
    march_candle = candle(3 * 1440)
    candles_df = create_df(spark, [candle(0, high=99.0), candle(1), march_candle])
    rollup = upkeep.DailyRollup(spark, str(tmp_path))
    rollup.build(candles_df)
    files_before = list_parquet_files(tmp_path)
    rollup.refresh(candles_df, create_df(spark, [candle(0, revision=1)], WRITE_SCHEMA))
    assert_tables_equal(
        rollup.read(),
        compute_daily_summary(
            create_df(spark, [candle(0), candle(1), march_candle])
        ).toArrow(),
    )
    assert all(
        "2024-02" in file for file in files_before ^ list_parquet_files(tmp_path)
    )


def test_concurrent_upserts_do_not_lose_rows(spark, tmp_path):
    existing_rows, writes = generate_write_history(["upsert"])
    shared_table = SharedCandleTable(spark, str(tmp_path))
    shared_table.base.append(create_df(spark, existing_rows))
    snapshot_df = shared_table.read()

    def upsert_revision(revision):
        updates_df = create_df(
            spark, [row for row in writes if row["revision"] == revision], WRITE_SCHEMA
        )
        SharedCandleTable(spark, str(tmp_path)).upsert(updates_df)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert_revision, range(LAST_REVISION, 0, -1)))
    assert to_candle_multiset(snapshot_df) == to_candle_multiset(existing_rows)
    assert to_candle_multiset(shared_table.read()) == to_candle_multiset(
        apply_writes_sequentially(existing_rows, writes)
    )
    assert (shared_table.fold(), shared_table.fold()) == (LAST_REVISION, 0)
    assert (
        to_candle_multiset(shared_table.read_folded())
        == to_candle_multiset(shared_table.read())
        == to_candle_multiset(apply_writes_sequentially(existing_rows, writes))
    )


def test_snapshots_remain_readable_after_compaction(spark, tmp_path):
    shared_table = SharedCandleTable(spark, str(tmp_path))
    shared_table.base.append(create_df(spark, [candle(0, volume=0.0), candle(1440)]))
    snapshots = [shared_table.read()]
    for revision in (1, 2):
        correction = candle(volume=float(revision), revision=revision)
        shared_table.upsert(create_df(spark, [correction], WRITE_SCHEMA))
        snapshots.append(shared_table.read())
        shared_table.fold()
    for volume, snapshot_df in zip(
        (0.0, 1.0, 2.0, 2.0), (*snapshots, shared_table.read())
    ):
        assert to_candle_multiset(snapshot_df) == to_candle_multiset(
            [candle(volume=volume), candle(1440)]
        )
    assert (
        sum(SECOND_DAY_PARTITION in file for file in list_parquet_files(tmp_path)) == 1
    )


def test_cloned_session_has_isolated_copy_of_config(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with settings(spark, {conf_key: "17"}):
        session = clone_session(spark)
    assert session.conf.get(conf_key) == "17" != spark.conf.get(conf_key)


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("The machine is gone")

    shared_table = SharedCandleTable(spark, str(tmp_path))
    monkeypatch.setattr(Folder, "mark", fail_commit)
    with pytest.raises(OSError):
        shared_table.upsert(create_df(spark, [candle(revision=1)], WRITE_SCHEMA))
    assert list_parquet_files(tmp_path) and shared_table.read().isEmpty()
