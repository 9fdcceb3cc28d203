"""Tests for append and upsert semantics across candle table implementations."""

from uuid import uuid4

import pytest

from chandlery.operators.quality import QualityError
from chandlery.operators.records import with_calendar_parts
from chandlery.sources.candle_table import CandleTable, VersionedCandleTable
from chandlery.sources.catalog_table import ICEBERG_PROPERTIES, CatalogCandleTable
from tests.rows import DAY, MINUTE, START, SYMBOL, to_candle_multiset, candle, create_df
from tests.writes import (
    LAST_REVISION,
    WRITE_SCHEMA,
    apply_writes_sequentially,
    generate_write_history,
)


@pytest.fixture(params=["parquet", "revised", "catalog"])
def table(request, spark, tmp_path):
    if request.param == "catalog":
        namespace = f"{request.getfixturevalue('catalog')}.market_{uuid4().hex}"
        return CatalogCandleTable(spark, f"{namespace}.candles")
    table_cls = CandleTable if request.param == "parquet" else VersionedCandleTable
    return table_cls(spark, str(tmp_path / "candles"))


def test_append_keeps_duplicates_and_drops_extra_columns(spark, table):
    rows = [candle(0), candle(1440)]
    for _ in range(2):
        assert table.write(with_calendar_parts(create_df(spark, rows)), "append") == 2
    assert table.read().columns == list(rows[0])
    assert to_candle_multiset(table.read()) == to_candle_multiset(rows * 2)


def test_upsert_updates_all_duplicates_and_is_idempotent(spark, table):
    monthly_candle = candle(0, "1M")
    table.write(
        create_df(spark, [candle(0), candle(0, volume=1.0), candle(1), monthly_candle]),
        "append",
    )
    corrected = candle(0, close=9.5, number_of_trades=None)
    new = candle(1440)
    for _ in range(2):
        assert table.write(create_df(spark, [corrected, new])) == 2
        assert to_candle_multiset(table.read()) == to_candle_multiset(
            [corrected, corrected, candle(1), monthly_candle, new]
        )


def test_mixed_write_batch_matches_sequential_writes(spark, table):
    existing_rows, writes = generate_write_history()
    table.write(create_df(spark, existing_rows), "append")
    table.apply(create_df(spark, writes[::-1], WRITE_SCHEMA))
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        apply_writes_sequentially(existing_rows, writes)
    )


def test_upsert_keeps_latest_revision_per_key(spark, table):
    existing_rows, writes = generate_write_history(["upsert"])
    table.write(create_df(spark, existing_rows), "append")
    table.upsert(create_df(spark, writes[::-1], WRITE_SCHEMA))
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        apply_writes_sequentially(existing_rows, writes)
    )


def test_rejects_invalid_batches(spark, table):
    with pytest.raises(ValueError, match="Unknown write mode"):
        table.write(create_df(spark, [candle()]), "replace")
    with pytest.raises(QualityError, match="1 duplicate rows"):
        table.write(create_df(spark, [candle()] * 2))
    with pytest.raises(Exception, match="Required column volume is null"):
        table.append(create_df(spark, [candle(0), candle(1, volume=None)]))
    assert table.write(create_df(spark, [])) == 0
    assert table.read().isEmpty()


def test_reads_ranges_and_describes_partitions(spark, table):
    rows = [candle(0), candle(1), candle(1, symbol="OTHER"), candle(1440)]
    table.write(create_df(spark, rows))
    assert to_candle_multiset(
        table.read_range(SYMBOL, START + MINUTE, START + DAY)
    ) == to_candle_multiset(rows[1:2])
    assert to_candle_multiset(
        table.read_range(None, START + MINUTE, START + DAY)
    ) == to_candle_multiset(rows[1:3])
    row_counts = sorted(
        (row[0].day, *row[1:3]) for row in table.describe_partitions().collect()
    )
    assert row_counts == [(28, SYMBOL, 2), (28, "OTHER", 1), (29, SYMBOL, 1)]


def test_versioned_writes_are_idempotent_when_replayed_with_newer_revisions(
    spark, revised_table
):
    existing_rows, writes = generate_write_history()
    revised_table.write(create_df(spark, existing_rows), "append")
    for max_revision in (3, 6, LAST_REVISION, LAST_REVISION):
        revised_table.apply(
            create_df(spark, writes, WRITE_SCHEMA).filter(f"revision <= {max_revision}")
        )
    assert to_candle_multiset(revised_table.read()) == to_candle_multiset(
        apply_writes_sequentially(existing_rows, writes)
    )


def test_unversioned_write_applies_and_stale_revisions_are_still_ignored(
    spark, revised_table
):
    revised_table.write(create_df(spark, [candle(0), candle(1)]), revision=9)
    assert revised_table.write(create_df(spark, [candle(0, close=9.5)])) == 1
    revised_table.write(
        create_df(spark, [candle(0, volume=2.0), candle(1, volume=2.0)]), revision=2
    )
    assert to_candle_multiset(revised_table.read()) == to_candle_multiset(
        [candle(0, close=9.5), candle(1)]
    )


def test_catalog_table_declares_partitioning_properties_and_nullability(spark, catalog):
    table = CatalogCandleTable(spark, f"{catalog}.market.candles")
    table.create()
    metadata = {
        row.col_name: row.data_type for row in spark.sql(f"DESC {table.name}").collect()
    }
    assert (metadata["Part 0"], metadata["Part 1"]) == ("days(open_time)", "symbol")
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
        == ICEBERG_PROPERTIES
    )
    assert [field.nullable for field in table.read().schema] == [False] * 9 + [True] * 4
