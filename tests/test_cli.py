"""End-to-end CLI tests using synthetic feed responses."""

import pytest
from chandlery.cli import main
from chandlery.sources.candle_table import CandleTable, VersionedCandleTable
from chandlery.sources.datasets import LOADS, REQUESTS, RESPONSES
from tests.rows import (
    SYMBOL,
    to_candle_multiset,
    candle,
    fetched,
    create_df,
    with_load_metadata,
    list_parquet_files,
    request,
    write_file,
)

pytestmark = pytest.mark.usefixtures("spark")

SEVEN_CANDLES = [candle(minute) for minute in range(7)]


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def responses(tmp_path):
    response_rows = (
        fetched(1, *SEVEN_CANDLES)
        + fetched(2, candle(volume=-1.0), symbol="BAD")
        + fetched(3, *SEVEN_CANDLES)
    )
    return write_file(
        tmp_path / "landed" / "responses.parquet", response_rows, RESPONSES
    )


@pytest.fixture
def ingest(responses):
    date_args = ["--start-date", "2024-02-28", "--end-date", "2024-02-28"]
    return lambda *options: main(
        ["ingest", "--responses", responses, *date_args, *options]
    )


def test_ingest_defaults_to_upsert_and_supports_append(spark, ingest, table, capsys):
    for mode_args in (["--mode", "append"], ["--mode", "append"], []):
        assert ingest("--symbol", SYMBOL.lower(), "--table", table, *mode_args) == 0
    assert capsys.readouterr().out == "Fetched 7 candles and wrote 7\n" * 3
    assert to_candle_multiset(CandleTable(spark, table).read()) == to_candle_multiset(
        SEVEN_CANDLES * 2
    )


def test_dry_run_previews_five_candles_in_utc_without_writing(
    ingest, table, tmp_path, capsys
):
    assert ingest("--symbol", SYMBOL, "--table", table, "--dry-run") == 0
    summary, *preview_lines = capsys.readouterr().out.splitlines()
    assert summary == "Fetched 7 candles and wrote 0"
    assert [line.split("\t")[2] for line in preview_lines] == [
        f"2024-02-28 00:0{m}:00" for m in range(5)
    ]
    assert not (tmp_path / "table").exists()


@pytest.mark.parametrize(
    "options, outcome",
    [
        (["--symbol", "BAD"], "check_failed"),
        (["--symbol", "NEVERASKED"], "empty"),
        (["--interval", "2m"], "invalid_request"),
    ],
)
def test_failed_or_empty_run_exits_nonzero(ingest, table, capsys, options, outcome):
    assert ingest("--table", table, *options) == 1
    assert capsys.readouterr().err.startswith(outcome)


def test_ingest_requires_table_when_writing(ingest):
    assert ingest() == 2


def test_queue_runs_each_request_once_and_table_can_be_compacted(
    spark, responses, table, tmp_path, capsys
):
    request_rows = [
        request(request_id, write_mode="append") for request_id in (1, 2, 3)
    ]
    requests_path = write_file(tmp_path / "requests.parquet", request_rows, REQUESTS)
    path_args = [
        "--table",
        table,
        "--ledger",
        f"{tmp_path}/ledger",
        "--responses",
        responses,
    ]
    assert [main(["queue", requests_path, *path_args]) for _ in range(2)] == [1, 0]
    assert capsys.readouterr().out.startswith(
        "Wrote 14 rows from 2 of 3 runs\nWrote 0 rows"
    )
    assert main(["compact", table]) == 0
    assert to_candle_multiset(
        VersionedCandleTable(spark, table).read_revised().filter("revision = 3")
    ) == to_candle_multiset(SEVEN_CANDLES)


def test_load_writes_valid_loads_and_reports_rejected_loads(spark, table, tmp_path):
    rows = with_load_metadata(1, *SEVEN_CANDLES) + with_load_metadata(
        2, candle(9, high=1.0)
    )
    loads_path = write_file(tmp_path / "loads.parquet", rows, LOADS)
    report_path = f"{tmp_path}/report"
    assert main(["load", loads_path, "--table", table, "--report", report_path]) == 1
    assert to_candle_multiset(CandleTable(spark, table).read()) == to_candle_multiset(
        SEVEN_CANDLES
    )
    assert spark.read.parquet(report_path).filter("NOT accepted").first().load_id == 2


def test_commands_update_versioned_table_and_preserve_revisions(
    spark, ingest, table, tmp_path
):
    versioned_table = VersionedCandleTable(spark, table)
    versioned_table.write(
        create_df(spark, [candle(0, close=9.5), candle(8), candle(9)]), revision=9
    )
    loads_path = write_file(
        tmp_path / "loads.parquet", with_load_metadata(1, candle(8, close=9.5)), LOADS
    )
    assert ingest("--symbol", SYMBOL, "--table", table) == 0
    assert main(["load", loads_path, "--table", table]) == 0
    original_revision_df = versioned_table.read_revised().filter("revision = 9")
    assert to_candle_multiset(original_revision_df) == to_candle_multiset(
        [candle(0), candle(8, close=9.5), candle(9)]
    )


def test_page_stream_writes_to_catalog_table(spark, catalog, responses, tmp_path):
    output_args = [
        "--folder",
        f"{tmp_path}/job",
        "--catalog-table",
        f"{catalog}.streamed.candles",
    ]
    assert main(["stream", "ingest-pages", f"{tmp_path}/landed", *output_args]) == 0
    assert to_candle_multiset(spark.table(output_args[-1])) == to_candle_multiset(
        SEVEN_CANDLES
    )


def test_archive_writes_responses_to_parquet(responses, tmp_path):
    assert main(["archive", responses, f"{tmp_path}/raw"]) == 0
    assert list_parquet_files(tmp_path / "raw" / "live")


def test_stream_processes_available_files_in_landing_directory(
    spark, responses, tmp_path
):
    path_args = [f"{tmp_path}/landed", "--folder", f"{tmp_path}/job"]
    assert main(["stream", "stalled-requests", *path_args]) == 2
    assert (
        main(["stream", "ingest-pages", *path_args, "--max-batch-bytes", "1000000"])
        == 0
    )
    assert to_candle_multiset(
        CandleTable(spark, f"{tmp_path}/job/candles").read()
    ) == to_candle_multiset(SEVEN_CANDLES)


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "series_gaps" in capsys.readouterr().out
    assert (
        main(["query", "series_gaps", awkward_dir, "--output", f"{tmp_path}/gaps"]) == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/gaps").isEmpty()
