"""Streaming jobs reach the same result whatever the order of arrival, and survive a crash."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from chandlery.operators.splits import compute_split_points, part_no
from chandlery.plans import streams_sql
from chandlery.sources import datasets, run_table
from chandlery.sources.datasets import CANDLES, LOADS
from chandlery.streaming import replay
from chandlery.streaming.ingestion import LateCorrections, PageDelivery, PageIngestion
from chandlery.streaming.monitors import (
    FeedIncidents,
    FetchProgress,
    QualityMonitor,
    StalledRequests,
)
from chandlery.streaming.series import HourlyRollup, LatestCandles, OpenGaps
from tests import awkward
from tests.compare import assert_tables_equal, run_sql
from tests.rows import (
    DAY,
    MINUTE,
    START,
    SYMBOL,
    to_candle_multiset,
    candle,
    with_load_metadata,
    page,
    list_parquet_files,
    request,
    response,
    write_file,
)

REFERENCE_SQL_BY_JOB = {
    PageDelivery: streams_sql.STREAM_PAGED_SOURCE,
    PageIngestion: streams_sql.STREAM_INGEST_PAGES,
    LateCorrections: streams_sql.STREAM_LATE_CORRECTIONS,
    HourlyRollup: streams_sql.STREAM_HOURLY_ROLLUP,
    LatestCandles: streams_sql.STREAM_LATEST_CANDLE,
    OpenGaps: streams_sql.STREAM_OPEN_GAPS,
    QualityMonitor: streams_sql.STREAM_QUALITY_MONITOR,
    FeedIncidents: streams_sql.STREAM_FEED_INCIDENTS,
    FetchProgress: streams_sql.STREAM_FETCH_PROGRESS,
    StalledRequests: streams_sql.STREAM_STALLED_REQUESTS,
}


def _deliver(job, name, *rows_of_each_input):
    """Land one file for each input, and let the job catch up."""
    landings = [f"{job.folder}/landing/{dataset.name}" for dataset in job.inputs]
    for dataset, landing, rows in zip(job.inputs, landings, rows_of_each_input):
        write_file(Path(landing, f"{name}.parquet"), rows, dataset)
    job.start(*job.streams(landings)).awaitTermination()


def _delete_last_commit(job):
    """Leave the checkpoint as a crash would, between writing a batch and recording it."""
    max(Path(job.folder).glob("progress/commits/[0-9]*")).unlink()
    for checksum in Path(job.folder).glob("progress/commits/.*.crc"):
        checksum.unlink()


def _run_out_of_order(spark, job_type, folder, data_dir):
    """Three random deliveries. The second is written but not recorded, so it is made twice."""
    tables = awkward.generate_datasets()

    def delivery(part):
        def is_due(no, row):
            seed = row["load_id"] if job_type is LateCorrections else no
            return Random(seed).randrange(3) == part

        return [
            [r for no, r in enumerate(tables[d]) if is_due(no, r)]
            for d in job_type.inputs
        ]

    job = job_type(spark, folder)
    if job_type is LateCorrections:
        job.table.append(CANDLES.read(spark, data_dir))
    _deliver(job, "first", *delivery(0))
    _deliver(job, "second", *delivery(1))
    _delete_last_commit(job)
    _deliver(job, "nothing new")
    _deliver(job_type(spark, folder), "third", *delivery(2))
    return job.result().toArrow()


@pytest.fixture(scope="module")
def shuffled_runs(spark, tmp_path_factory, awkward_dir):
    def start(job_type):
        folder = str(tmp_path_factory.mktemp(job_type.__name__))
        return pool.submit(
            _run_out_of_order, spark.newSession(), job_type, folder, awkward_dir
        )

    with ThreadPoolExecutor(5) as pool:
        return {job_type: start(job_type) for job_type in REFERENCE_SQL_BY_JOB}


@pytest.mark.parametrize("job_type", REFERENCE_SQL_BY_JOB)
def test_order_restarts_and_a_repeated_batch_change_nothing(
    shuffled_runs, awkward_dir, job_type
):
    assert_tables_equal(
        shuffled_runs[job_type].result(),
        run_sql(awkward_dir, REFERENCE_SQL_BY_JOB[job_type]),
    )


@pytest.mark.parametrize(
    "job_type, set_aside", [(PageDelivery, [2]), (PageIngestion, [2, 3])]
)
def test_bad_pages_are_set_aside(spark, tmp_path, job_type, set_aside):
    # The second body is cut off on purpose.
    bodies = [page(candle(0)), page(candle(1))[:-3], page(candle(2, volume=-1.0))]
    job = job_type(spark, str(tmp_path))
    _deliver(
        job, "all", [response(1, no, body) for no, body in enumerate(bodies, start=1)]
    )
    rejected = sorted((row.call_no, row.body) for row in job.rejected().collect())
    assert rejected == [(no, bodies[no - 1]) for no in set_aside]
    assert job.result().count() == len(bodies) - len(set_aside)


def test_a_bad_load_is_set_aside_whole_with_its_error(spark, tmp_path):
    bad = [candle(1), candle(2, volume=-1.0)]
    job = LateCorrections(spark, str(tmp_path))
    _deliver(job, "all", with_load_metadata(1, candle(0)) + with_load_metadata(2, *bad))
    assert to_candle_multiset(job.result()) == to_candle_multiset([candle(0)])
    assert to_candle_multiset(
        job.rejected().filter("error LIKE '%negative volume'")
    ) == to_candle_multiset(bad)


def test_gaps_open_split_and_close(spark, tmp_path):
    job = OpenGaps(spark, str(tmp_path))
    for load_id, (minutes, holes) in enumerate(
        [((0, 5), [4]), ((2,), [1, 2]), ((1, 3, 4), [])]
    ):
        _deliver(job, load_id, with_load_metadata(load_id, *map(candle, minutes)))
        assert sorted(row.missing for row in job.result().collect()) == holes


def test_a_late_failure_joins_two_incidents_even_across_weeks(spark, tmp_path):
    def failures(*minutes):
        sent = {minute: START + DAY + minute * MINUTE for minute in minutes}
        return [
            response(no, 1, None, http_status=429, sent_at=at)
            for no, at in sent.items()
        ]

    job = FeedIncidents(spark, str(tmp_path))
    _deliver(job, "early", failures(-6, 4))
    assert [row.failures for row in job.result().collect()] == [1, 1]
    _deliver(job, "late", failures(-1, 4))
    assert [row.failures for row in job.result().collect()] == [3]


def test_a_request_is_stalled_until_its_page_arrives(spark, tmp_path):
    job = StalledRequests(spark, str(tmp_path))
    _deliver(job, "early", [request(1)], [response(2, 1, "[]")])
    assert [(row.request_id, row.stalled) for row in job.result().collect()] == [
        (1, True)
    ]
    _deliver(job, "late", [request(2)], [response(1, 3, "[]")])
    assert {row.request_id: row.delay_ms for row in job.result().collect()} == {
        1: 3000,
        2: 1000,
    }


def test_progress_of_runs_with_ids_far_apart_is_kept_in_few_files(spark, tmp_path):
    ids = [no * 10**9 for no in range(40)]
    job = FetchProgress(spark, str(tmp_path))
    _deliver(job, "all", [response(request_id, 1, "[]") for request_id in ids])
    assert sorted(row.request_id for row in job.result().collect()) == ids
    assert (
        len(list_parquet_files(tmp_path / "calls"))
        == len(list_parquet_files(tmp_path / "runs"))
        == 1
    )


def test_a_late_call_rewrites_only_the_block_of_its_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_table, "MIN_ROWS_PER_BLOCK", 2)
    job = FetchProgress(spark, str(tmp_path))
    body = page(candle(0))
    _deliver(job, "first", [response(-(10**12), 1, body), response(-5, 1, body)])
    _deliver(job, "second", [response(7, 1, body), response(10**12, 1, body)])
    _delete_last_commit(job)
    _deliver(job, "nothing new")
    before = list_parquet_files(tmp_path / "runs")
    late = [response(-5, 1, body), response(-5, 2, "[]", 1)]
    _deliver(FetchProgress(spark, str(tmp_path)), "late", late)
    assert len(before) == 2 and len(before - list_parquet_files(tmp_path / "runs")) == 1
    assert sorted(
        (row.request_id, row.pages, row.state) for row in job.result().collect()
    ) == [
        (-(10**12), 1, "fetching"),
        (-5, 1, "finished"),
        (7, 1, "fetching"),
        (10**12, 1, "fetching"),
    ]


def test_delivered_calls_with_ids_far_apart_are_kept_in_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_table, "MIN_ROWS_PER_BLOCK", 20)
    calls = [response(no * 10**9, 1, page(candle(no))) for no in range(40)]
    job = PageDelivery(spark, str(tmp_path))
    _deliver(job, "early", calls[:30])
    assert len(list_parquet_files(tmp_path / "seen")) == 1
    _deliver(PageDelivery(spark, str(tmp_path)), "with late copies", calls)
    assert to_candle_multiset(job.result()) == to_candle_multiset(
        map(candle, range(40))
    )


def test_state_in_blocks_of_a_fixed_width_is_refused(spark, tmp_path):
    (tmp_path / "calls" / "run_block=7").mkdir(parents=True)
    with pytest.raises(ValueError, match="rebuild it"):
        FetchProgress(spark, str(tmp_path))


def test_a_longer_history_is_replayed_in_more_batches(
    spark, tmp_path, awkward_dir, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    size = Path(LOADS.path_in(awkward_dir)).stat().st_size
    monkeypatch.setattr(replay, "DELIVERY_BYTES_PER_CORE", size / cores / 3.5)
    result = replay.replay(QualityMonitor(spark, str(tmp_path)), awkward_dir)
    assert_tables_equal(
        result, run_sql(awkward_dir, streams_sql.STREAM_QUALITY_MONITOR)
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 4


def test_rows_can_be_dealt_to_thousands_of_deliveries(spark):
    rows = spark.range(-10_000, 10_000)
    parts = rows.selectExpr(
        "id", part_no("id", compute_split_points(rows, "id", 5000))
    ).collect()
    numbers = [part for _, part in sorted(parts)]
    assert numbers == sorted(numbers) and set(numbers) == set(range(5000))


def test_batches_are_bounded_by_default_and_still_judge_whole_loads(
    spark, revised_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "BATCH_BYTES_PER_CORE", 1)
    good = [candle(0), candle(1), candle(2)]
    bad = [candle(0, close=9.5), candle(4), candle(4)]
    for no, rows in enumerate(
        zip(with_load_metadata(2, *good), with_load_metadata(3, *bad))
    ):
        write_file(tmp_path / "landing" / f"{no}.parquet", rows, LOADS)
    write_file(
        tmp_path / "landing" / "older.parquet",
        with_load_metadata(1, candle(1, close=9.5)),
        LOADS,
    )
    job = LateCorrections(spark, str(tmp_path), revised_table)
    job.start(*job.streams([f"{tmp_path}/landing"])).awaitTermination()
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 4
    assert to_candle_multiset(job.result()) == to_candle_multiset(
        good
    ) and to_candle_multiset(job.rejected()) == to_candle_multiset(bad)


@pytest.mark.parametrize("job_type", [HourlyRollup, LatestCandles, OpenGaps])
def test_a_correction_leaves_the_files_of_other_symbols_alone(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path))
    symbols = [SYMBOL, *(f"OTHER{no}" for no in range(9))]
    _deliver(
        job,
        "first",
        with_load_metadata(1, *(candle(symbol=symbol) for symbol in symbols)),
    )
    before = list_parquet_files(tmp_path)
    _deliver(job, "correction", with_load_metadata(2, candle(close=9.5)))
    replaced = before - list_parquet_files(tmp_path)
    assert replaced and all(f"symbol_dir={SYMBOL}/" in file for file in replaced)
