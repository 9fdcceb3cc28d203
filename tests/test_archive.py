"""Tests for age-based archiving of raw responses."""

import shutil

import pytest

from chandlery.jobs.landing import ResponseArchive
from chandlery.schema import RESPONSE_SCHEMA
from tests.rows import DAY, START, collect, create_df, list_parquet_files, response


@pytest.fixture
def archive(spark, tmp_path):
    return ResponseArchive(spark, str(tmp_path))


def _create_responses_df(spark, *days):
    rows = [response(day, 1, "[]", sent_at=START + day * DAY) for day in days]
    return create_df(spark, rows, RESPONSE_SCHEMA)


def _read_days(tier):
    return sorted(row.request_id for row in tier.read().collect())


def test_responses_are_tiered_at_ninety_days_and_deduplicated(spark, archive, tmp_path):
    archive.add(_create_responses_df(spark, 0, 0, 1, 90))
    files = list_parquet_files(tmp_path)
    archive.add(_create_responses_df(spark, 0, 1))
    assert list_parquet_files(tmp_path) == files
    assert collect(archive.archive.read()) == collect(_create_responses_df(spark, 0))
    assert _read_days(archive.live) == [1, 90]


def test_expired_partition_is_archived_without_rewriting_files(
    spark, archive, tmp_path
):
    archive.add(_create_responses_df(spark, 0))
    files = list_parquet_files(tmp_path / "live")
    archive.add(_create_responses_df(spark, 0, 90))
    assert list_parquet_files(tmp_path / "archive") == files
    assert (_read_days(archive.archive), _read_days(archive.live)) == ([0], [90])


def test_resumes_interrupted_partition_move(spark, archive, tmp_path):
    archive.add(_create_responses_df(spark, 0))
    archive.add(
        create_df(spark, [response(1, 1, "[]", sent_at=START)], RESPONSE_SCHEMA)
    )
    moved_file = min(list_parquet_files(tmp_path / "live"))
    (tmp_path / "archive" / moved_file).parent.mkdir(parents=True)
    shutil.move(tmp_path / "live" / moved_file, tmp_path / "archive" / moved_file)
    archive.add(_create_responses_df(spark, 90))
    assert (_read_days(archive.archive), _read_days(archive.live)) == ([0, 1], [90])
