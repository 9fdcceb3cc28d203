"""Jobs for landed responses: decoding well-formed rows and archiving old responses."""

import logging
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from chandlery.functions.clock import timestamp_literal, utc_date
from chandlery.functions.sql import alias_exprs
from chandlery.operators import pages
from chandlery.schema import CALL_KEY, RESPONSE_SCHEMA
from chandlery.sources.folders import Folder
from chandlery.sources.partitioned import PartitionedTable, by_day
from chandlery.workspace import save

logger = logging.getLogger(__name__)

ARCHIVE_AFTER_DAYS = 90


class DecodeResult(NamedTuple):
    """The saved candles, with counts of the malformed bodies and rows that were dropped."""

    candles: DataFrame
    malformed_bodies: int
    malformed_rows: int


def save_well_formed_rows(responses: DataFrame, path: str) -> DecodeResult:
    """Save every well-formed wire row as a candle, counting malformed input in the same pass."""
    observation = Observation()
    decoded = pages.decode(pages.get_successful_calls(responses)).observe(
        observation,
        *alias_exprs(
            malformed_bodies="count_if(row_no = 0)",
            malformed_rows="count_if(malformed AND row_no > 0)",
        ),
    )
    result = DecodeResult(save(pages.readable(decoded), path), **observation.get)
    if result.malformed_bodies or result.malformed_rows:
        logger.warning(
            "Left out %d malformed bodies and %d malformed wire rows",
            result.malformed_bodies,
            result.malformed_rows,
        )
    return result


class ResponseArchive:
    """Raw responses partitioned by day in two storage tiers, ``live`` and ``archive``.

    Stored responses are never rewritten. Partitions at least ``after_days`` old (90 by default)
    are moved unchanged to the archive, which is append-only and so suits cold storage.
    """

    def __init__(
        self, spark: SparkSession, path: str, after_days: int = ARCHIVE_AFTER_DAYS
    ):
        def build_tier(name: str) -> PartitionedTable:
            day_partition = by_day("sent_at", "sent_date")
            return PartitionedTable(
                spark, f"{path}/{name}", RESPONSE_SCHEMA, [day_partition], ["sent_at"]
            )

        self.archive = build_tier("archive")
        self.live = build_tier("live")
        self._folder = Folder(spark, path)
        self._after_days = after_days

    def add(self, responses: DataFrame) -> None:
        """Store responses, skipping duplicates. Age is relative to the latest response date seen."""
        live_days = [date.fromisoformat(day) for day in self.live.outer_partitions()]
        latest_day = responses.selectExpr(utc_date("max(sent_at)")).first()[0]
        if latest_day is None:
            return
        first_live_day = max([latest_day, *live_days]) - timedelta(self._after_days - 1)
        for day in live_days:
            if day < first_live_day:
                self._move_to_archive(f"sent_date={day}")
        cutoff = timestamp_literal(datetime.combine(first_live_day, time.min))
        for tier, condition in (
            (self.archive, f"< {cutoff}"),
            (self.live, f">= {cutoff}"),
        ):
            incoming = responses.filter(f"sent_at {condition}")
            existing_keys = tier.read_around(incoming).select(*CALL_KEY)
            tier.append(
                pages.deduplicate_calls(incoming).join(
                    existing_keys, list(CALL_KEY), "left_anti"
                )
            )

    def manifest(self) -> DataFrame:
        """Return the response count and total body size per day, symbol and tier."""
        archived = self.archive.scan().selectExpr("*", "'archive' AS tier")
        return (
            archived.union(self.live.scan().selectExpr("*", "'live' AS tier"))
            .groupBy("sent_date", "symbol", "tier")
            .agg(
                *alias_exprs(
                    responses="count(*)",
                    body_bytes="coalesce(sum(octet_length(body)), 0)",
                )
            )
        )

    def _move_to_archive(self, partition_dir: str) -> None:
        self.archive.create()
        # Moves are not atomic on object stores, so resume an interrupted move file by file.
        partially_moved = self.archive.folder.exists(partition_dir)
        for path in (
            self.live.folder.find(f"{partition_dir}/*")
            if partially_moved
            else [partition_dir]
        ):
            self._folder.move(f"live/{path}", f"archive/{path}")
