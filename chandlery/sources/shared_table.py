"""A candle table that supports concurrent upserts from multiple runs.

Writers never touch the same file. Each run writes to its own directory, then commits by creating
a marker file. Readers merge the committed runs over the base table, resolving conflicts by
revision. As a result, no locks are needed, no rows are lost, commit order does not matter, and
a run that fails before writing its marker is never visible.

Data files are never overwritten or deleted, so long-running reads are safe.
"""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators import merge
from chandlery.operators.merge import REVISION
from chandlery.operators.records import to_storage_rows
from chandlery.schema import CANDLE_SCHEMA
from chandlery.sources.candle_table import VersionedCandleTable
from chandlery.sources.folders import Folder
from chandlery.workspace import create_empty_df, pinned, save

_ROW_SCHEMA = f"{CANDLE_SCHEMA}, {REVISION} bigint"
_DAY_INDEX_SCHEMA = "day string, folder string"


class SharedCandleTable:
    """A ``base`` table, populated before the first compaction, plus the runs that update it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.base = VersionedCandleTable(spark, f"{path}/base")
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        self.base.create()

    def upsert(self, updates: DataFrame) -> None:
        """Commit rows with a ``revision`` column as a single run.

        Safe to call from any thread or job. Does not modify the session configuration.
        """
        run_id = uuid4().hex
        versioned = updates.withColumn(REVISION, updates[REVISION].cast("bigint"))
        to_storage_rows(versioned, REVISION).write.parquet(
            f"{self._folder.path}/runs/{run_id}"
        )
        self._folder.mark(f"open/{run_id}")

    def read(self) -> DataFrame:
        """Return a snapshot with all runs committed so far. Later commits are not visible in it."""
        # List runs first, so a run that is compacted concurrently is found in the compacted data.
        updates = self._newest_of(self._folder.find("open/*"))
        return merge.upsert(self.read_folded(), updates).drop(REVISION)

    def read_folded(self) -> DataFrame:
        """Return the rows and their revisions as of the last compaction."""
        return self._rows_in(self._last_fold()[1].values())

    def fold(self) -> int:
        """Compact committed runs into their day partitions for cheaper reads; return the run count.

        Affected partitions are rewritten copy-on-write, so writers and readers can continue, and
        an interrupted compaction is safe to retry. Run only one compaction at a time.
        """
        if not (markers := self._folder.find("open/*")):
            return 0
        (compaction_count, day_index), compaction_id = self._last_fold(), uuid4().hex
        compacted = VersionedCandleTable(
            self.spark, f"{self._folder.path}/folds/{compaction_id}/rows"
        )
        with pinned(self._newest_of(markers)) as updates:
            partitions = compacted.partitions_of(updates)
            [affected_days] = partitions.selectExpr(
                "collect_set(string(open_date))"
            ).first()
            existing = self._rows_in(
                [day_index[day] for day in affected_days if day in day_index]
            )
            compacted.append(merge.upsert(existing, updates))
        day_index |= {
            day: f"folds/{compaction_id}/rows/open_date={day}"
            for day in compacted.outer_partitions()
        }
        index_df = self.spark.createDataFrame(
            list(day_index.items()), _DAY_INDEX_SCHEMA
        ).coalesce(1)
        save(index_df, f"{self._folder.path}/folds/{compaction_id}/days")
        self._folder.mark(f"folded/{compaction_count + 1:012}-{compaction_id}")
        self._folder.create("closed")
        for marker in markers:
            self._folder.move(marker, marker.replace("open", "closed", 1))
        return len(markers)

    def _last_fold(self) -> tuple[int, dict[str, str]]:
        """Return the number of compactions so far and the current directory for each day."""
        if not (markers := self._folder.find("folded/*")):
            return 0, {
                day: f"base/open_date={day}" for day in self.base.outer_partitions()
            }
        index_path = f"{self._folder.path}/folds/{max(markers).partition('-')[2]}/days"
        return len(markers), dict(
            self.spark.read.schema(_DAY_INDEX_SCHEMA).parquet(index_path).collect()
        )

    def _newest_of(self, markers: Sequence[str]) -> DataFrame:
        return merge.get_latest_writes(
            self._rows_in([marker.replace("open", "runs", 1) for marker in markers])
        )

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, _ROW_SCHEMA)
        reader = self.spark.read.schema(_ROW_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self._folder.path}/{folder}" for folder in folders))
