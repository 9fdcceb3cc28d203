"""A table of per-run records, range-partitioned into blocks by ``request_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.splits import part_no
from chandlery.sources.partitioned import PartitionedTable, Partitioning

MIN_ROWS_PER_BLOCK = 4096

# Name prefix of an empty marker file. The suffix is the last id in the block.
_END_MARK = "_block-ends-at-"


class RunTable(PartitionedTable):
    """A table with one partition per block of consecutive runs, as batches mostly hold nearby ids.

    Ids can be arbitrarily sparse, so block boundaries depend on row count. The last block has no
    upper bound until a write fills it. It is then closed at its maximum id, which moves no rows.
    A write therefore creates at most one new partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str]
    ):
        super().__init__(
            spark, path, schema, [Partitioning("block_no", "int", "block")], sort_by
        )
        if self.folder.find("run_block=*"):
            raise ValueError(
                f"{path} has blocks of a fixed width; rebuild it in a new folder"
            )

    def _ends(self) -> list[int]:
        markers = self.folder.find(f"{_END_MARK}*")
        return sorted(int(marker.removeprefix(_END_MARK)) for marker in markers)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        with_block = df.selectExpr(
            "*", f"{part_no('request_id', self._ends())} AS block"
        )
        return super()._with_partitions(with_block).drop("block")

    def _write(self, df: DataFrame, mode: str) -> None:
        super()._write(df, mode)
        open_block = self.scan_partitions([[len(self._ends())]])
        row_count, max_id = open_block.selectExpr(
            "count(request_id)", "max(request_id)"
        ).first()
        if row_count >= MIN_ROWS_PER_BLOCK:
            self.folder.mark(f"{_END_MARK}{max_id}")
