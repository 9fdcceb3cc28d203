"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chandlery.sources.datasets import Dataset
from chandlery.sources.folders import Folder
from chandlery.workspace import PARQUET_SETTINGS, create_empty_df, settings

# For state with one entry per call, which is too large to keep on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that merges each micro-batch into tables and checkpoints to a directory.

    Spark retries interrupted batches, so ``apply`` must be idempotent.
    """

    inputs: tuple[Dataset, ...]
    output_mode = "append"
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def streams(
        self, landing_dirs: Sequence[str], max_batch_bytes: int | None = None
    ) -> list[DataFrame]:
        """Open a file stream on the landing directory of each of the job's ``inputs``."""
        return [
            dataset.stream(self.spark, landing_dir, max_batch_bytes)
            for dataset, landing_dir in zip(self.inputs, landing_dirs, strict=True)
        ]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        The query stops once caught up, unless ``every`` sets a trigger interval such as "1 minute".
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(self.spark, {**PARQUET_SETTINGS, **self.query_settings}):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )


class BatchLog:
    """A Parquet log partitioned by batch id. A retried batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def add(self, df: DataFrame, batch_id: int, *partition_cols: str) -> None:
        """Write one batch, optionally sub-partitioned by ``partition_cols``."""
        (
            df.selectExpr("*", f"{batch_id}L AS batch_id")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._folder.path,
                "overwrite",
                ["batch_id", *partition_cols],
                compression="snappy",
            )
        )

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        if not self._folder.exists():
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .drop("batch_id")
        )
