"""Input datasets, each stored at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chandlery import schema

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass(frozen=True)
class Dataset:
    """A named Parquet input and its declared schema."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def at(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory using the dataset's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from ``data_dir``."""
        return self.at(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, landing: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive in a landing directory or its subdirectories.

        ``max_batch_bytes`` limits each micro-batch. The default scales with the number of cores.
        """
        limit = (
            max_batch_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", limit
        )
        return reader.parquet(landing, recursiveFileLookup=True)

    def landed(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read all files currently in a landing directory as a batch."""
        return spark.read.schema(self.schema).parquet(landing, recursiveFileLookup=True)


CANDLES = Dataset("candles", schema.CANDLE_SCHEMA)
LOADS = Dataset("candle_loads", schema.LOAD_SCHEMA)
RECORDS = Dataset("candle_records", schema.RECORD_SCHEMA)
REQUESTS = Dataset("ingest_requests", schema.REQUEST_SCHEMA)
RESPONSES = Dataset("feed_responses", schema.RESPONSE_SCHEMA)
MARKETS = Dataset("markets", schema.MARKET_SCHEMA)

DATASETS = (CANDLES, LOADS, RECORDS, REQUESTS, RESPONSES, MARKETS)
