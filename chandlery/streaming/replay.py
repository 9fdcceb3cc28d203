"""Replay historical data through a streaming job to backfill its tables from scratch."""

import math

from pyspark.sql import DataFrame

from chandlery.operators.splits import compute_split_points, part_no
from chandlery.sources.datasets import LOADS, REQUESTS, RESPONSES
from chandlery.sources.folders import Folder
from chandlery.streaming.base import StreamJob
from chandlery.workspace import PARQUET_SETTINGS, new_shared_path, settings

FEWEST_DELIVERIES = 3
DELIVERY_BYTES_PER_CORE = 128 * 1024 * 1024

# Integer SQL expression for each dataset's original arrival order. Equal values arrive together.
_ARRIVAL = {
    LOADS: "load_id",
    REQUESTS: "unix_millis(submitted_at)",
    RESPONSES: "unix_millis(sent_at)",
}


def _get_delivery_count(job: StreamJob, data_dir: str) -> int:
    total_bytes = sum(
        Folder(job.spark, dataset.path_in(data_dir)).size() for dataset in job.inputs
    )
    bytes_per_delivery = (
        DELIVERY_BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
    )
    return max(FEWEST_DELIVERIES, math.ceil(total_bytes / bytes_per_delivery))


def replay(job: StreamJob, data_dir: str) -> DataFrame:
    """Land all of the job's input data, unchanged, in several deliveries and return its result.

    A longer history produces more deliveries rather than larger ones. The running job processes
    them in order. It is stopped once at the halfway point and resumes from its checkpoint.
    """
    spark = job.spark
    num_deliveries = _get_delivery_count(job, data_dir)
    staging_dir = Folder(spark, new_shared_path(spark, "replay"))
    for dataset in job.inputs:
        df = dataset.read(spark, data_dir)
        arrival_expr = _ARRIVAL[dataset]
        delivery = part_no(
            arrival_expr, compute_split_points(df, arrival_expr, num_deliveries)
        )
        with settings(spark, PARQUET_SETTINGS):
            df.selectExpr("*", f"{delivery} AS delivery").write.parquet(
                f"{staging_dir.path}/pending/{dataset.name}", partitionBy="delivery"
            )
        staging_dir.create(f"landed/{dataset.name}")

    streams = job.streams(
        [f"{staging_dir.path}/landed/{dataset.name}" for dataset in job.inputs]
    )
    # Streaming queries cannot coalesce small shuffle partitions, and commit state files for each.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for delivery_range in (
        range(num_deliveries // 2),
        range(num_deliveries // 2, num_deliveries),
    ):
        with settings(spark, shuffle_settings):
            query = job.start(*streams, every="0 seconds")
        try:
            for delivery in delivery_range:
                for folder in staging_dir.find(f"pending/*/delivery={delivery}"):
                    staging_dir.move(folder, folder.replace("pending", "landed", 1))
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()
