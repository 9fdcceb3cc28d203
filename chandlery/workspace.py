"""Helpers for staging and caching intermediate results and managing session configuration.

Intermediate tables are written under the shared directory set in ``spark.checkpoint.dir``, so they
survive executor loss. Results are lazy and may still read from there after a job has returned, so
nothing is deleted: configure a retention policy for that directory.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default, INT96, has no usable statistics, so time filters could not skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chandlery-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/chandlery/{label}-{uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    changed = {key: value for key, value in overrides.items() if previous[key] != value}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session for another thread, with an independent copy of the caller's settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    spark = df.sparkSession
    with settings(spark, PARQUET_SETTINGS):
        df.write.parquet(path, mode="errorifexists", compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory and truncate its lineage.

    A materialized table also has a known size, so Spark broadcasts it only when it really is small.
    """
    return save(df, new_shared_path(df.sparkSession, label))


@contextmanager
def pinned(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
