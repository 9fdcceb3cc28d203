"""SparkSession setup for local mode. On a cluster, pass in your existing session instead."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

_JAVA_OPTIONS = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file it creates.
    _JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Listing a local directory on the driver is faster than scheduling a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def local_session(
    cores: int = 8,
    memory: str = "8g",
    extra: Mapping[str, str] | None = None,
    java_options: Sequence[str] = (),
) -> SparkSession:
    """Start a local session with one shuffle partition per core."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join((*_JAVA_OPTIONS, *java_options)),
        "spark.sql.shuffle.partitions": str(cores),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("chandlery")
        .config(map={**_LOCAL_SETTINGS, **resource_conf, **(extra or {})})
        .getOrCreate()
    )
