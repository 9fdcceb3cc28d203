"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
import subprocess
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyspark
import pytest
from pyspark.sql import SparkSession

from chandlery.session import local_session
from chandlery.sources.candle_sink import CandleSink
from chandlery.sources.candle_table import VersionedCandleTable
from chandlery.sources.catalog_table import CatalogCandleTable
from chandlery.sources.datasets import DATASETS
from tests import awkward
from tests.rows import write_datasets

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def class_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory on Spark's classpath for tests that compile Java classes."""
    return tmp_path_factory.mktemp("classes")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, class_folder: Path
) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.extraClassPath": str(class_folder),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8, 2]",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Test jobs are too short to benefit from the JVM's C2 JIT compiler.
    session = local_session(extra=settings, java_options=["-XX:TieredStopAtLevel=1"])
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def catalog(spark: SparkSession, class_folder: Path) -> str:
    if shutil.which("javac") is None:
        pytest.skip("The stand-in catalog needs a Java compiler")
    jars = Path(pyspark.__file__).parent / "jars" / "*"
    source = Path(__file__).parent / "java" / "MemoryCatalog.java"
    subprocess.run(
        ["javac", "-proc:none", "-cp", jars, "-d", class_folder, source], check=True
    )
    spark.conf.set("spark.sql.catalog.lake", "MemoryCatalog")
    return "lake"


@pytest.fixture(params=["parquet", "catalog"])
def revised_table(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> CandleSink:
    if request.param == "parquet":
        return VersionedCandleTable(spark, str(tmp_path / "revised"))
    table_name = f"{request.getfixturevalue('catalog')}.market_{uuid4().hex}.candles"
    return CatalogCandleTable(spark, table_name, revision_type="bigint")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), dict.fromkeys(DATASETS, ()))
