"""Helpers for the scratch tables and reports written by the predefined queries."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.sql import text_literal
from chandlery.sources.candle_table import CandleTable
from chandlery.sources.datasets import CANDLES
from chandlery.workspace import new_shared_path, save

logger = logging.getLogger(__name__)

NAMESPACE = "chandlery_scratch"


def new_table_name(spark: SparkSession) -> str:
    """Return a unique table name, creating its namespace in the shared directory if needed."""
    location = text_literal(new_shared_path(spark, "namespace"))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE} LOCATION {location}")
    return f"{NAMESPACE}.candles_{uuid4().hex}"


def create_empty_table(spark: SparkSession, name: str | None = None) -> CandleTable:
    """Create an empty candle table in the shared directory."""
    table = CandleTable(spark, new_shared_path(spark, "candles"), name)
    table.create()
    return table


def create_seeded_table(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> CandleTable:
    """Create a candle table seeded with the candles in ``data_dir``, including duplicates."""
    table = create_empty_table(spark, name)
    table.append(CANDLES.read(spark, data_dir))
    return table


def save_report(report_df: DataFrame, subject: str) -> None:
    """Save a job's report to the shared directory and log its path."""
    path = new_shared_path(report_df.sparkSession, f"report-on-{subject}")
    save(report_df, path)
    logger.info("The report on %s is at %s", subject, path)
