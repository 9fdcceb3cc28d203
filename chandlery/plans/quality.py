"""Data quality queries for incoming loads and the stored table."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import audit, profile
from chandlery.operators import quality, versions
from chandlery.schema import KEY, LOAD_KEY
from chandlery.sources.datasets import CANDLES, LOADS, MARKETS, RESPONSES
from chandlery.workspace import new_shared_path, save


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five checks on each load and report violation counts, messages and the pass rate."""
    return quality.report(LOADS.read(spark, data_dir), LOAD_KEY).drop("failed_rows")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load passes the quality gate and, if not, its first failed check."""
    return quality.evaluate_batches(LOADS.read(spark, data_dir), LOAD_KEY).drop("error")


def quarantine_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows that cause loads to fail and write them to a quarantine directory."""
    invalid_df = quality.find_invalid_rows(LOADS.read(spark, data_dir), LOAD_KEY)
    return save(invalid_df, new_shared_path(spark, "quarantined-load-rows")).drop(
        "loaded_at"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load, including duplicates."""
    return (
        LOADS.read(spark, data_dir)
        .groupBy(*LOAD_KEY)
        .count()
        .toDF(*LOAD_KEY, "total_rows")
    )


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load null counts for the critical columns that contain nulls."""
    return quality.count_nulls(LOADS.read(spark, data_dir), LOAD_KEY)


def check_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load whose high or low does not bound the other prices."""
    return quality.count_violations(
        LOADS.read(spark, data_dir), quality.OHLC_CONSISTENCY, LOAD_KEY
    )


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load where ``open_time >= close_time``."""
    return quality.count_violations(
        LOADS.read(spark, data_dir), quality.TIMESTAMPS_ORDERED, LOAD_KEY
    )


def check_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that have a negative volume."""
    return quality.count_violations(
        LOADS.read(spark, data_dir), quality.NON_NEGATIVE_VOLUME, LOAD_KEY
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each load; three rows with the same key count as two."""
    metrics_df = quality.compute_batch_metrics(
        LOADS.read(spark, data_dir), LOAD_KEY, [quality.UNIQUE_KEYS]
    )
    duplicate_count_expr = quality.UNIQUE_KEYS.violations
    return metrics_df.selectExpr(
        *LOAD_KEY, "total_rows", f"{duplicate_count_expr} AS violations"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of the stored table."""
    return CANDLES.read(spark, data_dir).select(*KEY).distinct()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys duplicated by repeated appends and report whether their values conflict."""
    return versions.find_duplicate_keys(CANDLES.read(spark, data_dir))


def audit_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored candles that violate each of the seven audit rules, per symbol."""
    return audit.audit_candles(
        CANDLES.read(spark, data_dir), MARKETS.read(spark, data_dir)
    )


def reconcile_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored minute, hour and day candle against its finer-grained candles."""
    return audit.reconcile_intervals(CANDLES.read(spark, data_dir))


def reconcile_feed_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed candles that are missing from the table or stored with different values."""
    return audit.reconcile_with_feed(
        RESPONSES.read(spark, data_dir), CANDLES.read(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column for a data catalog: nulls, range and estimated distinct count."""
    return profile.column_profile(CANDLES.read(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys per symbol across the table and the loads, to size a merge."""
    candles_df = CANDLES.read(spark, data_dir)
    loads_df = LOADS.read(spark, data_dir)
    return profile.estimate_distinct_keys(candles_df, loads_df)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume quantiles per series, for use as alert thresholds."""
    return profile.compute_volume_quantiles(CANDLES.read(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from candle close to load, which sets the lookback window for reruns."""
    return profile.compute_arrival_delay(LOADS.read(spark, data_dir))
