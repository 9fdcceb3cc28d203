"""Merge overlapping or nearly adjacent time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions.sql import column_list_sql, alias_exprs


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, reach: str, **aggregates: str
) -> DataFrame:
    """Merge each group's spans into islands and return one row of ``aggregates`` per island.

    A span starts a new island if its ``start`` exceeds the maximum ``reach`` of all earlier spans.
    Each group is a single window partition, so pre-aggregate the input until its row count is
    bounded by the time range alone.
    """
    window = f"PARTITION BY {column_list_sql(keys)} ORDER BY {start}"
    max_prior_reach = (
        f"max({reach}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        spans.selectExpr("*", f"{start} > {max_prior_reach} AS _after_gap")
        .selectExpr("*", f"count_if(_after_gap) OVER ({window}) AS _chain")
        .groupBy(*keys, "_chain")
        .agg(*alias_exprs(**aggregates))
        .drop("_chain")
    )
