"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions.sql import column_list_sql


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({column_list_sql(keys)}) AS _key_hash")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Join key types must match.

    Spark avoids shuffles by reusing a partitioning between a join and an adjacent aggregation.
    That stops adaptive query execution (AQE) from splitting a skewed key, so all its rows go to
    one task. Adding the key hash to the join prevents this reuse and gives the sort a cheap
    leading column. Small lookup tables are still broadcast.
    """
    return (
        _with_key_hash(df, keys)
        .join(_with_key_hash(lookup, keys), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``.

    ``df`` should have few rows per key; ``other`` may have many. The keys of ``other`` are
    shuffled once for both deduplication and the join, and are sorted by hash.
    """
    join_keys = ["_key_hash", *keys]
    other_keys = _with_key_hash(other, keys).select(join_keys).distinct()
    return (
        _with_key_hash(df, keys)
        .join(other_keys, join_keys, "left_anti")
        .drop("_key_hash")
    )
