"""Join-based upserts and appends for stored candles.

An upsert overwrites all value columns, including with nulls, in every stored row that matches a
key, and inserts unmatched keys. It uses two left joins rather than one full outer join, because
left joins let Spark broadcast the small side and split skewed keys.

A ``revision`` column orders the writes for a key. It may be of any orderable type, and a null
revision is treated as the oldest. Writes without the column always take effect and leave any
stored revisions unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chandlery.functions.sql import column_list_sql, alias_exprs, quote_columns
from chandlery.operators.joins import lookup_join, anti_join
from chandlery.operators.requests import APPEND, UPSERT
from chandlery.operators.versions import max_row_per_group
from chandlery.schema import KEY, VALUE_COLUMNS

REVISION = "revision"

# Struct comparison is field by field and null-safe.
VALUES_STRUCT = f"struct({column_list_sql(VALUE_COLUMNS)})"

_IS_UPSERT = f"write_mode = '{UPSERT}'"
_IS_APPEND = f"write_mode = '{APPEND}'"


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest revision per key. Revisions must be unique per key."""
    if REVISION not in writes.columns:
        return writes
    if isinstance(writes.schema[REVISION].dataType, StructType):
        return max_row_per_group(writes, KEY, (REVISION, *VALUE_COLUMNS))
    # A numeric revision lets Spark use hash aggregation instead of sort aggregation.
    latest_values = {name: f"max_by(`{name}`, {REVISION})" for name in VALUE_COLUMNS}
    return writes.groupBy(*KEY).agg(
        *alias_exprs(**latest_values, revision=f"max({REVISION})")
    )


def _both_have_revision(stored: DataFrame, writes: DataFrame) -> bool:
    return REVISION in stored.columns and REVISION in writes.columns


def _append_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    common_columns = [name for name in stored.columns if name in new_rows.columns]
    return stored.unionByName(
        new_rows.selectExpr(*quote_columns(common_columns)), allowMissingColumns=True
    )


def _update_matched_rows(stored: DataFrame, source: DataFrame) -> DataFrame:
    update_columns, update_condition = VALUE_COLUMNS, "incoming IS NOT NULL"
    if _both_have_revision(stored, source):
        update_columns = (*update_columns, REVISION)
        update_condition += (
            f" AND ({REVISION} IS NULL OR incoming.{REVISION} >= {REVISION})"
        )
    incoming = source.selectExpr(
        *quote_columns(KEY), f"struct({column_list_sql(update_columns)}) AS incoming"
    )
    return lookup_join(stored, incoming, KEY, "left").selectExpr(
        *(
            (
                f"IF({update_condition}, incoming.`{name}`, `{name}`) AS `{name}`"
                if name in update_columns
                else f"`{name}`"
            )
            for name in stored.columns
        )
    )


def upsert(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return the result of upserting ``source`` into ``stored``. Source keys must be unique.

    If both sides have revisions, a source row never overwrites a newer stored row.
    """
    return _append_rows(
        _update_matched_rows(stored, source), anti_join(source, stored, KEY)
    )


def compute_net_changes(writes: DataFrame) -> DataFrame:
    """Compute the net effect of applying a mix of appends and upserts in ``revision`` order.

    No iteration over the writes is needed: only the latest upsert per key is kept, and it also
    overwrites earlier appends. ``added_by`` is the revision that would insert the change as a
    new row. For an upsert, it is null if the key's first write was an append.
    """
    upsert_revision = f"IF({_IS_UPSERT}, {REVISION}, NULL)"
    latest_upserts = (
        writes.groupBy(*KEY)
        .agg(
            *alias_exprs(
                **{
                    name: f"max_by(`{name}`, {upsert_revision})"
                    for name in VALUE_COLUMNS
                },
                added_by=f"IF(min_by({_IS_UPSERT}, {REVISION}), min({REVISION}), NULL)",
                revision=f"max({upsert_revision})",
            )
        )
        .filter(f"{REVISION} IS NOT NULL")
        .selectExpr("*", f"'{UPSERT}' AS write_mode")
    )
    appends = writes.filter(_IS_APPEND).selectExpr(
        *quote_columns((*KEY, *VALUE_COLUMNS)),
        f"{REVISION} AS added_by",
        REVISION,
        "write_mode",
    )
    return latest_upserts.unionByName(_update_matched_rows(appends, latest_upserts))


def flag_inserts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Add an ``adds`` column that flags the inserts in the output of ``compute_net_changes``.

    With revisions, an append that is not newer than every stored row for its key is treated as
    already applied. This makes applying changes idempotent, but before applying an append for
    the first time, callers must check that ``find_stale_appends`` does not report it.
    """
    applied_revision = (
        f"max({REVISION})" if _both_have_revision(stored, changes) else "NULL"
    )
    stored_keys = stored.groupBy(*KEY).agg(
        *alias_exprs(copies="count(*)", applied=applied_revision)
    )
    is_new = (
        f"copies IS NULL OR ({_IS_APPEND} AND (applied IS NULL OR added_by > applied))"
    )
    return lookup_join(changes, stored_keys, KEY, "left").selectExpr(
        *quote_columns(changes.columns), f"added_by IS NOT NULL AND ({is_new}) AS adds"
    )


def find_stale_appends(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each append ``revision`` that is not newer than its key's ``stored_revision``."""
    latest_revisions = stored.groupBy(*KEY).agg(
        *alias_exprs(stored_revision=f"max({REVISION})")
    )
    matched_appends = lookup_join(
        writes.filter(_IS_APPEND), latest_revisions, KEY, "inner"
    )
    stale_appends = matched_appends.filter(f"stored_revision >= {REVISION}")
    return stale_appends.select(REVISION, "stored_revision").distinct()


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored rows with the output of ``compute_net_changes`` applied."""
    inserts = flag_inserts(stored, changes).filter("adds")
    return _append_rows(
        _update_matched_rows(stored, changes.filter(_IS_UPSERT)), inserts
    )


def compare_with_stored(
    source: DataFrame, stored: DataFrame, tag_column: str
) -> DataFrame:
    """Count ``stored_copies`` and ``differing_copies`` per source key and ``tag_column``."""
    incoming = source.selectExpr(
        *quote_columns(KEY), tag_column, f"{VALUES_STRUCT} AS offered"
    )
    matched = lookup_join(stored, incoming, KEY, "inner").selectExpr(
        *quote_columns(KEY), tag_column, f"offered != {VALUES_STRUCT} AS differs"
    )
    return (
        matched.union(
            source.selectExpr(*quote_columns(KEY), tag_column, "NULL AS differs")
        )
        .groupBy(*KEY, tag_column)
        .agg(
            *alias_exprs(
                stored_copies="count(differs)", differing_copies="count_if(differs)"
            )
        )
    )
