"""Data quality checks, for one batch or for many batches at once.

All checks share one scan. Rows are aggregated by key and then by batch, so even a skewed batch
that holds most of the input is distributed across the cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chandlery.functions.sql import (
    column_list_sql,
    alias_exprs,
    quote_columns,
    text_literal,
)
from chandlery.operators.joins import lookup_join
from chandlery.schema import KEY, REQUIRED_COLUMNS


@dataclass(frozen=True)
class Check:
    """A named data quality check on a batch.

    ``conditions`` maps counter names to row predicates. ``violations`` and ``message`` are SQL
    expressions over those counters, ``total_rows`` and ``distinct_keys``.
    """

    name: str
    conditions: Mapping[str, str]
    violations: str
    message: str

    @property
    def broken(self) -> str:
        """SQL predicate for rows that violate the check. A null result is not a violation."""
        any_condition = " OR ".join(
            f"({condition})" for condition in self.conditions.values()
        )
        return f"coalesce({any_condition or 'NULL'}, false)"


def row_check(
    name: str, violation_condition: str, description: str = "rows break the rule"
) -> Check:
    """Build a check that counts rows matching a SQL predicate as violations."""
    counter = f"{name}_rows"
    message = f"concat(`{counter}`, ' ', {text_literal(description)})"
    return Check(name, {counter: violation_condition}, f"`{counter}`", message)


def null_check(name: str, columns: Sequence[str]) -> Check:
    """Build a check that counts null values and reports the count per column."""
    conditions = {f"{column}_nulls": f"`{column}` IS NULL" for column in columns}
    entries = ", ".join(
        rf"IF({column}_nulls > 0, concat('\'{column}\': ', {column}_nulls), NULL)"
        for column in columns
    )
    message = f"concat('Null values found: {{', concat_ws(', ', {entries}), '}}')"
    return Check(name, conditions, " + ".join(conditions), message)


# Load checks, in reporting order. Alerts match on these names and messages.
CRITICAL_COLUMNS = ("open_time", "close_time", "symbol", "open", "high", "low", "close")
NO_NULLS = null_check("no_nulls_in_critical_columns", CRITICAL_COLUMNS)
OHLC_CONSISTENCY = row_check(
    "ohlc_consistency",
    "high < greatest(open, close, low) OR low > least(open, close)",
    "rows violate OHLC consistency (high >= open/close/low)",
)
TIMESTAMPS_ORDERED = row_check(
    "timestamps_ordered", "open_time >= close_time", "rows have open_time >= close_time"
)
NON_NEGATIVE_VOLUME = row_check(
    "non_negative_volume", "volume < 0", "rows have negative volume"
)
UNIQUE_KEYS = Check(
    "no_duplicate_keys",
    {},
    "total_rows - distinct_keys",
    "concat(total_rows - distinct_keys, ' duplicate rows on (symbol, interval, open_time)')",
)
LOAD_CHECKS = (
    NO_NULLS,
    OHLC_CONSISTENCY,
    TIMESTAMPS_ORDERED,
    NON_NEGATIVE_VOLUME,
    UNIQUE_KEYS,
)

# The table has two more non-nullable columns that the null check does not cover.
REQUIRED_NOT_NULL = row_check(
    "required_columns",
    "`interval` IS NULL OR volume IS NULL",
    "rows have no interval or volume",
)
GATE_CHECKS = (*LOAD_CHECKS, REQUIRED_NOT_NULL)

# Decoded pages are checked for malformed bodies and rows first.
WELL_FORMED = row_check("readable", "malformed", "bodies or rows are malformed")
PAGE_CHECKS = (WELL_FORMED, *LOAD_CHECKS)

IS_COMPLETE = (
    "("
    + " AND ".join(f"{name} IS NOT NULL" for name in quote_columns(REQUIRED_COLUMNS))
    + ")"
)


class QualityError(ValueError):
    """A batch failed a check and must not be written."""


@dataclass(frozen=True)
class QualityReport:
    """Check results for one batch. Each extra row for a duplicate key counts as a failed row."""

    total_rows: int
    failed_rows: int
    pass_rate: float
    checks: tuple[str, ...]
    errors: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.errors


def any_violation_sql(checks: Sequence[Check]) -> str:
    """Return a SQL predicate for rows that violate at least one check."""
    return "(" + " OR ".join(check.broken for check in checks) + ")"


def first_violation_sql(checks: Sequence[Check]) -> str:
    """Return SQL for the name of the first check a row violates, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN {check.broken} THEN {text_literal(check.name)}" for check in checks
    )
    return f"CASE {when_clauses} END"


def compute_batch_metrics(
    df: DataFrame, batch_keys: Sequence[str] = (), checks: Sequence[Check] = LOAD_CHECKS
) -> DataFrame:
    """Compute one row of counters per batch, where ``batch_keys`` identifies a batch."""
    conditions = {
        name: condition
        for check in checks
        for name, condition in check.conditions.items()
    }
    key_metrics = df.groupBy(
        *batch_keys, *(name for name in KEY if name not in batch_keys)
    ).agg(
        *alias_exprs(
            total_rows="count(*)",
            clean=f"bool_or(NOT {any_violation_sql(checks)})",
            **{
                name: f"count_if({condition})" for name, condition in conditions.items()
            },
        )
    )
    return key_metrics.groupBy(*batch_keys).agg(
        *alias_exprs(
            distinct_keys="count(*)",
            clean_keys="count_if(clean)",
            **{
                name: f"coalesce(sum(`{name}`), 0)"
                for name in ("total_rows", *conditions)
            },
        )
    )


def _check_result_sql(check: Check, check_no: int) -> str:
    return f"""struct(
        {check_no} AS check_no,
        {text_literal(check.name)} AS check_name,
        {check.violations} AS violations,
        IF({check.violations} > 0, {check.message}, NULL) AS message)"""


def report(
    df: DataFrame, batch_keys: Sequence[str] = (), checks: Sequence[Check] = LOAD_CHECKS
) -> DataFrame:
    """Return one result row per batch and check. All checks run, even if earlier ones fail."""
    result_structs = ", ".join(
        _check_result_sql(check, check_no)
        for check_no, check in enumerate(checks, start=1)
    )
    return compute_batch_metrics(df, batch_keys, checks).selectExpr(
        *quote_columns(batch_keys),
        f"inline(array({result_structs}))",
        "total_rows",
        "total_rows - clean_keys AS failed_rows",
        " AND ".join(f"{check.violations} = 0" for check in checks) + " AS passed",
        "coalesce(try_divide(clean_keys, total_rows), 0D) AS pass_rate",
    )


def evaluate_batches(
    df: DataFrame, batch_keys: Sequence[str], checks: Sequence[Check] = GATE_CHECKS
) -> DataFrame:
    """Return one row per batch with an ``accepted`` flag and its first failed check, if any."""
    when_clauses = " ".join(
        f"WHEN {check.violations} > 0 THEN {_check_result_sql(check, check_no)}"
        for check_no, check in enumerate(checks, start=1)
    )
    return (
        compute_batch_metrics(df, batch_keys, checks)
        .selectExpr(
            *quote_columns(batch_keys),
            "total_rows",
            f"CASE {when_clauses} END AS failure",
        )
        .selectExpr(
            *quote_columns(batch_keys),
            "total_rows",
            "failure.check_name IS NULL AS accepted",
            "failure.check_name AS failed_check",
            "coalesce(failure.violations, 0) AS violations",
            "concat('Data quality check failed: ', failure.message) AS error",
        )
    )


def failures(
    df: DataFrame, batch_keys: Sequence[str], checks: Sequence[Check] = GATE_CHECKS
) -> DataFrame:
    """Return the rejected batches, each with its ``error``."""
    return (
        evaluate_batches(df, batch_keys, checks)
        .filter("NOT accepted")
        .selectExpr(*quote_columns(batch_keys), "error")
    )


def exclude_batches(
    df: DataFrame, batches: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Filter out rows that belong to the given batches."""
    return lookup_join(
        df, batches.selectExpr(*quote_columns(batch_keys)), batch_keys, "left_anti"
    )


def check_batch(df: DataFrame, checks: Sequence[Check] = LOAD_CHECKS) -> QualityReport:
    """Check all rows as one batch."""
    results = sorted(
        report(df, (), checks).collect(), key=lambda result: result.check_no
    )
    return QualityReport(
        total_rows=results[0].total_rows,
        failed_rows=results[0].failed_rows,
        pass_rate=results[0].pass_rate,
        checks=tuple(result.check_name for result in results),
        errors=tuple(result.message for result in results if result.violations),
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check] = GATE_CHECKS) -> DataFrame:
    """Return the batch unchanged, or raise ``QualityError`` for its first failed check."""
    result = evaluate_batches(df, (), checks).first()
    if not result.accepted:
        raise QualityError(result.error)
    return df


def count_violations(
    df: DataFrame, check: Check, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Count total rows and violations of a row-level check per batch, without shuffling by key."""
    return df.groupBy(*batch_keys).agg(
        *alias_exprs(total_rows="count(*)", violations=f"count_if({check.broken})")
    )


def count_nulls(
    df: DataFrame,
    batch_keys: Sequence[str] = (),
    columns: Sequence[str] = CRITICAL_COLUMNS,
) -> DataFrame:
    """Count nulls per batch and column, omitting zero counts."""
    return (
        df.groupBy(*batch_keys)
        .agg(*alias_exprs(**{name: f"count_if(`{name}` IS NULL)" for name in columns}))
        .unpivot(list(batch_keys), list(columns), "column_name", "nulls")
        .filter("`nulls` > 0")
    )


def find_invalid_rows(df: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Return the rows that make their batch fail the quality gate, flagged by violation type."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_rows = df.selectExpr(
        "*", f"struct({column_list_sql((*batch_keys, *KEY))}) AS batch_key"
    )
    duplicate_keys = (
        df.groupBy(*batch_keys, *KEY)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"struct({column_list_sql((*batch_keys, *KEY))}) AS batch_key",
            "count AS copies",
        )
    )
    flags = {
        "null_required": f"NOT {IS_COMPLETE}",
        "bad_ohlc": OHLC_CONSISTENCY.broken,
        "bad_times": TIMESTAMPS_ORDERED.broken,
        "bad_volume": NON_NEGATIVE_VOLUME.broken,
        "repeated_key": "copies IS NOT NULL",
    }
    return (
        keyed_rows.join(duplicate_keys, "batch_key", "left")
        .select(*df.columns, *alias_exprs(**flags))
        .filter(expr(" OR ".join(flags)))
    )
