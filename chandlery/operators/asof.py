"""As-of (point-in-time) and lagged joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.clock import DAY_MS, slot
from chandlery.functions.sql import column_list_sql, alias_exprs, quote_columns
from chandlery.schema import KEY, SERIES


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    row_time: str,
    fact_columns: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Add a ``fact`` struct with the latest fact for each row's key as of ``row_time``.

    Lookback is unbounded. The first of ``fact_columns`` is the fact's effective time; the rest are
    tie-breakers, highest first. ``inclusive`` controls whether equal timestamps match.

    Facts are converted to validity intervals that never cross midnight, and the latest earlier
    fact is carried forward to each day that has rows. This gives an equi-join on key and day, which
    Spark can broadcast or split as usual. The per-key window sorts only one row per day.
    """
    fact_time = f"fact.`{fact_columns[0]}`"
    bucketed = facts.selectExpr(
        f"`{key}` AS _key", f"struct({column_list_sql(fact_columns)}) AS fact"
    )
    bucketed = bucketed.selectExpr("_key", f"{slot(fact_time, DAY_MS)} AS _day", "fact")
    row_day = slot(f"`{row_time}`", DAY_MS)
    required_days = df.selectExpr(f"`{key}` AS _key", f"{row_day} AS _day").distinct()

    prior_days = "PARTITION BY _key ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carried_forward = (
        bucketed.unionByName(required_days, allowMissingColumns=True)
        .groupBy("_key", "_day")
        .agg(*alias_exprs(fact="max(fact)"))
        .selectExpr("_key", "_day", f"max(fact) OVER ({prior_days}) AS fact")
        .filter("fact IS NOT NULL")
    )
    intervals = bucketed.union(carried_forward).selectExpr(
        "*", f"lead({fact_time}) OVER (PARTITION BY _key, _day ORDER BY fact) AS _until"
    )
    start_op, end_op = ("<=", ">") if inclusive else ("<", ">=")
    # Also join on the hash so that AQE can split skewed keys; see ``lookup_join``.
    condition = f"""
        xxhash64(_key, _day) = xxhash64(`{key}`, {row_day})
        AND _key = `{key}` AND _day = {row_day} AND {fact_time} {start_op} `{row_time}`
        AND (_until IS NULL OR _until {end_op} `{row_time}`)"""
    return df.join(intervals, F.expr(condition), "left").drop("_key", "_day", "_until")


def join_previous_hour(
    candles: DataFrame, history: DataFrame | None = None, **lag_exprs: str
) -> DataFrame:
    """Inner-join each candle to the one exactly an hour earlier in the same series.

    ``lag_exprs`` maps output columns to SQL expressions evaluated on the earlier candle, which is
    looked up in ``history`` (``candles`` by default).
    """
    shifted = (candles if history is None else history).selectExpr(
        *quote_columns(SERIES),
        "open_time + INTERVAL 1 HOUR AS open_time",
        *(f"{expr} AS {name}" for name, expr in lag_exprs.items()),
    )
    return candles.join(shifted, list(KEY))
