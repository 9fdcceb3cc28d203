"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks, since names like ``interval`` are also SQL keywords."""
    return [f"`{name}`" for name in names]


def column_list_sql(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(quote_columns(names))


def alias_exprs(**expressions: str) -> list[Column]:
    """Build an aliased column per ``name="expression"``, for ``agg``, ``groupBy`` or ``select``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, labels: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests a value against string literals."""
    return f"{value} IN ({', '.join(map(text_literal, labels))})"


def full_match(text: str, pattern: str) -> str:
    """Build a full-string regex match predicate. Unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Build SQL for floor division, which also rounds negative results down."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div ({divisor}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate an expensive expression once and bind it to ``name`` within ``body``.

    Aggregating an empty array passes the initial value to the finish function without copying it.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def evaluate_once(value: str) -> str:
    """Wrap an expression so that predicate pushdown cannot duplicate it.

    Spark pushes a filter through a projection by inlining the expression it tests, which would
    parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return f"explode(array({value}))"
