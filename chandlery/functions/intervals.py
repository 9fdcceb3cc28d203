"""Interval labels and their period boundaries.

Periods start at multiples of the interval length from 1970-01-01, except that weeks start on
Mondays and months on their first day. Labels are case-sensitive: ``1m`` is a minute and ``1M`` a
month. Every expression in this module evaluates to null for an unknown interval label.
"""

from chandlery.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    WEEK_MS,
    epoch_ms_to_date,
    midnight_ms,
)
from chandlery.functions.sql import floor_div

# Period length for each label the feed accepts. Months use their minimum length of 28 days.
INTERVAL_MS = {
    "1s": SECOND_MS,
    "1m": MINUTE_MS,
    "3m": 3 * MINUTE_MS,
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "30m": 30 * MINUTE_MS,
    "1h": HOUR_MS,
    "2h": 2 * HOUR_MS,
    "4h": 4 * HOUR_MS,
    "6h": 6 * HOUR_MS,
    "8h": 8 * HOUR_MS,
    "12h": 12 * HOUR_MS,
    "1d": DAY_MS,
    "3d": 3 * DAY_MS,
    "1w": WEEK_MS,
    "1M": 28 * DAY_MS,
}
INTERVAL_LABELS = tuple(INTERVAL_MS)

INTERVAL = "`interval`"

_FIRST_MONDAY_MS = 4 * DAY_MS


def labels_up_to(max_interval: str) -> tuple[str, ...]:
    """Return the interval labels from ``1s`` to ``max_interval``, inclusive."""
    return INTERVAL_LABELS[: INTERVAL_LABELS.index(max_interval) + 1]


def length_ms(interval: str = INTERVAL) -> str:
    """Return the length of one period in milliseconds."""
    map_entries = ", ".join(
        f"'{label}', {length}L" for label, length in INTERVAL_MS.items()
    )
    return f"try_element_at(map({map_entries}), {interval})"


def _origin_ms(interval: str) -> str:
    return f"IF({interval} = '1w', {_FIRST_MONDAY_MS}, 0)"


def period_index(epoch_ms: str, interval: str = INTERVAL) -> str:
    """Return the index of the period containing ``epoch_ms``. Adjacent periods differ by one."""
    date_expr = epoch_ms_to_date(epoch_ms)
    monthly_expr = f"bigint((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"
    fixed_length_expr = floor_div(
        f"{epoch_ms} - {_origin_ms(interval)}", length_ms(interval)
    )
    return f"IF({interval} = '1M', {monthly_expr}, {fixed_length_expr})"


def period_start_ms(period: str, interval: str = INTERVAL) -> str:
    """Return the start time for a period index, in epoch milliseconds."""
    monthly_expr = midnight_ms(f"add_months(DATE '1970-01-01', int({period}))")
    fixed_length_expr = f"({period}) * {length_ms(interval)} + {_origin_ms(interval)}"
    return f"IF({interval} = '1M', {monthly_expr}, {fixed_length_expr})"


def period_start(period: str, interval: str = INTERVAL) -> str:
    """Return the ``open_time`` for a period index."""
    return f"timestamp_millis({period_start_ms(period, interval)})"


def period_end(period: str, interval: str = INTERVAL) -> str:
    """Return the ``close_time`` for a period index: 1 ms before the next period starts."""
    return f"timestamp_millis({period_start_ms(f'{period} + 1', interval)} - 1)"


# Index of the period containing a candle's open_time.
OPEN_PERIOD = period_index("unix_millis(open_time)")
