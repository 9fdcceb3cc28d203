"""Helpers to generate random appends and upserts and compute the expected result sequentially."""

from collections.abc import Sequence
from random import Random

from chandlery.operators.requests import APPEND, WRITE_MODES
from chandlery.schema import CANDLE_SCHEMA, KEY
from tests.rows import candle

WRITE_SCHEMA = f"{CANDLE_SCHEMA}, write_mode string, revision bigint"
LAST_REVISION = 8

_MINUTES = range(1400, 1480)


def generate_write_history(
    modes: Sequence[str] = WRITE_MODES,
) -> tuple[list[dict], list[dict]]:
    """Return existing rows with duplicate keys and the writes to apply, ordered by revision."""
    rng = Random(7)

    def make_random_candle(minute: int) -> dict:
        return candle(
            minute, volume=rng.random(), number_of_trades=rng.choice((1, None))
        )

    existing_rows = [
        make_random_candle(minute) for minute in rng.choices(_MINUTES, k=60)
    ]
    writes = [
        make_random_candle(minute)
        | {"write_mode": modes[revision % len(modes)], "revision": revision}
        for revision in range(1, LAST_REVISION + 1)
        for minute in rng.sample(_MINUTES, 30)
    ]
    return existing_rows, writes


def apply_writes_sequentially(
    existing_rows: list[dict], writes: list[dict]
) -> list[dict]:
    table = list(existing_rows)
    for write in writes:
        matching_indices = [
            i for i, row in enumerate(table) if all(row[k] == write[k] for k in KEY)
        ]
        if write["write_mode"] == APPEND or not matching_indices:
            table.append(write)
        else:
            for i in matching_indices:
                table[i] = write
    return table
