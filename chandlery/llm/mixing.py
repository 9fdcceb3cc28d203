"""Mix sources to target weights in a proportionately fair order.

Each source is randomly ordered and split into equal-sized blocks, and ``pfair`` assigns each block
a slot in the mixture. At every point, each source deviates from its target share by less than one
block. Planning shuffles only sizes and keys.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chandlery.functions.sql import alias_exprs
from chandlery.llm.documents import DOC_ID, TEXT
from chandlery.llm.interleave import KEYS, order_by_slot
from chandlery.llm.pfair import Schedule, to_integer_quotas
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    Ordering,
    WindowAggregate,
    with_running_aggregates,
)
from chandlery.workspace import stage

Weights = Mapping[str | None, float]

# Bounds the size of the only broadcast table, which has one row per source.
MAX_SOURCES = 100_000

_SHARES = "source string, source_no bigint, weight double, blocks bigint"


def make_temperature_weights(exponent: float) -> Callable[[Weights], Weights]:
    """Return a function weighting sources by ``size**exponent``: 1 is proportional, 0 uniform."""
    return lambda sizes: {source: size**exponent for source, size in sizes.items()}


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing documents by their ``source`` column.

    ``weights`` maps sources to weights, or is a function that computes them from source sizes.
    Weights need not sum to 1. A null source is treated as a regular source with the key ``None``.
    Sources without a positive weight are excluded, and weights of empty sources are ignored.
    Normalised weights are clamped to at least ``pfair.MIN_WEIGHT`` (1e-7).

    ``size`` is a SQL expression for document size, by default the character count; null or values
    below 1 count as 1. A document is assigned to the block it starts in, so a very long one also
    consumes the following blocks. Rows with the same id, source and text stay together.

    Each source is used for at most ``epochs`` passes. The mixture ends at the earliest deadline of
    any source's last block, so the target weights hold throughout. To stop a tiny source from
    ending it prematurely, it continues until it contains ``min_share`` of all blocks, with the
    remaining sources keeping their relative weights.
    """

    weights: Weights | Callable[[Weights], Weights]
    block_size: int = 8192
    size: str = f"length({TEXT})"
    epochs: int = 1
    min_share: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or self.epochs < 1 or not 0 <= self.min_share <= 1:
            raise ValueError(
                "block_size and epochs must be positive, and min_share from 0 to 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each document's slot and whether it is ``selected`` (before the end slot).

        Rows contain ``doc_id``, ``source``, ``copies`` and their total ``size``, the source's
        ``weight``, and ``epoch``, ``block``, ``release``, ``deadline`` and ``slot``. Epoch 0
        includes every document; later epochs include only selected ones.
        """
        return self._placed(docs).drop(*KEYS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows with all their columns, in mixture order."""
        keyed_docs = docs.selectExpr("source", *self._keys(), "struct(*) AS doc")
        return order_by_slot(keyed_docs, self._placed(docs).filter("selected"))

    def _keys(self) -> tuple[str, str]:
        hash_inputs = (
            f"{self.seed:d}, bigint(doc_id), source IS NULL, string(source), {TEXT}"
        )
        return (
            "coalesce(bigint(doc_id), 0) AS id_key",
            f"xxhash64({hash_inputs}) AS draw",
        )

    def _shares(self, sizes: dict[str | None, int]) -> tuple[pa.Table, Schedule, int]:
        """Return the per-source ``_SHARES`` table, the schedule and the exclusive end slot."""
        weights = self.weights(sizes) if callable(self.weights) else self.weights
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative")
        sources = [source for source in sizes if weights.get(source, 0) > 0]
        quotas = to_integer_quotas([weights[source] for source in sources])
        block_counts = [-(-sizes[source] // self.block_size) for source in sources]
        schedule = Schedule(quotas, [count * self.epochs for count in block_counts])
        shares = {
            "source": sources,
            "source_no": range(len(sources)),
            "weight": [quota / schedule.period for quota in quotas],
            "blocks": block_counts,
        }
        min_slots = schedule.slots_for(self.min_share * sum(block_counts))
        return (
            pa.table(shares),
            schedule,
            max(min(schedule.last_deadlines, default=0), min_slots),
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        size_expr = f"greatest(bigint({self.size}), 1) AS size"
        doc_sizes = stage(
            docs.selectExpr(
                DOC_ID, "string(source) AS source", *self._keys(), size_expr
            )
            .groupBy("doc_id", "source", *KEYS)
            .agg(*alias_exprs(copies="count(*)", size="sum(size)")),
            "mix-sizes",
        )
        totals = doc_sizes.groupBy("source").agg(
            *alias_exprs(size="sum(size)", docs="count(*)")
        )
        sources = totals.orderBy("source").take(MAX_SOURCES + 1)
        if len(sources) > MAX_SOURCES:
            raise ValueError(
                f"There are more than {MAX_SOURCES} sources; group them first"
            )
        shares, schedule, end_slot = self._shares(
            {row.source: row.size for row in sources}
        )
        shares = docs.sparkSession.createDataFrame(shares, _SHARES)

        # Compute the running sum over n documents in about sqrt(n) buckets of about sqrt(n) each.
        bucket_bits = (
            max((row.docs for row in sources), default=0).bit_length() // 2 + 1
        )
        ordering = Ordering(
            ("source",), "draw", f"shiftright(draw, {64 - bucket_bits})"
        )
        cumulative = with_running_aggregates(
            doc_sizes, ordering, reached=WindowAggregate("sum", "size")
        )
        doc_blocks = (
            cumulative.join(
                broadcast(shares), cumulative.source.eqNullSafe(shares.source), "left"
            )
            .drop(shares.source)
            .selectExpr("*", f"explode(sequence(0, {self.epochs - 1})) AS epoch")
            .selectExpr(
                "*", f"epoch * blocks + (reached - size) div {self.block_size} AS block"
            )
        )
        assignments = schedule.turns(docs.sparkSession)
        schedule_cols = ("epoch", "block", "release", "deadline", "slot")
        return (
            lookup_join(doc_blocks, assignments, ("source_no", "block"), "left")
            .selectExpr(
                *doc_sizes.columns, "coalesce(weight, 0) AS weight", *schedule_cols
            )
            .selectExpr("*", f"coalesce(slot < {end_slot}, false) AS selected")
            .filter("selected OR epoch = 0")
        )
