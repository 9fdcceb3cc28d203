"""Proportionately fair (Pfair) block scheduling, computed in parallel.

Each *slot* holds one block. Block j (zero-based) of a source with weight w is released at
``floor(j / w)`` and has deadline ``ceil((j + 1) / w)``; each slot is assigned to the released block
with the earliest deadline. After t slots, the block count of any source that is not exhausted
differs from ``w * t`` by less than one (Baruah et al., "Proportionate Progress", 1996).

The schedule has bounded lookback: each source's block count at a given slot depends only on the
slots since the oldest outstanding release. It is therefore split into *segments*, and each task
recovers its segment's starting state by replaying only those few slots.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from heapq import heappop, heappush
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chandlery.workspace import stage

BLOCKS_PER_SEGMENT = 1 << 20
# Bounds each task's replay to the number of slots between two blocks of a source of this weight.
MIN_WEIGHT = 1e-7

ASSIGNMENT_FIELDS = ("slot", "deadline", "source_no", "block", "release")

_MAX_SIMPLE_DENOMINATOR = 20_000
_MAX_DENOMINATOR = 1 << 60
_ASSIGNMENTS_PER_BATCH = 65_536


def to_integer_quotas(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to proportional integers, with a minimum share of ``MIN_WEIGHT``.

    Shares within floating-point error of simple fractions, such as 0.3, use the exact fractions.
    """
    total = math.fsum(weights)
    shares = [max(weight / total, MIN_WEIGHT) for weight in weights]
    rationals = [
        Fraction(share).limit_denominator(_MAX_SIMPLE_DENOMINATOR) for share in shares
    ]
    if all(math.isclose(*pair, rel_tol=1e-15) for pair in zip(shares, rationals)):
        common_denominator = math.lcm(*{share.denominator for share in rationals})
        return [int(share * common_denominator) for share in rationals]
    return [round(share * _MAX_DENOMINATOR) for share in shares]


class Schedule:
    """A Pfair schedule for sources with the given ``quotas`` (weights) and ``block_counts``.

    Each assignment is a tuple of ``ASSIGNMENT_FIELDS``. Deadline ties go to the lower source index.
    Slots are left empty only after a source is exhausted.
    """

    def __init__(self, quotas: Sequence[int], block_counts: Sequence[int]):
        self.quotas = quotas
        self.supplies = block_counts
        self.period = sum(quotas)
        self.last_deadlines = [
            self._deadline(i, count - 1) for i, count in enumerate(block_counts)
        ]

    def _release(self, source: int, block: int) -> int:
        return block * self.period // self.quotas[source]

    def _deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.quotas[source])

    def _due(self, slot: int) -> list[int]:
        """Return the number of blocks due from each source before ``slot``, ignoring exhaustion."""
        return [slot * quota // self.period for quota in self.quotas]

    def slots_for(self, num_blocks: float) -> int:
        """Return the fewest slots in which ``num_blocks`` are due, capped at the last deadline."""

        def count_due_blocks(slot: int) -> int:
            return sum(map(min, self._due(slot), self.supplies))

        return bisect_left(
            range(max(self.last_deadlines, default=0)), num_blocks, key=count_due_blocks
        )

    def _earliest_deadline_first(
        self, starts: Sequence[int], ends: Sequence[int], slot: int
    ) -> Iterator[tuple]:
        """Yield assignments from ``slot`` onwards for each source's blocks in ``[start, end)``."""
        first_blocks = ((i, start) for i, start in enumerate(starts) if start < ends[i])
        pending = sorted((self._release(*block), *block) for block in first_blocks)
        ready = []
        while pending or ready:
            while pending and (not ready or pending[0][0] <= slot):
                release, source, block = heappop(pending)
                heappush(ready, (self._deadline(source, block), source, block, release))
                slot = max(slot, release)
            _, source, block, _ = entry = heappop(ready)
            yield slot, *entry
            slot += 1
            if block + 1 < ends[source]:
                heappush(pending, (self._release(source, block + 1), source, block + 1))

    def _taken_before(self, slot: int) -> list[int]:
        """Count each source's blocks scheduled before ``slot``, assuming none forfeits a slot."""
        due = self._due(slot)
        if slot < max(self.last_deadlines):
            start_slot = min(
                self._release(source, block) for source, block in enumerate(due)
            )
            starts = self._due(start_slot)
            # Some blocks were scheduled early. Which ones does not matter: all are due by the
            # target slot, so they precede the blocks that are still undecided.
            released = [
                i
                for i, block in enumerate(starts)
                if self._release(i, block) < start_slot
            ]
            for source in released[: start_slot - sum(starts)]:
                starts[source] += 1
            replay = self._earliest_deadline_first(
                starts, [block + 1 for block in due], start_slot
            )
            for _, deadline, source, _, _ in islice(replay, slot - start_slot):
                due[source] += deadline > slot
        return list(map(min, due, self.supplies))

    def stretch(self, first_block: int, num_blocks: int) -> Iterator[tuple]:
        """Return about ``num_blocks`` assignments. Adjacent segments have no gaps or overlaps."""
        start = self.slots_for(first_block)
        stop = self.slots_for(first_block + num_blocks)
        return self._earliest_deadline_first(
            *map(self._taken_before, (start, stop)), start
        )

    def _stretches(
        self, num_blocks: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for first_block in (
            start for batch in batches for start in batch["id"].tolist()
        ):
            for rows in batched(
                self.stretch(first_block, num_blocks), _ASSIGNMENTS_PER_BATCH
            ):
                yield pa.record_batch(
                    list(np.array(rows, np.int64).T), list(ASSIGNMENT_FIELDS)
                )

    def turns(
        self, spark: SparkSession, segment_size: int = BLOCKS_PER_SEGMENT
    ) -> DataFrame:
        """Return one ``ASSIGNMENT_FIELDS`` row per block, materialised for accurate size stats."""
        total_blocks = sum(self.supplies)
        starts = spark.range(
            0, total_blocks, segment_size, total_blocks // segment_size + 1
        )
        schema = ", ".join(f"{name} bigint" for name in ASSIGNMENT_FIELDS)
        return stage(
            starts.mapInArrow(partial(self._stretches, segment_size), schema), "turns"
        )
