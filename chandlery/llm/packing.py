"""Pack documents into training sequences of several lengths with minimal padding.

This follows Yao et al., "Hierarchical Balance Packing" (2025):

1. Documents are split at the maximum context length, and each piece is assigned to the shortest
   *tier* (context length) that fits it.
2. Tiers are packed longest first, greedily filling each window with the largest pieces that fit.
3. Remaining gaps are filled from the shorter tiers. A piece is split to fill a gap only when no
   whole piece fits.
4. Sequences of the same tier and similar attention cost form a training *step*. All full steps
   have the same token count, and each is load-balanced across the training replicas.

Each task packs its own partition in pools of roughly a thousand documents. As a result, token ids
are never shuffled, each text is tokenized once, and mixture order is approximately preserved.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chandlery.llm.batches import slice_by_bytes
from chandlery.llm.documents import DOC_ID, TEXT, spread
from chandlery.llm.tokens import DocumentEncoder

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "doc_tokens", "start", "length", "offset"), pa.int64())
)
_SEQUENCE_TYPE = pa.struct(
    {
        "sequence_id": pa.int64(),
        "step_id": pa.int64(),
        "replica": pa.int32(),
        "tier": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

# Each task's sequence and step ids start at its partition id times 2**32.
_TASK_ID_BITS = 32
_SEQUENCES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def _piece_length(piece: Piece) -> int:
    return len(piece.ids)


@dataclass
class Window:
    """A sequence being packed. ``cost`` is its attention cost: the sum of squared piece lengths."""

    tier: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0
    cost: int = 0

    @property
    def gap(self) -> int:
        """Remaining capacity in tokens."""
        return self.tier - self.used

    def _add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)
        self.cost += len(piece.ids) ** 2

    def fill_from(self, queue: list[Piece]) -> None:
        """Pop and add the largest pieces that fit. ``queue`` must be sorted by ascending length."""
        while num_candidates := bisect_right(queue, self.gap, key=_piece_length):
            self._add(queue.pop(num_candidates - 1))

    def close_with(self, piece: Piece) -> Piece:
        """Fill the gap with the head of a longer piece, and return its tail."""
        head = piece.ids[: self.gap]
        tail = piece.ids[self.gap :]
        self._add(piece._replace(ids=head))
        return piece._replace(start=piece.start + len(head), ids=tail)

    def sealed(self) -> "Packed":
        """Return the packed sequence, copying token ids so the pool's buffer can be freed."""
        spans, offset = [], 0
        for doc_id, doc_tokens, start, ids in self.pieces:
            spans.append((doc_id, doc_tokens, start, len(ids), offset))
            offset += len(ids)
        return Packed(
            self.cost, self.tier, b"".join(piece.ids for piece in self.pieces), spans
        )


class Packed(NamedTuple):
    """A packed sequence not yet assigned to a training step."""

    cost: int
    tier: int
    ids: bytes
    pieces: list[tuple]


@dataclass(frozen=True)
class Packer:
    """Sequence packer configured by context lengths, tokens per step and replica count.

    Windows of the longest tier may leave up to ``max_gap`` tokens unused to avoid splitting a
    piece. Windows of other tiers are filled exactly. Only a task's last sequence, and its last
    step of each tier, can be shorter.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    step_tokens: int = 32_768
    replicas: int = 8
    max_gap: int = 4
    pool_text_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not self.tiers or any(
            low >= high for low, high in pairwise((0, *self.tiers))
        ):
            raise ValueError("Tiers must be positive and ascending")
        if any(self.step_tokens % (tier * self.replicas) for tier in self.tiers):
            raise ValueError(
                "A step of any tier must give each replica equally many sequences"
            )

    def pack(self, docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
        """Return one row per sequence, with its unpadded token ``ids`` as binary and ``pieces``.

        Each document is encoded as its tokens followed by ``end_id``. Every token belongs to
        exactly one piece: ``length`` tokens from ``start`` in the document, at ``offset`` in the
        sequence. Rows also have a unique ``sequence_id``, plus ``tier``, ``step_id`` and
        ``replica``.

        Null text is treated as empty and encodes to just ``end_id``. Every row is packed, even if
        its ``doc_id`` is null or duplicated. Other columns are ignored.
        """
        encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
        texts = spread(docs, keep_order=True).selectExpr(DOC_ID, f"{TEXT} AS text")
        schema = from_arrow_schema(pa.schema(_SEQUENCE_TYPE))
        return texts.mapInArrow(partial(self._pack_task, encoder), schema)

    def fill_windows(self, pieces: Iterable[Piece]) -> list[Window]:
        """Pack one pool of pieces into windows. No piece may exceed the longest tier."""
        queues: list[list[Piece]] = [[] for _ in self.tiers]

        def enqueue(piece: Piece) -> None:
            insort(
                queues[bisect_left(self.tiers, len(piece.ids))],
                piece,
                key=_piece_length,
            )

        for piece in sorted(pieces, key=_piece_length):
            enqueue(piece)
        windows = []
        for tier_idx in reversed(range(len(self.tiers))):
            while queues[tier_idx]:
                windows.append(window := Window(self.tiers[tier_idx]))
                for queue in queues[tier_idx::-1]:
                    window.fill_from(queue)
                if not self._is_full(window) and any(queues):
                    enqueue(window.close_with(next(filter(None, queues)).pop(0)))
        return windows

    def _is_full(self, window: Window) -> bool:
        return window.gap <= (self.max_gap if window.tier == self.tiers[-1] else 0)

    def _pools(
        self, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[Window]]:
        """Yield each pool's windows, repacking a partial last window with the next pool."""
        max_length, carryover = self.tiers[-1], []
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], self.pool_text_bytes):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                docs = zip(
                    batch["doc_id"][row_slice].tolist(), np.split(ids, offsets[1:-1])
                )
                pieces = [
                    Piece(
                        doc_id,
                        len(token_ids),
                        start,
                        token_ids[start : start + max_length],
                    )
                    for doc_id, token_ids in docs
                    for start in range(0, len(token_ids), max_length)
                ]
                windows = self.fill_windows(carryover + pieces)
                carryover = [] if self._is_full(windows[-1]) else windows.pop().pieces
                yield windows
        yield self.fill_windows(carryover)

    def _steps(self, pools: Iterable[list[Window]]) -> Iterator[list[Packed]]:
        """Group same-tier sequences of similar cost into steps, each sorted by descending cost."""
        pending: dict[int, list[Packed]] = {tier: [] for tier in self.tiers}
        for windows in pools:
            for window in windows:
                pending[window.tier].append(window.sealed())
            for tier, sequences in pending.items():
                sequences.sort(key=lambda sequence: -sequence.cost)
                while len(sequences) >= (batch_size := self.step_tokens // tier):
                    yield sequences[:batch_size]
                    del sequences[:batch_size]
        yield from filter(None, pending.values())

    def _dealt(self, steps: Iterable[list[Packed]]) -> Iterator[tuple]:
        """Assign ids and distribute each step's sequences across replicas, least loaded first."""
        first_id = TaskContext.get().partitionId() << _TASK_ID_BITS
        sequence_ids = count(first_id)
        for step_id, step in enumerate(steps, first_id):
            loads = [0] * self.replicas
            for batch in batched(step, self.replicas):
                replicas_by_load = sorted(range(self.replicas), key=loads.__getitem__)
                for replica, (cost, *sequence) in zip(replicas_by_load, batch):
                    loads[replica] += cost
                    yield next(sequence_ids), step_id, replica, *sequence

    def _pack_task(
        self, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequences = self._dealt(self._steps(self._pools(encoder, batches)))
        for rows in batched(sequences, _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SEQUENCE_TYPE))
