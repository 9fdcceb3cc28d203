"""Exact top-k search by inner product, with block-at-a-time pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Each vector component is a *term*. A block of neighbouring rows stores its vectors as a
forward index, along with the maximum and minimum weight of each term. Summed over a query's
terms, these give an upper bound on every score in the block. A query visits blocks in descending
order of upper bound and stops when the bound falls below its k-th score.

Both the index and the query set can be arbitrarily large. Each task joins one index shard with
one query tile and emits only k rows per query; nothing is broadcast. Shards are replicated per
tile and tiles per shard, so both grow with the input up to a per-task memory limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chandlery.operators.ordered import top_n_per_group
from chandlery.workspace import stage

BLOCK_ROWS = 64
# Maximum number of weights per shard or tile (64 MB of task memory).
MAX_PART_WEIGHTS = 1 << 23

_ROWS_WORTH_A_PART = 16_384
_QUERIES_AT_ONCE = 1024
_WIDEST_WAVE = 32
_GREATEST = np.iinfo(np.int64).max

_BLOCKS = "shard int, ids array<bigint>, forward binary, highs array<bigint>, lows array<bigint>"
_HITS = "query_id bigint, query_key bigint, vec_id bigint, score bigint"


def quantize(vector: str, scale: int) -> str:
    """Build SQL for element-wise ``floor(scale * x)``; null or non-finite values become null."""
    weight_expr = (
        f"IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return f"transform({vector}, x -> {weight_expr})"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def choose_partition_size(num_rows: int, num_terms: int, cores: int) -> int:
    """Return rows per shard or tile, targeting a few pairs per core within the memory limit."""
    target_rows = max(math.ceil(num_rows / math.sqrt(4 * cores)), _ROWS_WORTH_A_PART)
    # Even short vectors carry per-row overhead for ids, hits and bounds.
    return max(1, min(target_rows, MAX_PART_WEIGHTS // max(num_terms, 64)))


def _choose_partition_count(vectors: DataFrame, partition_size: int | None) -> int:
    num_rows, num_terms = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(
            num_rows
            / (partition_size or choose_partition_size(num_rows, num_terms, cores))
        ),
    )


def _pack_weights(weights: np.ndarray) -> bytes:
    """Serialize weights using the narrowest signed integer type that fits."""
    return weights.astype(
        np.min_scalar_type(min(weights.min(), ~weights.max()))
    ).tobytes()


def _unpack_weights(packed: bytes, num_rows: int, num_terms: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (num_rows * num_terms)}").reshape(
        num_rows, num_terms
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_terms: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with at least ``min_terms`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = np.zeros((len(lengths), lengths.max(initial=min_terms)), np.int64)
    weights[np.arange(weights.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return weights


def _split_by_similarity(
    weights: np.ndarray, rows: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Split rows into blocks of similar vectors to keep the score bounds tight.

    Each split uses the highest-variance term and the block boundary that best separates its values.
    """
    stack = [rows]
    while stack:
        if len(rows := stack.pop()) <= size:
            yield rows
            continue
        values = weights[rows, weights[rows].var(axis=0).argmax()]
        order = np.argsort(values, kind="stable")
        splits = np.arange(size, len(rows), size)
        split_gains = (
            (values[order] - values.mean()).cumsum()[splits - 1] ** 2
            / splits
            / (len(rows) - splits)
        )
        stack += reversed(np.split(rows[order], [splits[split_gains.argmax()]]))


def _index_shard(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (shard_batches := list(batches)):
        return
    shard = pa.Table.from_batches(shard_batches)
    ids = shard["vec_id"].to_numpy()
    weights = _to_padded_matrix(shard["vector"])
    blocks = list(_split_by_similarity(weights, np.argsort(ids), block_rows))
    yield pa.record_batch(
        {
            "shard": np.full(len(blocks), TaskContext.get().partitionId(), np.int32),
            "ids": [ids[rows] for rows in blocks],
            "forward": [_pack_weights(weights[rows]) for rows in blocks],
            "highs": [weights[rows].max(axis=0) for rows in blocks],
            "lows": [weights[rows].min(axis=0) for rows in blocks],
        }
    )


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.T
    if products.dtype == object:
        products = products.clip(-_GREATEST, _GREATEST)
    return products.astype(np.int64)


class ShardHits(NamedTuple):
    """A shard's hits as (query index, ``vec_id``, score) rows, and the number of block visits."""

    hits: np.ndarray
    visits: int


def search_blocks(blocks: pa.Table, queries: pa.Table, k: int) -> ShardHits:
    """Return the top k rows of one shard for each query.

    Queries advance through their own block rankings in lockstep, in windows of increasing size.
    All queries that reach a block in the same window are scored with one matrix multiplication.
    """
    term_bounds = np.hstack(
        [_to_padded_matrix(blocks["highs"]), _to_padded_matrix(blocks["lows"])]
    )
    num_terms = term_bounds.shape[1] // 2
    query_ids = queries["vec_id"].to_numpy()
    weights = _to_padded_matrix(queries["vector"], num_terms)[:, :num_terms]
    # Doubles are fast but only exact for sums up to 2**53. Python integers are always exact.
    max_abs_score = (
        num_terms
        * np.abs(weights, dtype=float).max()
        * np.abs(term_bounds, dtype=float).max()
    )
    dtype = float if max_abs_score < 2**52 else object
    weights = weights.astype(dtype)
    ids_by_block = blocks["ids"].to_numpy()
    packed_blocks = blocks["forward"].to_pylist()
    forward_index = [
        _unpack_weights(packed, len(ids), num_terms).astype(dtype)
        for packed, ids in zip(packed_blocks, ids_by_block)
    ]

    weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
    upper_bounds = _compute_inner_products(weights_by_sign, term_bounds.astype(dtype))
    block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
    upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)

    top_hits = np.empty((0, 3), np.int64)
    kth_score = np.full(len(weights), -_GREATEST)
    kth_id = np.full(len(weights), _GREATEST)
    window_start = visits = 0
    while True:
        window = slice(window_start, window_start + min(window_start + 1, _WIDEST_WAVE))
        active_queries, window_offsets = np.nonzero(
            upper_bounds[:, window] >= kth_score[:, None]
        )
        if not len(active_queries):
            return ShardHits(top_hits, visits)
        active_blocks = block_order[active_queries, window_start + window_offsets]
        sort_order = np.argsort(active_blocks, kind="stable")
        unique_blocks, group_starts = np.unique(
            active_blocks[sort_order], return_index=True
        )
        candidates = [top_hits]
        for block, query_group in zip(
            unique_blocks, np.split(active_queries[sort_order], group_starts[1:])
        ):
            scores = _compute_inner_products(weights[query_group], forward_index[block])
            row, column = np.nonzero(scores >= kth_score[query_group, None])
            query_idx = query_group[row]
            vec_id = ids_by_block[block][column]
            score = scores[row, column]
            meets_threshold = (score > kth_score[query_idx]) | (
                vec_id <= kth_id[query_idx]
            )
            candidates.append(
                np.stack([query_idx, vec_id, score], 1)[
                    meets_threshold & (vec_id != query_ids[query_idx])
                ]
            )
        top_hits = np.concatenate(candidates)
        top_hits = top_hits[
            np.lexsort((top_hits[:, 1], -top_hits[:, 2], top_hits[:, 0]))
        ]
        rank = np.arange(1, len(top_hits) + 1) - np.searchsorted(
            top_hits[:, 0], top_hits[:, 0]
        )
        queries_with_k_hits, new_kth_id, new_kth_score = top_hits[rank == k].T
        kth_id[queries_with_k_hits], kth_score[queries_with_k_hits] = (
            new_kth_id,
            new_kth_score,
        )
        top_hits = top_hits[rank <= k]
        window_start = window.stop
        visits = visits + len(active_queries)


def _search_tile(blocks: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    hit_batches = [np.empty((0, 3), np.int64)]
    for offset in range(0, len(tile) if len(blocks) else 0, _QUERIES_AT_ONCE):
        hits = search_blocks(blocks, tile.slice(offset, _QUERIES_AT_ONCE), k).hits
        hit_batches.append(hits + [offset, 0, 0])
    query_idx, vec_id, score = np.concatenate(hit_batches).T
    query_columns = tile.select(["vec_id", "query_key"]).take(query_idx).columns
    return pa.table(
        [*query_columns, vec_id, score], ["query_id", "query_key", "vec_id", "score"]
    )


@dataclass(frozen=True)
class BlockIndex:
    """A reusable block index, materialized in the shared directory.

    Indexed rows and queries both have a ``vec_id`` and an integer ``vector``; other columns are
    ignored. Those with a null id, vector or vector element are dropped. Short or empty vectors
    are zero-padded.
    """

    blocks: DataFrame
    shards: int

    def top_k(
        self, queries: DataFrame, k: int, tile_queries: int | None = None
    ) -> DataFrame:
        """Return each query's top k hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller ``vec_id``. Rows with the query's own id are excluded; if fewer
        than k remain, all are returned. Duplicate index rows produce separate hits, identical
        queries are deduplicated, and different queries that share an id are ranked separately.
        Scores that overflow 64 bits are clamped.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        distinct_queries = stage(
            _filter_valid_vectors(queries).distinct(), "search-queries"
        )
        num_tiles = _choose_partition_count(distinct_queries, tile_queries)
        replicated_queries = distinct_queries.selectExpr(
            "*", "xxhash64(vec_id, vector) AS query_key"
        ).selectExpr(
            "*",
            f"int(pmod(query_key, {num_tiles})) AS tile",
            f"explode(sequence(0, {self.shards - 1})) AS shard",
        )
        replicated_blocks = self.blocks.selectExpr(
            "*", f"explode(sequence(0, {num_tiles - 1})) AS tile"
        )
        hits = (
            replicated_blocks.groupBy("shard", "tile")
            .cogroup(replicated_queries.groupBy("shard", "tile"))
            .applyInArrow(lambda blocks, tile: _search_tile(blocks, tile, k), _HITS)
        )
        ranked = top_n_per_group(
            hits, ["query_id", "query_key"], "score DESC, vec_id", k
        )
        return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


def build_index(
    vectors: DataFrame, block_rows: int = BLOCK_ROWS, shard_rows: int | None = None
) -> BlockIndex:
    """Build a block index. Round-robin sharding avoids skew from duplicate ids or vectors."""
    num_shards = _choose_partition_count(vectors, shard_rows)
    sharded_vectors = _filter_valid_vectors(vectors).repartition(num_shards)
    blocks = sharded_vectors.mapInArrow(partial(_index_shard, block_rows), _BLOCKS)
    return BlockIndex(stage(blocks, "block-index"), num_shards)
