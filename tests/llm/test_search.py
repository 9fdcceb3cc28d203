"""Tests for block-pruned top-k search against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm import queries, queries_sql, search
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
INT64_MAX = 2**63 - 1


def _create_vector_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )


def _create_vector_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(_create_vector_table(rows)))


def _reference_top_k(rows, query_rows, k):
    def filter_valid(candidates):
        return [
            (vec_id, tuple(v))
            for vec_id, v in candidates
            if None not in (vec_id, v) and None not in v
        ]

    def score(a, b):
        return max(-INT64_MAX, min(INT64_MAX, sum(x * y for x, y in zip(a, b))))

    hits = Counter()
    for query_id, query in set(filter_valid(query_rows)):
        ranked = sorted(
            (-score(query, v), vec_id)
            for vec_id, v in filter_valid(rows)
            if vec_id != query_id
        )
        hits.update(
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(ranked[:k], 1)
        )
    return hits


def _search(spark, rows, query_rows, k, tile_queries=None, **index_options):
    index = search.build_index(_create_vector_df(spark, rows), **index_options)
    return Counter(
        map(
            tuple,
            index.top_k(
                _create_vector_df(spark, query_rows), k, tile_queries
            ).collect(),
        )
    )


@pytest.mark.parametrize("spread", [1, 50])
def test_search_across_shards_and_tiles_matches_brute_force(spark, spread):
    weights = np.random.default_rng(1).integers(-spread, spread + 1, (600, 4))
    rows = list(enumerate(weights.tolist()))
    actual = _search(
        spark, rows, rows[::7], 9, tile_queries=30, block_rows=8, shard_rows=200
    )
    assert actual == _reference_top_k(rows, rows[::7], 9)


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [5]),
        (5, [1, 2, 3]),
    ]
    rows += [(6, [2, -2])] * 3 + [
        (6, [7, 7]),
        (7, [INT64_MAX, -INT64_MAX - 1]),
        (8, [2**40 + 1, 3]),
    ]
    actual = _search(spark, rows, rows, 20, block_rows=2, shard_rows=5)
    assert actual == _reference_top_k(rows, rows, 20)


@pytest.mark.parametrize(
    "rows, asked", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])],) * 2]
)
def test_returns_no_hits_without_candidates_or_queries(spark, rows, asked):
    assert not _search(spark, rows, asked, 3)


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = 100 * np.vstack([np.eye(8, dtype=int), -np.eye(8, dtype=int)])
    weights = centroids.repeat(64, axis=0) + rng.integers(-3, 4, (1024, 8))
    rows = list(enumerate(weights.tolist()))
    blocks = search.build_index(
        _create_vector_df(spark, rows), block_rows=16
    ).blocks.toArrow()
    query_rows = rows[::50]
    hits, blocks_visited = search.search_blocks(
        blocks, _create_vector_table(query_rows), 5
    )
    assert blocks_visited < 0.3 * len(query_rows) * len(blocks)
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in _reference_top_k(rows, query_rows, 5)
    }
    assert {
        (query_rows[query_idx][0], vec_id, score)
        for query_idx, vec_id, score in hits.tolist()
    } == expected


def test_weights_at_integer_type_boundaries_stay_exact(spark):
    boundaries = [
        sign * 2**bits - offset
        for bits in (7, 15, 31)
        for sign in (1, -1)
        for offset in (0, 1)
    ]
    rows = [(vec_id, [weight, 1]) for vec_id, weight in enumerate(boundaries)]
    assert _search(spark, rows, rows, 20, block_rows=1) == _reference_top_k(
        rows, rows, 20
    )


@pytest.mark.parametrize("terms", [64, 4096])
def test_partition_size_grows_with_input_up_to_limit(terms):
    sizes = [
        search.choose_partition_size(10**exponent, terms, cores=1000)
        for exponent in range(12)
    ]
    assert sizes == sorted(sizes) and sizes[-1] * terms == search.MAX_PART_WEIGHTS


def test_higher_dimensional_vectors_use_more_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_PART_WEIGHTS", 1000)
    vector_dfs = (
        _create_vector_df(spark, [(i, [i] * dims) for i in range(10)])
        for dims in (100, 500)
    )
    assert [search.build_index(df).shards for df in vector_dfs] == [1, 5]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = "array(0.5D, -0.001D, double('nan'), double('-inf'), NULL, 1e300D)"
    [weights] = spark.sql(f"SELECT {search.quantize(vector, 64)}").first()
    assert weights == [32, -1, None, None, None, INT64_MAX]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAREST_VECTORS)
    assert_tables_equal(queries.nearest_vectors(spark, sample_dir), expected)
