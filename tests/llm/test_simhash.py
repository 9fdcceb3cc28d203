"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from chandlery.llm import queries, simhash
from chandlery.workspace import settings
from tests.llm.corpus import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = {bit: (hashes >> bit & 1).sum() for bit in range(64)}
    return _to_signed_int64(
        sum(1 << bit for bit, count in bit_counts.items() if 2 * count > len(hashes))
    )


def _find_component_roots(fingerprints, radius=3):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    values = np.array(sorted(set(fingerprints)), np.int64)
    adjacency = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    roots, previous_roots = values, None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, values.max()).min(axis=1),
            roots,
        )
    return dict(zip(values.tolist(), roots.tolist()))


def _reference_near_dedup(rows):
    fingerprints = [_reference_fingerprint(row["text"]) for row in rows]
    roots = _find_component_roots(fingerprints)
    ids_by_root = {}
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(row["doc_id"])
    min_id_by_root = {
        root: min(members - {None}, default=None)
        for root, members in ids_by_root.items()
    }
    return Counter(
        (row["doc_id"], fp, min_id_by_root[roots[fp]])
        for row, fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = [mask % 2**64 for mask in simhash.build_covering_masks(radius)]
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    "fixed", [simhash.build_covering_masks(3)[4], -1 << 7, -1 << 4]
)
def test_refined_masks_split_bucket_and_preserve_coverage(fixed):
    refined_masks = simhash.build_covering_masks(3, fixed)
    assert all(mask & fixed == fixed != mask for mask in refined_masks)
    for bits in combinations([bit for bit in range(64) if not fixed >> bit & 1], 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in refined_masks)


@pytest.mark.parametrize("radius, max_bucket", [(3, 1024), (3, 16), (1, 2)])
def test_clustering_handles_oversized_buckets_and_batch_boundaries(
    spark, radius, max_bucket
):
    rng, fingerprints = Random(4), set()
    for _ in range(3):
        centre = random_walk = rng.getrandbits(64)
        for _ in range(250):
            flipped_bits = rng.sample(range(64), rng.randint(0, 6))
            fingerprints.add(
                _to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
            random_walk ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(_to_signed_int64(random_walk))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = simhash.cluster_fingerprints(
            fingerprints_df, radius, max_bucket
        ).collect()
    assert dict(actual) == _find_component_roots(fingerprints, radius)


def test_edge_case_groups_match_brute_force(odd_docs):
    actual = simhash.near_duplicates(odd_docs).collect()
    assert Counter(map(tuple, actual)) == _reference_near_dedup(
        make_edge_case_documents()
    )


def test_dedup_keeps_one_unmodified_row_per_edge_case_group(odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs).collect()
    groups = {
        (fp, component)
        for _, fp, component in _reference_near_dedup(make_edge_case_documents())
    }
    assert Counter(
        (_reference_fingerprint(row.text), row.doc_id) for row in deduplicated
    ) == Counter(groups)
    assert set(deduplicated) <= set(odd_docs.collect())


def test_drops_near_duplicate_and_keeps_distinct_texts(spark):
    text = generate_text(1, 5000)
    rows = [
        make_document(5, text),
        make_document(3, text.upper() + " the end"),
        make_document(4, generate_text(2, 5000)),
    ]
    deduplicated = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 4]


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.near_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "documents").toArrow().to_pylist()
    expected = [
        (doc_id, f"{fp % 2**64:016x}", group)
        for doc_id, fp, group in _reference_near_dedup(rows)
    ]
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
