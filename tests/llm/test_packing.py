"""Tests that sequence packing preserves all tokens, limits padding and balances replica load."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from chandlery.llm import documents, queries
from chandlery.llm.packing import Packer, Piece
from chandlery.llm.tokens import ID, get_tokenizer_path
from chandlery.workspace import stage
from tests.llm.corpus import (
    make_edge_case_documents,
    reference_token_ids,
    with_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"
SMALL_PACKER = Packer(
    (8, 16, 64), step_tokens=256, replicas=2, max_gap=1, pool_text_bytes=900
)


def _get_packing_layout(*lengths):
    windows = SMALL_PACKER.fill_windows(
        Piece(i, n, 0, np.zeros(n, ID)) for i, n in enumerate(lengths)
    )
    return [
        (window.tier, [len(piece.ids) for piece in window.pieces]) for window in windows
    ]


@pytest.fixture(scope="module")
def pieces(spark, sample_dir):
    return queries.packed_pieces(spark, sample_dir).toPandas()


def test_assigns_tiers_and_fills_long_windows_with_short_documents():
    assert _get_packing_layout(30, 20, 10, 4, 16, 5, 3) == [
        (64, [30, 20, 10, 4]),
        (16, [16]),
        (8, [5, 3]),
    ]


def test_splits_only_when_gap_exceeds_max_and_no_document_fits():
    assert _get_packing_layout(63, 60, 12) == [(64, [63]), (64, [60, 4]), (8, [8])]


def test_packs_each_token_of_edge_case_documents_exactly_once(odd_docs):
    sequences = (
        SMALL_PACKER.pack(odd_docs, get_tokenizer_path(TOKENIZER), 0)
        .toArrow()
        .to_pylist()
    )
    actual, expected = Counter(), Counter()
    for sequence in sequences:
        ids, sequence_pieces = (
            np.frombuffer(sequence["ids"], ID).tolist(),
            sequence["pieces"],
        )
        boundaries = [0, *accumulate(piece["length"] for piece in sequence_pieces)]
        assert [*(piece["offset"] for piece in sequence_pieces), len(ids)] == boundaries
        assert len(ids) <= sequence["tier"]
        for piece, end in zip(sequence_pieces, boundaries[1:]):
            indexed_tokens = enumerate(ids[piece["offset"] : end], piece["start"])
            actual.update(
                (piece["doc_id"], piece["doc_tokens"], *token)
                for token in indexed_tokens
            )
    for row in make_edge_case_documents():
        ids = reference_token_ids(TOKENIZER, row["text"], 0)
        expected.update((row["doc_id"], len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    underfilled = [
        s
        for s in sequences
        if len(s["ids"]) // ID.itemsize < s["tier"] - SMALL_PACKER.max_gap
    ]
    assert len(underfilled) <= odd_docs.rdd.getNumPartitions()


def test_repartitioning_small_input_preserves_order_within_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "_BYTES_WORTH_A_TASK", 100)
    df = spark.range(600, numPartitions=1).selectExpr("id AS doc_id", "'a' AS text")
    single_file_df = stage(with_conflicting_columns(df), "documents")
    single_doc_packer = Packer(
        (2,), step_tokens=2, replicas=1, max_gap=0, pool_text_bytes=1
    )
    packed_df = queries.explode_pieces(
        single_doc_packer.pack(single_file_df, get_tokenizer_path(TOKENIZER), 0)
    )
    actual = packed_df.selectExpr("doc_id", "spark_partition_id() AS task").toPandas()
    assert sorted(actual.doc_id) == list(range(600))
    assert actual.groupby("task").doc_id.is_monotonic_increasing.tolist() == [True] * 3


def test_empty_input_produces_no_sequences(no_docs):
    assert SMALL_PACKER.pack(no_docs, get_tokenizer_path(TOKENIZER), 0).isEmpty()


@pytest.mark.parametrize(
    "options", [{"tiers": ()}, {"tiers": (64, 32)}, {"step_tokens": 1000}]
)
def test_rejects_invalid_tiers(options):
    with pytest.raises(ValueError):
        Packer(**options)


def test_query_pieces_reconstruct_documents(spark, sample_dir, pieces):
    pieces_by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(reference_token_ids(TOKENIZER, row.text, 0), ID)
        doc_pieces = pieces_by_doc.pop(row.doc_id)
        assert [*doc_pieces.start, len(ids)] == [0, *doc_pieces.length.cumsum()]
        assert set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(
            map(zlib.crc32, np.split(ids, doc_pieces.start.tolist()[1:]))
        ) == list(doc_pieces.ids_crc32)
    assert not pieces_by_doc


def test_query_limits_padding_and_document_splits(pieces):
    sequences = pieces.groupby("sequence_id").agg(
        used=("length", "sum"), tier=("tier", "max")
    )
    assert set(sequences.tier) == {256, 512, 1024}
    assert sequences.used.sum() > 0.995 * sequences.tier.sum()
    short_doc_pieces = pieces[pieces.doc_tokens <= 1024]
    assert len(short_doc_pieces) < 1.35 * short_doc_pieces.doc_id.nunique()


def test_step_load_is_balanced_across_replicas(pieces):
    steps = pieces.groupby("step_id").agg(
        tier=("tier", "unique"), size=("sequence_id", "nunique")
    )
    assert (steps.tier.map(len) == 1).all()
    full_steps = steps.index[steps["size"] * steps.tier.map(max) == Packer.step_tokens]
    costs = pieces.assign(cost=pieces.length**2).pivot_table(
        "cost", "step_id", "replica", "sum"
    )
    max_cost, mean_cost = costs.loc[full_steps].agg(["max", "mean"], axis=1).sum()
    assert len(full_steps) > 20 and max_cost < 1.01 * mean_cost
