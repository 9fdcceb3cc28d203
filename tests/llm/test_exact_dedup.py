"""Tests for exact deduplication, comparing the digest tree merge against grouping by text."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from chandlery.llm import exact_dedup, queries, queries_sql
from chandlery.workspace import settings
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Truncate the digest to force collisions between different texts.
WEAK_DIGEST = "unhex(rpad(left(sha2(normalised, 256), 1), 64, '0'))"


def _reference_dedup(rows):
    groups, expected = defaultdict(list), Counter()
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")].append(row)
    for text, group in groups.items():
        group.sort(
            key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0)
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for rank, row in enumerate(group):
            expected[
                row["doc_id"], group[0]["doc_id"], len(group), rank == 0, digest
            ] += 1
    return expected


def _make_duplicate_documents(num_docs):
    """Generate duplicate groups of varying sizes, with a third of the rows in one skewed group."""
    rng = Random(6)
    texts = (
        generate_text(0 if i % 3 == 0 else rng.randrange(num_docs // 3), 4)
        for i in range(num_docs)
    )
    whitespace_variants = (
        text.replace(" ", rng.choice(("", " ", "\n\t"))) for text in texts
    )
    return [
        make_document(doc_id, text) for doc_id, text in enumerate(whitespace_variants)
    ]


@pytest.mark.parametrize("partitions, fan_in", [(1, 8), (7, 2), (11, 3)])
def test_tree_merge_matches_brute_force(spark, partitions, fan_in):
    rows = _make_duplicate_documents(600)
    result_df = exact_dedup.find_copies(
        documents(spark, rows, partitions), fan_in, lane_entries=16
    )
    assert Counter(map(tuple, result_df.collect())) == _reference_dedup(rows)


def test_handles_edge_case_documents(odd_docs):
    actual = exact_dedup.find_copies(odd_docs).collect()
    assert Counter(map(tuple, actual)) == _reference_dedup(make_edge_case_documents())


def test_returns_one_unmodified_row_per_group(odd_docs):
    deduped_rows = exact_dedup.drop_copies(odd_docs).collect()
    expected = Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in _reference_dedup(make_edge_case_documents())
        if is_kept
    )
    assert Counter(row.doc_id for row in deduped_rows) == expected and set(
        deduped_rows
    ) <= set(odd_docs.collect())


def test_empty_input_returns_no_duplicates(no_docs):
    assert exact_dedup.find_copies(no_docs).isEmpty()


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", WEAK_DIGEST)
    actual = exact_dedup.find_copies(
        documents(spark, _make_duplicate_documents(200), 5), fan_in=2
    ).collect()
    assert {row[:4] for row in actual} == {
        row[:4] for row in _reference_dedup(_make_duplicate_documents(200))
    }


@pytest.mark.parametrize("operator", [exact_dedup.find_copies, exact_dedup.drop_copies])
def test_raises_when_digest_and_secondary_hash_both_collide(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(exact_dedup, "DIGEST", WEAK_DIGEST)
    monkeypatch.setattr(exact_dedup, "WITNESS", "0L")
    with pytest.raises(Exception, match="Different texts have the digest"):
        operator(documents(spark, _make_duplicate_documents(200))).collect()


def test_shuffles_texts_once_when_duplicates_exceed_broadcast_limit(
    spark, odd_docs, monkeypatch, capsys
):
    expected = Counter(exact_dedup.drop_copies(odd_docs).collect())
    monkeypatch.setattr("chandlery.llm.documents.MAX_BROADCAST_DOCUMENTS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_copies(odd_docs)
        assert Counter(deduped_df.collect()) == expected
    deduped_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plan)) == 1
    assert "Broadcast" not in plan


def test_no_stage_uses_python_udfs(spark, monkeypatch, capsys):
    def explain_and_stage(df, label, original_stage=exact_dedup.stage):
        df.explain()
        return original_stage(df, label)

    monkeypatch.setattr(exact_dedup, "stage", explain_and_stage)
    exact_dedup.drop_copies(documents(spark, _make_duplicate_documents(9))).explain()
    plans = capsys.readouterr().out
    assert plans.count("sha2") == 1 and not re.search("Python|Pandas|Arrow", plans)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.EXACT_DUPLICATES)
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)
