"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from chandlery.llm import queries
from chandlery.workspace import clone_session, stage
from tests.llm.corpus import SYLLABLES, make_document, documents, generate_text


def _stages(spark, docs):
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, "unused"), name)
        yield docs


def test_each_stage_removes_only_expected_documents(spark):
    clean_docs = [
        make_document(i, generate_text(i, 800, lang), lang, "web" if i % 4 else "books")
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    original = generate_text(500, 5000)
    injected_docs = [
        make_document(200, original),
        make_document(201, "12 34 !!"),
        make_document(202, original.replace(" ", "", 3)),
        make_document(203, original + " one more"),
    ]
    identified_df, exact_dedup_df, near_dedup_df, mixed_df, packed_df = _stages(
        spark, documents(spark, clean_docs + injected_docs)
    )
    for df, retained_ids in (
        (identified_df, [200, 202, 203]),
        (exact_dedup_df, [200, 203]),
        (near_dedup_df, [200]),
    ):
        assert sorted(row.doc_id for row in df.collect()) == [
            *range(len(clean_docs)),
            *retained_ids,
        ]

    sizes_before, sizes_after = (
        dict(
            df.selectExpr("source", "length(text) AS size")
            .groupBy("source")
            .sum()
            .collect()
        )
        for df in (near_dedup_df, mixed_df)
    )
    web_weight = sizes_before["web"] ** 0.5 / sum(
        size**0.5 for size in sizes_before.values()
    )
    tolerance = queries.CORPUS_MIX.block_size + max(
        len(row["text"]) for row in clean_docs
    )
    assert abs(sizes_after["web"] - web_weight * sum(sizes_after.values())) < tolerance
    assert sizes_after["books"] == sizes_before["books"]
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in mixed_df.collect()
    }


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[:-1])
def test_stage_filters_edge_case_documents_without_modifying_rows(
    spark, odd_docs, name, apply
):
    output_df = stage(apply(spark, odd_docs, "unused"), name)
    assert output_df.dtypes == odd_docs.dtypes
    assert Counter() < Counter(output_df.collect()) < Counter(odd_docs.collect())


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_run_leaves_session_config_unchanged(spark, tmp_path):
    documents(spark, [make_document(1, generate_text(1))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    session = clone_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    original_conf = session.conf.getAll
    assert [
        row.doc_id for row in corpus_pipeline.run(session, str(tmp_path)).collect()
    ] == [1]
    assert session.conf.getAll == original_conf
