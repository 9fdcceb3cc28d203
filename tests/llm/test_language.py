"""Tests for language identification, including accuracy on held-out texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.llm import byte_network, language, queries
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)


def _make_labelled_documents(seeds, words=40):
    texts = (
        (generate_text(seed, words, lang), lang) for seed in seeds for lang in SYLLABLES
    )
    return [
        make_document(doc_id, text, lang) for doc_id, (text, lang) in enumerate(texts)
    ]


def _has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        documents(spark, _make_labelled_documents(range(60))), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filter_banks = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = byte_network.ByteNetwork(
        filter_banks, rng.normal(size=(4, 3)), rng.normal(size=3)
    )
    windows = rng.integers(0, 256, (5, 64), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        delta = 1e-7 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_unseen_documents_from_text_alone(spark, model):
    rows = _make_labelled_documents(range(100, 140), words=12)
    predictions = model.identify(
        documents(spark, rows).select("doc_id", "text")
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        r["doc_id"]: r["lang"] for r in rows
    }


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, model):
    mostly_cc_text = generate_text(1, 3000, "aa") + " " + generate_text(2, 9000, "cc")
    equal_parts = (generate_text(3, 2000, lang).encode()[:6000] for lang in SYLLABLES)
    mixed_text = b" ".join(equal_parts).decode(errors="ignore")
    docs = documents(
        spark,
        [
            make_document(1, mostly_cc_text),
            make_document(2, mixed_text),
            make_document(3, generate_text(4)),
        ],
    )
    first_prediction = model.identify(docs).orderBy("doc_id").first()
    assert first_prediction.lang_pred == "cc" and 0.7 < first_prediction.score < 0.85
    assert sorted(row.doc_id for row in model.keep_identified(docs).collect()) == [1, 3]
    assert [
        row.doc_id for row in model.keep_identified(docs, wanted=("aa",)).collect()
    ] == [3]


def test_handles_edge_case_documents(odd_docs):
    model = language.fit(odd_docs, steps=5)
    predictions = (
        model.identify(odd_docs)
        .select("text", "lang_pred", F.round("score", 5))
        .collect()
    )
    assert Counter(map(tuple, predictions)) == Counter(
        (row["text"], *(("aa", 1) if _has_letter(row["text"]) else ("und", 0)))
        for row in make_edge_case_documents()
    )
    rows_with_letters = Counter(
        row for row in odd_docs.collect() if _has_letter(row.text)
    )
    assert Counter(model.keep_identified(odd_docs).collect()) == rows_with_letters


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    no_docs, odd_docs, model
):
    untrained_model = language.fit(no_docs)
    assert set(
        untrained_model.identify(odd_docs).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    expected_count = sum(_has_letter(row["text"]) for row in make_edge_case_documents())
    assert untrained_model.keep_identified(odd_docs).count() == expected_count
    assert model.identify(no_docs).isEmpty()


def test_small_sample_keeps_rare_languages_and_is_deterministic(spark):
    rows = [
        make_document(i, generate_text(i)) for i in range(900)
    ] + _make_labelled_documents(range(2))
    first_model, second_model = (
        language.fit(documents(spark, rows, n), 20, steps=5) for n in (1, 5)
    )
    assert first_model.languages == tuple(SYLLABLES)
    assert np.array_equal(first_model.network.weights, second_model.network.weights)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_pdf = queries.document_languages(spark, sample_dir).toPandas()
    labelled_pdf = predictions_pdf.merge(
        queries.read_table(spark, sample_dir, "documents").toPandas(), how="right"
    )
    assert (
        labelled_pdf.score.between(0, 1).all()
        and 0.2 < labelled_pdf.held_out.mean() < 0.3
    )
    assert (labelled_pdf.lang == labelled_pdf.lang_pred)[
        labelled_pdf.held_out
    ].mean() > 0.98
