"""Tests for toxicity classifier accuracy on held-out texts. All insults here are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm import kneser_ney, queries, toxicity
from chandlery.llm.kneser_ney import DISCOUNT, KneserNey
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import create_df

INSULTS = [f"grubl{suffix}" for suffix in SYLLABLES["aa"]]
PHRASE = "go boil"


def _generate_text_with_terms(seed, terms, num_words=100):
    rng = Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(max(2, num_words // 30)):
        words.insert(rng.randrange(len(words)), rng.choice(terms))
    return " ".join(words)


def _generate_corpus(seeds):
    """Generate one (document, toxicity label) pair per seed.

    Non-toxic texts use both words of ``PHRASE`` just as often, but not as a phrase.
    """
    term_groups = [INSULTS, [PHRASE], *[["go ka boil", "boil ne go"]] * 3]
    return [
        (
            make_document(n, _generate_text_with_terms(n, term_groups[n % 5])),
            int(n % 5 < 2),
        )
        for n in seeds
    ]


def _create_labels_df(spark, pairs):
    return create_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
        "doc_id bigint, toxic int",
    )


def _score_texts(spark, model, texts):
    docs = documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    return [
        row.score
        for row in sorted(model.score(docs).select("doc_id", "score").collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = _generate_corpus(range(400))
    labels = _create_labels_df(spark, [(row["doc_id"], toxic) for row, toxic in rows])
    return toxicity.fit(documents(spark, [row for row, _ in rows]), labels)


def test_kneser_ney_probabilities_match_recursive_definition():
    symbols = np.random.default_rng(1).choice(5, 60, p=[0.6, 0.2, 0.1, 0.1, 0])
    padded = [0, 0, *symbols.tolist()]
    counts = {3: Counter(zip(padded, padded[1:], padded[2:]))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    ngrams, ngram_counts = np.unique(
        kneser_ney.extract_ngrams(symbols, np.zeros(60), 5), return_counts=True
    )
    continuation_probs = kneser_ney.compute_continuation_probs(ngrams, 5)

    def reference_prob(ngram):
        lower_order_prob = (
            reference_prob(ngram[1:])
            if len(ngram) > 1
            else continuation_probs[ngram[0]]
        )
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    actual = KneserNey(ngrams, ngram_counts, continuation_probs).probabilities(
        np.arange(125)
    )
    assert np.allclose(actual, [reference_prob(ngram) for ngram in np.ndindex(5, 5, 5)])
    assert np.allclose(actual.reshape(25, 5).sum(axis=1), 1) and actual.min() > 0


def test_split_words_lowercases_and_strips_punctuation():
    words = toxicity.split_words(pa.array([" «ÖNE»,two\u00a0… ", "", "Three!"]))
    assert words.distinct.take(words.places).tolist() == ["öne", "two", "three"]
    assert words.text_no.tolist() == [0, 0, 2]


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    rows = _generate_corpus(range(1000, 1200))
    scores = _score_texts(spark, model, [row["text"] for row, _ in rows])
    assert (
        np.mean([(score >= 0.5) == toxic for score, (_, toxic) in zip(scores, rows)])
        > 0.97
    )


def test_detects_unseen_word_forms_and_toxicity_late_in_long_texts(spark, model):
    late_toxic_text = (
        generate_text(1, 20_000)
        + " "
        + _generate_text_with_terms(2, [" ".join(INSULTS[:3])], 20_000)
    )
    texts = [
        _generate_text_with_terms(3, ["GRUBLISH!"]),
        late_toxic_text,
        generate_text(4, 40_000),
    ]
    assert [score >= 0.5 for score in _score_texts(spark, model, texts)] == [
        True,
        True,
        False,
    ]


def test_fit_respects_model_size_limits(spark, model):
    rows = _generate_corpus(range(400))
    docs = documents(spark, [row for row, _ in rows])
    labels = _create_labels_df(spark, [(row["doc_id"], toxic) for row, toxic in rows])
    small_model = toxicity.fit(docs, labels, max_cues=1, max_ngrams=4)
    assert 0 < len(small_model.cues) <= 3 < len(model.cues)
    toxic_score, non_toxic_score = _score_texts(
        spark, small_model, [_generate_text_with_terms(3, INSULTS), generate_text(4)]
    )
    assert toxic_score >= 0.5 > non_toxic_score
    with pytest.raises(ValueError, match="max_cues"):
        toxicity.fit(docs, labels, max_cues=10**6)


def test_scores_edge_case_documents_and_empty_input(odd_docs, no_docs, model):
    scored = model.score(odd_docs).select("text", "score").collect()
    assert Counter(row.text for row in scored) == Counter(
        row["text"] for row in make_edge_case_documents()
    )
    assert all(
        0 < score < 0.5 if (text or "").strip() else score == 0
        for text, score in scored
    )
    assert model.score(no_docs).isEmpty()


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(9, 1), (1, 0)],
        [(9, 1), (9, 0), (9, None), (None, 1), (10, 0), (8, 0), (404, 1)],
    ],
)
def test_sparse_or_noisy_labels_produce_valid_scores(spark, odd_docs, pairs):
    scored = (
        toxicity.fit(odd_docs, _create_labels_df(spark, pairs))
        .score(odd_docs)
        .collect()
    )
    assert len(scored) == len(make_edge_case_documents())
    assert all(0 <= row.score <= (len(pairs) > 2) for row in scored)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scored) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    labeled_holdout = scored[scored.held_out].merge(
        queries.read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate = labeled_holdout.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.85 and positive_rate[0] < 0.01
