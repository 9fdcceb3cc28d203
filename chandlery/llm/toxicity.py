"""Toxicity scoring with two Kneser-Ney trigram models, one toxic and one non-toxic.

A text's *margin* is its mean per-word log-likelihood ratio between the toxic and non-toxic models.
Logistic regression calibrates the margin into a score. Both models back off through their own
lower orders to shared continuation counts, so a rare n-gram does not get an extreme score just
because it is missing from one class.

Even toxic text consists mostly of neutral words, whose sampling noise would outweigh the few
informative ones. The vocabulary is therefore restricted to *cues*: words, stems and words from
bigrams that are significantly more frequent in toxic text. All other words map to a single
out-of-vocabulary symbol, within which both classes are assumed to have the same distribution.
Unseen word forms can still match on their stem.

Word and n-gram counts are computed in Spark on a bounded sample. Scoring itself needs no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    desc,
    exp,
    expr,
    lit,
    xxhash64,
)

from chandlery.functions.sql import alias_exprs
from chandlery.llm.batches import get_bytes_and_offsets, from_bytes, slice_by_bytes
from chandlery.llm.documents import DOC_ID, TEXT, spread
from chandlery.llm.kneser_ney import (
    ORDER,
    KneserNey,
    compute_continuation_probs,
    extract_ngrams,
)
from chandlery.workspace import stage

MAX_DOCUMENTS_PER_CLASS = 3_000
MIN_LIFT = 5.0

# The model is sent to every task, so keep only the highest-lift cues and most frequent n-grams.
MAX_CUES = 20_000
MAX_NGRAMS = 500_000

# A cue is a prefix of `word + " "`: either a stem of one of these lengths or the entire string.
_STEM_LENGTHS = range(4, 11)
_NON_CUE_SYMBOL = 0
# Ensures a text without cues is never classified as toxic, even if the sample has no such text.
_LOG_ODDS_WITHOUT_CUES = -2.0
_TEXT_BYTES_PER_BATCH = 2 << 20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from both ends of each word.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›、。！，？"


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens, each with the index of its source text."""

    distinct: pa.Array
    places: np.ndarray
    text_no: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and punctuation."""
    data, offsets = get_bytes_and_offsets(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    tokens = pc.utf8_split_whitespace(from_bytes(cleaned, offsets, pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    vocab = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION))
    token_ids = encoded.indices.to_numpy()
    text_idx = tokens.value_parent_indices().to_numpy()
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[token_ids]
    return TokenizedTexts(vocab, token_ids[is_word], text_idx[is_word])


def _encode_words(words: pa.Array, cues: pa.Array) -> np.ndarray:
    """Map each word to the 1-based index of its first matching cue, or to ``_NON_CUE_SYMBOL``."""
    padded = pc.binary_join_element_wise(words, "", " ")
    prefixes = [
        padded,
        *(pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS),
    ]
    first_match = pc.min_element_wise(
        *(pc.index_in(prefix, cues) for prefix in prefixes)
    )
    return pc.add(first_match, 1).fill_null(_NON_CUE_SYMBOL).to_numpy()


def _extract_cue_ngrams(
    texts: pa.Array, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each word, and the index of its source text."""
    tokens = split_words(texts)
    symbols = _encode_words(tokens.distinct, cues)[tokens.places]
    return extract_ngrams(symbols, tokens.text_no, len(cues) + 1), tokens.text_no


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models with logistic calibration. Both are None if there are no cues."""

    cues: pa.Array
    toxic: KneserNey | None = None
    ordinary: KneserNey | None = None
    slope: float = 1.0
    intercept: float = 0.0

    def gains(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the toxic vs. non-toxic log-likelihood ratio of each n-gram's last word."""
        return np.log(
            self.toxic.probabilities(ngrams) / self.ordinary.probabilities(ngrams)
        )

    def _margins(self, texts: pa.Array) -> pa.Array:
        ngrams, text_idx = _extract_cue_ngrams(texts, self.cues)
        ngrams = pa.array(ngrams).dictionary_encode()
        log_ratios = self.gains(ngrams.dictionary.to_numpy())
        totals = np.bincount(
            text_idx, log_ratios[ngrams.indices.to_numpy()], len(texts)
        )
        word_counts = np.bincount(text_idx, minlength=len(texts))
        return pa.array(totals / word_counts.clip(min=1), mask=word_counts == 0)

    def margin(self) -> Column:
        """Return the margin of the ``text`` column, or null for texts with no words."""

        @arrow_udf("double")
        def toxicity_margin(texts: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
            return pa.concat_arrays([self._margins(texts[chunk]) for chunk in chunks])

        return toxicity_margin(expr(TEXT))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 based on the full ``text``; 0.5 or higher means toxic.

        Texts that are null or contain no words score 0, as do all texts if the model has no
        cues. All rows are preserved, and any existing ``score`` column is overwritten.
        """
        if self.toxic is None:
            return docs.withColumn("score", lit(0.0))
        score = 1 / (1 + exp(-self.slope * self.margin() - self.intercept))
        return spread(docs).withColumn("score", coalesce(score, lit(0.0)))


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` labelled IDs per class and return their deduplicated texts."""
    valid_labels = labels.selectExpr(DOC_ID, "boolean(toxic) AS toxic").dropna()
    toxic, non_toxic = (
        valid_labels.filter(predicate)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    texts = docs.selectExpr(DOC_ID, f"{TEXT} AS text")
    sample = (
        texts.join(broadcast(toxic.union(non_toxic)), "doc_id")
        .groupBy("doc_id")
        .agg(*alias_exprs(text="max(text)", toxic="bool_or(toxic)"))
        .groupBy("text")
        .agg(*alias_exprs(toxic="bool_or(toxic)"))
    )
    return stage(sample, "toxicity-sample")


def _extract_word_trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
            vocab, token_ids, text_idx = split_words(batch["text"][chunk])
            pos_in_text = np.arange(len(token_ids)) - np.searchsorted(
                text_idx, text_idx
            )
            trigrams = {
                name: vocab.take(
                    pa.array(np.roll(token_ids, lag), mask=pos_in_text < lag)
                )
                for lag, name in enumerate(("word", "previous", "earlier"))
            }
            yield pa.record_batch(
                {"toxic": batch["toxic"][chunk].take(text_idx), **trigrams}
            )


def _find_cues(sample: DataFrame, min_lift: float, max_cues: int) -> pa.Array:
    """Return word and stem cues by descending lift, followed by words from high-lift bigrams.

    Each word is counted once per distinct context, so passages duplicated across many documents
    do not inflate the counts.
    """
    trigrams = sample.mapInArrow(
        _extract_word_trigrams,
        "toxic boolean, word string, previous string, earlier string",
    )
    bigrams = trigrams.selectExpr(
        "toxic", "word", "previous", "hash(earlier)"
    ).distinct()
    count_aggs = alias_exprs(
        in_toxic="count_if(toxic)", in_ordinary="count_if(NOT toxic)"
    )
    bigrams = stage(bigrams.groupBy("previous", "word").agg(*count_aggs), "word-pairs")
    sum_aggs = alias_exprs(in_toxic="sum(in_toxic)", in_ordinary="sum(in_ordinary)")
    toxic_total, non_toxic_total = bigrams.agg(*sum_aggs).first()
    if not (toxic_total and non_toxic_total):
        return pa.array([], pa.string())

    # sqrt(count) has a standard error of 0.5. Shift both by two standard errors for a lower bound.
    ratio = "greatest(sqrt(in_toxic) - 1, 0) / (sqrt(in_ordinary) + 1)"
    lift = expr(f"pow({ratio}, 2)") * (non_toxic_total / toxic_total)

    def collect_top_by_lift(counts: DataFrame, *columns: str) -> pa.Table:
        candidates = counts.filter(lift >= min_lift).dropna()
        ranked = candidates.orderBy(lift.desc(), *map(desc, columns))
        return ranked.select(*columns).limit(max_cues).toArrow()

    stems = ", ".join(f"left(word || ' ', {length})" for length in _STEM_LENGTHS)
    prefix_expr = f"explode(array_distinct(array({stems}, word || ' '))) AS cue"
    words = bigrams.groupBy("word").agg(*sum_aggs)
    # Reject stems dominated by a single toxic word; otherwise "pathetic" would make "path" a cue.
    is_valid = alias_exprs(
        sound="endswith(cue, ' ') OR max(in_toxic) < 0.9 * sum(in_toxic)"
    )
    prefixes = (
        words.selectExpr("*", prefix_expr).groupBy("cue").agg(*sum_aggs, *is_valid)
    )
    cues = collect_top_by_lift(prefixes.filter("sound"), "cue")["cue"].combine_chunks()
    first, second = collect_top_by_lift(bigrams, "previous", "word").columns
    is_new = (_encode_words(first, cues) == _NON_CUE_SYMBOL) & (
        _encode_words(second, cues) == _NON_CUE_SYMBOL
    )
    bigram_words = sorted(
        {*first.filter(is_new).to_pylist(), *second.filter(is_new).to_pylist()}
    )
    return pa.array(
        [*cues.tolist(), *(f"{word} " for word in bigram_words)], pa.string()
    )


def _count_ngrams(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
            ngrams, text_idx = _extract_cue_ngrams(batch["text"][chunk], cues)
            occurrences = pa.table(
                {"toxic": batch["toxic"][chunk].take(text_idx), "gram": ngrams}
            )
            grouped = occurrences.group_by(["toxic", "gram"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()


def _fit_class_models(
    sample: DataFrame, cues: pa.Array, max_ngrams: int
) -> list[KneserNey]:
    """Fit and return the toxic and non-toxic language models, in that order."""
    counts = stage(
        sample.mapInArrow(
            partial(_count_ngrams, cues), "toxic boolean, gram long, count_all long"
        )
        .groupBy("toxic", "gram")
        .agg(*alias_exprs(seen="sum(count_all)")),
        "ngram-counts",
    )
    top_ngrams = (
        counts.filter(predicate).orderBy(desc("seen"), "gram").limit(max_ngrams)
        for predicate in ("toxic", "NOT toxic")
    )
    tables = [df.toArrow().sort_by("gram") for df in top_ngrams]
    backoff = compute_continuation_probs(
        pa.concat_tables(tables)["gram"].to_numpy(), len(cues) + 1
    )
    return [
        KneserNey(tbl["gram"].to_numpy(), tbl["seen"].to_numpy(), backoff)
        for tbl in tables
    ]


def _fit_logistic_curve(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression and return (slope, intercept). A weak L2 penalty keeps both finite.

    Class weights are balanced, which has no effect once both classes reach the sample limit.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    l2 = np.array([1e-4, 1e-2])
    weighted = features.T / np.where(
        is_toxic, 2 * is_toxic.mean(), 2 - 2 * is_toxic.mean()
    )
    coefs = np.zeros(2)
    for _ in range(100):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (weighted * scores * (1 - scores)) @ features + np.diag(l2)
        coefs -= (
            np.linalg.solve(hessian, weighted @ (scores - is_toxic) + l2 * coefs) / 2
        )
    return float(coefs[0]), float(coefs[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS,
    min_lift: float = MIN_LIFT,
    max_cues: int = MAX_CUES,
    max_ngrams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Train a model on ``docs``, using ``labels`` that map ``doc_id`` to ``toxic`` (1 or 0).

    Up to ``max_documents_per_class`` labels per class are sampled by ID hash. Labels containing
    nulls are ignored, and an ID with multiple texts uses the one that sorts last. Duplicate texts
    count once, as toxic if any copy is labelled toxic. A cue needs a lower confidence bound on its
    lift of at least ``min_lift``. No cues are selected unless both classes contain words.

    The model keeps the top ``max_cues`` words or stems by lift, up to as many bigrams, and the
    ``max_ngrams`` most frequent n-grams per class. All other n-grams are scored by backoff.
    """
    # Each bigram can add two symbols, and an encoded n-gram must fit in an int64.
    if max_ngrams < 1 or not 0 < (3 * max_cues + 1) ** ORDER < 2**63:
        raise ValueError("max_ngrams must be positive, and max_cues from 0 to 699,050")
    sample = _sample_per_class(docs, labels, max_documents_per_class)
    cues = _find_cues(sample, min_lift, max_cues)
    if not len(cues):
        return ToxicityModel(cues)
    model = ToxicityModel(cues, *_fit_class_models(sample, cues, max_ngrams))
    margins = (
        sample.select(model.margin().alias("margin"), "toxic").toArrow().drop_null()
    )
    margins = margins.sort_by([("margin", "ascending"), ("toxic", "ascending")])
    slope, intercept = _fit_logistic_curve(
        margins["margin"].to_numpy(), margins["toxic"].to_numpy()
    )
    [no_cue_margin] = model.gains(np.array([_NON_CUE_SYMBOL])).tolist()
    intercept = min(intercept, _LOG_ODDS_WITHOUT_CUES - slope * no_cue_margin)
    return replace(model, slope=slope, intercept=intercept)
