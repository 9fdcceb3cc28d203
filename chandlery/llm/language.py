"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, the whole document is
split into consecutive byte windows, and their probabilities are averaged, weighted by length. A
score therefore approximates the fraction of the text in that language. No shuffle is required.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, when

from chandlery.llm.batches import slice_by_bytes
from chandlery.llm.byte_network import (
    PADDING,
    WINDOW_BYTES,
    ByteNetwork,
    as_windows,
    train,
)
from chandlery.llm.documents import TEXT, spread

UNDETERMINED = "und"

MAX_EXAMPLES = 8_000
EXCERPT_CHARS = 1024
MIN_SCORE = 0.4

_HAS_LETTER = rf"{TEXT} RLIKE r'\p{{L}}'"
_TEXT_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. A model fitted on no examples has neither."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def _shares(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        sizes = np.array([max(len(text), 1) for text in texts])
        counts = -(-sizes // WINDOW_BYTES)
        padded = [
            text.ljust(count * WINDOW_BYTES, PADDING)
            for text, count in zip(texts, counts)
        ]
        window_lengths = np.full(counts.sum(), WINDOW_BYTES)
        window_lengths[counts.cumsum() - 1] -= counts * WINDOW_BYTES - sizes
        weighted_probs = (
            self.network.probabilities(as_windows(padded)) * window_lengths[:, None]
        )
        return (
            np.add.reduceat(weighted_probs, counts.cumsum() - counts) / sizes[:, None]
        )

    def _prediction(self) -> tuple[Column, Column]:
        if self.network is None:
            return lit(UNDETERMINED), lit(0.0)

        @arrow_udf("language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            slices = slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
            probs = np.vstack(
                [self._shares(texts[row_slice].tolist()) for row_slice in slices]
            )
            labels = pa.array(self.languages).take(probs.argmax(axis=1))
            scores = pa.array(probs.max(axis=1).clip(0, 1))
            return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

        prediction = predict_language(expr(f"binary({TEXT})"))
        has_letter = expr(_HAS_LETTER)
        language = when(has_letter, prediction["language"]).otherwise(UNDETERMINED)
        return language, when(has_letter, prediction["score"]).otherwise(0.0)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (0 to 1) columns, predicted from ``text`` alone.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first. All rows are returned, and
        existing columns with either name are overwritten.
        """
        return spread(docs).withColumns(
            dict(zip(("lang_pred", "score"), self._prediction()))
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as a ``wanted`` language with at least ``min_score``.

        ``wanted`` defaults to all known languages. Null texts and texts without letters are always
        dropped. A model with no languages cannot classify, so it keeps all other rows.
        """
        if self.network is None:
            return docs.filter(_HAS_LETTER)
        language, score = self._prediction()
        is_wanted = language.isin(*(self.languages if wanted is None else wanted))
        return spread(docs).filter(_HAS_LETTER).filter(is_wanted & (score >= min_score))


def _sample_examples(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample up to ``max_examples`` excerpts, stratified with an equal quota per language."""
    labelled = docs.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count().limit(max_examples + 1).toArrow()
    if len(lang_counts) > max_examples:
        raise ValueError(f"There are more languages than the {max_examples} examples")
    # Oversample by 2x, since some texts are duplicates or contain no letters.
    counts = lang_counts["count"].to_numpy()
    target = 2 * max_examples
    quota = bisect_left(
        range(target), target, key=lambda cap: counts.clip(max=cap).sum()
    )
    # Order texts within each language by hash so the sample is deterministic.
    position = "pmod(xxhash64(text), 1e9) / 1e9 * count AS place"
    start = f"1 + pmod(hash(text), greatest(length(text) - {EXCERPT_CHARS}, 0) + 1)"
    return (
        labelled.join(broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang")
        .selectExpr("lang", "string(text) AS text", position)
        .filter(f"place < {quota} AND {_HAS_LETTER}")
        .selectExpr(
            "lang",
            "place",
            f"binary(substr(text, {start}, {EXCERPT_CHARS})) AS excerpt",
        )
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_examples)
        .toArrow()
    )


def fit(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    filters: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; no other column is read.

    Samples up to ``max_examples`` distinct texts, taking up to ``EXCERPT_CHARS`` characters from
    each at a pseudorandom offset. Rows with a null language or no letters are skipped. For dozens
    of languages, increase ``filters`` (per kernel width) and ``steps``.
    """
    examples = _sample_examples(docs, max_examples)
    if not len(examples):
        return LanguageModel((), None)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    network = train(examples["excerpt"].to_pylist(), labels, filters, steps)
    return LanguageModel(tuple(languages), network)
