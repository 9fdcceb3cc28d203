"""Interpolated Kneser-Ney models (Chen and Goodman, 1999) over integer symbol ids.

Each n-gram is encoded as one integer whose digits, in base ``vocab_size``, are its symbols.
"""

from typing import NamedTuple

import numpy as np

ORDER = 3
DISCOUNT = 0.75


class _LookupTable(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


def extract_ngrams(
    symbols: np.ndarray, text_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the n-gram ending at each symbol, left-padding each text with symbol 0."""
    ngrams = symbols.astype(np.int64)
    for lag in range(1, ORDER):
        same_text = text_ids[lag:] == text_ids[:-lag]
        ngrams[lag:] += symbols[:-lag] * same_text * np.int64(vocab_size**lag)
    return ngrams


def compute_continuation_probs(ngrams: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the fraction of distinct bigrams ending in each symbol, with add-one smoothing."""
    counts = 1 + np.bincount(
        np.unique(ngrams % vocab_size**2) % vocab_size, minlength=vocab_size
    )
    return counts / counts.sum()


class KneserNey:
    """A model built from a non-empty, ascending array of distinct n-grams and their counts.

    Each order subtracts ``DISCOUNT`` from every count and redistributes that mass to the next
    lower order, which uses continuation counts. The lowest order backs off to the ``shared``
    distribution.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, shared: np.ndarray):
        self._shared, self._orders = shared, []
        for order in range(ORDER, 0, -1):
            contexts, context_ids = np.unique(
                ngrams // len(shared), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted = _LookupTable(ngrams, (counts - DISCOUNT) / totals[context_ids])
            backoff = _LookupTable(
                contexts, DISCOUNT * np.bincount(context_ids) / totals
            )
            self._orders.insert(0, (discounted, backoff))
            ngrams, counts = np.unique(
                ngrams % len(shared) ** (order - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        vocab_size = len(self._shared)
        probs = self._shared[ngrams % vocab_size]
        for order, (discounted, backoff) in enumerate(self._orders, 1):
            suffix = ngrams % vocab_size**order
            probs = (
                discounted.get(suffix, 0.0)
                + backoff.get(suffix // vocab_size, 1.0) * probs
            )
        return probs
