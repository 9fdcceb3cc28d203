"""A small convolutional network that classifies fixed-length windows of bytes.

Filters of several widths are convolved over one-hot bytes, followed by global max pooling and a
softmax layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). With
one-hot input, a convolution reduces to a sum of table lookups, one per byte.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

# This byte never occurs in valid UTF-8.
PADDING = b"\xff"

_WINDOWS_PER_BATCH = 128
_LEARNING_RATE = 0.03


def as_windows(padded_texts: Sequence[bytes]) -> np.ndarray:
    """Reshape texts padded to a multiple of ``WINDOW_BYTES`` into one row of bytes per window."""
    return np.frombuffer(b"".join(padded_texts), np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with one filter bank per width, shaped (offset, byte, filter), and a softmax layer."""

    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute each filter bank's feature map, shaped (position, window, filter)."""
        by_position = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for bank in self.filters:
            num_positions = WINDOW_BYTES - len(bank) + 1
            feature_map = bank[0].take(by_position[:num_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.hstack(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        ).clip(min=0)
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.vstack(
            [self._classify(self._responses(batch))[1] for batch in batches]
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [*self.filters, self.weights, self.biases]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each parameter."""
        feature_maps = self._responses(windows)
        pooled, logit_grads = self._classify(feature_maps)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.split(
            logit_grads @ self.weights.T * (pooled > 0), len(self.filters), axis=1
        )
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            # Max pooling routes the gradient only to the bytes at each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad,
                )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def _sample_windows(texts: Sequence[bytes], rng: np.random.Generator) -> np.ndarray:
    """Sample a random window from each text. About a third are truncated to mimic text endings."""
    lengths = rng.integers(4, 3 * WINDOW_BYTES, len(texts)).clip(max=WINDOW_BYTES)
    starts = rng.integers(
        (np.array([len(text) for text in texts]) - lengths).clip(min=0) + 1
    )
    spans = zip(texts, starts.tolist(), (starts + lengths).tolist())
    return as_windows(
        [text[start:end].ljust(WINDOW_BYTES, PADDING) for text, start, end in spans]
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, num_filters: int, steps: int
) -> ByteNetwork:
    """Train a network with Adam, using class-balanced sampling and a fixed random seed."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    sorted_indices = np.argsort(labels, kind="stable")
    class_offsets = class_counts.cumsum() - class_counts

    def init_param(*shape: int) -> np.ndarray:
        return 0.1 * rng.standard_normal(shape, np.float32)

    banks = [init_param(width, 256, num_filters) for width in FILTER_WIDTHS]
    network = ByteNetwork(
        banks,
        init_param(len(banks) * num_filters, len(class_counts)),
        init_param(len(class_counts)),
    )
    moments = [
        np.zeros((2, *param.shape), np.float32) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(class_counts), size=_WINDOWS_PER_BATCH)
        batch_indices = sorted_indices[
            class_offsets[batch_labels] + rng.integers(class_counts[batch_labels])
        ]
        grads = network.gradients(
            _sample_windows([texts[i] for i in batch_indices], rng), batch_labels
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
