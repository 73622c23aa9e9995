"""A convolutional classifier of word sequences (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014): embeddings, filters of several widths, max pooling and a logistic output.

With max pooling, only one window per filter contributes to the output. Each text is therefore first
reduced to its max-activation windows, and predictions and gradients are computed from those alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Embedding index for padding and out-of-vocabulary words. Its vector stays zero.
PADDING_ID = 0

_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class WordCnn:
    """A word-level CNN. ``kernels`` has shape (num_filters, max_width, embedding_dim), zero-padded in width."""

    embeddings: np.ndarray
    kernels: np.ndarray
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    widths: np.ndarray

    @classmethod
    def untrained(
        cls,
        word_scores: np.ndarray,
        embedding_dim: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> "WordCnn":
        """Initialize with ``word_scores`` as embedding dimension 0 and one filter per width averaging it.

        Only a text's max-activation window receives a gradient, so with purely random initialization
        the model would be very slow to find the few informative words among hundreds.
        """
        embeddings = rng.normal(0, 0.01, (len(word_scores), embedding_dim))
        embeddings[:, 0], embeddings[PADDING_ID] = word_scores, 0
        filter_widths = np.repeat(widths, filters_per_width)
        kernels = rng.normal(0, 0.1, (len(filter_widths), max(widths), embedding_dim))
        kernels[::filters_per_width, :, 0] = 1 / np.array(widths)[:, None]
        kernels[np.arange(max(widths)) >= filter_widths[:, None]] = 0
        output_weights = rng.normal(0, 0.1, len(filter_widths))
        output_weights[::filters_per_width] = 1 / np.array(widths) ** 2
        weights = (
            embeddings,
            kernels,
            np.zeros(len(filter_widths)),
            output_weights,
            np.array([-2.0]),
        )
        return cls(*(values.astype(np.float32) for values in weights), filter_widths)

    def weights(self) -> dict[str, np.ndarray]:
        """Return the trainable parameters by name."""
        return {name: values for name, values in vars(self).items() if name != "widths"}

    def strongest_windows(self, word_ids: np.ndarray) -> np.ndarray:
        """Convolve all filters over one text; return the word ids in each filter's max-activation window."""
        max_width = self.kernels.shape[1]
        padded = np.full(len(word_ids) + 2 * max_width - 1, PADDING_ID)
        padded[max_width - 1 : max_width - 1 + len(word_ids)] = word_ids
        windows = np.lib.stride_tricks.sliding_window_view(padded, max_width)
        best_per_batch = [
            self._strongest(windows[start : start + _WINDOWS_PER_BATCH])
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        ]
        return (
            best_per_batch[0]
            if len(best_per_batch) == 1
            else self._strongest(np.concatenate(best_per_batch))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given its max-activation windows."""
        log_odds = (self._pooled(windows) * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.bias
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the mean cross-entropy gradients and the word id for each row of the embedding gradient."""
        pooled = self._pooled(windows)
        errors = (self.probabilities(windows) - labels) / len(labels)
        d_pooled = errors[:, None] * self.output * (pooled > 0)
        d_kernels = np.einsum("nf,nfwd->fwd", d_pooled, self.embeddings[windows])
        d_kernels[np.arange(d_kernels.shape[1]) >= self.widths[:, None]] = 0

        word_ids, inverse = np.unique(windows, return_inverse=True)
        d_embeddings = np.zeros((len(word_ids), self.embeddings.shape[1]))
        np.add.at(
            d_embeddings,
            inverse.reshape(windows.shape),
            d_pooled[:, :, None, None] * self.kernels,
        )
        d_embeddings[word_ids == PADDING_ID] = 0
        grads = {
            "embeddings": d_embeddings,
            "kernels": d_kernels,
            "thresholds": -d_pooled.sum(axis=0),
            "output": errors @ pooled,
            "bias": errors.sum(keepdims=True),
        }
        return grads, word_ids

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return windows[
            (self.kernels.reshape(len(self.kernels), -1) @ inputs.T).argmax(axis=1)
        ]

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        responses = np.einsum("nfwd,fwd->nf", self.embeddings[windows], self.kernels)
        return np.maximum(responses - self.thresholds, 0)
