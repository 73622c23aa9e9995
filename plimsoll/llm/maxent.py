"""Maximum-entropy next-token model with feature hashing and a class-based hierarchical softmax.

An outcome is factored into a class, a member of that class (Goodman, "Classes for Fast Maximum Entropy
Training", 2001), and so on down a class tree. Each (context feature, class) pair is hashed to one row of
weights for the class members (Mikolov et al., "Strategies for Training Large Scale Neural Network Language
Models", 2011). Each token therefore accesses one row per feature and tree level, regardless of table size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from plimsoll.llm.class_tree import ClassTree
from plimsoll.llm.ragged import concat_ranges
from plimsoll.llm.words import chain_hashes

# Lookback distances for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_BATCH = 4096

# Small enough that the rows are still in the CPU cache when they are written back.
_ROWS_PER_UPDATE = 1024

# Maximum absolute contribution of the context to a logit.
_CLIP_LIMIT = 30

# A row's step size decays with the square root of its update count, offset by this pseudocount.
_PRIOR_COUNT = 64


@dataclass(frozen=True)
class Tokens:
    """Flattened token arrays: each token's 1-based word id, outcome and position within its text."""

    words: np.ndarray
    outcomes: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, outcomes: np.ndarray, lengths: np.ndarray) -> "Tokens":
        """Build the tokens for texts of the given lengths, deriving word ids from the outcomes."""
        return cls(
            (outcomes + 1).astype(np.uint64),
            outcomes,
            concat_ranges(np.zeros_like(lengths), lengths),
        )


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model. ``weights`` has a power-of-two row count, and ``uses`` counts updates per row.

    ``tree`` holds each member's unigram probability within its class. These act as fixed biases, so
    with zero weights the model reduces to the unigram model.
    """

    tree: ClassTree
    weights: np.ndarray
    uses: np.ndarray
    features: Sequence[Sequence[int]] = FEATURES

    @classmethod
    def untrained(
        cls, tree: ClassTree, table_bits: int, features: Sequence[Sequence[int]]
    ) -> "MaxEnt":
        n_rows = 1 << table_bits
        return cls(
            tree,
            np.zeros((n_rows, tree.width), np.float32),
            np.zeros(n_rows, np.float32),
            features,
        )

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the natural log probability of each token's outcome, given the preceding tokens."""
        log_probs = np.zeros(len(tokens.words))
        for batch, rows, bias_rows, targets in self._decisions(tokens):
            odds = self._odds(rows, bias_rows)
            probs = np.maximum(
                odds.take(targets) / _row_sums(odds), np.finfo(odds.dtype).tiny
            )
            log_probs[batch] += np.log(probs, dtype=np.float64)
        return log_probs

    def learn(self, tokens: Tokens, learning_rate: float) -> None:
        """Update the weights in place with sparse mini-batch gradient descent on the log loss."""
        for _, rows, bias_rows, targets in self._decisions(tokens):
            errors = self._odds(rows, bias_rows)
            errors /= _row_sums(errors)[:, None]
            errors.ravel()[targets] -= 1
            active_rows, counts, gradients = _sum_by_row(rows, errors)
            n_updates = self.uses[active_rows] = self.uses.take(active_rows) + counts
            # Cap the step size to avoid overshooting when a whole batch hits one row (e.g. a repeated word).
            steps = np.minimum(
                learning_rate / np.sqrt(_PRIOR_COUNT + n_updates),
                1 / counts,
                dtype=np.float32,
            )
            for start in range(0, len(active_rows), _ROWS_PER_UPDATE):
                chunk = slice(start, start + _ROWS_PER_UPDATE)
                deltas = np.repeat(-steps[chunk], self.tree.width).reshape(
                    -1, self.tree.width
                )
                deltas *= gradients[chunk]
                _add_to_rows(self.weights, active_rows[chunk], deltas)

    def _decisions(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
        """For each batch and tree level, yield the indices of tokens that have not reached a leaf, their
        weight rows, their bias rows, and their target indices in a flattened (tokens, members) matrix.
        """
        shift = np.uint64(65 - len(self.weights).bit_length())
        codes, unique_outcomes = pd.factorize(tokens.outcomes, sort=True)
        levels = [
            np.ascontiguousarray(level.T) for level in self.tree.levels(unique_outcomes)
        ]
        offsets = np.arange(_TOKENS_PER_BATCH) * self.tree.width
        for start in range(0, len(codes), _TOKENS_PER_BATCH):
            batch = np.arange(start, min(start + _TOKENS_PER_BATCH, len(codes)))
            contexts = self._contexts(tokens, batch)
            for classes, bias_rows, members in levels:
                ids = codes.take(batch)
                if not len(active := np.flatnonzero(classes.take(ids) >= 0)):
                    break
                if len(active) < len(batch):
                    batch, ids, contexts = (
                        array.take(active, axis=-1) for array in (batch, ids, contexts)
                    )
                rows = chain_hashes(contexts, classes.take(ids).view(np.uint64))
                rows >>= shift
                yield batch, rows.view(np.int64), bias_rows.take(ids), offsets[
                    : len(ids)
                ] + members.take(ids)

    def _contexts(self, tokens: Tokens, indices: np.ndarray) -> np.ndarray:
        """Return a context hash per feature and token, padding the start of each text with word id 0."""
        positions = tokens.positions[indices]
        previous_words = {
            distance: tokens.words.take(indices - distance, mode="clip")
            * (positions >= distance)
            for distance in set().union(*self.features)
        }
        contexts = np.empty((len(self.features), len(indices)), np.uint64)
        for i, distances in enumerate(self.features):
            contexts[i] = i + 1
            for distance in distances:
                contexts[i] = chain_hashes(contexts[i], previous_words[distance])
        return contexts

    def _odds(self, rows: np.ndarray, bias_rows: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        logits.clip(-_CLIP_LIMIT, _CLIP_LIMIT, out=logits)
        logits += self.tree.biases.take(bias_rows, axis=0)
        return np.exp(logits, out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sum_by_row(
    rows: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique row indices in a (features, tokens) array, their counts and summed token errors."""
    bits = (len(errors) - 1).bit_length()
    dtype = np.int32 if rows.max() < 1 << (31 - bits) else np.int64
    sort_keys = (
        rows.astype(dtype) << bits | np.arange(len(errors), dtype=dtype)
    ).ravel()
    sort_keys.sort()
    rows = sort_keys >> bits
    token_idx = (sort_keys & (1 << bits) - 1).astype(np.intp)
    boundaries = np.concatenate([[True], rows[1:] != rows[:-1], [True]]).nonzero()[0]
    starts = boundaries[:-1]
    counts = boundaries[1:] - boundaries[:-1]
    totals = errors.take(token_idx.take(starts), axis=0)

    if len(pairs := np.flatnonzero(counts == 2)):
        _add_to_rows(
            totals, pairs, errors.take(token_idx.take(starts.take(pairs) + 1), axis=0)
        )
    # Bucket rows with similar counts, then pad their remaining occurrences into one array for a vectorized sum.
    padded = np.vstack([errors, np.zeros_like(errors[:1])])
    pending = np.flatnonzero(counts > 2)
    max_count = 6
    while len(pending):
        in_bucket = counts[pending] <= max_count
        if len(bucket := pending[in_bucket]):
            offsets = np.arange(1, counts[bucket].max())[:, None]
            idx = np.where(
                offsets < counts[bucket],
                token_idx.take(starts[bucket] + offsets, mode="clip"),
                len(errors),
            )
            _add_to_rows(totals, bucket, padded.take(idx, axis=0).sum(axis=0))
        pending = pending[~in_bucket]
        max_count = 3 * max_count
    return rows.take(starts).astype(np.intp), counts, totals


def _add_to_rows(matrix: np.ndarray, rows: np.ndarray, deltas: np.ndarray) -> None:
    """Add to distinct rows in place, overwriting ``deltas``. A void view copies each row as one element."""
    deltas += matrix.take(rows, axis=0)
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(rows, deltas.view(row_dtype))
