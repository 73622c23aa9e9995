"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a window.

Windows are batched in a time-major array of shape (positions, windows), so each time step processes
the whole batch in a few matrix operations. Short windows are padded with ``PADDING``.
"""

from dataclasses import dataclass

import numpy as np

# The padding token's input weights stay zero, so a zero initial state is unchanged by padding and
# the reverse direction effectively starts at the last real byte.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteGru:
    """GRU weights per direction. ``inputs`` and ``recurrent`` have an (update, reset, candidate) axis."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        def init_weights(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        inputs = init_weights(0.1, 2, 3, PADDING + 1, hidden_size)
        inputs[:, 0] += 1
        inputs[:, :, PADDING] = 0
        std = 0.5 / hidden_size**0.5
        return cls(
            inputs,
            init_weights(std, 2, 3, hidden_size, hidden_size),
            init_weights(std, 2, num_labels, hidden_size),
            init_weights(0, num_labels),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (positions, labels, windows), with 0 at padded positions."""
        logits = self._biases(windows)
        for direction, order in enumerate(_DIRECTIONS):
            state = self._fresh_state(windows)
            for tokens, step_logits in zip(windows[order], logits[order]):
                state, *_ = self._step(direction, tokens, state)
                step_logits += self.output[direction] @ state.T
        return _softmax(logits, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time.

        Every non-padding position uses its window's label as the target.
        """
        logits, caches = self._biases(windows), ([], [])
        for direction, order in enumerate(_DIRECTIONS):
            state = self._fresh_state(windows)
            for tokens, step_logits in zip(windows[order], logits[order]):
                caches[direction].append((state, *self._step(direction, tokens, state)))
                state = caches[direction][-1][1]
                step_logits += self.output[direction] @ state.T

        valid_mask = windows != PADDING
        d_logits = _softmax(logits, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        grads = {name: np.zeros_like(weights) for name, weights in vars(self).items()}
        grads["bias"] += d_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            self._unroll(
                direction, windows[order], d_logits[order], caches[direction], grads
            )
        return grads

    def _step(
        self, direction: int, tokens: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, plus the gates and intermediates needed for backpropagation."""
        input_proj = self.inputs[direction].take(tokens, axis=1)
        hidden_proj = state @ self.recurrent[direction]
        gates, (update, reset, candidate) = input_proj[:2], input_proj
        gates += hidden_proj[:2]
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= update
        next_state += candidate
        return next_state, update, reset, candidate, hidden_proj[2]

    def _unroll(
        self,
        direction: int,
        windows: np.ndarray,
        d_logits: np.ndarray,
        cache: list,
        grads: dict,
    ) -> None:
        """Backpropagate through time for one direction, accumulating into ``grads`` in place."""
        d_state = self._fresh_state(windows)
        d_inputs = np.empty((3, *windows.shape, d_state.shape[1]), d_state.dtype)
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1)
        for step in reversed(range(len(windows))):
            prev_state, next_state, update, reset, candidate, hidden_proj = cache[step]
            grads["output"][direction] += d_logits[step] @ next_state
            d_state += d_logits[step].T @ self.output[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[:, step] = d_hidden_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= reset
            grads["recurrent"][direction] += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent_t).sum(axis=0)

        unique_tokens = np.flatnonzero(np.bincount(windows.ravel())[:PADDING])
        one_hot = (unique_tokens[:, None] == windows.ravel()).astype(d_state.dtype)
        grads["inputs"][direction][:, unique_tokens] += one_hot @ d_inputs.reshape(
            3, windows.size, -1
        )

    def _fresh_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros(
            (windows.shape[1], self.recurrent.shape[-1]), self.recurrent.dtype
        )

    def _biases(self, windows: np.ndarray) -> np.ndarray:
        return np.tile(self.bias[:, None], (len(windows), 1, windows.shape[1]))


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
