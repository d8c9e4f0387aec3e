"""A NumPy implementation of a bidirectional GRU for per-byte classification.

Input is a time-major symbol matrix of shape (time step, sequence), so each step is vectorized
across the batch. Gates use (1 + tanh) / 2, which equals the sigmoid function up to an input scale
factor absorbed by the weights.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Symbol for end-of-sequence padding. It saturates the update gate, so the state is unchanged.
PADDING = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class BidirectionalGRU(NamedTuple):
    """GRU weights, indexed by direction. `inputs` and `recurrent` are also indexed by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _UPDATE] += 0.5
        inputs[:, _UPDATE, PADDING] = 1e4
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def _read(
        self, direction: int, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass for one direction and return the flattened hidden states.

        If `cache` is given, append the activations needed for backpropagation to it.
        """
        embeddings = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty((*symbols.shape, embeddings.shape[-1]), embeddings.dtype)
        state = np.zeros_like(states[0])
        order = _DIRECTION_SLICES[direction]
        for step_symbols, new_state in zip(symbols[order], states[order]):
            gates = embeddings.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[_CANDIDATE]))
            state = np.subtract(state, candidate, out=new_state)
            state *= gates[_UPDATE]
            state += candidate
        return states.reshape(symbols.size, -1)

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        logits = self.outputs[0] @ states[0].T
        logits += self.outputs[1] @ states[1].T
        logits += self.bias
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, time step, sequence)."""
        states = [self._read(direction, symbols) for direction in range(2)]
        return self._softmax(states).reshape(-1, *symbols.shape)

    def _back_through_time(
        self, direction: int, symbols: np.ndarray, cache: list, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate `grad_states` to get one direction's `inputs` and `recurrent` gradients."""
        recurrent_t = self.recurrent[direction].mT.copy()
        reverse_order = _DIRECTION_SLICES[1 - direction]
        grad_recurrent = np.zeros_like(recurrent_t)
        grad_gates_by_step = []
        grad_next = 0
        for (prev_state, gates, hidden_proj), grad_state in zip(
            reversed(cache), grad_states[reverse_order]
        ):
            reset, update, candidate = gates
            grad_total = grad_state + grad_next
            grad_gates = np.empty_like(gates)
            grad_gates[_CANDIDATE] = grad_total * (1 - update) * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_total * (prev_state - candidate) * 2 * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_gates_by_step.append(grad_gates)
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_next = grad_total * update + (grad_hidden_proj @ recurrent_t).sum(
                axis=0
            )
        one_hot = np.eye(PADDING + 1, dtype=recurrent_t.dtype)[
            symbols[reverse_order].ravel()
        ]
        return one_hot.T @ np.concatenate(grad_gates_by_step, axis=1), grad_recurrent

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Return gradients of the mean per-byte cross-entropy. Bytes use their sequence's label."""
        caches = ([], [])
        states = [
            self._read(direction, symbols, caches[direction]) for direction in range(2)
        ]
        grad_logits = self._softmax(states)
        is_byte = symbols.ravel() != PADDING
        grad_logits[np.tile(labels, len(symbols)), np.arange(symbols.size)] -= 1
        grad_logits *= is_byte / is_byte.sum()
        grad_states = (grad_logits.T @ self.outputs).reshape(2, *symbols.shape, -1)
        grad_inputs, grad_recurrent = zip(
            *(
                self._back_through_time(d, symbols, caches[d], grad_states[d])
                for d in range(2)
            )
        )
        grad_outputs = grad_logits @ np.stack(states)
        grad_bias = grad_logits.sum(axis=1, keepdims=True)
        return BidirectionalGRU(
            np.stack(grad_inputs), np.stack(grad_recurrent), grad_outputs, grad_bias
        )


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train `network` in place with Adam, taking one step per (symbols, labels) batch."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for weights, grad, m, v in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weights -= lr / (1 - 0.9**step) * m / scale
