"""Training and inference for a bidirectional GRU (Cho et al., 2014) that labels every byte.

Sequences are batched, and both directions are computed in the same array operations. The axis order is time (where
present), gate (reset, update, candidate), direction, batch and hidden unit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import softmax

# Pads shorter sequences in a batch. It saturates the update gate, so the hidden state passes through unchanged.
PADDING = 256
_NUM_SYMBOLS = PADDING + 1
_UPDATE_GATE = 1
_GATE_SATURATION = 1e4


@dataclass(frozen=True)
class ByteTagger:
    """Byte-level GRU tagger with input embeddings and recurrent weights per gate and direction, and an output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_hidden: int,
        n_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteTagger:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        inputs = normal(0.3, 3, 2 * _NUM_SYMBOLS, n_hidden)
        inputs[_UPDATE_GATE, PADDING::_NUM_SYMBOLS] = _GATE_SATURATION
        scale = 0.5 / np.sqrt(n_hidden)
        return cls(
            inputs,
            normal(scale, 3, 2, n_hidden, n_hidden),
            normal(scale, 2, n_classes, n_hidden),
            normal(0, n_classes, 1),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.output, self.bias

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, class, batch) for ``symbols`` of shape (time, batch)."""
        return self._forward(_bidirectional_indices(symbols), None)

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple[np.ndarray, ...]]:
        """Return the mean cross-entropy loss and its gradient with respect to each of ``weights``.

        Every non-padding position is scored against its sequence's label.
        """
        indices = _bidirectional_indices(symbols)
        cache = []
        probs = self._forward(indices, cache)
        batch_idx = np.arange(len(labels))
        mask = symbols != PADDING
        loss = -np.log(probs[:, labels, batch_idx][mask] + 1e-30).mean()
        probs[:, labels, batch_idx] -= 1
        probs *= (mask / mask.sum())[:, None]
        grad_logits = np.stack((probs, probs[::-1]), axis=1)

        grad_recurrent = np.zeros_like(self.recurrent)
        grad_output = np.zeros_like(self.output)
        grad_input_proj = np.empty(
            (3, *indices.shape, self.inputs.shape[-1]), self.inputs.dtype
        )
        grad_state = 0
        for t, (prev_state, (reset, update), hidden_proj, candidate, state) in reversed(
            list(enumerate(cache))
        ):
            grad_output += grad_logits[t] @ state
            grad_state = grad_state + grad_logits[t].mT @ self.output
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_input_proj[0, t] = (
                grad_candidate * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_input_proj[1, t] = (
                grad_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            grad_input_proj[2, t] = grad_candidate
            grad_hidden_proj = grad_input_proj[:, t].copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.mT @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(0)

        flat_idx = np.arange(self.inputs.size).reshape(self.inputs.shape)[:, indices]
        grad_inputs = np.bincount(
            flat_idx.ravel(), grad_input_proj.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        return float(loss), (
            grad_inputs,
            grad_recurrent,
            grad_output,
            probs.sum((0, 2))[:, None],
        )

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Train by backpropagation through time with Adam, gradient clipping and linear learning rate decay."""
        first_moments = [np.zeros(weight.shape) for weight in self.weights]
        second_moments = [np.zeros(weight.shape) for weight in self.weights]
        for step in range(1, steps + 1):
            _, gradients = self.gradients(*next_batch())
            clip_scale = 1 / max(
                1.0, np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (clip_scale * gradient - m)
                v += 0.01 * ((clip_scale * gradient) ** 2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _forward(self, indices: np.ndarray, cache: list | None) -> np.ndarray:
        steps, _, batch_size = indices.shape
        state = np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)
        logits = np.empty((steps, 2, len(self.bias), batch_size), state.dtype)
        for t in range(steps):
            input_proj = self.inputs.take(indices[t], axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster and cannot overflow.
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[1]
            state += candidate
            np.matmul(self.output, state.mT, out=logits[t])
            if cache is not None:
                cache.append((prev_state, gates, hidden_proj[2], candidate, state))
        return softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into the input embeddings, with shape (time, direction, batch)."""
    return np.stack((symbols, symbols[::-1] + _NUM_SYMBOLS), axis=1).astype(np.intp)
