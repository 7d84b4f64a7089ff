"""A bidirectional GRU with attention pooling, including backpropagation.

Operations are vectorized over both directions and a batch of windows. Array axes, where present, are
ordered as time step, gate (update, reset, candidate), direction, window and hidden unit.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Input index for positions past the end of a short window.
PADDING = -1


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without risk of overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GruNetwork(NamedTuple):
    """GRU weights. ``heads`` projects each hidden state to an attention score and a per-token logit."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialize random weights, with the update gate biased towards the input and identical attention and logit heads."""
        gate_bias = np.zeros((3, 2, 1, hidden_size))
        gate_bias[0] = 1
        weights = (
            rng.normal(0, input_size**-0.5, (3, 2, input_size, hidden_size)),
            rng.normal(0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
            gate_bias,
            rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)).repeat(2, axis=2),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return one logit per window. ``windows[position, window]`` is a row index into ``embeddings``, or ``PADDING``."""
        attention, token_logits = self._forward(embeddings, windows, lambda *_: None)
        return (attention * token_logits).sum(axis=0) + self.bias

    def gradients(
        self, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the weights and each position's input."""
        activations = []
        attention, token_logits = self._forward(
            embeddings, windows, lambda *values: activations.append(values)
        )
        prev_states, update, reset, recurrent_candidate, candidate, states = map(
            np.stack, zip(*activations)
        )
        pooled = (attention * token_logits).sum(axis=0)
        d_logits = sigmoid(pooled + self.bias) - labels
        d_token_logits = attention * d_logits
        d_head_outputs = _stack_directions(
            np.stack(
                [d_token_logits * (token_logits - pooled), d_token_logits], axis=-1
            )
        )

        candidate_deriv = update * (1 - candidate**2)
        update_deriv = (candidate - prev_states) * update * (1 - update)
        reset_deriv = candidate_deriv * recurrent_candidate * reset * (1 - reset)
        input_derivs = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
        recurrent_derivs = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
        )
        d_states = d_head_outputs @ self.heads.mT
        for step in range(len(windows) - 1, 0, -1):
            d_prev_via_gates = (
                d_states[step] * recurrent_derivs[step]
            ) @ self.recurrent.mT
            d_states[step - 1] += d_states[step] * (
                1 - update[step]
            ) + d_prev_via_gates.sum(axis=0)

        d_gates = d_states[:, None] * input_derivs
        d_weights = GruNetwork(
            inputs=(_stack_directions(embeddings[windows])[:, None].mT @ d_gates).sum(
                axis=0
            ),
            recurrent=(
                prev_states[:, None].mT @ (d_states[:, None] * recurrent_derivs)
            ).sum(axis=0),
            gate_bias=d_gates.sum(axis=0).sum(axis=2, keepdims=True),
            heads=(states.mT @ d_head_outputs).sum(axis=0),
            bias=d_logits.sum(keepdims=True),
        )
        return d_weights, _sum_directions((d_gates @ self.inputs.mT).sum(axis=1))

    def _forward(
        self, embeddings: np.ndarray, windows: np.ndarray, on_step: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the attention weight and logit at each position."""
        num_rows = len(embeddings) + 1
        hidden_size = self.recurrent.shape[-1]
        projected = np.zeros((3, 2, num_rows, hidden_size), embeddings.dtype)
        projected[:, :, 1:] = embeddings @ self.inputs + self.gate_bias
        # Padding forces the update gate to zero, leaving the hidden state unchanged.
        projected[0, :, 0] = -np.inf
        projected = projected.reshape(3, 2 * num_rows, hidden_size)
        state = np.zeros((2, windows.shape[1], hidden_size), embeddings.dtype)
        head_outputs = []
        for step_indices in _stack_directions(windows - PADDING) + [[0], [num_rows]]:
            input_proj = projected.take(step_indices, axis=1)
            recurrent_proj = state @ self.recurrent
            update, reset = sigmoid(input_proj[:2] + recurrent_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * recurrent_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            on_step(prev_state, update, reset, recurrent_proj[2], candidate, state)
            head_outputs.append(state @ self.heads)
        scores, token_logits = np.moveaxis(
            _sum_directions(np.stack(head_outputs)), -1, 0
        )
        scores = np.where(windows == PADDING, -1e9, scores)
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), token_logits


def _stack_directions(by_position: np.ndarray) -> np.ndarray:
    return np.stack([by_position, by_position[::-1]], axis=1)


def _sum_directions(by_step: np.ndarray) -> np.ndarray:
    return by_step[:, 0] + by_step[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a network's weights in place."""

    def __init__(self, network: GruNetwork):
        self._state = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in network
        ]
        self._steps = 0

    def step(self, gradients: GruNetwork, learning_rate: float) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
