"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Arrays have shape (step, direction, gate, sequence, unit), omitting axes that do not apply. The forward and backward
directions are computed in the same loop. The gate order is update, reset, candidate.
"""

from typing import NamedTuple

import numpy as np

from depotbooks.llm.arrays import sigmoid


class Weights(NamedTuple):
    """Model parameters. ``heads`` projects each position's two hidden states to an attention score and a value."""

    incoming: np.ndarray
    recurrent: np.ndarray
    heads: np.ndarray
    bias: np.ndarray


class AttentionGRU:
    def __init__(self, input_size: int, units: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        incoming = init_weights(2, 3, input_size, units)
        recurrent = init_weights(2, 3, units, units) / 2
        self.weights = Weights(
            incoming, recurrent, init_weights(2, units, 2), np.zeros(1, np.float32)
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence. ``mask`` is false at padding positions, which are excluded from attention."""
        attention, values = self._attend(self._states(inputs), mask)
        return (attention * values).sum(axis=0) + self.weights.bias

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, noise: float
    ) -> tuple[Weights, np.ndarray]:
        """Compute weight and input gradients of the mean logistic loss using backpropagation through time.

        ``noise`` is the probability that a sequence is labeled 1 regardless of its content. Modeling this label
        noise means the network does not have to memorize positive examples that contain no signal.
        """
        cache = []
        states = self._states(inputs, cache)
        attention, values = self._attend(states, mask)
        pooled = (attention * values).sum(axis=0)
        probs = sigmoid(pooled + self.weights.bias)
        d_logits = (
            probs
            * (1 - labels.astype(probs.dtype) / (noise + (1 - noise) * probs))
            / len(labels)
        )
        d_heads = np.stack(
            [attention * d_logits * (values - pooled), attention * d_logits], axis=-1
        )[:, None]
        d_states = d_heads @ self.weights.heads.mT

        d_incoming = np.zeros_like(self.weights.incoming)
        d_recurrent = np.zeros_like(self.weights.recurrent)
        d_inputs = np.zeros_like(inputs)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(inputs))):
            step_input, prev_state, update, reset, candidate, hidden_proj = cache[step]
            d_state = d_state + d_states[[step, ~step], [0, 1]]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

            d_incoming += step_input[:, None].mT @ d_input_proj
            d_recurrent += prev_state[:, None].mT @ d_hidden_proj
            d_step_input = (d_input_proj @ self.weights.incoming.mT).sum(axis=1)
            d_inputs[step] += d_step_input[0]
            d_inputs[~step] += d_step_input[1]
            d_state = d_state * update + (
                d_hidden_proj @ self.weights.recurrent.mT
            ).sum(axis=1)
        d_weights = Weights(
            d_incoming,
            d_recurrent,
            (states.mT @ d_heads).sum(axis=0),
            d_logits.sum(keepdims=True),
        )
        return d_weights, d_inputs

    def _states(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        seq_len, batch_size, _ = inputs.shape
        states = np.empty(
            (seq_len, 2, batch_size, self.weights.recurrent.shape[-1]), inputs.dtype
        )
        state = np.zeros_like(states[0])
        for step in range(seq_len):
            step_input = inputs[[step, ~step]]
            input_proj = step_input[:, None] @ self.weights.incoming
            hidden_proj = state[:, None] @ self.weights.recurrent
            update, reset = sigmoid(input_proj[:, :2] + hidden_proj[:, :2]).swapaxes(
                0, 1
            )
            candidate = np.tanh(input_proj[:, 2] + reset * hidden_proj[:, 2])
            if cache is not None:
                cache.append(
                    (step_input, state, update, reset, candidate, hidden_proj[:, 2])
                )
            state = candidate + update * (state - candidate)
            states[step, 0], states[~step, 1] = state
        return states

    def _attend(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return attention weights and values. The output layer is linear, so it can be applied before pooling."""
        scores, values = np.moveaxis((states @ self.weights.heads).sum(axis=1), -1, 0)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), values


class Adam:
    """Adam optimizer (Kingma and Ba) with decoupled weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-4) + self._decay * weight
            )
