"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (time, feature, window), so each time step operates on long contiguous rows. The two directions
are stacked on an extra axis and computed together.
"""

from dataclasses import dataclass

import numpy as np

from panelcast.llm.training import Weights, init_weights, sigmoid


@dataclass
class AttentionBiGru:
    """Bidirectional GRU that pools its hidden states with attention and outputs one logit per window."""

    weights: Weights

    @classmethod
    def new(cls, rng: np.random.Generator, input_size: int, hidden_size: int):
        """Return a randomly initialised network with `hidden_size` units per direction."""
        shapes = {
            "input": (2, 3 * hidden_size, input_size),
            "state": (2, 3 * hidden_size, hidden_size),
        }
        shapes |= {
            "key": (hidden_size, 2 * hidden_size),
            "attend": (hidden_size,),
            "classify": (2 * hidden_size,),
        }
        biases = {
            "input_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "classify_bias": np.zeros(1, np.float32),
        }
        return cls(
            {name: init_weights(rng, *shape) for name, shape in shapes.items()} | biases
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each window's logit. The attention `mask` has shape (time, window) and is false for padding."""
        states = np.stack(
            [state for state, *_ in self._steps(_stack_directions(inputs))]
        )
        return self._pool(_concat_directions(states), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the loss gradients with respect to the weights and the inputs."""
        w = self.weights
        stacked_inputs = _stack_directions(inputs)
        steps = list(self._steps(stacked_inputs))
        states = np.stack([state for state, *_ in steps])
        outputs = _concat_directions(states)
        _, keys, attention, pooled = self._pool(outputs, mask)

        weighted_d_logits = attention * d_logits
        d_scores = weighted_d_logits * (w["classify"] @ (outputs - pooled))
        d_keys = d_scores[:, None] * w["attend"][:, None] * (1 - keys**2)
        d_outputs = (
            weighted_d_logits[:, None] * w["classify"][:, None] + w["key"].T @ d_keys
        )
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_input_proj, d_state_proj = self._unroll(
            steps, prev_states, np.stack([d_forward, d_backward[::-1]], axis=1)
        )
        d_stacked_inputs = w["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ stacked_inputs.mT).sum(axis=0),
            "input_bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
            "state": (d_state_proj @ prev_states.mT).sum(axis=0),
            "key": (d_keys @ outputs.mT).sum(axis=0),
            "attend": np.einsum("tkw,tw->k", keys, d_scores),
            "classify": pooled @ d_logits,
            "classify_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_stacked_inputs[:, 0] + d_stacked_inputs[::-1, 1]

    def _steps(self, stacked_inputs: np.ndarray):
        """Yield the hidden state after each time step, with the activations needed for backpropagation."""
        w = self.weights
        hidden_size = w["state"].shape[2]
        state = np.zeros(
            (2, hidden_size, stacked_inputs.shape[3]), stacked_inputs.dtype
        )
        for inputs in stacked_inputs:
            input_proj = w["input"] @ inputs + w["input_bias"]
            state_proj = w["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            state = candidate + update * (state - candidate)
            yield state, reset, update, candidate, recurrent_term

    def _unroll(
        self, steps: list, prev_states: np.ndarray, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients with respect to the input and state projections."""
        d_input_proj, d_state_proj, d_hidden = [], [], 0
        for (_, reset, update, candidate, recurrent_term), prev_state, d_output in zip(
            steps[::-1], prev_states[::-1], d_states[::-1]
        ):
            d_hidden = d_hidden + d_output
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_update = d_hidden * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_hidden = d_hidden * update + self.weights["state"].mT @ d_state_proj[-1]
        return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])

    def _pool(self, outputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        keys = np.tanh(w["key"] @ outputs)
        scores = np.where(mask, w["attend"] @ keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tfw,tw->fw", outputs, attention)
        return w["classify"] @ pooled + w["classify_bias"], keys, attention, pooled


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
