"""Training and inference for a small bidirectional GRU that classifies each byte of a window.

Arrays have shape (time, window, feature). Weights are stored gate-major (update, reset, candidate)
so that each gate's values are contiguous.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding byte for short windows. It never occurs in valid UTF-8.
PAD = 0xFF

_FORWARD = slice(None)
_BACKWARD = slice(None, None, -1)


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights. The first axis of every array except the bias is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights, biasing the update gates to retain state from early bytes."""
        inputs = rng.normal(0, 0.1, (2, 3, 256, hidden_size))
        inputs[:, 0] += np.linspace(-1, 3, hidden_size)
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros(n_labels))
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Map bytes of shape (time, window) to probabilities of shape (time, label, window)."""
        return self._label(
            byte_ids, [self._steps(0, byte_ids), self._steps(1, byte_ids[_BACKWARD])]
        )

    def gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean per-byte cross-entropy against each window's label, and its gradient."""
        steps = [
            list(self._steps(0, byte_ids)),
            list(self._steps(1, byte_ids[_BACKWARD])),
        ]
        d_logits, window_indices = self._label(byte_ids, steps), np.arange(len(labels))
        loss_weights = ((byte_ids != PAD) / np.count_nonzero(byte_ids != PAD)).astype(
            d_logits.dtype
        )
        loss = -np.sum(
            loss_weights * np.log(d_logits[:, labels, window_indices] + 1e-12)
        )
        d_logits[:, labels, window_indices] -= 1
        d_logits *= loss_weights[:, None]
        direction_grads = [
            self._back_through_time(
                direction, byte_ids[order], steps[direction], d_logits[order]
            )
            for direction, order in enumerate((_FORWARD, _BACKWARD))
        ]
        return float(loss), Network(
            *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))
        )

    def _steps(self, direction: int, byte_ids: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        # sigmoid(x) = (1 + tanh(x / 2)) / 2; fold the inner factor of 1/2 into the weights.
        gate_scales = np.array([0.5, 0.5, 1], inputs.dtype)[:, None, None]
        inputs = inputs * gate_scales
        recurrent = recurrent * gate_scales
        state = np.zeros((byte_ids.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_bytes in byte_ids:
            input_proj = inputs.take(step_bytes, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[0]
            state += candidate
            yield _Step(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _label(self, byte_ids: np.ndarray, steps: list[Iterable[_Step]]) -> np.ndarray:
        scores = np.tile(self.bias[:, None], (len(byte_ids), 1, byte_ids.shape[1]))
        for direction, order in enumerate((_FORWARD, _BACKWARD)):
            for score, step in zip(scores[order], steps[direction]):
                score += self.outputs[direction] @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _back_through_time(
        self,
        direction: int,
        byte_ids: np.ndarray,
        steps: list[_Step],
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        d_recurrent = np.zeros_like(recurrent)
        d_outputs = np.zeros_like(outputs)
        d_state = np.zeros_like(steps[0].state)
        d_input_proj = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
        for t, step in reversed(list(enumerate(steps))):
            d_outputs += d_logits[t] @ step.state
            d_state += d_logits[t].T @ outputs
            d_activation = d_state * (1 - step.update)
            d_candidate = d_activation * (1 - step.candidate**2)
            d_update = d_activation * step.update * (step.before - step.candidate)
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj[:, t] = d_hidden_proj = np.array(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= step.reset
            d_recurrent += step.before.T @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ recurrent.mT).sum(axis=0)
        unique_bytes = np.unique(byte_ids)
        one_hot = (unique_bytes[:, None] == byte_ids.ravel()).astype(d_state.dtype)
        d_inputs = np.zeros_like(self.inputs[direction])
        d_inputs[:, unique_bytes] = one_hot @ d_input_proj.reshape(3, byte_ids.size, -1)
        return d_inputs, d_recurrent, d_outputs


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per batch of windows and labels, using the corresponding learning rate."""
    network = Network(*map(np.copy, network))
    first_moments = list(map(np.zeros_like, network))
    second_moments = list(map(np.zeros_like, network))
    for step, (lr, (byte_ids, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        _, gradients = network.gradients(byte_ids, labels)
        norm = max(1.0, float(np.sqrt(sum(np.sum(grad**2) for grad in gradients))))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network
