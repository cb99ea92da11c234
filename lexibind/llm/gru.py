"""A bidirectional GRU that labels every byte of a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). Windows
are the rows of an integer matrix, right-padded with ``PADDING``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The input weights for padding stay zero, so the reverse direction reaches the last real byte with a zero hidden state.
PADDING = 256

DIRECTIONS = (slice(None), slice(None, None, -1))

WINDOWS_PER_BATCH = 128
LEARNING_RATE = 0.05
MAX_GRADIENT_NORM = 1.0
ADAM_BETAS = (0.9, 0.99)


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation.

    ``before`` and ``after`` are the previous and new hidden states. ``proposal`` is the candidate state, and
    ``recalled`` is its recurrent projection before the reset gate is applied.
    """

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """GRU weights. The first axis is the direction, and gates are ordered reset, update, candidate."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def untrained(
        cls, units: int, n_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with small random weights."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, units))
        inputs[:, :, PADDING] = 0
        recurrent, outputs = (
            rng.normal(0, units**-0.5, (2, *shape, units))
            for shape in ((3, units), (n_labels,))
        )
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(
        self, windows: np.ndarray, cache: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return probabilities shaped (position, label, window). ``cache`` collects each direction's activations."""
        symbols = np.ascontiguousarray(windows.T, np.intp)
        scores = np.tile(self.bias, (len(symbols), 1, len(windows)))
        for direction, order in enumerate(DIRECTIONS):
            for score, step in zip(
                scores[order], self._sweep(direction, symbols[order]), strict=True
            ):
                score += self.outputs[direction] @ step.after.T
                if cache:
                    cache[direction].append(step)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _sweep(self, direction: int, symbols: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for step_symbols in symbols:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[1]
            next_state += state
            yield _StepCache(state, *gates, hidden_proj[2], candidate, next_state)
            state = next_state

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation through time."""
        cache = ([], [])
        d_logits = self.probabilities(windows, cache)
        d_logits[:, labels, np.arange(len(windows))] -= 1
        loss_mask = windows.T != PADDING
        d_logits *= loss_mask[:, None] / loss_mask.sum()
        direction_grads = [
            self._unroll(direction, windows.T[order], cache[direction], d_logits[order])
            for direction, order in enumerate(DIRECTIONS)
        ]
        return Network(
            *map(np.stack, zip(*direction_grads, strict=True)),
            d_logits.sum(axis=(0, 2))[:, None]
        )

    def _unroll(
        self,
        direction: int,
        symbols: np.ndarray,
        steps: list[_StepCache],
        d_logits: np.ndarray,
    ) -> tuple:
        """Compute the gradients of one direction's input, recurrent and output weights."""
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        d_recurrent = np.zeros_like(recurrent)
        d_outputs = np.zeros_like(outputs)
        d_state = np.zeros_like(steps[0].after)
        d_input_proj = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
        for t, step in reversed(list(enumerate(steps))):
            d_outputs += d_logits[t] @ step.after
            d_state = d_state + d_logits[t].T @ outputs
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.proposal - step.before)
                * 2
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj[:, t] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack((d_reset, d_update, d_candidate * step.reset))
            d_recurrent += step.before.T @ d_hidden_proj
            d_state = d_state * (1 - step.update) + (
                d_hidden_proj @ recurrent.swapaxes(1, 2)
            ).sum(axis=0)
        flat_symbols = symbols.ravel()
        unit_grads = d_input_proj.reshape(3, len(flat_symbols), -1).swapaxes(1, 2)
        d_inputs = np.array(
            [
                [np.bincount(flat_symbols, unit, PADDING + 1) for unit in gate]
                for gate in unit_grads
            ]
        )
        d_inputs[:, :, PADDING] = 0
        return d_inputs.swapaxes(1, 2).astype(d_state.dtype), d_recurrent, d_outputs


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    """Train a network with Adam to predict each window's zero-based label at every position."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    beta1, beta2 = ADAM_BETAS
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(windows), min(WINDOWS_PER_BATCH, len(windows)), replace=False
        )
        grads = network.gradient(windows[batch], labels[batch])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad = grad * (MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM))
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
