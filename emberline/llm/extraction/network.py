"""A bidirectional LSTM for sequence labelling, and its training loop."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from emberline.llm.arrays import expand_ranges


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class _PackedSequences:
    """Variable-length sequences packed in time-major order without padding, longest first.

    `rows[0]` and `rows[1]` map each packed position to its input row for the forward and backward
    directions. `steps` holds the slice of packed positions for each time step.
    """

    def __init__(self, lengths: np.ndarray):
        sort_order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[sort_order]
        lengths = lengths[sort_order]
        seq_idx, step_idx = expand_ranges(np.zeros_like(lengths), lengths)
        rows = np.stack(
            [(ends - lengths)[seq_idx] + step_idx, ends[seq_idx] - 1 - step_idx]
        )
        self.rows = rows[:, np.argsort(step_idx, kind="stable")]
        self.steps = [
            slice(*bounds)
            for bounds in pairwise([0, *np.cumsum(np.bincount(step_idx))])
        ]


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, a bidirectional LSTM, and a linear output layer with one logit per element.

    `entering`, `recurrent` and `leaving` are the input-to-hidden, hidden-to-hidden and output
    weights, with the direction as their first axis. A constant input feature provides the biases.
    """

    embedding: np.ndarray
    entering: np.ndarray
    recurrent: np.ndarray
    leaving: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Create a network with randomly initialized weights."""
        gate_shape = (2, hidden_size, 4 * hidden_size)
        shapes = [
            (input_size, hidden_size),
            gate_shape,
            gate_shape,
            (2, hidden_size, 1),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def weights(self) -> list[np.ndarray]:
        """Return the trainable weight arrays."""
        return [self.embedding, self.entering, self.recurrent, self.leaving]

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a logit per row of `features`, which concatenates sequences of the given lengths."""
        return self._forward(features, _PackedSequences(lengths))[0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        packed = _PackedSequences(lengths)
        logits, embedded, gates, cells, states = self._forward(features, packed)
        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(features.dtype)
        d_logits = d_logits[packed.rows, None]
        d_states = d_logits * self.leaving.mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        d_recurrent = np.zeros_like(self.recurrent)
        for t, curr in reversed(list(enumerate(packed.steps))):
            prev = _continuing_slice(packed.steps[t - 1], curr)
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            tanh_cell = np.tanh(cells[:, curr])
            d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (
                1 - tanh_cell**2
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_forget_gate[:] = (
                d_cell * cells[:, prev] * forget_gate * (1 - forget_gate) if t else 0
            )
            d_output_gate[:] = (
                d_states[:, curr] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if t:
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ self.recurrent.mT
                d_recurrent += states[:, prev].mT @ d_gates[:, curr]
        d_embedded = _sum_directions(
            (d_gates @ self.entering.mT) * (1 - embedded**2), packed
        )
        return [
            features.T @ d_embedded,
            embedded.mT @ d_gates,
            d_recurrent,
            states.mT @ d_logits,
        ]

    def _forward(
        self, features: np.ndarray, packed: _PackedSequences
    ) -> tuple[np.ndarray, ...]:
        embedded = np.tanh(features @ self.embedding)[packed.rows]
        gates = embedded @ self.entering
        cells = np.empty_like(embedded)
        states = np.empty_like(embedded)
        sigmoid_width = 3 * embedded.shape[2]
        for t, curr in enumerate(packed.steps):
            prev = _continuing_slice(packed.steps[t - 1], curr)
            if t:
                gates[:, curr] += states[:, prev] @ self.recurrent
            gates[:, curr, :sigmoid_width] = _sigmoid(gates[:, curr, :sigmoid_width])
            gates[:, curr, sigmoid_width:] = np.tanh(gates[:, curr, sigmoid_width:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            cells[:, curr] = input_gate * candidate + (
                forget_gate * cells[:, prev] if t else 0
            )
            states[:, curr] = output_gate * np.tanh(cells[:, curr])
        return (
            _sum_directions(states @ self.leaving, packed)[:, 0],
            embedded,
            gates,
            cells,
            states,
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[2] // 4
    return [gates[:, :, i * hidden_size : (i + 1) * hidden_size] for i in range(4)]


def _continuing_slice(prev_step: slice, curr_step: slice) -> slice:
    """Return the previous step's positions for sequences that continue into the current step."""
    return slice(prev_step.start, prev_step.start + curr_step.stop - curr_step.start)


def _sum_directions(values: np.ndarray, packed: _PackedSequences) -> np.ndarray:
    """Sum the forward and backward values, restoring the input row order."""
    total = np.zeros_like(values[0])
    for direction_values, rows in zip(values, packed.rows, strict=True):
        total[rows] += direction_values
    return total


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    seed: int,
    hidden_size: int = 32,
    updates: int = 1400,
    batch_size: int = 24,
) -> BiLstm:
    """Train a network on feature sequences and binary labels, using Adam with weight decay."""
    rng = np.random.default_rng(seed)
    network = BiLstm.random(examples[0][0].shape[1], hidden_size, rng)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights()
    ]
    for step in range(1, updates + 1):
        batch = [examples[i] for i in rng.integers(len(examples), size=batch_size)]
        features, labels = map(np.concatenate, zip(*batch, strict=True))
        lengths = np.array([len(example[1]) for example in batch])
        gradients = network.gradients(features, lengths, labels)
        learning_rate = 0.02 * (1 - step / (updates + 1))
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights(), gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            weight -= learning_rate * (
                first_moment / (1 - 0.9**step) / denom + 0.05 * weight
            )
    return network
