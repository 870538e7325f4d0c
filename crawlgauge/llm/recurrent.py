"""A small gated recurrent network over a fixed vocabulary, computed locally within a single task.

The cell is a GRU (Cho et al. 2014). The output is factored into a softmax over symbol classes and a
softmax within the class (Goodman 2001; Mikolov et al. 2011), so the cost per token is roughly the square
root of the vocabulary size. Documents are concatenated into a stream, each terminated by ``END``, which
resets the hidden state. The stream is split into lanes that are processed as a batch, one window at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt, prod

import numpy as np

END = 0

_TRAINING_LANES = 256
_SCORING_LANES = 512
_MIN_LANE_LENGTH = 256
# Hidden states lie in [-1, 1], where float32 rounding alone can cause differences this large.
_STATE_TOLERANCE = 1e-6
# Short streams are split into fewer lanes so that they still produce this many updates.
_MIN_UPDATES = 60


@dataclass(frozen=True)
class Architecture:
    """The hidden size and class boundaries: the first symbol of each class, then the end of the last class."""

    hidden: int
    class_bounds: tuple[int, ...]

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        vocab_size = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        return [
            (3, vocab_size, hidden),
            (3, hidden, hidden),
            (n_classes, hidden),
            (n_classes,),
            (vocab_size, hidden),
            (vocab_size,),
        ]


class Network:
    """A GRU whose parameters are named views of one flat weight vector. Gate order is reset, update, candidate."""

    def __init__(self, architecture: Architecture, weights: np.ndarray | float = 0.0):
        end_offsets = np.cumsum([prod(shape) for shape in architecture.shapes])
        self.architecture = architecture
        # A plain copy would keep an unpickled array's own dtype instance, which makes np.add.at 30 times slower.
        self.weights = np.full(end_offsets[-1], weights, np.float32)
        views = map(
            np.reshape, np.split(self.weights, end_offsets[:-1]), architecture.shapes
        )
        (
            self.embedding,
            self.recurrent,
            self.to_class,
            self.class_bias,
            self.to_symbol,
            self.symbol_bias,
        ) = views

    @staticmethod
    def initial(counts: np.ndarray, hidden: int, seed: int = 0) -> Network:
        """Initialise a network to the unigram distribution of ``counts``, which should be in descending order.

        Each class gets an equal share of the square roots of the counts, so frequent symbols are cheap to predict.
        """
        smoothed = counts + 0.5
        cumulative_mass = np.cumsum(np.sqrt(smoothed))
        class_starts = np.unique(
            np.searchsorted(
                cumulative_mass,
                np.linspace(0, cumulative_mass[-1], isqrt(len(counts) // 2) + 1)[:-1],
            )
        )
        network = Network(Architecture(hidden, (*class_starts.tolist(), len(counts))))
        rng = np.random.default_rng(seed)
        network.embedding[2] = rng.normal(0, 0.3, network.embedding[2].shape)
        network.embedding[1] = np.linspace(
            -0.5, 1.5, hidden
        )  # Vary the update gate bias from short to long memory.
        network.recurrent[:] = rng.normal(
            0, 0.2 / np.sqrt(hidden), network.recurrent.shape
        )
        network.class_bias[:] = np.log(
            np.add.reduceat(smoothed, class_starts) / smoothed.sum()
        )
        network.symbol_bias[:] = np.log(smoothed / smoothed.sum())
        return network

    def log_likelihoods(
        self, stream: np.ndarray, offsets: np.ndarray, window: int = 16
    ) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state through the whole document.

        Lanes start from a zero state at evenly spaced positions, possibly mid-document. Each lane continues
        into the next lane's range and rescores it until its state matches the one a window was last scored
        with. On convergence, every window starts from the previous window's final state. Long documents
        need few iterations as long as the influence of earlier context decays quickly.
        """
        hidden = self.architecture.hidden
        n_windows = -(-len(stream) // window)
        active_windows = np.arange(
            0,
            n_windows,
            max(-(-n_windows // _SCORING_LANES), _MIN_LANE_LENGTH // window),
        )
        initial_states = np.full((n_windows, hidden), np.inf, np.float32)
        initial_states[active_windows] = 0
        token_log_probs = np.empty(n_windows * window, np.float32)
        while len(active_windows):
            positions = active_windows * window + np.arange(-1, window)[:, None]
            symbols = stream.take(positions, mode="wrap")
            states = self._unroll(symbols[:-1], initial_states[active_windows])[0]
            token_log_probs[positions[1:].ravel()] = self._predict(
                states.reshape(-1, hidden), symbols[1:].ravel()
            )[0]
            active_windows = active_windows[active_windows < n_windows - 1] + 1
            final_states = states[-1, : len(active_windows)]
            changed = (
                np.abs(final_states - initial_states[active_windows]).max(axis=1)
                > _STATE_TOLERANCE
            )
            active_windows = active_windows[changed]
            initial_states[active_windows] = final_states[changed]
        return np.add.reduceat(
            token_log_probs[: len(stream)], offsets[:-1], dtype=np.float64
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return the gradient of one window's summed loss, truncated at ``state``, and the final hidden state."""
        hidden = self.architecture.hidden
        gradient = Network(self.architecture)
        states, prev_states, gates, candidate_projections = self._unroll(inputs, state)
        output_grads = self._predict(
            states.reshape(-1, hidden), targets.ravel(), gradient
        )[1].reshape(states.shape)

        # Derivatives of the new state with respect to each gate's input; the loop scales them by the state gradient.
        reset, update, candidate = gates
        input_grads = np.empty_like(gates)
        input_grads[2] = (1 - update) * (1 - candidate * candidate)
        input_grads[1] = (prev_states - candidate) * 2 * update * (1 - update)
        input_grads[0] = (
            input_grads[2] * candidate_projections * 2 * reset * (1 - reset)
        )
        projection_grads = input_grads.copy()
        projection_grads[2] *= reset
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        state_grad = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            state_grad += output_grads[step]
            input_grads[:, step] *= state_grad
            projection_grads[:, step] *= state_grad
            state_grad = state_grad * update[step] + (
                projection_grads[:, step] @ recurrent_transposed
            ).sum(0)
            state_grad[inputs[step] == END] = 0

        gradient.recurrent[:] = prev_states.reshape(
            -1, hidden
        ).T @ projection_grads.reshape(3, -1, hidden)
        flat_indices = (
            inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
        ).ravel()
        for embedding_grad, gate_grads in zip(gradient.embedding, input_grads):
            np.add.at(embedding_grad.ravel(), flat_indices, gate_grads.ravel())
        return gradient, states[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the new state, previous state, gates and candidate's recurrent projection per step and lane."""
        gates = self.embedding.take(inputs, axis=1)
        states, prev_states, candidate_projections = np.empty_like(gates)
        carry_mask = (inputs != END).astype(np.float32)[..., None]
        for step in range(len(inputs)):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            projections = state @ self.recurrent
            sigmoid_gates = gates[:2, step]
            candidate = gates[2, step]
            sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
                sigmoid_gates + projections[:2]
            )  # Sigmoid via tanh, avoiding exp.
            candidate_projections[step] = projections[2]
            np.tanh(candidate + sigmoid_gates[0] * projections[2], out=candidate)
            state = np.add(
                candidate, sigmoid_gates[1] * (state - candidate), out=states[step]
            )
        return states, prev_states, gates, candidate_projections

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. If ``gradient`` is given, fill it and also return the state gradients."""
        order = np.argsort(targets, kind="stable")
        states = states.take(order, axis=0)
        log_probs = np.zeros(len(order), np.float32)
        state_grads = np.zeros_like(states) if gradient else None
        for layer, rows, tokens, labels in self._softmaxes(targets[order]):
            weights, bias = (param[rows] for param in self._output_layers[layer])
            scores = weights @ states[tokens].T
            scores += bias[:, None]
            scores -= scores.max(0)
            flat_indices = labels * len(labels) + np.arange(len(labels))
            target_logits = scores.take(flat_indices)
            exp_sums = np.exp(scores, out=scores).sum(0)
            log_probs[tokens] += target_logits - np.log(exp_sums)
            if gradient:
                scores *= 1 / exp_sums
                scores.ravel()[flat_indices] -= 1
                state_grads[tokens] += scores.T @ weights
                weight_grad, bias_grad = gradient._output_layers[layer]
                weight_grad[rows], bias_grad[rows] = scores @ states[
                    tokens
                ], scores.sum(1)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            state_grads.take(inverse_order, axis=0) if gradient else None
        )

    @property
    def _output_layers(self) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        return (self.to_class, self.class_bias), (self.to_symbol, self.symbol_bias)

    def _softmaxes(
        self, sorted_targets: np.ndarray
    ) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """Yield the output layer index, weight rows, token slice and target labels for each softmax."""
        bounds = self.architecture.class_bounds
        class_offsets = np.searchsorted(sorted_targets, bounds)
        yield 0, slice(None), slice(None), np.repeat(
            np.arange(len(bounds) - 1), np.diff(class_offsets)
        )
        for (class_start, class_end), (start, stop) in zip(
            pairwise(bounds), pairwise(class_offsets)
        ):
            if start < stop and class_end - class_start > 1:
                yield 1, slice(class_start, class_end), slice(
                    start, stop
                ), sorted_targets[start:stop].astype(np.intp) - class_start


class Trainer:
    """Adam with truncated backpropagation: state is carried from window to window, gradients are not."""

    def __init__(self, network: Network, rate: float, window: int):
        self.network = network
        self._rate = rate
        self._window = window
        self._mean, self._square = np.zeros((2, len(network.weights)))
        self._updates = 0

    def learn(self, stream: np.ndarray) -> None:
        """Train for one pass over a non-empty stream. The last lane wraps around to the start of the stream."""
        n_lanes = int(
            np.clip(len(stream) // (self._window * _MIN_UPDATES), 1, _TRAINING_LANES)
        )
        lane_length = -(-len(stream) // n_lanes)
        lane_starts = np.arange(n_lanes) * lane_length
        state = np.zeros((n_lanes, self.network.architecture.hidden), np.float32)
        for window_start in range(0, lane_length, self._window):
            steps = np.arange(
                window_start - 1, min(window_start + self._window, lane_length)
            )[:, None]
            symbols = stream.take(lane_starts + steps, mode="wrap")
            gradient, state = self.network.gradient(symbols[:-1], symbols[1:], state)
            # Fewer lanes give a noisier gradient, so scale down the learning rate.
            self._update(
                gradient.weights / symbols[1:].size,
                self._rate * (n_lanes / _TRAINING_LANES) ** 0.25,
            )

    def _update(self, gradient: np.ndarray, rate: float) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = np.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.network.weights -= (
            rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-6)
        )
