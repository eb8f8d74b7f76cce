"""A NumPy implementation of a gated recurrent unit (GRU) network with a class-factored softmax.

The first symbols are grouped into classes of ``class_size``, and each remaining symbol has its own
class. The network predicts the class, then the symbol within it, so the cost per step is about
twice the square root of the number of symbols. Symbol 0 ends a text and resets the hidden state.

Texts are batched into parallel lanes and processed one window of time steps at a time. Training
uses truncated backpropagation through time (BPTT): the hidden state carries across windows, but
gradients do not.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from touchline.llm import texts

END_SYMBOL = 0

_MAX_SCORING_LANES = 512


@dataclass(frozen=True)
class GruShape:
    """Network dimensions and window sizes."""

    hidden: int = 16
    shared_classes: int = 24
    class_size: int = 32
    single_classes: int = 10
    window: int = 16
    training_lanes: int = 256

    @property
    def shortlist(self) -> int:
        """The number of symbols that share a class with others."""
        return self.shared_classes * self.class_size

    @property
    def symbols(self) -> int:
        """The total number of symbols."""
        return self.shortlist + self.single_classes


class Gru:
    """A GRU network, initialized to predict the unigram distribution given by ``frequencies``."""

    def __init__(
        self, shape: GruShape, frequencies: np.ndarray, seed: int = 0, dtype=np.float32
    ):
        self.shape = shape
        shared_ids = np.repeat(np.arange(shape.shared_classes), shape.class_size)
        singleton_ids = shape.shared_classes + np.arange(shape.single_classes)
        self._classes = np.concatenate([shared_ids, singleton_ids]).astype(
            np.min_scalar_type(singleton_ids[-1])
        )
        symbol_probs = np.maximum(frequencies / frequencies.sum(), 1e-20)
        class_probs = np.bincount(self._classes, symbol_probs)
        conditional_probs = (symbol_probs / class_probs[self._classes])[
            : shape.shortlist
        ]
        hidden = shape.hidden
        rng = np.random.default_rng(seed)
        weights = {
            "embeddings": rng.normal(0, 0.3, (shape.symbols, hidden)),
            "from_input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "from_state": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            # Spread the update gate biases so that units cover both short and long time scales.
            "gate_bias": np.pad(np.linspace(-1, 3, hidden), (0, 2 * hidden))[:, None],
            "to_class": np.zeros((singleton_ids[-1] + 1, hidden)),
            "class_bias": np.log(class_probs)[:, None],
            "to_symbol": np.zeros((shape.shared_classes, shape.class_size, hidden)),
            "symbol_bias": np.log(conditional_probs).reshape(-1, shape.class_size, 1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def flat_weights(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def set_flat_weights(self, flat: np.ndarray) -> None:
        """Load the weights from a vector in the layout returned by ``flat_weights``."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        for values, chunk in zip(self.weights.values(), np.split(flat, ends)):
            values[...] = chunk.reshape(values.shape)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text. Texts must end with ``END_SYMBOL``."""
        lengths = np.diff(offsets)
        n_lanes, n_steps, starts = _assign_texts_to_lanes(lengths)
        positions = texts.concat_ranges(starts, lengths)
        lanes = np.full((n_lanes, n_steps), END_SYMBOL, symbols.dtype)
        lanes.reshape(-1)[positions] = symbols
        log_probs = [
            self._predict(window).log_probabilities() for window in self._windows(lanes)
        ]
        per_symbol = (
            np.concatenate(log_probs).reshape(n_steps, n_lanes).T.ravel()[positions]
        )
        return np.add.reduceat(per_symbol.astype(np.float64), offsets[:-1])

    def gradients(self, symbols: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the gradients of the mean loss for each window of the concatenated texts.

        The caller may update the weights between windows.
        """
        n_lanes = min(self.shape.training_lanes, -(-len(symbols) // self.shape.window))
        lanes = np.pad(symbols, (0, -len(symbols) % n_lanes)).reshape(n_lanes, -1)
        valid_mask = (np.arange(lanes.size) < len(symbols)).reshape(lanes.shape).T
        for window_idx, window in enumerate(self._windows(lanes, record=True)):
            window_mask = valid_mask[window_idx * self.shape.window :][
                : self.shape.window
            ].ravel()
            loss_weights = (window_mask / (n_lanes * self.shape.window)).astype(
                window.states.dtype
            )
            grads, d_states = self._back_through_output(
                self._predict(window), loss_weights
            )
            grads |= self._back_through_time(window, d_states)
            yield [grads[name] for name in self.weights]

    def _windows(self, lanes: np.ndarray, record: bool = False) -> Iterator[_Window]:
        targets = np.ascontiguousarray(lanes.T)
        inputs = np.vstack([np.full_like(targets[:1], END_SYMBOL), targets[:-1]])
        state = np.zeros(
            (len(lanes), self.shape.hidden), self.weights["embeddings"].dtype
        )
        for start in range(0, len(targets), self.shape.window):
            steps = slice(start, start + self.shape.window)
            window = self._advance(state, inputs[steps], targets[steps], record)
            state = window.states[-1]
            yield window

    def _per_gate(self, name: str) -> np.ndarray:
        """Split a weight into its update gate, reset gate and candidate state blocks."""
        return self.weights[name].reshape(3, self.shape.hidden, -1)

    def _advance(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, record: bool
    ) -> _Window:
        # Project once per symbol, since a window has far more inputs than there are symbols.
        input_proj = self.weights["embeddings"] @ self._per_gate("from_input").mT
        input_proj += self._per_gate("gate_bias").mT
        recurrent_weights = self._per_gate("from_state").mT.copy()
        # Halve both gates' inputs, since sigmoid(x) is computed as 0.5 * tanh(x / 2) + 0.5.
        input_proj[:2] *= 0.5
        recurrent_weights[:2] *= 0.5
        # Scoring needs no gate history, so it reuses a single buffer that stays in the CPU cache.
        n_buffers = len(inputs) if record else 1
        gates = np.empty((n_buffers, 5, *state.shape), state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_proj = np.empty((3, *state.shape), state.dtype)
        for step, symbols in enumerate(inputs):
            buffer = gates[step % n_buffers]
            sigmoid_gates, (update, reset, candidate, gated_proj, prev_state) = (
                buffer[:2],
                buffer,
            )
            prev_state[:] = state
            prev_state[symbols == END_SYMBOL] = 0
            input_proj.take(symbols, axis=1, out=buffer[:3], mode="clip")
            np.matmul(prev_state, recurrent_weights, out=state_proj)
            sigmoid_gates += state_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += np.multiply(reset, state_proj[2], out=gated_proj)
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= update
            state += candidate
        return _Window(inputs, targets.ravel(), gates, states)

    def _predict(self, window: _Window) -> _Prediction:
        shape, weights = self.shape, self.weights
        # Append a column of ones to fold the biases into the matrix multiplications.
        states = np.ones((*window.inputs.shape, shape.hidden + 1), window.states.dtype)
        states[:, :, :-1] = window.states
        states = states.reshape(-1, shape.hidden + 1)
        classes = self._classes.take(window.targets)
        class_weights = np.hstack([weights["to_class"], weights["class_bias"]])
        class_softmax = _Softmax(class_weights @ states.T, classes)

        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes[order], np.arange(shape.shared_classes + 1)
        ).tolist()
        shared_idx = order[: bounds[-1]]
        groups = [slice(*group) for group in pairwise(bounds)]
        grouped_states = states.take(shared_idx, axis=0)
        logits = np.empty((shape.class_size, len(shared_idx)), states.dtype)
        for group, weight in zip(
            groups, np.dstack([weights["to_symbol"], weights["symbol_bias"]])
        ):
            np.matmul(weight, grouped_states[group].T, out=logits[:, group])
        symbol_softmax = _Softmax(logits, window.targets[shared_idx] % shape.class_size)
        return _Prediction(
            states, class_softmax, shared_idx, groups, grouped_states, symbol_softmax
        )

    def _back_through_output(
        self, prediction: _Prediction, loss_weights: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        d_class_logits = prediction.by_class.errors(loss_weights)
        d_symbol_logits = prediction.by_symbol.errors(loss_weights[prediction.shared])
        d_group_logits = [d_symbol_logits[:, group] for group in prediction.groups]
        d_states = d_class_logits.T @ self.weights["to_class"]
        d_states[prediction.shared] += np.concatenate(
            [
                grad.T @ weight
                for grad, weight in zip(d_group_logits, self.weights["to_symbol"])
            ]
        )
        d_class_weights = d_class_logits @ prediction.states
        d_symbol_weights = np.array(
            [
                grad @ prediction.grouped[group]
                for grad, group in zip(d_group_logits, prediction.groups)
            ]
        )
        grads = {
            "to_class": d_class_weights[:, :-1],
            "class_bias": d_class_weights[:, -1:],
            "to_symbol": d_symbol_weights[:, :, :-1],
            "symbol_bias": d_symbol_weights[:, :, -1:],
        }
        return grads, d_states

    def _back_through_time(self, window: _Window, d_states: np.ndarray) -> dict:
        hidden = self.shape.hidden
        recurrent_weights = self._per_gate("from_state")
        d_states = d_states.reshape(window.states.shape)
        d_gates = np.empty((*window.inputs.shape, 3, hidden), recurrent_weights.dtype)
        d_recurrent_weights = np.zeros_like(recurrent_weights)
        d_state = np.zeros_like(window.states[0])
        d_update, d_reset, d_candidate = d_step_gates = np.empty_like(
            window.gates[0, :3]
        )
        for step in reversed(range(len(window.inputs))):
            update, reset, candidate, gated_proj, prev_state = window.gates[step]
            d_state += d_states[step]
            d_prev_direct = d_state * update
            d_state -= d_prev_direct
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, window.states[step] - candidate, out=d_update)
            np.multiply(d_candidate * (1 - reset), gated_proj, out=d_reset)
            d_gates[step] = d_step_gates.transpose(1, 0, 2)
            d_candidate *= reset
            d_recurrent_weights += d_step_gates.mT @ prev_state
            d_state = sum(d_step_gates @ recurrent_weights, d_prev_direct)
            d_state[window.inputs[step] == END_SYMBOL] = 0

        order = np.argsort(window.inputs, axis=None, kind="stable")
        group_starts = np.flatnonzero(np.diff(window.inputs.take(order), prepend=-1))
        symbols = window.inputs.take(order[group_starts])
        d_input_proj = np.add.reduceat(
            d_gates.reshape(-1, 3 * hidden).take(order, axis=0), group_starts
        )
        d_input_proj = d_input_proj.reshape(-1, 3, hidden).transpose(1, 0, 2)
        d_embeddings = np.zeros_like(self.weights["embeddings"])
        d_embeddings[symbols] = sum(d_input_proj @ self._per_gate("from_input"))
        return {
            "embeddings": d_embeddings,
            "from_input": (
                d_input_proj.mT @ self.weights["embeddings"][symbols]
            ).reshape(-1, hidden),
            "from_state": d_recurrent_weights.reshape(-1, hidden),
            "gate_bias": d_input_proj.sum(axis=1).reshape(-1, 1),
        }


@dataclass(frozen=True)
class _Window:
    """Forward-pass activations for one window, indexed by step, lane and hidden unit.

    ``gates`` also stores the reset-gated state projection and the previous hidden state.
    """

    inputs: np.ndarray
    targets: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class _Softmax:
    """A column-wise softmax that overwrites ``logits``. ``targets`` gives each column's target row.

    Hidden states lie between -1 and 1 and biases start at or below 0, so overflow is not a concern.
    """

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        self._picked = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each column's target."""
        return self._picked - np.log(self._totals)

    def errors(self, loss_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the weighted loss with respect to the logits.

        This modifies the internal buffer in place, so call it only once.
        """
        self._odds *= loss_weights / self._totals
        self._odds.reshape(-1)[self._chosen] -= loss_weights
        return self._odds


@dataclass(frozen=True)
class _Prediction:
    """The class and within-class softmax outputs for one window.

    ``shared`` indexes the steps whose target is in a shared class, sorted by class.
    """

    states: np.ndarray
    by_class: _Softmax
    shared: np.ndarray
    groups: list[slice]
    grouped: np.ndarray
    by_symbol: _Softmax

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each step's target symbol."""
        log_probs = self.by_class.log_probabilities()
        log_probs[self.shared] += self.by_symbol.log_probabilities()
        return log_probs


def _assign_texts_to_lanes(lengths: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Greedily assign texts, longest first, to the least loaded lane.

    Returns the lane count, the step count and each text's start offset in the flattened lanes.
    """
    n_lanes = int(min(lengths.sum() // lengths.max(), _MAX_SCORING_LANES))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    assignments = np.empty((len(lengths), 2), np.int64)
    for text_idx in np.argsort(-lengths).tolist():
        assignments[text_idx] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[text_idx]), lane))
    n_steps = max(lane_heap)[0]
    return n_lanes, n_steps, assignments[:, 1] * n_steps + assignments[:, 0]
