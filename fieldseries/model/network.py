"""A stack of layers with one linear output per day and its weights stored in a flat vector."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fieldseries.model.layers import LAYER_TYPES, Dense
from fieldseries.schemas import FEATURES

# Predicting in chunks of days keeps the layers' intermediate arrays in the CPU cache.
_DAYS_PER_CHUNK = 60


class TensorSpec(NamedTuple):
    """The shape and offset of one weight matrix in the flat weight vector."""

    layer: str
    name: str
    rows: int
    columns: int
    offset: int

    def of(self, weights: np.ndarray) -> np.ndarray:
        """Return a writable view of this matrix, preserving any leading batch axes of ``weights``."""
        values = weights[..., self.offset : self.offset + self.rows * self.columns]
        return values.reshape(*weights.shape[:-1], self.rows, self.columns)


@dataclass(frozen=True)
class Network:
    """The architecture: by default two LSTM layers of 8 units, named ``lstm1`` and ``lstm2``, then ``dense``."""

    layer_type: str = "lstm"
    depth: int = 2
    units: int = 8
    inputs: int = len(FEATURES)

    def __post_init__(self) -> None:
        if self.layer_type not in LAYER_TYPES:
            raise ValueError(
                f"unknown layer type {self.layer_type!r}; choose from {sorted(LAYER_TYPES)}"
            )
        if min(self.depth, self.units, self.inputs) < 1:
            raise ValueError("a network needs at least one layer, unit and input")

    def _layers(self) -> Iterator[tuple]:
        """Yield ``(name, layer, input_size)`` for each layer."""
        for index in range(self.depth):
            layer = LAYER_TYPES[self.layer_type](self.units)
            yield f"{self.layer_type}{index + 1}", layer, (
                self.units if index else self.inputs
            )
        yield "dense", Dense(1), self.units

    @cached_property
    def tensors(self) -> tuple[TensorSpec, ...]:
        """The specs of all weight matrices, starting with the first layer's kernel."""
        tensors, offset = [], 0
        for layer_name, layer, input_size in self._layers():
            for name, (rows, columns) in layer.shapes(input_size).items():
                tensors.append(TensorSpec(layer_name, name, rows, columns, offset))
                offset += rows * columns
        return tuple(tensors)

    @cached_property
    def recurrent(self) -> np.ndarray:
        """A boolean mask of the recurrent weights. Only these are regularised."""
        return np.concatenate(
            [np.full(t.rows * t.columns, t.name == "recurrent") for t in self.tensors]
        )

    @property
    def size(self) -> int:
        return len(self.recurrent)

    @property
    def state_size(self) -> int:
        return sum(
            layer.state_size(input_size) for _, layer, input_size in self._layers()
        )

    def initial_weights(self, seed: int, output_bias: float = 0.0) -> np.ndarray:
        """Initialise Glorot kernels, orthogonal recurrent weights, unit forget-gate biases and the output bias."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(self.size)
        for tensor in self.tensors:
            values = tensor.of(weights)
            if tensor.name == "kernel":
                # Moisture varies by about 0.1, so scale the output kernel down to match.
                limit = np.sqrt(6 / (tensor.rows + tensor.columns)) * (
                    0.1 if tensor.layer == "dense" else 1
                )
                values[:] = rng.uniform(-limit, limit, values.shape)
            elif tensor.name == "recurrent":
                values[:] = np.linalg.qr(rng.normal(size=values.T.shape)).Q.T
            elif tensor.layer == "dense":
                values[:] = output_bias
            elif self.layer_type == "lstm":
                values[:, self.units : 2 * self.units] = 1
        return weights

    def run(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        state: np.ndarray | None = None,
        dropout: float = 0.0,
        random: np.random.Generator | None = None,
    ):
        """Predict ``[day, site]`` from ``x`` shaped ``[day, feature, site]``, starting from ``state`` or zeros.

        Also returns the final state, and a backward function that maps the gradient of the predictions to that of
        the weights.
        """
        if state is None:
            state = np.zeros((self.state_size, x.shape[2]))
        dropout_masks = self.kept(len(x), x.shape[2], dropout, random)
        predictions, state, backward = self.run_stretch(
            weights, x, state, dropout_masks
        )
        return (
            predictions,
            state,
            lambda d_predictions: backward(d_predictions, np.zeros_like(state))[0],
        )

    def kept(
        self,
        n_days: int,
        n_sites: int,
        dropout: float,
        random: np.random.Generator | None,
    ) -> Sequence:
        """Return the inverted-dropout mask for each hidden layer's output."""
        if not dropout:
            return [1.0] * self.depth
        return (random.random((self.depth, n_days, self.units, n_sites)) >= dropout) * (
            1 / (1 - dropout)
        )

    def run_stretch(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        state: np.ndarray,
        dropout_masks: Sequence,
    ):
        """Like :meth:`run`, but for a chunk of longer sequences, with shared ``weights`` or one row per site.

        The backward function maps the prediction and final-state gradients to the weight and initial-state gradients.
        """
        tape, final_states = [], []
        for (name, layer, input_size), mask in zip(
            self._layers(), [*dropout_masks, 1.0]
        ):
            layer_state, state = np.split(state, [layer.state_size(input_size)])
            tensors = [tensor for tensor in self.tensors if tensor.layer == name]
            x, layer_state, backward = layer.forward(
                {t.name: t.of(weights) for t in tensors}, x, layer_state
            )
            x = x * mask
            tape.append((tensors, backward, mask, len(layer_state)))
            final_states.append(layer_state)

        def backpropagate(
            d_predictions: np.ndarray, d_state: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            gradient = np.zeros(weights.shape)
            dy = d_predictions[:, None]
            d_initial_states = []
            for tensors, backward, mask, state_size in reversed(tape):
                d_state, d_layer_state = np.split(d_state, [len(d_state) - state_size])
                dy, layer_gradients, d_layer_state = backward(dy * mask, d_layer_state)
                d_initial_states.insert(0, d_layer_state)
                for tensor in tensors:
                    tensor.of(gradient)[:] = layer_gradients[tensor.name]
            return gradient, np.concatenate(d_initial_states)

        return x[:, 0], np.concatenate(final_states), backpropagate


@dataclass(frozen=True, eq=False)
class Model:
    """A network with its weights."""

    network: Network
    weights: np.ndarray

    def predict(self, x: np.ndarray, state: np.ndarray | None = None) -> np.ndarray:
        """Predict without dropout, starting from ``state`` or zeros."""
        chunks = []
        for start in range(0, len(x), _DAYS_PER_CHUNK):
            chunk, state, _ = self.network.run(
                self.weights, x[start : start + _DAYS_PER_CHUNK], state
            )
            chunks.append(chunk)
        return np.concatenate(chunks)

    def states_after_blanks(self, padding_lengths: Sequence[int]) -> np.ndarray:
        """Return each site's state after its given number of all-zero days, using one pass shared by all sites."""
        states = {0: np.zeros((self.network.state_size, 1))}
        for start, end in pairwise(sorted({0, *padding_lengths})):
            padding = np.zeros((end - start, self.network.inputs, 1))
            states[end] = self.network.run(self.weights, padding, states[start])[1]
        return np.hstack([states[length] for length in padding_lengths])

    def penalty(self, l2_decay: float) -> float:
        """Return the L2 penalty on the recurrent weights."""
        return l2_decay * float(np.sum(self.weights[self.network.recurrent] ** 2))

    def without_input(self, feature_index: int) -> "Model":
        """Return a copy of the model that treats one feature as always 0, the encoding for a missing value."""
        weights = self.weights.copy()
        self.network.tensors[0].of(weights)[feature_index :: self.network.inputs] = 0
        return Model(self.network, weights)
