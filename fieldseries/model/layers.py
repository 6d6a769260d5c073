"""Causal layers over arrays shaped ``[day, channel, site]``.

``forward(weights, x, state)`` returns the output, the final state, and a backward function that maps the
gradients of those two to the gradients of the input, the weights and the initial state. A state is shaped
``[state_size, site]``. A weight matrix is either shared by all sites or has a leading site axis.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def _to_site_major(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(2, 0, 1))


def _matmul(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Multiply each day's channels by a shared or per-site matrix."""
    if matrix.ndim == 2 and x.shape[2] > 1:
        return matrix.T @ x
    return np.ascontiguousarray((_to_site_major(x) @ matrix).transpose(1, 2, 0))


def _make_step_matmul(
    matrix: np.ndarray, x: np.ndarray, out: np.ndarray
) -> tuple[Callable, np.ndarray, np.ndarray]:
    """Return a function that writes one day's :func:`_matmul`, and the views of ``x`` and ``out`` to iterate over."""
    if matrix.ndim == 2:
        return np.ascontiguousarray(matrix.T).dot, x, out
    # Small matmuls are several times faster on contiguous memory, so buffer each site's channels as a row.
    matrix = np.ascontiguousarray(matrix)
    input_buffer, output_buffer = (
        np.empty((len(matrix), 1, size)) for size in matrix.shape[1:]
    )
    input_view = input_buffer[:, 0].T
    output_view = output_buffer[:, 0].T

    def step_matmul(x_t: np.ndarray, out_t: np.ndarray) -> None:
        input_view[...] = x_t
        np.matmul(input_buffer, matrix, output_buffer)
        out_t[...] = output_view

    return step_matmul, x, out


def _matmul_weight_gradient(
    matrix: np.ndarray, x: np.ndarray, dz: np.ndarray
) -> np.ndarray:
    """Return the gradient with respect to the matrix of a :func:`_matmul`."""
    return (
        np.tensordot(x, dz, axes=([0, 2], [0, 2]))
        if matrix.ndim == 2
        else _to_site_major(x).mT @ _to_site_major(dz)
    )


def _append_columns(matrix: np.ndarray, *blocks: np.ndarray) -> np.ndarray:
    """Append blocks of columns to a matrix, broadcasting them across sites."""
    return np.concatenate(
        [matrix, *(np.broadcast_to(b, (*matrix.shape[:-2], *b.shape)) for b in blocks)],
        axis=-1,
    )


def _affine(weights: dict, x: np.ndarray) -> np.ndarray:
    return (
        _matmul(weights["kernel"], x)
        + weights["bias"].reshape(-1, weights["bias"].shape[-1]).T
    )


def _affine_backward(
    weights: dict, x: np.ndarray, dz: np.ndarray, **other_inputs
) -> tuple[np.ndarray, dict]:
    """Return the gradients of ``x``, the kernel, the bias, and the weight matrices named in ``other_inputs``."""
    if weights["kernel"].ndim == 2:
        d_bias = dz.sum(axis=(0, 2))
    else:
        # Convert to a site-major memory layout once for all the matmuls below.
        dz = _to_site_major(dz).transpose(1, 2, 0)
        d_bias = np.ones((1, len(dz))) @ _to_site_major(dz)
    gradients = {
        name: _matmul_weight_gradient(weights[name], operand, dz)
        for name, operand in {"kernel": x, **other_inputs}.items()
    }
    return _matmul(weights["kernel"].mT, dz), {**gradients, "bias": d_bias}


@dataclass(frozen=True)
class Dense:
    """A linear layer applied to each day independently."""

    units: int

    def shapes(self, input_size: int) -> dict[str, tuple[int, int]]:
        return {"kernel": (input_size, self.units), "bias": (1, self.units)}

    def state_size(self, input_size: int) -> int:
        return 0

    def forward(self, weights, x, state):
        return (
            _affine(weights, x),
            state,
            lambda dy, d_state: (*_affine_backward(weights, x, dy), d_state),
        )


@dataclass(frozen=True)
class LSTM:
    """Long short-term memory, with gates in the order input, forget, candidate, output."""

    units: int

    def shapes(self, input_size: int) -> dict[str, tuple[int, int]]:
        gate_size = 4 * self.units
        return {
            "kernel": (input_size, gate_size),
            "recurrent": (self.units, gate_size),
            "bias": (1, gate_size),
        }

    def state_size(self, input_size: int) -> int:
        return 2 * self.units

    def forward(self, weights, x, state):
        h, cache = self._run_days(weights, x, state)

        def backward(dy, d_state):
            dz, d_state = self._gate_gradients(
                weights["recurrent"], cache[:-1], dy, d_state
            )
            return *_affine_backward(weights, x, dz, recurrent=h[:-1]), d_state

        return h[1:], np.concatenate([h[-1], cache[-1, 4]]), backward

    def _run_days(self, weights, x, state):
        """Return the hidden states, including the initial one, and six cached activations per day.

        The cache holds the output, input and forget gates scaled by 2, the candidate, the previous cell state, and
        tanh of the new cell state. With few sites, NumPy call overhead dominates, so the layout minimises calls per
        day: the gate inputs form one vector, and the input and forget gates are ordered like the values they scale.
        """
        (n_days, input_size, n_sites), units = x.shape, self.units
        # sigmoid(z) = (1 + tanh(z / 2)) / 2. Inside the loop, gates and hidden states stay scaled by 2.
        is_sigmoid = np.repeat([1.0, 1.0, 1.0, 0.0], units)
        fused_weights = np.concatenate(
            [weights["recurrent"] / 2, weights["kernel"], weights["bias"]], axis=-2
        )
        fused_weights = np.roll(fused_weights, units, axis=-1) * (1 - is_sigmoid / 2)
        half_sum = np.tile(np.eye(units) / 2, 2).dot
        shift = np.repeat(is_sigmoid[:, None], n_sites, axis=1)

        gate_inputs = np.empty((n_days + 1, units + input_size + 1, n_sites))
        cache = np.empty((n_days + 1, 6 * units, n_sites))
        h = gate_inputs[:, :units]
        gates = cache[:, : 4 * units]
        c = cache[:, 4 * units : 5 * units]
        gate_inputs[:-1, units:-1], gate_inputs[:, -1], h[0], c[0] = (
            x,
            1,
            2 * state[:units],
            state[units:],
        )
        step_matmul, *operands = _make_step_matmul(fused_weights, gate_inputs, gates)
        steps = zip(
            *operands,
            gates,
            *np.split(cache, [units, 3 * units, 5 * units], axis=1),
            c[1:],
            h[1:],
        )
        for (
            step_in,
            step_out,
            z,
            output_gate,
            input_and_forget,
            candidate_and_cell,
            tanh_c,
            next_cell,
            next_hidden,
        ) in steps:
            step_matmul(step_in, step_out)
            np.tanh(z, z)
            z += shift
            half_sum(input_and_forget * candidate_and_cell, next_cell)
            np.multiply(output_gate, np.tanh(next_cell, tanh_c), next_hidden)
        return h * 0.5, cache.reshape(n_days + 1, 6, units, n_sites)

    def _gate_gradients(self, recurrent, cache, dy, d_state):
        """Return the gradients of each day's gate pre-activations and of the initial state.

        Precomputed local derivatives propagate the hidden gradient to the output gate and cell, and the cell gradient
        to the other gates and the previous cell. A single matmul then gives the previous day's hidden gradient.
        """
        (n_days, units, n_sites), (o, i, f, g, c, tanh_c) = (
            dy.shape,
            cache.swapaxes(0, 1).copy(),
        )
        for gate in o, i, f:
            gate *= 0.5
        # Each day holds six gradient terms, followed by the gradient of the previous day's output.
        terms = np.empty((n_days + 1, 7, units, n_sites))
        terms[-1], terms[0, 6], terms[1:, 6] = 0, 0, dy
        terms[-1, 0], terms[-1, 6] = d_state[units:], dy[-1] + d_state[:units]
        partials = terms[:-1].swapaxes(0, 1)
        partials[0], partials[1], partials[2], partials[3] = (
            f,
            g * i * (1 - i),
            c * f * (1 - f),
            i * (1 - g**2),
        )
        partials[4], partials[5] = tanh_c * o * (1 - o), o * (1 - tanh_c**2)

        stacked_terms = terms.reshape(n_days + 1, -1, n_sites)
        reversed_terms = terms.reshape(n_days + 1, 7, -1)[::-1]
        dh, dc = np.empty((2, units * n_sites))
        backprop_matrix = _append_columns(
            recurrent, np.zeros((units, units)), np.eye(units)
        ).mT
        step_matmul, step_inputs, dh_out = _make_step_matmul(
            backprop_matrix, stacked_terms[::-1, units:], dh.reshape(units, n_sites)
        )
        steps = zip(
            step_inputs,
            reversed_terms[:, 0],
            reversed_terms[1:, :4],
            reversed_terms[1:, 4:6],
            reversed_terms[1:, 5],
        )
        for step_in, dc_from_next, cell_terms, hidden_terms, dc_from_hidden in steps:
            step_matmul(step_in, dh_out)
            hidden_terms *= dh
            cell_terms *= np.add(dc_from_next, dc_from_hidden, dc)
        step_matmul(step_inputs[-1], dh_out)
        return stacked_terms[:-1, units : 5 * units], np.concatenate(
            [dh.reshape(units, n_sites), terms[0, 0]]
        )


@dataclass(frozen=True)
class GRU:
    """Gated recurrent unit, with gates in the order update, reset, candidate."""

    units: int

    def shapes(self, input_size: int) -> dict[str, tuple[int, int]]:
        gate_size = 3 * self.units
        return {
            "kernel": (input_size, gate_size),
            "recurrent": (self.units, gate_size),
            "bias": (1, gate_size),
        }

    def state_size(self, input_size: int) -> int:
        return self.units

    def forward(self, weights, x, state):
        (n_days, _, n_sites), units, sigmoid_size = x.shape, self.units, 2 * self.units
        # As in the LSTM, the two sigmoid gates are computed as 1 + tanh(z / 2), so they are scaled by 2.
        gates = _affine(weights, x)
        gates[:, :sigmoid_size] *= 0.5
        h_proj = np.empty(gates.shape)
        h = np.empty((n_days + 1, units, n_sites))
        h[0], buffer, ones, half = (
            state,
            np.empty((units, n_sites)),
            np.ones((sigmoid_size, n_sites)),
            np.full((units, n_sites), 0.5),
        )
        step_matmul, *operands = _make_step_matmul(weights["recurrent"] / 2, h, h_proj)
        steps = zip(
            *operands,
            *np.split(h_proj, [sigmoid_size], 1),
            gates[:, :sigmoid_size],
            *np.split(gates, 3, 1),
            h,
            h[1:],
        )
        for (
            step_in,
            step_out,
            gate_proj,
            candidate_proj,
            z,
            update,
            reset,
            candidate,
            hidden,
            next_hidden,
        ) in steps:
            step_matmul(step_in, step_out)
            z += gate_proj
            np.tanh(z, z)
            z += ones
            candidate += np.multiply(reset, candidate_proj, buffer)
            np.subtract(hidden, np.tanh(candidate, candidate), buffer)
            buffer *= update
            buffer *= half
            np.add(candidate, buffer, next_hidden)

        def backward(dy, d_state):
            update = gates[:, :units] * 0.5
            reset = gates[:, units:sigmoid_size] * 0.5
            candidate = gates[:, sigmoid_size:]
            candidate_partial = (1 - update) * (1 - candidate**2)
            proj_partial = candidate_partial * reset
            # Each day holds four gradient terms, followed by the gradient of the previous day's output.
            terms = np.empty((n_days + 1, 5, units, n_sites))
            terms[-1], terms[0, 4], terms[1:, 4] = 0, 0, dy
            terms[-1, 3], partials = d_state, terms[:-1].swapaxes(0, 1)
            partials[0] = (h[:-1] - candidate) * update * (1 - update)
            partials[1], partials[2], partials[3] = (
                proj_partial * h_proj[:, sigmoid_size:] * (2 - 2 * reset),
                proj_partial,
                update,
            )

            stacked_terms = terms.reshape(n_days + 1, -1, n_sites)
            dh = np.empty((n_days + 1, units, n_sites))
            backprop_matrix = _append_columns(
                weights["recurrent"], np.eye(units), np.eye(units)
            ).mT
            backprop_step, step_inputs, step_outputs = _make_step_matmul(
                backprop_matrix, stacked_terms[::-1], dh[::-1]
            )
            reversed_terms = terms.reshape(n_days + 1, 5, -1)[-2::-1, :4]
            reversed_dh = dh.reshape(n_days + 1, -1)[::-1]
            for next_terms, dh_out, hidden_terms, d_hidden in zip(
                step_inputs, step_outputs, reversed_terms, reversed_dh
            ):
                backprop_step(next_terms, dh_out)
                hidden_terms *= d_hidden
            backprop_step(step_inputs[-1], step_outputs[-1])
            dz = np.concatenate(
                [stacked_terms[:-1, :sigmoid_size], candidate_partial * dh[1:]], axis=1
            )
            dx, gradients = _affine_backward(weights, x, dz)
            d_recurrent = _matmul_weight_gradient(
                weights["recurrent"], h[:-1], stacked_terms[:-1, : 3 * units]
            )
            return dx, {**gradients, "recurrent": d_recurrent}, dh[0]

        return h[1:], h[-1], backward


@dataclass(frozen=True)
class Conv:
    """A causal convolution over the latest ``width`` days, followed by tanh."""

    units: int
    width: int = 7

    def shapes(self, input_size: int) -> dict[str, tuple[int, int]]:
        return {
            "kernel": (self.width * input_size, self.units),
            "bias": (1, self.units),
        }

    def state_size(self, input_size: int) -> int:
        return (self.width - 1) * input_size

    def forward(self, weights, x, state):
        n_days, input_size, n_sites = x.shape
        history = np.concatenate(
            [state.reshape(self.width - 1, input_size, n_sites), x]
        )
        windows = np.concatenate(
            [history[offset : offset + n_days] for offset in range(self.width)], axis=1
        )
        y = np.tanh(_affine(weights, windows))

        def backward(dy, d_state):
            d_windows, gradients = _affine_backward(weights, windows, dy * (1 - y**2))
            d_history = np.zeros_like(history)
            d_history[n_days:] = d_state.reshape(self.width - 1, input_size, n_sites)
            for offset, d_slice in enumerate(np.split(d_windows, self.width, axis=1)):
                d_history[offset : offset + n_days] += d_slice
            return (
                d_history[self.width - 1 :],
                gradients,
                d_history[: self.width - 1].reshape(state.shape),
            )

        return y, history[n_days:].reshape(state.shape), backward


LAYER_TYPES = {"lstm": LSTM, "gru": GRU, "conv": Conv}
