"""Tests for per-timestep matrix multiplication with a separate matrix for each site."""

import numpy as np
import pytest

from fieldseries.model import layers


@pytest.mark.parametrize(("inputs", "outputs"), [(3, 8), (8, 3)])
def test_per_site_matmul_uses_contiguous_arrays(monkeypatch, inputs, outputs):
    rng = np.random.default_rng(0)
    original_matmul = np.matmul
    contiguous_flags = []
    matrix = rng.normal(size=(5, inputs, outputs))
    x = rng.normal(size=(2, inputs, 5))

    def matmul_spy(left, right, out):
        contiguous_flags.append(left.flags.c_contiguous and out.flags.c_contiguous)
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    step_matmul, *operands = layers._make_step_matmul(
        matrix, x, actual := np.empty((2, outputs, 5))
    )
    for step_input, step_output in zip(*operands):
        step_matmul(step_input, step_output)
    assert contiguous_flags == [True, True]
    np.testing.assert_allclose(
        actual, np.einsum("sio,dis->dos", matrix, x), rtol=0, atol=1e-14
    )
