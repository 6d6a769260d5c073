"""Tests for the numerical code in training tasks: gradients, recurrent state and the learning rate schedule."""

import numpy as np
import pytest

from fieldseries.model.layers import LAYER_TYPES
from fieldseries.model.network import Model, Network
from fieldseries.model.optimiser import Checkpoint, CyclicalLearningRate


@pytest.fixture(params=LAYER_TYPES)
def model(request) -> Model:
    network = Network(request.param, depth=2, units=3, inputs=2)
    return Model(network, np.random.default_rng(0).normal(0, 0.5, network.size))


@pytest.fixture
def x() -> np.ndarray:
    return np.random.default_rng(1).normal(size=(12, 2, 4))


def test_gradients_match_finite_differences(model, x):
    output_grad = np.random.default_rng(2).normal(size=(12, 4))

    def forward(weights):
        return model.network.run(
            weights, x, dropout=0.2, random=np.random.default_rng(3)
        )

    perturbations = 1e-6 * np.eye(model.network.size)
    numerical_grad = [
        np.sum(
            output_grad
            * (forward(model.weights + d)[0] - forward(model.weights - d)[0])
        )
        / 2e-6
        for d in perturbations
    ]
    np.testing.assert_allclose(
        forward(model.weights)[2](output_grad), numerical_grad, atol=1e-7
    )


def test_chunked_run_matches_full_sequence_without_lookahead(model, x):
    first_output, state, _ = model.network.run(model.weights, x[:4])
    second_output, _, _ = model.network.run(model.weights, x[4:], state)
    np.testing.assert_allclose(
        np.concatenate([first_output, second_output]), model.predict(x)
    )


def test_predictions_are_independent_across_sites(model, x):
    np.testing.assert_allclose(model.predict(x[:, :, :1]), model.predict(x)[:, :1])


def test_removing_an_input_equals_zeroing_it(model, x):
    np.testing.assert_allclose(
        model.without_input(1).predict(x), model.predict(x * [[1], [0]])
    )


def test_default_network_has_1065_weights_with_512_regularised():
    assert (Network().size, Network().recurrent.sum()) == (1065, 512)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("constant", [1, 3, 5, 3, 1, 3, 5]),
        ("halving", [1, 3, 5, 3, 1, 2, 3]),
        ("exponential", [1, 2, 2, 1.25, 1, 1.0625, 1.0625]),
    ],
)
def test_cyclical_learning_rate_schedule(mode, expected):
    schedule = CyclicalLearningRate(
        base_rate=1, max_rate=5, half_cycle=2, mode=mode, gamma=0.5
    )
    assert [schedule.at(step) for step in range(7)] == expected


def test_first_update_changes_each_weight_by_the_learning_rate():
    updated = Checkpoint.fresh(np.zeros(2)).updated(
        np.array([30.0, -0.5]), CyclicalLearningRate(0.1, 0.1)
    )
    restored = Checkpoint.from_bytes(updated.to_bytes())
    assert restored.step == 1 and restored.weights == pytest.approx([-0.1, 0.1])
