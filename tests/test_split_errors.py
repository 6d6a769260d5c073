"""Tests that computing split errors skips unnecessary predictions."""

import numpy as np
import pytest

from fieldseries.model.network import Model, Network
from fieldseries.model.scoring import ErrorTotals, compute_split_errors
from fieldseries.sources.tables import create_small_dataframe


def test_days_after_last_observation_are_not_predicted(spark):
    class SequenceLengthModel:
        def predict(self, x):
            return np.full((len(x), x.shape[2]), float(len(x)))

    rows = [
        ("train", [[0.0]] * 9, [0.0] * 9, [i in observed_indices for i in range(9)])
        for observed_indices in ({0, 2}, set())
    ]
    schema = "split string, features array<array<double>>, targets array<double>, observed array<boolean>"
    assert compute_split_errors(
        create_small_dataframe(spark, rows, schema), [SequenceLengthModel()]
    ) == [{"train": ErrorTotals(2 * 3.0, 2)}]


@pytest.mark.parametrize("layer_type", ["lstm", "gru", "conv"])
def test_leading_padding_is_not_predicted_but_still_affects_model_state(
    spark, layer_type
):
    class LengthLimitedModel(Model):
        def predict(self, x, *state):
            assert len(x) <= 40
            return Model.predict(self, x, *state)

    network = Network(layer_type, inputs=1)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=network.size)
    rows = []
    expected_abs_error = 0.0
    for first_feature, first_label in (0, 2), (61, 64), (95, 89), (150, 150):
        x, observed_mask = np.zeros((160, 1)), np.isin(
            range(160), [first_label, first_feature + 4]
        )
        x[first_feature:] = rng.normal(size=(160 - first_feature, 1))
        expected_abs_error += np.abs(
            Model(network, weights).predict(x[..., None])[observed_mask]
        ).sum()
        rows.append(("train", x.tolist(), [0.0] * 160, observed_mask.tolist()))
    schema = "split string, features array<array<double>>, targets array<double>, observed array<boolean>"
    [errors] = compute_split_errors(
        create_small_dataframe(spark, rows, schema),
        [LengthLimitedModel(network, weights)],
    )
    assert errors == {
        "train": ErrorTotals(pytest.approx(expected_abs_error, rel=1e-9), 8)
    }
