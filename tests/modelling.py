"""Synthetic panel data with a learnable signal, and a NumPy reference forward pass for the stored model."""

from datetime import timedelta

import numpy as np
import pandas as pd

from fieldseries.model.dataset import Dataset
from fieldseries.model.optimiser import CyclicalLearningRate
from fieldseries.model.training import TrainingConfig
from fieldseries.plans.panel import Calendar
from fieldseries.schemas import FEATURES
from tests.building import FIRST_DAY, day, table

NUM_DAYS = 60
CALENDAR = Calendar(FIRST_DAY, FIRST_DAY + timedelta(days=NUM_DAYS - 1))
FAST_RECIPE = TrainingConfig(
    epochs=4,
    shard_sites=32,
    batch_sites=64,
    window_days=6,
    rate=CyclicalLearningRate(max_rate=0.02, half_cycle=20),
)
HOLDOUT_ROWS = [{"site": "s0", "split": "validation"}, {"site": "s1", "split": "test"}]


def generate_panel_rows(num_sites: int, seed: int = 0) -> list[dict]:
    """Generate panel rows in which soil moisture decreases as temperature rises.

    Some days, labels and features are missing, and one feature is constant.
    """
    rng, rows = np.random.default_rng(seed), []
    for site in range(num_sites):
        temperature = 10 + 10 * np.sin(np.arange(NUM_DAYS) / 8 + rng.uniform(0, 6))
        for day_index in np.flatnonzero(rng.random(NUM_DAYS) > 0.05):
            row = {feature: rng.normal() for feature in FEATURES if rng.random() > 0.1}
            label = (
                0.35 - 0.012 * temperature[day_index] if rng.random() > 0.1 else np.nan
            )
            row |= {"ts": temperature[day_index], "ndwi": 0.1, "soil_moisture": label}
            rows.append(
                row
                | {
                    "row_id": len(rows),
                    "site": f"s{site}",
                    "date_text": f"{day(int(day_index) + 1):%d/%m/%Y}",
                }
            )
    return rows


def build_dataset(
    spark, rows: list[dict], holdout_rows: list[dict] = HOLDOUT_ROWS
) -> Dataset:
    return Dataset.from_file_rows(
        table(spark, "model_panel", rows),
        table(spark, "holdout_sites", holdout_rows),
        CALENDAR,
    )


def get_weight_matrices(
    weights: pd.DataFrame, epoch_no: int
) -> dict[tuple[str, str], np.ndarray]:
    tensor_groups = weights[weights.epoch_no == epoch_no].groupby(["layer", "tensor"])
    return {
        key: rows.pivot(index="row_no", columns="col_no", values="weight").to_numpy()
        for key, rows in tensor_groups
    }


def reference_predict(matrices: dict, features: np.ndarray) -> np.ndarray:
    """Run two LSTM layers and a linear output layer over one site's daily features."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    for layer in "lstm1", "lstm2":
        h, c, outputs = np.zeros(8), np.zeros(8), []
        for x in features:
            z = (
                x @ matrices[layer, "kernel"]
                + h @ matrices[layer, "recurrent"]
                + matrices[layer, "bias"][0]
            )
            c = sigmoid(z[8:16]) * c + sigmoid(z[:8]) * np.tanh(z[16:24])
            h = sigmoid(z[24:]) * np.tanh(c)
            outputs.append(h)
        features = np.array(outputs)
    return (features @ matrices["dense", "kernel"] + matrices["dense", "bias"])[:, 0]
