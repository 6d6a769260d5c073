"""Tests that trained weights do not depend on how many tasks process the shards."""

import numpy as np

from fieldseries.model import training
from tests.modelling import build_dataset, generate_panel_rows


def test_weights_match_between_single_task_and_one_task_per_shard(spark):
    shards = build_dataset(spark, generate_panel_rows(12)).training_shards(3)
    initial_trials = [training.Trial.new(training.TrainingConfig(), 0.2)]
    [multi_task], [single_task] = (
        training._train_stage(shards, initial_trials, [[2, 0, 1]], 96, num_tasks)
        for num_tasks in (shards.count, 1)
    )
    assert multi_task.checkpoint.updates == single_task.checkpoint.updates == 10
    np.testing.assert_allclose(
        single_task.checkpoint.weights,
        multi_task.checkpoint.weights,
        rtol=0,
        atol=1e-14,
    )
