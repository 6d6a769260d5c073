"""Data-parallel training with local updates, model averaging and outer momentum (Chen and Huo, 2016).

Sites are assigned evenly to shards once, and each epoch visits them in a new order. Within one Spark job, every
shard starts from the same weights and runs Adam over a subset of its sites, and Spark averages the results. Only
weight-sized vectors leave the executors. More shards give a less noisy average, which allows a higher outer
momentum. Models with the same network share a job, so they read the sequences no more often than a single fit.
Each task stacks the updates of several shards and models into one computation, without changing any update.

Shard assignment, site order and dropout depend only on the site keys and the seed, so task retries, restarts and
different cluster sizes all produce the same weights. This requires double precision: in single precision,
rounding in the last bit of a sum can flip the sign of an error and cause runs to diverge.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence, Set
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import batched
from math import ceil, isqrt
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.model.abreast import Lesson, error_gradients
from fieldseries.model.batches import (
    Batch,
    compress_site,
    expand_site,
    to_list_array,
    row_arrays,
    side_by_side,
)
from fieldseries.model.network import Model, Network
from fieldseries.model.optimiser import Checkpoint, CyclicalLearningRate
from fieldseries.model.scoring import L2_DECAY
from fieldseries.operators.ordered import assign_balanced_buckets
from fieldseries.operators.placement import materialise
from fieldseries.session import run_concurrently
from fieldseries.sources.files import create_scratch_folder

_FAN_IN = 96
# Limit rows per file: the Parquet reader decodes thousands of rows at a time, and each sequence is a large row.
_SEQUENCES_PER_FILE = 512
_RESULT_SCHEMA = (
    "trial bigint, days bigint, step bigint, updates bigint, state array<double>"
)
# For smaller panels, the time saved by sharding does not make up for the loss of sequential updates.
_SMALL_BATCH_SITES = 16
# Maximum number of updates stacked into one computation. Each holds a few megabytes until its gradient is computed.
_MAX_STACKED_LEARNERS = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        shard_sites: Maximum number of sites per shard. By default, shard size and shard count both grow as the
            square root of the site count, so more sites give both more tasks and more sequential updates.
        sync_sites: Maximum number of sites a shard trains on before the shards are averaged.
        outer_momentum: Upper bound on the momentum applied to the averaged weights. 0 gives plain averaging.
        batch_sites: Number of sites per update.
        window_days: Window length for truncated backpropagation. If set, there is one update per window and only
            the state carries over between windows. By default, gradients propagate through whole sequences.
        mask_missing: Train on observed days only. Legacy models also trained on missing targets, as zeros.
    """

    network: Network = Network()
    epochs: int = 20
    dropout: float = 0.1
    l2_decay: float = L2_DECAY
    rate: CyclicalLearningRate = CyclicalLearningRate()
    shard_sites: int | None = None
    sync_sites: int = 64
    outer_momentum: float = 0.9
    batch_sites: int = 1
    window_days: int | None = None
    mask_missing: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.epochs,
            self.shard_sites,
            self.sync_sites,
            self.batch_sites,
            self.window_days,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "epochs, shard_sites, sync_sites, batch_sites and window_days must be positive"
            )
        if not (
            0 <= self.dropout < 1
            and 0 <= self.outer_momentum < 1
            and self.l2_decay >= 0
            and self.seed >= 0
        ):
            raise ValueError(
                "dropout and outer_momentum must lie in [0, 1); l2_decay and seed must not be negative"
            )


@dataclass(frozen=True, eq=False)
class Trial:
    """Training state of one model. The optional ``view`` subsets or rescales each batch before training on it."""

    recipe: TrainingConfig
    checkpoint: Checkpoint
    view: Callable[[Batch], Batch] | None = None

    @classmethod
    def new(
        cls,
        config: TrainingConfig,
        baseline: float,
        view: Callable[[Batch], Batch] | None = None,
    ) -> "Trial":
        """Create an untrained trial whose initial predictions are close to ``baseline``."""
        return cls(
            config,
            Checkpoint.fresh(config.network.initial_weights(config.seed, baseline)),
            view,
        )

    @property
    def model(self) -> Model:
        return Model(self.recipe.network, self.checkpoint.weights)


@dataclass(frozen=True)
class Shards:
    """Compressed sequences in ``count`` partitions, one per ``shard``.

    Each sequence has a ``slot``, its index within the shard, which is less than ``slots``.
    """

    sequences: DataFrame
    count: int
    slots: int
    _copying: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def in_slots(self, slots: Set[int]) -> DataFrame:
        """Return the sequences in the given slots, partitioned by shard.

        Other slots are pruned, so an epoch reads each sequence once however often the shards are averaged.
        """
        if len(slots) == self.slots:
            return self.sequences
        with self._copying:
            by_slot_df = self._by_slot
        selected_df = by_slot_df.filter(
            f"slot IN ({', '.join(map(str, sorted(slots)))})"
        ).select(self.sequences.columns)
        return selected_df.repartitionById(self.count, F.col("shard"))

    @cached_property
    def _by_slot(self) -> DataFrame:
        """A Parquet copy of the sequences, partitioned by slot."""
        spark = self.sequences.sparkSession
        folder = create_scratch_folder(spark, "slots")
        writer = self.sequences.hint("rebalance", "slot").write
        writer.option("maxRecordsPerFile", _SEQUENCES_PER_FILE).parquet(
            folder, mode="append", partitionBy="slot"
        )
        return spark.read.schema(self.sequences.schema).parquet(folder)


def shard_sequences(
    sequences_df: DataFrame,
    keys: Sequence[str],
    num_sites: int,
    shard_sites: int | None,
) -> Shards:
    """Split the sequences into shards whose sizes differ by at most one. See :class:`TrainingConfig`."""
    num_shards = max(
        1,
        (
            ceil(num_sites / shard_sites)
            if shard_sites
            else isqrt(max(num_sites - _SMALL_BATCH_SITES, 0)) // 2
        ),
    )
    fold_expr = "fold_no" if "fold_no" in sequences_df.columns else "0 AS fold_no"
    packed_col = F.arrow_udf(_compress_sequences, "binary")(
        "features", "targets", "observed"
    ).alias("packed")
    bucketed_df = assign_balanced_buckets(
        materialise(sequences_df.select(*keys, F.expr(fold_expr), packed_col)),
        keys,
        max(num_sites, 1),
        "place",
    )
    columns = (
        f"(place - 1) % {num_shards} AS shard",
        f"(place - 1) div {num_shards} AS slot",
        "fold_no",
        "packed",
    )
    sharded_df = bucketed_df.selectExpr(*columns).repartitionById(
        num_shards, F.col("shard")
    )
    return Shards(materialise(sharded_df), num_shards, ceil(num_sites / num_shards))


def _compress_sequences(
    features: pa.Array, targets: pa.Array, observed: pa.Array
) -> pa.Array:
    return pa.array(
        map(compress_site, *map(row_arrays, (features, targets, observed))), pa.binary()
    )


def train_epoch(
    shards: Shards, trials: Sequence[Trial], fan_in: int = _FAN_IN, fits: float = 1
) -> list[Trial]:
    """Train every trial on all sites once, in an order determined by its seed and the epoch number.

    ``fits`` is the number of concurrent fits of this size on the cluster. It only affects task sizing.
    """
    num_stages = max(
        1, ceil(shards.slots / min(trial.recipe.sync_sites for trial in trials))
    )
    schedules = (
        np.array_split(_make_rng(trial).permutation(shards.slots), num_stages)
        for trial in trials
    )
    for slots_by_trial in list(zip(*schedules)):
        trials = _train_stage(
            shards,
            trials,
            [slots.tolist() for slots in slots_by_trial],
            fan_in,
            _choose_task_count(shards, fits),
        )
    return [
        replace(t, checkpoint=replace(t.checkpoint, epoch_no=t.checkpoint.epoch_no + 1))
        for t in trials
    ]


def _choose_task_count(shards: Shards, fits: float) -> int:
    """Return the fewest tasks that keep the cores busy, since the cost per shard falls with more shards per task.

    Concurrent fits each take 1.5 times their share of the cores, because some finish early.
    """
    num_cores = shards.sequences.sparkSession.sparkContext.defaultParallelism
    return max(
        min(shards.count, num_cores, ceil(1.5 * num_cores / fits)),
        ceil(shards.count / _MAX_STACKED_LEARNERS),
    )


def _train_stage(
    shards: Shards,
    trials: Sequence[Trial],
    slots_by_trial: list[list[int]],
    fan_in: int,
    num_tasks: int,
) -> list[Trial]:
    """Run one job that trains each trial on its assigned slots, then average the shards weighted by day count.

    Averaging uses tree aggregation, so no step receives more than about ``fan_in`` results per trial.
    """
    stage_df = shards.in_slots(set().union(*slots_by_trial))
    if num_tasks < shards.count:
        stage_df = stage_df.repartitionById(num_tasks, F.col("shard"))
    results_df = stage_df.mapInArrow(
        partial(_train_shard, trials, slots_by_trial), _RESULT_SCHEMA
    )
    while num_tasks > fan_in:
        num_tasks = ceil(num_tasks / fan_in)
        results_df = results_df.repartition(num_tasks).mapInArrow(
            _average_results, _RESULT_SCHEMA
        )

    trials = list(trials)
    for result in _average_results(results_df.toArrow().to_batches()):
        trial_idx, _, step, updates = (
            column[0].as_py() for column in result.columns[:4]
        )
        previous = trials[trial_idx].checkpoint
        state = np.split(row_arrays(result["state"])[0], 3)
        averaged = Checkpoint(
            previous.epoch_no,
            step,
            previous.updates + updates,
            *state,
            previous.velocity,
        )
        # Averaging reduces noise by the square root of the shard count, so steps can grow by the same factor.
        momentum = min(trials[trial_idx].recipe.outer_momentum, 1 - shards.count**-0.5)
        trials[trial_idx] = replace(
            trials[trial_idx],
            checkpoint=averaged.carried_on(previous.weights, momentum),
        )
    return trials


def _make_rng(trial: Trial, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng(
        [
            trial.recipe.seed,
            abs(trial.checkpoint.epoch_no),
            len(stream_key),
            *stream_key,
        ]
    )


def fit(shards: Shards, trials: Sequence[Trial]) -> list[dict[int, Model]]:
    """Train each trial for its configured number of epochs and return its models keyed by epoch.

    Different networks cannot be stacked, so they are fitted concurrently and none is blocked by a slower one.
    """
    histories = [{} for _ in trials]
    trials_by_network = defaultdict(dict)
    for trial_idx, trial in enumerate(trials):
        trials_by_network[trial.recipe.network][trial_idx] = trial

    def train_group(active_trials: dict[int, Trial]) -> None:
        while active_trials:
            active_trials = dict(
                zip(
                    active_trials,
                    train_epoch(
                        shards, list(active_trials.values()), fits=len(pending_fits)
                    ),
                )
            )
            for trial_idx, trial in active_trials.items():
                histories[trial_idx][trial.checkpoint.epoch_no] = trial.model
            active_trials = {
                idx: trial
                for idx, trial in active_trials.items()
                if len(histories[idx]) < trial.recipe.epochs
            }
        pending_fits.pop()

    if pending_fits := list(trials_by_network):
        run_concurrently(
            shards.sequences.sparkSession,
            *(partial(train_group, group) for group in trials_by_network.values()),
        )
    return histories


@dataclass(eq=False)
class _ShardTrainer:
    """Mutable training state of one trial on one shard."""

    trial_no: int
    recipe: TrainingConfig
    checkpoint: Checkpoint
    random: np.random.Generator
    batches: Iterator[Batch]
    days: int = 0


def _train_shard(
    trials: Sequence[Trial],
    slots_by_trial: list[list[int]],
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each trial on its assigned slots in every shard of this task, and average over those shards."""
    sites_by_shard = defaultdict(dict)
    trainers = []
    stackable_by_network = defaultdict(list)
    for record_batch in record_batches:
        for shard, slot, *site in zip(*record_batch.to_pydict().values()):
            sites_by_shard[shard][slot] = site
    for trial_idx, (trial, slots) in enumerate(zip(trials, slots_by_trial)):
        for shard, sites in sorted(sites_by_shard.items()):
            batches = _iter_batches(
                trial, [sites[slot] for slot in slots if slot in sites]
            )
            rng = _make_rng(trial, shard, trial.checkpoint.step)
            trainers.append(
                _ShardTrainer(trial_idx, trial.recipe, trial.checkpoint, rng, batches)
            )

    for trainer in trainers:
        if (
            trainer.recipe.batch_sites == 1
            and not trainer.recipe.window_days
            and trainer.recipe.network.recurrent.any()
        ):
            stackable_by_network[trainer.recipe.network].append(trainer)
            continue
        for batch in trainer.batches:
            trainer.checkpoint, num_days = _train_on_batch(
                trainer.recipe, trainer.checkpoint, batch, trainer.random
            )
            trainer.days += num_days
    for network, network_trainers in stackable_by_network.items():
        num_groups = ceil(len(network_trainers) / _MAX_STACKED_LEARNERS)
        for group_idx in range(num_groups):
            _train_stacked(network, network_trainers[group_idx::num_groups])

    def to_result_batch(trainer: _ShardTrainer) -> pa.RecordBatch:
        step = trainer.checkpoint.step
        start_step = trials[trainer.trial_no].checkpoint.step
        state = np.concatenate(
            [
                trainer.checkpoint.weights,
                trainer.checkpoint.momentum,
                trainer.checkpoint.variance,
            ]
        )
        return _make_result_batch(
            trainer.trial_no, trainer.days, step, step - start_step, state
        )

    return _average_results(
        to_result_batch(trainer) for trainer in trainers if trainer.days
    )


def _iter_batches(trial: Trial, sites: Sequence[tuple[int, bytes]]) -> Iterator[Batch]:
    """Yield a trial's training batches for ``sites``, skipping those in which every day is masked."""
    for group in batched(sites, trial.recipe.batch_sites):
        fold_nos, packed_sites = zip(*group)
        batch = Batch(
            *map(side_by_side, zip(*map(expand_site, packed_sites))), np.array(fold_nos)
        )
        batch = trial.view(batch) if trial.view else batch
        if _get_loss_mask(trial.recipe, batch)[1]:
            yield batch


def _get_loss_mask(config: TrainingConfig, batch: Batch) -> tuple[np.ndarray, int]:
    """Return the loss mask and the index just past the last unmasked day. Later days cannot affect the loss."""
    loss_mask = batch.observed if config.mask_missing else np.ones_like(batch.observed)
    return loss_mask, np.flatnonzero(loss_mask.any(axis=1)).max(initial=-1) + 1


def _train_stacked(network: Network, trainers: Sequence[_ShardTrainer]) -> None:
    """Apply the same updates as :func:`_train_on_batch`, stacked across trainers, one per full site sequence."""
    while pending := [
        (trainer, batch)
        for trainer in trainers
        if (batch := next(trainer.batches, None))
    ]:
        gradient_inputs = []
        for trainer, batch in pending:
            loss_mask, end = _get_loss_mask(trainer.recipe, batch)
            site_arrays = (
                series[:end, ..., 0]
                for series in (batch.features, batch.targets, loss_mask)
            )
            gradient_inputs.append(
                Lesson(
                    trainer.checkpoint.weights,
                    *site_arrays,
                    network.kept(end, 1, trainer.recipe.dropout, trainer.random),
                )
            )
            trainer.days += int(loss_mask.sum())
        for (trainer, _), gradient in zip(
            pending, error_gradients(network, gradient_inputs)
        ):
            trainer.checkpoint = _apply_gradient(
                trainer.recipe, trainer.checkpoint, gradient
            )


def _apply_gradient(
    config: TrainingConfig, checkpoint: Checkpoint, error_gradient: np.ndarray
) -> Checkpoint:
    penalty_gradient = (
        2 * config.l2_decay * checkpoint.weights * config.network.recurrent
    )
    return checkpoint.updated(error_gradient + penalty_gradient, config.rate)


def _make_result_batch(
    trial_idx: int, days: int, step: int, updates: int, state: np.ndarray
) -> pa.RecordBatch:
    scalar_columns = {
        "trial": [trial_idx],
        "days": [days],
        "step": [step],
        "updates": [updates],
    }
    return pa.record_batch(scalar_columns | {"state": to_list_array([state])})


def _average_results(results: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the results into one per trial, averaging the state weighted by day count."""
    results_by_trial = defaultdict(list)
    for record_batch in results:
        for trial_idx, *result in zip(
            *(column.to_pylist() for column in record_batch.columns[:4]),
            row_arrays(record_batch["state"]),
        ):
            results_by_trial[trial_idx].append(result)
    for trial_idx, trial_results in results_by_trial.items():
        days, steps, updates, states = zip(*trial_results)
        yield _make_result_batch(
            trial_idx,
            sum(days),
            max(steps),
            sum(updates),
            np.average(states, axis=0, weights=days),
        )


def _train_on_batch(
    config: TrainingConfig,
    checkpoint: Checkpoint,
    batch: Batch,
    rng: np.random.Generator,
) -> tuple[Checkpoint, int]:
    """Apply one update per window on the mean absolute error. Return the checkpoint and the unmasked day count."""
    network, state, (loss_mask, end) = (
        config.network,
        None,
        _get_loss_mask(config, batch),
    )
    window_days = config.window_days or len(loss_mask)
    for start in range(0, end, window_days):
        window = slice(start, min(start + window_days, end))
        x = batch.features[window]
        predictions, state, backward = network.run(
            checkpoint.weights, x, state, config.dropout, rng
        )
        if num_days := loss_mask[window].sum():
            gradient = backward(
                np.sign(predictions - batch.targets[window])
                * loss_mask[window]
                / num_days
            )
            checkpoint = _apply_gradient(config, checkpoint, gradient)
    return checkpoint, int(loss_mask.sum())
