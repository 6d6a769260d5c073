"""Batch inference on packed sequences, and model evaluation metrics."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double
from fieldseries.functions.statistics import correlation, error_scores
from fieldseries.functions.times import date_literal
from fieldseries.model.batches import (
    to_list_array,
    row_arrays,
    side_by_side,
    batch_by_length,
)
from fieldseries.model.network import Model
from fieldseries.operators.placement import repartition_for_compute
from fieldseries.plans.panel import LABEL, Calendar, Scaler, pack_date_range
from fieldseries.schemas import FEATURES
from fieldseries.sources.tables import create_small_dataframe

L2_DECAY = 1e-4

# Looks up the prediction for a row's date in its site's predictions array.
DAILY_PREDICTION_EXPR = "predictions[datediff(obs_date, start_date)] AS prediction"

# Models are serialised into the task closure, so cap how many are evaluated per pass.
_MODELS_PER_PASS = 256
# Leading all-zero days are skipped in multiples of this, so that many sites share an initial state.
_ABLATION_STEP = 30


class ErrorTotals(NamedTuple):
    """The sum of absolute errors and the number of observed days it covers."""

    total: float = 0.0
    days: int = 0

    @property
    def mae(self) -> float | None:
        return self.total / self.days if self.days else None


def with_predictions(sequences: DataFrame, model: Model) -> DataFrame:
    """Add a ``predictions`` array with one value per day. Only ``features`` is sent to the Python workers."""

    @F.arrow_udf("array<double>")
    def predict_udf(features: pa.Array) -> pa.Array:
        inputs = row_arrays(features)
        outputs = [None] * len(inputs)
        for site_indices, x in batch_by_length(inputs):
            for site_index, output in zip(site_indices, model.predict(x).T):
                outputs[site_index] = output[: len(inputs[site_index])]
        return to_list_array(outputs)

    # Mark the UDF nondeterministic so that Spark does not duplicate it in the filter it infers before an explode.
    return sequences.withColumn(
        "predictions", predict_udf.asNondeterministic()("features")
    )


def score_sequences(
    sequences: DataFrame, keys: Sequence[str], model: Model
) -> DataFrame:
    """Return one row per site and day of its sequence, with ``prediction``, ``target`` and ``observed``."""
    exploded = with_predictions(sequences, model).selectExpr(
        *keys,
        "start_date",
        "posexplode(arrays_zip(predictions, targets, observed)) AS (at, day)",
    )
    return exploded.selectExpr(
        *keys,
        "date_add(start_date, at) AS obs_date",
        "day.predictions AS prediction",
        "day.targets AS target",
        "day.observed",
    )


def predict_rows(
    panel: DataFrame,
    keys: Sequence[str],
    scaler: Scaler,
    model: Model,
    calendar: Calendar | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return a ``prediction`` for every row in the calendar, labelled or not, passing through the ``carry`` columns.

    Without a calendar, all rows are scored and each site's sequence starts on its earliest date.
    """
    start_expr = date_literal(calendar.start) if calendar else "min(obs_date)"
    panel = panel.filter(calendar.covers) if calendar else panel
    sequences = pack_date_range(
        panel, keys, scaler.standardised(), start_expr, "max(obs_date)", carry=carry
    )
    exploded = with_predictions(sequences, model).selectExpr(
        *keys, "start_date", "predictions", "inline(days)"
    )
    return exploded.selectExpr(*keys, "obs_date", *carry, DAILY_PREDICTION_EXPR)


def fill_moisture_gaps(
    panel: DataFrame, scaler: Scaler, model: Model, calendar: Calendar = Calendar()
) -> DataFrame:
    """Impute each site's missing moisture readings with model predictions, flagging them as ``estimated``."""
    return predict_rows(
        panel, ["site"], scaler, model, calendar, carry=[LABEL]
    ).selectExpr(
        "site",
        "obs_date",
        "prediction",
        f"coalesce({LABEL}, prediction) AS {LABEL}",
        f"{LABEL} IS NULL AS estimated",
    )


def evaluate_predictions(
    scored: DataFrame, penalty: float = 0.0, percent_factor: float = 100
) -> DataFrame:
    """Compute error metrics per split over observed days. ``legacy_mae`` also includes missing targets, as zeros."""
    error_expr = "prediction - target"
    split_metrics = scored.groupBy("split").agg(
        *named_columns(
            observed_days="count_if(observed)",
            mae=f"avg(abs({error_expr})) FILTER (WHERE observed)",
            mse=f"avg(pow({error_expr}, 2)) FILTER (WHERE observed)",
            legacy_mae=f"avg(abs({error_expr}))",
        )
    )
    return split_metrics.filter("observed_days > 0").selectExpr(
        "* EXCEPT (legacy_mae)",
        f"round({double(percent_factor)} * mae, 2) AS mae_pct",
        f"mae + {double(penalty)} AS loss",
        "legacy_mae",
    )


def site_skill_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per site, separating constant bias from errors in the day-to-day variation."""
    error_expr = "prediction - target"
    metrics = named_columns(
        observed_days="count(*)",
        **error_scores(error_expr),
        unbiased_rmse=f"stddev_pop({error_expr})",
        correlation=correlation("prediction", "target"),
    )
    return scored.filter("observed").groupBy(*keys).agg(*metrics)


def compute_split_errors(
    sequences: DataFrame, models: Sequence[Model]
) -> list[dict[str, ErrorTotals]]:
    """Compute each model's error per split in a single pass that reduces every site to one total per model."""

    @F.arrow_udf("array<double>")
    def total_errors_udf(
        features: pa.Array, targets: pa.Array, observed: pa.Array
    ) -> pa.Array:
        # Days after a site's last observation cannot affect its error.
        ends = [
            np.flatnonzero(mask).max(initial=0) + 1 for mask in row_arrays(observed)
        ]
        # All sites share the same state until their first non-zero feature.
        padding_lengths = [
            np.argmax(x.any(axis=1) | mask)
            for x, mask in zip(row_arrays(features), row_arrays(observed))
        ]
        starts = [length - length % _ABLATION_STEP for length in padding_lengths]
        inputs, labels, masks = (
            [
                values[start:end]
                for values, start, end in zip(row_arrays(column), starts, ends)
            ]
            for column in (features, targets, observed)
        )
        initial_states = (
            [model.states_after_blanks(starts) for model in models]
            if any(starts)
            else None
        )
        errors = np.zeros((len(labels), len(models)))
        for site_indices, x in batch_by_length(inputs):
            y, is_observed = (
                side_by_side([column[i] for i in site_indices])
                for column in (labels, masks)
            )
            for model_index, model in enumerate(models):
                predictions = (
                    model.predict(x, initial_states[model_index][:, site_indices])
                    if initial_states
                    else model.predict(x)
                )
                errors[site_indices, model_index] = np.abs(predictions - y).sum(
                    axis=0, where=is_observed
                )
        return to_list_array(errors)

    day_count = named_columns(days="size(array_remove(observed, false))")
    site_errors = repartition_for_compute(sequences).select(
        "split",
        *day_count,
        F.posexplode(total_errors_udf("features", "targets", "observed")),
    )
    errors = [{} for _ in models]
    for split, model_index, *totals in (
        site_errors.groupBy("split", "pos").sum("col", "days").collect()
    ):
        errors[model_index][split] = ErrorTotals(*totals)
    return errors


def get_split_mae(errors: Mapping[str, ErrorTotals], split: str) -> float | None:
    """Return a split's mean absolute error, or ``None`` if it has no observed days."""
    return errors.get(split, ErrorTotals()).mae


def find_best_model_index(errors: Sequence[Mapping[str, ErrorTotals]]) -> int | None:
    """Return the index of the lowest validation MAE (the first on a tie), or ``None`` if no model has one."""
    candidates = [
        (mae, i)
        for i, split_errors in enumerate(errors)
        if (mae := get_split_mae(split_errors, "validation")) is not None
    ]
    return min(candidates)[1] if candidates else None


def learning_curve(
    sequences: DataFrame, models: Iterable[tuple[int, Model]]
) -> DataFrame:
    """Return the training and validation MAE per epoch, flagging the best epoch. Test sites are excluded."""
    errors = {}
    for batch in batched(models, _MODELS_PER_PASS):
        epochs, batch_models = zip(*batch)
        errors.update(
            zip(
                epochs,
                compute_split_errors(sequences.filter("split != 'test'"), batch_models),
            )
        )
    errors = dict(sorted(errors.items()))
    best_index = find_best_model_index(list(errors.values()))
    rows = [
        (
            epoch_no,
            split_errors.get("train", ErrorTotals()).days,
            get_split_mae(split_errors, "train"),
            get_split_mae(split_errors, "validation"),
            i == best_index,
        )
        for i, (epoch_no, split_errors) in enumerate(errors.items())
    ]
    schema = "epoch_no int, train_days bigint, train_mae double, validation_mae double, best boolean"
    return create_small_dataframe(sequences.sparkSession, rows, schema)


def feature_ablation(
    sequences: DataFrame, model: Model, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the held-out MAE with each feature removed in turn, to show which data products are worth fetching."""
    variants = {"none": model} | {
        feature: model.without_input(i) for i, feature in enumerate(features)
    }
    held_out = sequences.filter("split != 'train'").withColumn(
        "split", F.lit("held_out")
    )
    errors = [
        split_errors.get("held_out", ErrorTotals())
        for split_errors in compute_split_errors(held_out, list(variants.values()))
    ]
    baseline_mae = errors[0].mae
    rows = [
        (
            name,
            error.days,
            error.mae,
            error.mae / baseline_mae if baseline_mae else None,
        )
        for name, error in zip(variants, errors)
    ]
    schema = (
        "removed_feature string, observed_days bigint, mae double, mae_ratio double"
    )
    return create_small_dataframe(sequences.sparkSession, rows, schema)
