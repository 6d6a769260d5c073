"""Stream daily soil-moisture estimates, persisting each site's model state between micro-batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.functions.times import date_literal
from fieldseries.model.batches import to_list_array, row_arrays, batch_by_length
from fieldseries.model.network import Model
from fieldseries.model.scoring import DAILY_PREDICTION_EXPR
from fieldseries.operators.placement import materialise
from fieldseries.plans.panel import (
    Calendar,
    Scaler,
    clean_panel,
    pack_date_range,
    rejected_rows,
    with_splits,
)
from fieldseries.session import run_concurrently
from fieldseries.sources.outputs import KeyedTable, Table
from fieldseries.streaming import Stream


def moisture_estimate_stream(
    panel_stream_df: DataFrame,
    holdout_df: DataFrame,
    scaler: Scaler,
    model: Model,
    folder: str,
    calendar: Calendar = Calendar(),
) -> Stream:
    """Build a stream with one estimate per panel row, identical to scoring the site's full sequence.

    Each site's rows must arrive in date order; days without a row advance its state with missing features.
    Estimates are immutable, so a row for a day that the site has already passed is rejected as ``late`` and
    quarantined along with invalid and superseded rows.

    Model states are stored in a table rather than Spark's state store. This allows deduplicating a batch with an
    aggregate before grouping by site, and lets each task score many sites at once.
    """
    spark = panel_stream_df.sparkSession
    estimates_table = Table(
        spark, f"{folder}/estimates", "site string, obs_date date, prediction double"
    )
    rejected_table = Table(
        spark, f"{folder}/rejected_rows", "row_id bigint, site string, reason string"
    )
    state_table = KeyedTable(
        spark,
        f"{folder}/states",
        "site string, last_date date, state array<double>",
        keys=("site",),
    )
    next_date_expr = f"coalesce(date_add(last_date, 1), {date_literal(calendar.start)})"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # States are committed last, so a batch retried before that commit starts from the same states.
        if label in state_table.labels():
            return
        states_df = state_table.read()
        panel_df = materialise(
            clean_panel(batch_df, scaler.features).join(
                states_df.drop("state"), "site", "left"
            )
        )
        pending_df = with_splits(panel_df, holdout_df).filter(
            f"{calendar.covers} AND obs_date >= {next_date_expr}"
        )
        sequences_df = pack_date_range(
            pending_df,
            ["site"],
            scaler.standardised(),
            f"min({next_date_expr})",
            "max(obs_date)",
        )
        scored_df = materialise(
            sequences_df.join(states_df, "site", "left").select(
                "site",
                "start_date",
                "days.obs_date",
                _make_stateful_predictor(model)("features", "state").alias("after"),
            )
        )

        late_df = panel_df.filter(
            f"{calendar.covers} AND obs_date < {next_date_expr}"
        ).selectExpr("row_id", "site", "'late'")
        rejected_df = (
            rejected_rows(batch_df, panel_df)
            .select("row_id", "site", "reason")
            .union(late_df)
        )
        daily_df = scored_df.selectExpr(
            "site", "start_date", "after.predictions", "explode(obs_date) AS obs_date"
        )
        daily_df = daily_df.selectExpr("site", "obs_date", DAILY_PREDICTION_EXPR)
        run_concurrently(
            spark,
            lambda: estimates_table.append(daily_df, label),
            lambda: rejected_table.append(rejected_df, label),
        )
        state_table.merge(
            scored_df.selectExpr(
                "site", "array_max(obs_date) AS last_date", "after.state"
            ),
            label,
        )

    return Stream(panel_stream_df, folder, estimates_table, process_batch)


def _make_stateful_predictor(model: Model) -> Callable[[str, str], Column]:
    """Build a UDF that maps features and a nullable initial state to predictions and the final state."""

    @F.arrow_udf("predictions array<double>, state array<double>")
    def predict_with_state(features: pa.Array, states: pa.Array) -> pa.Array:
        inputs = row_arrays(features)
        initial_states = [
            state or [0.0] * model.network.state_size for state in states.to_pylist()
        ]
        predictions = [None] * len(inputs)
        final_states = [None] * len(inputs)
        for site_indices, x in batch_by_length(inputs):
            state, start = (
                np.array([initial_states[site_idx] for site_idx in site_indices]).T,
                0,
            )
            outputs = np.empty((len(x), len(site_indices)))
            # Sites are sorted by ascending sequence length, so each state is captured where its sequence ends.
            for batch_idx, site_idx in enumerate(site_indices):
                if (end := len(inputs[site_idx])) > start:
                    outputs[start:end], state, _ = model.network.run(
                        model.weights, x[start:end], state
                    )
                    start = end
                predictions[site_idx], final_states[site_idx] = (
                    outputs[:end, batch_idx],
                    state[:, batch_idx],
                )
        return pa.StructArray.from_arrays(
            [to_list_array(predictions), to_list_array(final_states)],
            ["predictions", "state"],
        )

    return predict_with_state
