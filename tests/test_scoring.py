"""Compare the stored model's queries with reference predictions computed one day at a time."""

import numpy as np
import pandas as pd
import pytest
from fieldseries.queries import models, load_sql, prepend_dependencies
from fieldseries.schemas import FEATURES
from tests.building import table
from tests.comparing import run_sql
from tests.modelling import reference_predict, get_weight_matrices

FEATURE_COLUMNS = list(FEATURES)


def query_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql(name), data_dir).to_pandas()


def with_predictions(daily_df: pd.DataFrame, matrices: dict) -> pd.DataFrame:
    daily_df = daily_df.sort_values(["site", "obs_date"], ignore_index=True)
    site_predictions = [
        reference_predict(matrices, site_df[FEATURE_COLUMNS].to_numpy())
        for _, site_df in daily_df.groupby("site")
    ]
    return daily_df.assign(prediction=np.concatenate(site_predictions))


def compute_errors(daily_df: pd.DataFrame, matrices: dict) -> pd.DataFrame:
    return with_predictions(daily_df, matrices).eval("error = prediction - target")


def standardised(daily_df: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    scaler = query_to_pandas("scaler_statistics", data_dir).set_index("feature")
    return daily_df.assign(
        **(
            (daily_df[FEATURE_COLUMNS] - scaler.mean_value)
            / scaler.std_value.replace(0, np.nan)
        ).fillna(0)
    )


def assert_frames_close(actual, expected: pd.DataFrame, *sort_keys: str) -> None:
    actual = actual.toPandas()
    actual, expected = (
        df.sort_values(list(sort_keys), ignore_index=True)
        for df in (actual, expected[actual.columns])
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )


@pytest.fixture(scope="module")
def weights(odd_tables) -> pd.DataFrame:
    return pd.read_parquet(f"{odd_tables}/model_weights.parquet")


@pytest.fixture(scope="module")
def latest(weights) -> dict:
    return get_weight_matrices(weights, weights.epoch_no.max())


@pytest.fixture(scope="module")
def scored(odd_tables, latest) -> pd.DataFrame:
    return compute_errors(query_to_pandas("prepared_days", odd_tables), latest)


def test_predictions(spark, odd_tables, scored):
    assert_frames_close(
        models.score_sequences(spark, odd_tables), scored, "site", "obs_date"
    )


def test_errors_by_split(spark, odd_tables, scored, latest):
    errors_by_split = scored[scored.observed].groupby("split").error
    expected = errors_by_split.agg(
        observed_days="size", mae=lambda e: e.abs().mean(), mse=lambda e: (e**2).mean()
    )
    expected["mae_pct"] = (100 * expected.mae).round(2)
    squared_weight_sum = sum(
        (latest[layer, "recurrent"] ** 2).sum() for layer in ("lstm1", "lstm2")
    )
    expected["loss"] = expected.mae + 1e-4 * squared_weight_sum
    expected["legacy_mae"] = scored.error.abs().groupby(scored.split).mean()
    assert_frames_close(
        models.evaluate_predictions(spark, odd_tables), expected.reset_index(), "split"
    )


def test_errors_by_site(spark, odd_tables, scored):
    site_groups = scored[scored.observed].groupby(["site", "split"])
    expected = site_groups.error.agg(
        observed_days="size",
        bias="mean",
        mae=lambda e: e.abs().mean(),
        rmse=lambda e: (e**2).mean() ** 0.5,
        unbiased_rmse=lambda e: e.std(ddof=0),
    )
    expected["correlation"] = [
        site_df.prediction.corr(site_df.target, min_periods=2)
        for _, site_df in site_groups
    ]
    assert_frames_close(
        models.site_skill_scores(spark, odd_tables), expected.reset_index(), "site"
    )


def test_errors_by_epoch(spark, odd_tables, scored, weights):
    epoch_metrics = []
    for epoch_no in sorted(set(weights.epoch_no)):
        observed_df = compute_errors(
            scored, get_weight_matrices(weights, epoch_no)
        ).query("observed")
        epoch_metrics.append(
            {
                "epoch_no": epoch_no,
                **observed_df.error.abs().groupby(observed_df.split + "_mae").mean(),
            }
        )
    expected = pd.DataFrame(epoch_metrics).eval(
        "best = validation_mae == validation_mae.min()"
    )
    assert_frames_close(models.learning_curve(spark, odd_tables), expected, "epoch_no")


def test_feature_ablation_errors(spark, odd_tables, scored, latest):
    holdout_df = scored[scored.split != "train"]
    rows = []
    for feature in "none", *FEATURES:
        observed_df = compute_errors(holdout_df.assign(**{feature: 0.0}), latest).query(
            "observed"
        )
        rows.append(
            {
                "removed_feature": feature,
                "observed_days": len(observed_df),
                "mae": observed_df.error.abs().mean(),
            }
        )
    expected = pd.DataFrame(rows).assign(mae_ratio=lambda df: df.mae / df.mae[0])
    assert_frames_close(
        models.feature_ablation(spark, odd_tables), expected, "removed_feature"
    )


def test_missing_moisture_is_imputed_from_features_of_unlabelled_days(
    spark, odd_tables, scored, latest
):
    daily_df = scored[["site", "obs_date"]].merge(
        query_to_pandas("clean_panel", odd_tables), how="left"
    )
    expected = with_predictions(standardised(daily_df, odd_tables), latest).dropna(
        subset="row_id"
    )
    expected = expected.assign(estimated=expected.soil_moisture.isna()).fillna(
        {"soil_moisture": expected.prediction}
    )
    assert_frames_close(
        models.fill_moisture_gaps(spark, odd_tables), expected, "site", "obs_date"
    )


def test_moisture_map_scores_each_imaged_block_as_a_station(spark, odd_tables, latest):
    sql = prepend_dependencies(
        "-- uses: imaged_blocks as places, place_features\nFROM place_features NATURAL JOIN places"
    )
    daily_df = run_sql(sql, odd_tables).to_pandas()
    daily_df["known_features"] = daily_df[FEATURE_COLUMNS].count(axis=1)
    expected = with_predictions(standardised(daily_df, odd_tables), latest)
    assert_frames_close(
        models.map_soil_moisture(spark, odd_tables),
        expected,
        "grid_id",
        "block_x",
        "block_y",
        "obs_date",
    )
