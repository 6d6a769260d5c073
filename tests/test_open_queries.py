"""End-to-end tests for the approximate, search and iterative queries on synthetic edge-case tables."""

import numpy as np
import pytest

from fieldseries.queries import (
    imagery,
    models,
    load_sql,
    stations,
    prepend_dependencies,
)
from fieldseries.schemas import FEATURES, PIXEL_BANDS
from tests.building import collect_sorted
from tests.comparing import run_sql
from tests.masking import disc_offsets, reference_patches


def query_to_pandas(sql: str, input_dir: str):
    return run_sql(prepend_dependencies(sql), input_dir).to_pandas()


@pytest.fixture(scope="module")
def good_readings(odd_tables):
    return query_to_pandas(
        "-- uses: dated_readings\nFROM dated_readings WHERE flag = 'G' AND obs_value NOT NULL",
        odd_tables,
    )


@pytest.fixture(scope="module")
def labelled_days(odd_tables):
    return run_sql(load_sql("prepared_days"), odd_tables).to_pandas().query("observed")


def assert_distributions_match(
    actual: list[tuple], groups, probabilities: list[float]
) -> None:
    assert [row[:6] for row in actual] == [
        (*key, len(values), values.min(), values.max()) for key, values in groups
    ]
    for row, (_, values) in zip(actual, groups):
        for probability, estimate in zip(probabilities, row[6:], strict=True):
            assert (values < estimate).mean() <= probability + 0.01 and (
                values <= estimate
            ).mean() >= probability - 0.01


def test_reading_quantiles(spark, odd_tables, good_readings):
    groups = good_readings.groupby(["network", "site", "variable_name"]).obs_value
    assert_distributions_match(
        collect_sorted(stations.approx_reading_quantiles(spark, odd_tables)),
        groups,
        [0.05, 0.5, 0.95],
    )


def test_band_quantiles(spark, odd_tables):
    pixels = query_to_pandas(
        "-- uses: finite_pixels\nFROM finite_pixels NATURAL JOIN scenes", odd_tables
    ).assign(obs_year=2019)
    band_values = pixels.melt(["product", "obs_year"], PIXEL_BANDS, "band").dropna()
    groups = band_values.groupby(["product", "band", "obs_year"]).value
    assert_distributions_match(
        collect_sorted(imagery.approx_band_quantiles(spark, odd_tables)),
        groups,
        [0.02, 0.5, 0.98],
    )


def test_approx_coverage_is_exact_for_small_archive(spark, odd_tables, good_readings):
    readings_by_period = good_readings.assign(
        period=[[str(obs_date.year), "all"] for obs_date in good_readings.obs_date]
    ).explode("period")
    distinct_keys = ["network", "site"], ["sensor_id"], ["network", "site", "obs_date"]
    assert collect_sorted(stations.approx_archive_coverage(spark, odd_tables)) == [
        (
            *key,
            len(group),
            *(len(group.drop_duplicates(columns)) for columns in distinct_keys),
        )
        for key, group in readings_by_period.groupby(["variable_name", "period"])
    ]


def test_cloud_patches(spark, odd_tables):
    expected = []
    for image_id, mask in (
        run_sql(load_sql("cloud_mask"), odd_tables).to_pandas().groupby("image_id")
    ):
        flagged_cells = {
            (cell.x, cell.y) for cell in mask.itertuples() if cell.cloud or cell.shadow
        }
        clear_cells = set(zip(mask.x, mask.y)) - flagged_cells
        core_cells = {
            (x, y)
            for x, y in flagged_cells
            if not any((x + dx, y + dy) in clear_cells for dx, dy in disc_offsets(2))
        }
        expected += [
            (image_id, *patch[1:])
            for patch in reference_patches(flagged_cells, core_cells)
        ]
    assert {patch[-1] for patch in expected} == {True, False}
    assert collect_sorted(imagery.cloud_patches(spark, odd_tables)) == expected


@pytest.mark.parametrize(
    ("search", "count"),
    [(models.tune_sequence_model, 4), (models.compare_layer_types, 9)],
)
def test_search_selects_by_validation_mae_and_scores_only_best_on_test_set(
    spark, odd_tables, search, count
):
    candidates = (
        search(spark, odd_tables).toPandas().set_index("candidate").sort_index()
    )
    assert (
        list(candidates.index) == list(range(1, count + 1))
        and candidates.train_mae.is_unique
    )
    best = [candidates.validation_mae.idxmin()]
    assert (
        list(candidates.index[candidates.chosen])
        == list(candidates.test_mae.dropna().index)
        == best
    )


def test_cross_validation_covers_all_labelled_days_outside_test_split(
    spark, odd_tables, labelled_days
):
    predictions = models.cross_validate_sites(spark, odd_tables).toPandas()
    expected = labelled_days.query("split != 'test'")
    assert (
        len(predictions) == len(expected) == len(predictions.merge(expected))
        and np.isfinite(predictions.prediction).all()
    )
    assert (
        np.ptp(predictions.groupby("fold_no").site.nunique()) <= 1
        and predictions.groupby("site").fold_no.nunique().max() == 1
    )


def test_linear_baseline_is_near_optimal_under_small_perturbations(
    spark, odd_tables, labelled_days
):
    terms = models.fit_linear_baseline(spark, odd_tables).toPandas()
    train_days = labelled_days.query("split == 'train'")
    x = train_days.assign(intercept=1.0)[list(terms.term)].to_numpy()
    assert list(terms.term) == ["intercept", *FEATURES] and set(terms.train_days) == {
        len(train_days)
    }
    perturbations = np.vstack(
        [
            np.zeros(len(terms)),
            np.random.default_rng(0).normal(0, 0.001, (200, len(terms))),
        ]
    )
    errors = np.abs(
        (terms.coefficient.to_numpy() + perturbations) @ x.T
        - train_days.target.to_numpy()
    ).mean(axis=1)
    assert (
        errors[0] == pytest.approx(terms.train_mae[0], abs=1e-12)
        and errors[0] <= 1.01 * errors.min() + 1e-6
    )


def test_run_all_stages_predicts_every_row_of_feature_table(spark, odd_tables):
    predictions = models.run_all_stages(spark, odd_tables).toPandas()
    expected = run_sql(load_sql("network_features"), odd_tables).to_pandas()
    assert (
        len(predictions)
        == len(expected)
        == len(predictions.merge(expected, on=["network", "site", "obs_date"]))
    )
    assert np.isfinite(predictions.predicted_swc).all() and set(
        predictions.dropna().split
    ) == {"train", "validation", "test"}
