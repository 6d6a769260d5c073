"""Tests for cleaning, splitting and scaling the model's panel data and packing it into sequences."""

from collections import Counter
from math import nan

import pytest

from fieldseries.model.dataset import Dataset
from fieldseries.plans import panel
from fieldseries.plans.panel import Calendar
from tests.building import day, table, collect_sorted, write_files


def rows(spark, *values: tuple):
    columns = "site", "date_text", "soil_moisture", "ts"
    records = [
        {"row_id": row_id, "ta": 0.1, **dict(zip(columns, row))}
        for row_id, row in enumerate(values)
    ]
    return table(spark, "model_panel", records)


def build_holdout_df(spark, *entries: tuple):
    return table(
        spark,
        "holdout_sites",
        [{"site": site, "split": split} for site, split in entries],
    )


def test_every_row_is_either_kept_or_rejected_with_a_reason(spark):
    valid_rows = (
        ("A", "1/1/2019", nan),
        ("A", "01/01/2019", 0.2),
        ("A ", "1/1/2019", 0.3),
    )
    raw_df = rows(
        spark, *valid_rows, ("", "1/1/2019"), (None, None), ("A", "2019-01-02")
    )
    clean_df = panel.clean_panel(raw_df)
    assert collect_sorted(clean_df, "site", "obs_date", "soil_moisture") == [
        ("A", day(1), None),
        ("A ", day(1), 0.3),
    ]
    rejection_reasons = dict(
        collect_sorted(panel.rejected_rows(raw_df, clean_df), "row_id", "reason")
    )
    assert rejection_reasons == {
        1: "superseded",
        3: "no_site",
        4: "no_site",
        5: "bad_date",
    }


def test_sites_with_invalid_holdout_entries_are_rejected(spark):
    clean_df = panel.clean_panel(
        rows(spark, *((site, "1/1/2019") for site in "ABCDEF"))
    )
    duplicates = [("D", "test"), ("b", "x")] * 2
    holdout_df = build_holdout_df(
        spark,
        ("B", "validation"),
        ("C", "test"),
        ("E", "Test"),
        ("F", None),
        (None, "test"),
        *duplicates,
    )
    accepted = [("A", "train"), ("B", "validation"), ("C", "test")]
    rejected = [
        ("D", "listed_twice"),
        ("E", "bad_split"),
        ("F", "bad_split"),
        ("b", "unknown_site"),
    ]
    expected = [(*row, None) for row in accepted] + [
        (site, "rejected", reason) for site, reason in rejected
    ]
    assert collect_sorted(panel.split_sites(clean_df, holdout_df)) == expected
    assert (
        collect_sorted(panel.with_splits(clean_df, holdout_df), "site", "split")
        == accepted
    )


def test_sequences_are_scaled_using_labelled_training_rows_within_calendar(spark):
    train_rows = [("A", f"{n}/1/2019", 0.25, float(n)) for n in (3, 1, 2)]
    ignored_rows = [
        ("A", "4/1/2019", None, 50.0),
        ("A", "5/1/2019", 0.25, 50.0),
        ("C", "9/1/2019", 0.25, 50.0),
    ]
    validation_rows = [("B", "2/1/2019", 0.5, 4.0), ("B", "4/1/2019", 0.5, None)]
    raw_df = rows(spark, *train_rows, *ignored_rows, *validation_rows)
    dataset = Dataset.from_file_rows(
        raw_df, build_holdout_df(spark, ("B", "validation")), Calendar(day(1), day(4))
    )
    assert dataset.scaler.statistics[:3] == (
        ("ts", 3, 2, 1),
        ("ta", 3, pytest.approx(0.1), 0),
        ("p", 0, None, None),
    )

    sequences = {row.site: row for row in dataset.sequences.collect()}
    for site, scaled_ts in {
        "A": [-1, 0, 1, 0],
        "B": [0, 2, 0, 0],
        "C": [0, 0, 0, 0],
    }.items():
        assert sequences[site].features == [[ts] + [0] * 6 for ts in scaled_ts]
    assert (sequences["B"].targets, sequences["B"].observed) == (
        [0, 0.5, 0, 0.5],
        [False, True, False, True],
    )
    stats_df = panel.panel_stats(dataset.panel, dataset.calendar)
    assert collect_sorted(stats_df) == [
        ("train", 8, 4, 7, 2, 3, 1),
        ("validation", 4, 4, 7, 1, 2, 0),
    ]


def test_random_splits_approximate_target_ratios_and_are_never_empty(spark):
    sites_df = spark.range(5000).selectExpr(
        "string(id) AS site", "IF(id < 3, 0.25D, NULL) AS soil_moisture"
    )
    splits_df = panel.with_random_splits(sites_df, ["site"])
    assert collect_sorted(splits_df.filter(panel.IS_LABELLED), "split") == [
        ("test",),
        ("train",),
        ("validation",),
    ]
    split_counts = Counter(split for (split,) in collect_sorted(splits_df, "split"))
    assert split_counts == pytest.approx(
        {"train": 4000, "validation": 500, "test": 500}, rel=0.15
    )


def test_lagged_correlation_uses_calendar_days_and_allows_unlabelled_lagged_rows(spark):
    daily_rows = [
        ("A", "1/1/2019", None, 1.0),
        ("A", "4/1/2019", 0.1, 2.0),
        ("A", "7/1/2019", 0.2, 0.0),
    ]
    correlations_df = panel.lagged_correlation(
        panel.clean_panel(rows(spark, *daily_rows, ("B", "10/1/2019", 0.9)))
    )
    assert correlations_df.count() == 105
    assert [
        row[1:]
        for row in collect_sorted(
            correlations_df.filter("feature = 'ts' AND pairs > 0")
        )
    ] == [
        (0, 2, pytest.approx(-1)),
        (3, 2, pytest.approx(1)),
        (6, 1, None),
    ]
