"""Tests for operators on daily series and ordered groups."""

import random
from collections import Counter

import numpy as np
import pytest

from fieldseries.operators import series
from fieldseries.operators.ordered import (
    assign_balanced_buckets,
    interpolate_by_position,
)
from fieldseries.sources.tables import create_small_dataframe
from tests.building import values_by_date, day, collect_sorted

SITE_KEY = ["site"]
SCHEMA = "site string, obs_date date, p double"
_ = None


def daily(spark, **sites: list):
    rows = [
        (site, day(day_no), value)
        for site, values in sites.items()
        for day_no, value in enumerate(values, 1)
    ]
    random.Random(0).shuffle(rows)
    return create_small_dataframe(spark, rows, SCHEMA)


def reference_interpolate(values: list, limit: int) -> list:
    known_indices = [i for i, value in enumerate(values) if value is not None]
    return [
        (
            np.interp(i, known_indices, [values[k] for k in known_indices])
            if any(abs(i - k) <= limit for k in known_indices)
            else None
        )
        for i in range(len(values))
    ]


def generate_sparse_series() -> dict[str, list]:
    """Generate many short series and a few long ones spanning several partitions, with gaps of varying length."""
    rng = random.Random(1)
    specs = [(rng.randint(1, 12), rng.random()) for _ in range(40)] + [
        (400, 0.3),
        (400, 0.008),
        (50, 0),
    ]
    return {
        f"s{i}": [
            rng.random() if rng.random() < density else None for _ in range(length)
        ]
        for i, (length, density) in enumerate(specs)
    }


def test_interpolation_leaves_nulls_beyond_limit_and_pads_edges_with_nearest_value(
    spark,
):
    sparse_df = daily(spark, A=[_, _, _, 10, _, _, _, _, _, 70, _, _, _])
    filled_df = series.interpolate_daily(sparse_df, SITE_KEY, ["p"], limit=2)
    assert values_by_date(filled_df, "p") == [
        _,
        10,
        10,
        10,
        20,
        30,
        _,
        50,
        60,
        70,
        70,
        70,
        _,
    ]


@pytest.mark.parametrize("by_position", [False, True])
@pytest.mark.parametrize("limit", [1, 30])
def test_interpolation_matches_reference_implementation(spark, by_position, limit):
    sites = generate_sparse_series()
    df = daily(spark, **sites)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        if by_position:
            filled_df = interpolate_by_position(
                df, SITE_KEY, ["obs_date"], ["p"], limit
            )
        else:
            filled_df = series.interpolate_daily(df, SITE_KEY, ["p"], limit)
        actual = [value for *_key, value in collect_sorted(filled_df)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == pytest.approx(
        [
            value
            for site in sorted(sites)
            for value in reference_interpolate(sites[site], limit)
        ]
    )


def test_interpolate_by_position_ignores_time_between_rows(spark):
    df = create_small_dataframe(
        spark, [("A", day(1), 0), ("A", day(2), _), ("A", day(11), 10)], SCHEMA
    )
    assert values_by_date(
        interpolate_by_position(df, SITE_KEY, ["obs_date"], ["p"], limit=1), "p"
    ) == [0, 5, 10]
    assert values_by_date(
        interpolate_by_position(df, SITE_KEY, ["obs_date"], ["p"], limit=0), "p"
    ) == [0, _, 10]


def test_null_and_negative_precipitation_count_as_dry(spark):
    streaks_df = series.add_dry_streak(
        daily(spark, A=[0, 0, 2, _, -1, 0.1, 0], B=[5, 5]), SITE_KEY
    )
    assert values_by_date(streaks_df.filter("site = 'A'"), "dd") == [
        1,
        2,
        0,
        1,
        2,
        0,
        1,
    ]


def test_smoothing_requires_full_window_of_fifteen_values(spark):
    smoothed_df = series.smooth_series(
        daily(spark, A=list(range(1, 21)), B=[1] * 14 + [_] + [1] * 5), SITE_KEY, ["p"]
    )
    assert (
        values_by_date(smoothed_df.filter("site = 'A'"), "p_smooth")
        == [_] * 11 + [8, 9, 10, 11, 12, 13] + [_] * 3
    )
    assert set(values_by_date(smoothed_df.filter("site = 'B'"), "p_smooth")) == {None}


def test_densify_adds_only_dates_within_series_range(spark):
    sparse_df = daily(spark, A=[1, _, _, 4], B=[_, 2, _, 3, _]).filter("p IS NOT NULL")
    assert [
        p for *_key, p in collect_sorted(series.densify_daily(sparse_df, SITE_KEY))
    ] == [1, _, _, 4, 2, _, 3]
    assert [
        p
        for *_key, p in collect_sorted(
            series.densify_daily(sparse_df, SITE_KEY, only="site = 'B'")
        )
    ] == [1, 4, 2, _, 3]


def test_calendar_skips_null_and_reversed_date_ranges(spark):
    periods = [
        ("A", day(1), day(3)),
        ("B", day(3), day(1)),
        ("C", None, day(1)),
        ("D", day(2), day(2)),
    ]
    calendar_df = series.calendar(
        create_small_dataframe(
            spark, periods, "site string, start_date date, end_date date"
        ),
        SITE_KEY,
    )
    assert collect_sorted(calendar_df) == [
        ("A", day(1)),
        ("A", day(2)),
        ("A", day(3)),
        ("D", day(2)),
    ]


def test_first_row_per_key_keeps_first_row_even_if_value_is_null(spark):
    assert collect_sorted(
        series.first_row_per_key(daily(spark, A=[_, 7]), SITE_KEY, ["obs_date"])
    ) == [("A", day(1), None)]


def test_buckets_are_balanced_and_independent_of_partitioning(spark):
    assignments = [
        collect_sorted(
            assign_balanced_buckets(
                spark.range(0, 3003, 1, n), ["id"], 5, "hand", first="id < 10"
            )
        )
        for n in (1, 7)
    ]
    assert assignments[0] == assignments[1]
    assert Counter(bucket for _id, bucket in assignments[0]) == {
        1: 601,
        2: 601,
        3: 601,
        4: 600,
        5: 600,
    }
    assert set(Counter(bucket for _id, bucket in assignments[0][:10]).values()) == {2}
