"""Tests for reports and derived maps, using hand-computed expected values."""

from datetime import date
from math import nan, sqrt

import pytest

from fieldseries.plans import features, points, rasters
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    answer,
    archive,
    day,
    download,
    make_pixel,
    make_scene,
    table,
    collect_sorted,
)


def test_rescale_floors_block_coordinates_and_averages_distinct_finite_pixels(spark):
    pixels = [make_pixel(1, -1, b4=1.0, scl=6)] * 2 + [
        make_pixel(1, -5, b4=3.0),
        make_pixel(1, -2, b4=nan),
    ]
    pixels += [make_pixel(1, 0, b4=9.0), make_pixel(2)]
    blocks_df = rasters.rescale_reflectance(
        archive(spark, [make_scene(1, "reflectance"), make_scene(2, "radar")], pixels)
    )
    assert collect_sorted(blocks_df, "block_x", "cells", "b4", "water") == [
        (-1, 3, 2, True),
        (0, 1, 9, False),
    ]


def test_monthly_composite_takes_median_of_cloud_free_observations(spark):
    images, pixels = [], []
    for day_no, b8 in (1, 2e3), (2, 6e3), (3, 14e3), (4, 3e4), (5, 9e9), (32, 3e3):
        images += [
            make_scene(day_no, "reflectance", day_no),
            make_scene(-day_no, "cloud_probability", day_no),
        ]
        pixels += [
            make_pixel(day_no, b4=2e3, b8=b8, scl=4),
            make_pixel(-day_no, probability=99.0 if day_no == 5 else 0.0),
        ]
    composite_df = rasters.monthly_composite(archive(spark, images, pixels))
    assert collect_sorted(
        composite_df, "month_start", "looks", "ndvi_median", "ndvi_max", "ndwi_median"
    ) == [
        (date(2019, 1, 1), 4, (0.5 + 0.75) / 2, 0.875, None),
        (date(2019, 2, 1), 1, 0.2, 0.2, None),
    ]


def test_dry_spells_end_on_rain_and_count_days_with_missing_precipitation(spark):
    rain_rows = [
        answer(day_no, total_precipitation=depth)
        for day_no, depth in ((1, "0"), (3, "0"), (4, "0.1"), (5, "0"))
    ]
    reflectance_rows = [
        answer(1, "reflectance", b4="1", b8="1"),
        answer(5, "reflectance", b4="1", b8="3"),
    ]
    spells_df = points.dry_spells(
        points.point_features(
            table(spark, "point_samples", rain_rows + reflectance_rows)
        ),
        ["site"],
    )
    assert collect_sorted(spells_df) == [
        ("A", day(1), day(3), 3, 1, False, 0, 0.25),
        ("A", day(5), day(5), 1, 0, True, 0.5, 0.5),
    ]


def build_series_df(spark, **columns: list):
    rows = [
        ("A", day(day_no), *values)
        for day_no, values in enumerate(zip(*columns.values()), 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(
            ["site string, obs_date date", *(f"{name} double" for name in columns)]
        ),
    )


def test_coverage_reports_non_null_days_labelled_days_and_longest_gap(spark):
    daily_df = build_series_df(
        spark,
        swc=[1, 1, None, 1, 1, 1],
        vv=[None, None, -7, None, -7, None],
        ndvi=[None] * 6,
    )
    coverage = collect_sorted(
        features.feature_coverage(daily_df, ["site"]).drop("site")
    )
    assert coverage == [("ndvi", 6, 0, 0, 6), ("swc", 6, 5, 5, 1), ("vv", 6, 2, 1, 2)]


def test_agreement_metrics_use_only_days_with_both_values(spark):
    station_df = build_series_df(spark, ta=[0, 1, 2, None], p=[0, 0, 0, 5])
    remote_df = build_series_df(spark, ta=[3, 2, 1, 9], p=[1, 3, None, None])
    precipitation_row, temperature_row = collect_sorted(
        features.station_remote_agreement(station_df, remote_df, ["site"], ["ta", "p"])
    )
    assert precipitation_row == pytest.approx(("A", "p", 2, 2, 2, sqrt(5), None))
    assert temperature_row == pytest.approx(("A", "ta", 3, 1, 5 / 3, sqrt(11 / 3), -1))


def test_column_census_counts_each_column_once_per_file_and_skips_ignored_files(spark):
    headers = {
        "a/T_A_METEO_01.csv": "TIMESTAMP_START,P,SWC_10,SWC_10",
        "b/T_A_METEO_01.csv": "TIMESTAMP_START,P",
        "T_B_METEO_01.csv": "P,TS_1",
        "notes.txt": "P,RH",
    }
    assert collect_sorted(download(spark, headers).column_census()) == [
        ("P", "p", 3, 2, 2),
        ("SWC_10", "unused", 1, 1, 1),
        ("TIMESTAMP_START", "time", 2, 2, 1),
        ("TS_1", "ts", 1, 0, 1),
    ]


def test_drydown_curve_aggregates_across_stations_and_skips_null_moisture_or_precipitation(
    spark,
):
    observations = [
        ("A", 1, 30, 2, 0),
        ("A", 2, 20, 0, 1),
        ("B", 2, 10, 0, 1),
        ("B", 3, None, 0, 2),
        ("A", 3, 9, None, 2),
    ]
    rows = [("N", site, day(day_no), *values) for site, day_no, *values in observations]
    daily_df = create_small_dataframe(
        spark,
        rows,
        "network string, site string, obs_date date, swc double, p double, dd double",
    )
    curve_df = features.drydown_curve(daily_df.drop("p", "dd"), daily_df.drop("swc"))
    assert collect_sorted(curve_df) == [
        ("N", 0, 1, 1, 30, 30, 30),
        ("N", 1, 2, 2, 15, 10, 20),
    ]
