"""Tests for image sampling at sites, daily remote sensing series and the feature table."""

from datetime import date
from itertools import product
from math import inf, nan

import pytest

from fieldseries.plans import cells, features, points, remote, sampling
from fieldseries.plans.masks import MaskRules
from fieldseries.plans.remote import RemoteRules
from fieldseries.schemas import STATION_KEY
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    GRID,
    answer,
    archive,
    values_by_date,
    day,
    make_extra_grids,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)


def stations(spark, *rows: dict):
    return table(spark, "stations", rows or [station()])


def test_sites_sample_their_containing_cell_within_their_date_range(spark):
    images = [make_scene(n, "radar", n) for n in (1, 31, 32, 33)] + [
        make_scene(9, "radar", 31, grid_id="unknown")
    ]
    pixels = [make_pixel(image["image_id"], -1, -1, vv=nan) for image in images] * 2 + [
        make_pixel(31, 0, 0, vv=-7.0)
    ]
    sites = [station(name, -1, -1, first=31, last=32) for name in "AB"]
    invalid_sites = [
        station("C", longitude=nan),
        station("D", latitude=None),
        station("E", first=40, last=1),
    ]
    sites = stations(
        spark,
        *sites,
        *invalid_sites,
        station("F", last=40, longitude=1e300),
        station("G", longitude=-inf),
    )
    grids = [GRID, {**GRID, "grid_id": "flat", "step_lon": 0.0}]
    samples_df = sampling.sample_at_sites(
        sites, STATION_KEY, archive(spark, images, pixels, grids)
    )
    assert collect_sorted(samples_df, "site", "image_id", "vv") == [
        (name, n, None) for name in "AB" for n in (31, 32)
    ]
    assert dict(collect_sorted(sampling.unsampled_sites(sites, ["site"]))) == {
        **dict.fromkeys("CDG", "no_coordinates"),
        "E": "unusable_period",
    }


def test_buffer_is_circular_and_does_not_require_centre_pixel(spark):
    pixels = [
        make_pixel(1, x, y, vv=float(x * x + y * y))
        for x, y in product(range(-3, 4), repeat=2)
        if x or y
    ]
    means_df = sampling.sample_buffers(
        stations(spark), STATION_KEY, archive(spark, [make_scene(1, "radar")], pixels)
    )
    assert collect_sorted(means_df, "band", "cells", "mean_value") == [
        ("vv", 20, pytest.approx(3.4))
    ]


@pytest.mark.parametrize("count", [5, 200])
def test_sites_join_only_grids_with_nearby_images_regardless_of_grid_count(
    spark, count
):
    grids = [GRID, *make_extra_grids(count - 1)]
    images = [
        make_scene(i, "radar", grid_id=grid["grid_id"]) for i, grid in enumerate(grids)
    ]
    radar_archive = archive(
        spark, images, [make_pixel(i, vv=float(i)) for i in range(count)], grids
    )
    sites_df = stations(spark, station("A", last=1), station("B", x=3 * 64, last=1))
    assert collect_sorted(
        cells.build_site_cells(sites_df, STATION_KEY, radar_archive).rows, "grid_id"
    ) == [("g",), ("g3",)]
    assert collect_sorted(
        sampling.sample_at_sites(sites_df, STATION_KEY, radar_archive), "site", "vv"
    ) == [("A", 0), ("B", 3)]
    assert collect_sorted(
        remote.remote_features(sites_df, STATION_KEY, radar_archive, ["vv"]),
        "site",
        "vv",
    ) == [("A", 0), ("B", 3)]


def test_coarse_sample_is_area_weighted_and_excludes_masked_pixels(spark):
    # The 50 m cell covers pixels 0 and 1 and half of pixel 2. Pixel 0 is cloudy on day 2, and all three are on day 3.
    images, pixels = [], []
    for day_no, cloudy_xs in (1, []), (2, [0]), (3, [0, 1, 2]):
        images += [
            make_scene(day_no, "reflectance", day_no, 9),
            make_scene(-day_no, "cloud_probability", day_no, 9),
        ]
        pixels += [
            make_pixel(day_no, x, b4=2000.0, b8=b8, scl=4)
            for x, b8 in enumerate([3000.0, 2000.0, 20_000.0, 9e9])
        ]
        pixels += [
            make_pixel(day_no, 0, 1, b4=nan),
            *(make_pixel(-day_no, x, probability=99.0) for x in cloudy_xs),
        ]
    images += [make_scene(9, "reflectance", 3), make_scene(-9, "cloud_probability", 3)]
    optical_archive = archive(
        spark, images, [*pixels, pixels[0], make_pixel(9, b4=2000.0, b8=2000.0)]
    )
    rules = RemoteRules(
        interpolate_index=False,
        scale_m=50,
        mask=MaskRules(speck_radius_m=0, margin_m=0),
    )
    series_df = remote.remote_features(
        stations(spark, station(last=3)), STATION_KEY, optical_archive, ["ndvi"], rules
    )
    assert values_by_date(series_df, "ndvi") == [
        (6000 - 2000) / 8000,
        (8000 - 2000) / 10_000,
        None,
    ]


def test_stations_join_point_samples_by_coordinates(spark):
    rows = [
        answer(1, "radar", site="b", vv="-2"),
        answer(1, "radar", site="a", vv="-1"),
        answer(9, "radar", vv="-9"),
    ]
    samples_df = table(spark, "point_samples", rows)
    coords = {"longitude": 0.0, "latitude": 0.0}
    sites_df = stations(
        spark,
        station("A", last=2, **coords),
        station("B", first=3, last=3, **coords),
        station("C", last=1),
    )
    series_df = points.answered_features(sites_df, STATION_KEY, samples_df, ["vv"])
    assert collect_sorted(series_df, "site", "vv") == [
        ("A", None),
        ("A", -1),
        ("B", None),
        ("C", None),
    ]
    assert collect_sorted(
        points.find_unmatched_sites(sites_df, STATION_KEY, samples_df), "site"
    ) == [("B",), ("C",)]


def test_product_is_available_only_if_site_ends_after_product_start(spark):
    site = station(start_date=date(2017, 1, 1), end_date=date(2017, 3, 28))
    availability_df = sampling.product_availability(
        stations(spark, site), STATION_KEY, archive(spark, [], [])
    )
    assert collect_sorted(availability_df.filter("NOT available"), "product") == [
        ("reflectance",)
    ]


def test_radar_series_uses_first_dual_polarised_image_per_day_even_if_null(spark):
    images = [
        make_scene(2, "radar", 1, hour=10),
        make_scene(1, "radar", 1, hour=11),
        make_scene(3, "radar", 2, polarisations=["VV", None]),
        make_scene(4, "radar", 2, instrument_mode="EW"),
        make_scene(5, "radar", 2),
        make_scene(6, "radar", 2),
    ]
    pixels = [make_pixel(n, vv=None if n == 2 else float(n)) for n in range(1, 7)]
    series_df = remote.product_series(
        stations(spark, station(last=3)),
        STATION_KEY,
        archive(spark, images, pixels),
        "radar",
    )
    assert collect_sorted(series_df, "obs_date", "image_id", "vv") == [
        (day(1), 2, None),
        (day(2), 5, 5),
        (day(3), None, None),
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (RemoteRules(), [0, 0.125, 0.25, 0.375, 0.5]),
        (RemoteRules(interpolate_index=False), [0, None, None, None, 0.5]),
        (RemoteRules(apply_mask=False), [0, -0.25, -0.5, 0, 0.5]),
        (RemoteRules(end_inclusive=False), [0, 0, 0, 0, 0]),
    ],
)
def test_ndvi_respects_each_rule_option(spark, rules, expected):
    images, pixels = [], []
    for day_no, b8, probability in (
        (1, 6000.0, 0.0),
        (3, 2000.0, 99.0),
        (5, 18000.0, 0.0),
    ):
        images += [
            make_scene(day_no, "reflectance", day_no),
            make_scene(-day_no, "cloud_probability", day_no),
        ]
        pixels += [
            make_pixel(day_no, b4=6000.0, b8=b8, scl=4),
            make_pixel(-day_no, probability=probability),
        ]
    series_df = remote.remote_features(
        stations(spark), STATION_KEY, archive(spark, images, pixels), ["ndvi"], rules
    )
    assert values_by_date(series_df, "ndvi") == expected


def test_unknown_variable_raises_value_error(spark):
    with pytest.raises(ValueError, match="wind"):
        remote.remote_features(
            stations(spark), STATION_KEY, archive(spark, [], []), ["wind"]
        )


@pytest.mark.parametrize(
    ("variables", "overwrite", "p", "dd"),
    [
        (["p", "dd"], False, [5, None, None], [0, 1, 2]),
        (["p", "dd"], True, [None, 250, None], [1, 0, 1]),
        (["dd"], True, [5, None, None], [0, 1, 2]),
    ],
)
def test_source_precedence_applies_per_column_and_determines_dry_days(
    spark, variables, overwrite, p, dd
):
    measurements = [("N", "A", day(1), 20.0, 5.0), ("N", "A", day(2), 21.0, None)]
    daily_df = create_small_dataframe(
        spark,
        measurements,
        "network string, site string, obs_date date, swc double, p double",
    )
    weather_archive = archive(
        spark,
        [make_scene(1, "reanalysis", 2)],
        [make_pixel(1, total_precipitation=0.25)],
    )
    catalog_df = stations(spark, station(last=3))
    features_df = features.compile_features(
        daily_df, catalog_df, STATION_KEY, weather_archive, variables, overwrite
    )
    assert features_df.columns == [
        "obs_date",
        "network",
        "site",
        "swc",
        "ts",
        "ta",
        "p",
        "dd",
    ]
    assert [
        row[1:] for row in collect_sorted(features_df, "obs_date", "swc", "p", "dd")
    ] == list(zip([20, 21, None], p, dd))


def test_all_products_of_a_point_share_one_date_range(spark):
    samples_df = table(
        spark, "point_samples", [answer(1), answer(3), answer(2, "radar", vv="-7")] * 2
    )
    assert values_by_date(
        points.daily_samples(samples_df).filter("product = 'radar'"), "vv"
    ) == [None, -7, None]
    assert values_by_date(points.point_features(samples_df, ["vv"]), "vv") == [
        None,
        -7,
        None,
    ]


def test_samples_can_be_interpolated_before_daily_resampling(spark):
    samples_df = table(
        spark,
        "point_samples",
        [answer(n, "radar", vv=vv) for n, vv in ((1, "0"), (2, "None"), (4, "10"))],
    )
    assert values_by_date(
        points.point_features(samples_df, ["vv"], sample_fill_limit=1), "vv"
    ) == [0, 5, None, 10]
