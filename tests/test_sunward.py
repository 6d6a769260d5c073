"""Tests that cloud masking a site's cell only needs nearby pixels and those in the direction of the sun."""

import math
from dataclasses import replace
from itertools import product

import pytest

from fieldseries.functions import named_columns
from fieldseries.jobs.scene_store import SceneStore
from fieldseries.plans.cells import build_site_cells
from fieldseries.plans.masks import BLOCK_SIZE, MaskRules, cloud_mask
from fieldseries.plans.remote import RemoteRules, remote_features
from fieldseries.plans.scenes import filter_usable_scenes
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    archive,
    values_by_date,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.scans import count_scanned_rows

RULES = MaskRules()


@pytest.mark.parametrize(
    "rules", [RULES, MaskRules(shadow_distance_m=300, speck_radius_m=0, margin_m=20)]
)
def test_search_extent_per_side_matches_farthest_relevant_cloud(spark, rules):
    azimuths = [None, math.nan, math.inf, *(step * 4.5 for step in range(-10, 90))]
    images = create_small_dataframe(
        spark, [(azimuth,) for azimuth in azimuths], "solar_azimuth double"
    )
    padding = rules.margin_cells + rules.speck_cells + BLOCK_SIZE - 1
    for azimuth, *extents in images.select(
        "solar_azimuth", *named_columns(**rules.reach_by_side)
    ).collect():
        ray = [(0, 0)]
        if azimuth is not None and math.isfinite(azimuth):
            angle = math.radians(90 - azimuth)
            ray = [
                (round(k * math.cos(angle)), round(k * math.sin(angle)))
                for k in range(rules.shadow_blocks + 1)
            ]
        assert extents == [
            padding + BLOCK_SIZE * abs(bound_fn(offsets))
            for offsets in zip(*ray)
            for bound_fn in (min, max)
        ]
        assert max(extents) <= rules.reach


def test_site_mask_matches_full_image_mask_using_under_a_fifth_of_pixels(spark):
    num_days, width = 48, 2 * RULES.reach + 1
    azimuths = [None, *(7.5 * day_index for day_index in range(1, num_days))]
    images = [
        make_scene(
            2 * day_index + kind_index, kind, day_index + 1, solar_azimuth=azimuth
        )
        for day_index, azimuth in enumerate(azimuths)
        for kind_index, kind in enumerate(("reflectance", "cloud_probability"))
    ]
    # Use dark land with sparse cloud pixels, so that only shadows can mask the site.
    pixels = spark.range(len(images) * width**2).selectExpr(
        f"id div {width**2} AS image_id",
        f"int(id % {width} - {RULES.reach}) AS x",
        f"int(id div {width} % {width} - {RULES.reach}) AS y",
        "IF(pmod(hash(id), 1000) = 0, 99D, 0D) AS probability",
        *("100D AS b4", "300D AS b8", "4 AS scl"),
    )
    optical = archive(spark, images, [])
    optical = replace(
        optical, pixels=optical.pixels.unionByName(pixels, allowMissingColumns=True)
    )
    sites = table(spark, "stations", [station(last=num_days)])

    expected_mask = collect_sorted(
        cloud_mask(optical, bands=()).filter("x = 0 AND y = 0"), "image_id", "cloudmask"
    )
    series = remote_features(
        sites, ["site"], optical, ["ndvi"], RemoteRules(interpolate_index=False)
    )
    assert values_by_date(series, "ndvi") == [
        None if masked else 0.5 for _, masked in expected_mask
    ]
    assert num_days / 5 < sum(masked for _, masked in expected_mask) < 4 * num_days / 5

    cells = build_site_cells(
        sites, ["site"], replace(optical, scenes=filter_usable_scenes(optical.scenes))
    )
    assert (
        cells.surroundings(RULES.reach, **RULES.reach_by_side).count()
        < len(images) * width**2 / 5
    )


def test_shared_cloud_image_covers_all_azimuths_and_tiles_away_from_sun_are_pruned(
    spark, tmp_path
):
    images = [
        make_scene(1, "reflectance", scene_id="s", solar_azimuth=90.0),
        make_scene(2, "reflectance", scene_id="s", solar_azimuth=0.0),
        make_scene(3, "cloud_probability", scene_id="s", solar_azimuth=None),
    ]
    # The site is in the corner of its tile, and the adjacent tile to the west contains many pixels.
    coords = [(20, 20), (70, 20), (20, 70), *product(range(-30, 0), range(10, 30))]
    store = SceneStore(spark, str(tmp_path))
    store.load(
        archive(
            spark,
            images,
            [
                make_pixel(image_id, *coord)
                for image_id in (1, 2, 3)
                for coord in coords
            ],
        )
    )
    stored_archive = replace(
        store.read(), scenes=filter_usable_scenes(store.scenes.read())
    )
    cells = build_site_cells(
        table(spark, "stations", [station(x=20, y=20)]), ["site"], stored_archive
    )

    nearby_df = cells.surroundings(RULES.reach, **RULES.reach_by_side)
    assert count_scanned_rows(nearby_df) == 9
    sunward_pixels = [(1, 70, 20), (2, 20, 70), (3, 70, 20), (3, 20, 70)]
    assert collect_sorted(nearby_df, "image_id", "x", "y") == sorted(
        [*((image_id, 20, 20) for image_id in (1, 2, 3)), *sunward_pixels]
    )
