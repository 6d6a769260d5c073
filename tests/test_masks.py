"""Tests for cloud masks and patches against hand-written cases and a per-cell reference implementation."""

import math
import random
from dataclasses import replace

import pytest

from fieldseries.operators import bitmaps
from fieldseries.operators.components import connected_components, find_raster_patches
from fieldseries.plans import masks, rasters, scenes
from fieldseries.plans.cells import build_site_cells
from fieldseries.plans.masks import MaskRules
from fieldseries.plans.scenes import filter_usable_scenes
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    archive,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.masking import disc_offsets, reference_mask, reference_patches, square


def build_optical_image(
    spark, cells: dict[tuple[int, int], dict], azimuth: float | None = 180.0
):
    """Build an archive with one optical image and its cloud probability image. Cells default to bright, cloud-free land."""
    reflectance_pixels = [
        make_pixel(1, x, y, **{"b8": 3000.0, "scl": 4, **bands, "probability": None})
        for (x, y), bands in cells.items()
    ]
    probability_pixels = [
        make_pixel(2, x, y, probability=bands.get("probability", 0.0))
        for (x, y), bands in cells.items()
    ]
    images = [
        make_scene(1, "reflectance", solar_azimuth=azimuth),
        make_scene(2, "cloud_probability"),
    ]
    return archive(
        spark, images, reflectance_pixels + probability_pixels + reflectance_pixels[:5]
    )


def generate_cloudy_cells(seed: int) -> dict[tuple[int, int], dict]:
    """Generate random clouds, dark ground and specks in all four quadrants, with some cells missing."""
    rng = random.Random(seed)
    cells = {cell: {} for cell in square(-70, 70) if rng.random() > 0.02}
    for band, value, count in ("probability", 90.0, 25), ("b8", 500.0, 70):
        for _ in range(count):
            x, y = rng.randint(-70, 70), rng.randint(-70, 70)
            for dx, dy in disc_offsets(rng.randint(0, 9)):
                cells.get((x + dx, y + dy), {})[band] = value
    return cells


def test_pairing_requires_cloud_cover_within_limit_and_a_probability_image(spark):
    cloudy_pct_by_image = {1: 80.0, 2: 80.5, 3: None, 4: math.nan}
    images = [
        make_scene(image_id, "reflectance", cloudy_pct=cloudy_pct)
        for image_id, cloudy_pct in cloudy_pct_by_image.items()
    ]
    images += [
        make_scene(5, "reflectance", scene_id="alone"),
        make_scene(9, "cloud_probability"),
        make_scene(8, "cloud_probability"),
    ]
    pairs_df = scenes.pair_optical_scenes(
        table(spark, "scenes", [*images, make_scene(7, "radar")])
    )
    assert collect_sorted(pairs_df, "image_id", "probability_image_id", "partners") == [
        (1, 8, 2)
    ]


def test_thresholds_are_exclusive_and_null_or_non_finite_values_are_not_flagged(spark):
    cases = [
        ({"probability": 50.0}, False, False),
        ({"probability": 51.0}, True, False),
        ({"probability": math.nan, "b8": -math.inf}, False, False),
        ({"b8": 1499.0}, False, True),
        ({"b8": 1500.0}, False, False),
        ({"b8": 100.0, "scl": 6}, False, False),
        ({"b8": 100.0, "scl": None}, False, False),
        ({"b8": None, "scl": None}, False, False),
    ]
    mask_df = masks.cloud_mask(
        build_optical_image(
            spark, {(x, 0): bands for x, (bands, *_) in enumerate(cases)}
        )
    )
    expected = [
        (x, bands.get("b8", 3000), *flags) for x, (bands, *flags) in enumerate(cases)
    ]
    assert collect_sorted(mask_df, "x", "b8", "cloud", "dark") == expected


def test_southern_sun_projects_shadows_one_kilometre_north(spark):
    cells = {(5 * x, 5 * y): {} for x in (19, 20, 21) for y in range(15, 35)} | {
        (100, 100): {"probability": 90.0}
    }
    projected_df = masks.shadow_blocks(build_optical_image(spark, cells)).filter(
        "projected"
    )
    assert collect_sorted(projected_df, "block_x", "block_y") == [
        (20, y) for y in range(20, 31)
    ]


def test_mask_removes_specks_and_dilates_clouds(spark):
    cells = dict.fromkeys(square(-10, 10), {}) | dict.fromkeys(
        [*square(-2, 2), (9, 9)], {"probability": 90.0}
    )
    image = build_optical_image(spark, cells)
    summary_df = masks.mask_summary(image)
    assert collect_sorted(
        summary_df, "cells", "cloud_cells", "masked_cells", "speck_cells"
    ) == [(441, 26, 81, 1)]
    assert collect_sorted(masks.cloud_patches(image)) == [
        (1, -2, -2, 25, 2, -2, 2, True),
        (1, 9, 9, 1, 9, 9, 9, False),
    ]


@pytest.mark.parametrize(
    ("azimuth", "tile", "rules"),
    [
        (141.3, bitmaps.TILE_SIZE, MaskRules()),
        (90.0, 60, MaskRules()),
        (305.7, 60, MaskRules(shadow_distance_m=2000, speck_radius_m=60, margin_m=260)),
        (None, 120, MaskRules(speck_radius_m=0, margin_m=0)),
    ],
)
def test_mask_matches_reference_regardless_of_tile_size(spark, azimuth, tile, rules):
    cells = generate_cloudy_cells(seed=tile)
    mask_df = bitmaps.unpack_pixels(
        masks.build_mask_words(build_optical_image(spark, cells, azimuth), rules, tile),
        masks.MASK_BANDS,
    )
    assert collect_sorted(mask_df) == reference_mask(cells, azimuth, rules)


def test_pruning_to_site_neighbourhoods_preserves_mask_at_sites(spark):
    cells = generate_cloudy_cells(seed=3)
    rules = MaskRules(shadow_distance_m=300)
    site_coords = [(x, x // 7) for x in range(-70, 71)]
    sites_df = table(spark, "stations", [station(str(x), x, y) for x, y in site_coords])
    image = build_optical_image(spark, cells, 170.0)
    paired_archive = replace(image, scenes=filter_usable_scenes(image.scenes))
    pruned_archive = replace(
        image,
        pixels=build_site_cells(sites_df, ["site"], paired_archive).surroundings(
            rules.reach
        ),
    )
    actual = collect_sorted(masks.cloud_mask(pruned_archive, rules, bands=()))
    assert len(actual) < len(cells)
    assert {
        row for row in reference_mask(cells, 170.0, rules) if row[1:3] in site_coords
    } <= set(actual)


def noise() -> set:
    rng = random.Random(5)
    return {cell for cell in square(-100, 100) if rng.random() < 0.59}


def snake() -> set:
    return {
        (x, y)
        for x, y in square(-100, 100)
        if y % 2 == 0 or x == (100 if y % 4 == 1 else -100)
    }


@pytest.mark.parametrize("shape", [noise, snake])
def test_patches_match_flood_fill_across_tiles(spark, shape):
    cells = shape()
    marked_cells = {(x, y) for x, y in cells if x % 9 == y % 9 == 0}
    pixels_df = create_small_dataframe(
        spark, [(1, *cell) for cell in cells], "image_id bigint, x int, y int"
    )
    patches_df = find_raster_patches(
        bitmaps.pack_pixels(pixels_df, mark="x % 9 = 0 AND y % 9 = 0"),
        "present",
        "mark",
        tile=60,
    )
    assert collect_sorted(patches_df) == reference_patches(cells, marked_cells)


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = list(range(600))
    random.Random(2).shuffle(nodes)
    chains = nodes[:400], nodes[400:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(7, 7)]
    roots_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert dict(collect_sorted(roots_df)) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_band_quantiles_ignore_duplicate_pixels_and_non_finite_values(spark):
    pixels = [make_pixel(1, x, vv=float(x)) for x in range(1, 101)] * 2 + [
        make_pixel(1, 0, vv=math.nan),
        make_pixel(7, vv=0.0),
    ]
    quantiles_df = rasters.band_quantiles(
        archive(spark, [make_scene(1, "radar", number=365)], pixels)
    )
    assert collect_sorted(quantiles_df) == [
        ("radar", "vv", 2019, 100, 1, 100, 2, 50, 98)
    ]
