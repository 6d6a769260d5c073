"""Tests that a Bloom filter drops unneeded pixels before the shuffle, even when sites are too large to broadcast."""

from dataclasses import replace
from itertools import product

import pytest

from fieldseries.operators import placement
from fieldseries.plans.cells import build_site_cells
from fieldseries.plans.scenes import filter_usable_scenes
from tests.building import (
    archive,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.scans import recorded_plans

POSITIONS = range(-500, 500, 25)


@pytest.fixture
def sites(spark, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 2000)
    return table(spark, "stations", [station(str(x), x) for x in POSITIONS])


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, sites):
    keys_df = sites.selectExpr("int(site) AS x")
    retained_ids = {
        row.id
        for row in placement.bloom_filter_rows(
            spark.range(-500, 500), ["id"], keys_df
        ).collect()
    }
    assert set(POSITIONS) <= retained_ids and len(retained_ids) < 2 * len(POSITIONS)


def test_site_pixels_are_bloom_filtered_before_shuffle(spark, sites):
    radar_archive = archive(
        spark, [make_scene(1, "radar")], [make_pixel(1, x) for x in range(-500, 500)]
    )
    with recorded_plans(spark) as plans:
        assert collect_sorted(
            build_site_cells(sites, ["site"], radar_archive).pixels(), "x"
        ) == [(x,) for x in POSITIONS]
    assert "sieve_word" in plans[-1].partition("Exchange hashpartitioning")[2]


def test_mask_neighbourhood_pixels_are_bloom_filtered_before_shuffle(spark, sites):
    images = [make_scene(1, "reflectance"), make_scene(2, "cloud_probability")]
    optical_archive = archive(
        spark,
        images,
        [make_pixel(image_id, x) for image_id, x in product((1, 2), range(-510, 500))],
    )
    neighbours_df = build_site_cells(
        sites,
        ["site"],
        replace(optical_archive, scenes=filter_usable_scenes(optical_archive.scenes)),
    ).surroundings(2)
    with recorded_plans(spark) as plans:
        assert collect_sorted(neighbours_df, "image_id", "x") == [
            (image_id, x + dx)
            for image_id, x, dx in product((1, 2), POSITIONS, range(-2, 3))
        ]
    assert "sieve_word" in plans[-1].partition("Exchange hashpartitioning")[2]
