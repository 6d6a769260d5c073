"""Tests for lookup, pruning and deduplication when sparse tiles share partitions in a scene store."""

from itertools import product
from pathlib import Path

import pytest

from fieldseries.jobs import scene_store
from fieldseries.jobs.scene_store import SceneStore
from fieldseries.operators import placement
from fieldseries.plans.sampling import sample_at_sites
from fieldseries.plans.scenes import STORAGE_TILE_SIZE
from tests.building import (
    archive,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.scans import recorded_plans, count_scanned_rows

IMAGE_IDS = range(20)


def load(store: SceneStore, columns: list[int]) -> SceneStore:
    """Load one pixel per image into each given tile column, with partitions sized to hold five tiles."""
    pixels = [
        make_pixel(image_id, STORAGE_TILE_SIZE * tile_x, vv=float(tile_x))
        for image_id, tile_x in product(IMAGE_IDS, columns)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scene_store, "PIXELS_PER_FOLDER", 5 * len(IMAGE_IDS))
        store.load(
            archive(
                store.spark,
                [make_scene(image_id, "radar") for image_id in IMAGE_IDS],
                pixels,
            )
        )
    return store


def files(store: SceneStore) -> list[Path]:
    return list(Path(store.pixels.path).rglob("*.parquet"))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> SceneStore:
    return load(
        SceneStore(spark, str(tmp_path_factory.mktemp("store"))), [0, *range(10)]
    )


def test_file_count_scales_with_pixels_not_tiles(store):
    # The input has 220 rows including duplicates, and each partition holds 100.
    assert len(files(store)) == 3
    assert collect_sorted(store.account(), "images", "cells", "repeated_rows") == [
        (20, 200, 20)
    ]


def test_incremental_load_with_different_tile_grouping_appends_only_new_pixels(
    spark, tmp_path
):
    store = load(load(SceneStore(spark, str(tmp_path)), [0, 1, 2]), [2, 3, 4])
    assert len(files(store)) == 2
    assert collect_sorted(store.read().pixels, "image_id", "vv") == list(
        product(IMAGE_IDS, range(5))
    )


def test_sampling_scans_only_the_shared_partition_containing_the_site_tile(
    spark, store
):
    samples_df = sample_at_sites(
        table(spark, "stations", [station(x=7 * STORAGE_TILE_SIZE)]),
        ["site"],
        store.read(),
    )
    assert count_scanned_rows(samples_df) == 5 * len(IMAGE_IDS)
    assert collect_sorted(samples_df, "image_id", "vv") == [
        (image_id, 7) for image_id in IMAGE_IDS
    ]


def test_load_uses_shuffled_hash_join_when_images_exceed_broadcast_limit(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    with recorded_plans(spark) as plans:
        no_broadcast_store = load(SceneStore(spark, str(tmp_path)), [0, *range(10)])
    [plan] = [plan for plan in plans if "is_new" in plan]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert collect_sorted(no_broadcast_store.pixels.read()) == collect_sorted(
        store.pixels.read()
    )
