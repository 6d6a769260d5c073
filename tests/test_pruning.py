"""Tests for pruning during sampling: pixels that no site needs are neither masked nor read from a scene store."""

from dataclasses import replace
from itertools import product

import pytest

from fieldseries.jobs.scene_store import SceneStore
from fieldseries.operators import placement, pruning
from fieldseries.plans import cells
from fieldseries.plans.sampling import sample_at_sites
from fieldseries.plans.scenes import (
    STORAGE_TILE_SIZE,
    SceneArchive,
    filter_usable_scenes,
)
from fieldseries.sources.outputs import Table
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    GRID,
    archive,
    make_extra_grids,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.scans import recorded_plans, count_scanned_rows
from tests.sessions import LARGE_DATA_CONF, configured


@pytest.mark.parametrize(
    ("count", "broadcast_bytes"), [(1, 1 << 20), (200, 1 << 20), (200, 0)]
)
def test_mask_input_per_site_does_not_grow_with_grid_count(
    spark, monkeypatch, count, broadcast_bytes
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", broadcast_bytes)
    grids = [GRID, *make_extra_grids(count - 1)]
    radius = 3
    # Each grid has one image pair within its site's date range and one after it.
    images = [
        make_scene(
            4 * grid_index + image_index,
            product_name,
            day,
            grid_id=grid["grid_id"],
            scene_id=f"{grid_index}-{day}",
        )
        for grid_index, grid in enumerate(grids)
        for image_index, (day, product_name) in enumerate(
            product((1, 9), ("reflectance", "cloud_probability"))
        )
    ]
    pixel_exprs = (
        "id div 900 AS image_id",
        "int(id % 30) AS x",
        "int(id div 30 % 30) AS y",
    )
    pixels_df = spark.range(len(images) * 900).selectExpr(*pixel_exprs)
    optical_archive = SceneArchive(
        table(spark, "grids", grids),
        filter_usable_scenes(table(spark, "scenes", images)),
        pixels_df,
    )
    site_coords = {
        grid_index: (3 + grid_index % 24, 3 + grid_index // 24 * 2)
        for grid_index in range(count)
    }
    sites_df = table(
        spark,
        "stations",
        [
            station(str(grid_index), 64 * grid_index + x, y)
            for grid_index, (x, y) in site_coords.items()
        ],
    )

    neighbourhood_df = cells.build_site_cells(
        sites_df, ["site"], optical_archive
    ).surroundings(radius)
    offsets = range(-radius, radius + 1)
    assert collect_sorted(neighbourhood_df, "image_id", "x", "y") == [
        (4 * grid_index + image_index, x + dx, y + dy)
        for grid_index, (x, y) in site_coords.items()
        for image_index, dx, dy in product((0, 1), offsets, offsets)
    ]


def test_semi_join_filters_pixels_before_shuffle_with_few_sites_and_many_images(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 2000)
    pixels = [make_pixel(image_id, x) for image_id in range(50) for x in range(9)]
    radar_archive = archive(
        spark, [make_scene(image_id, "radar") for image_id in range(50)], pixels
    )
    site_pixels_df = cells.build_site_cells(
        table(spark, "stations", [station("A"), station("B", 8)]),
        ["site"],
        radar_archive,
    ).pixels()
    with recorded_plans(spark) as plans:
        assert collect_sorted(site_pixels_df, "image_id", "x") == list(
            product(range(50), (0, 8))
        )
    assert "LeftSemi" in plans[-1].partition("Exchange hashpartitioning(image_id")[2]


def test_probability_image_is_pruned_to_cells_of_paired_reflectance_image(
    spark, tmp_path
):
    images = [
        make_scene(1, "reflectance", scene_id="s"),
        make_scene(2, "cloud_probability", 90, scene_id="s", grid_id="g1"),
    ]
    store = SceneStore(spark, str(tmp_path))
    pixels = [make_pixel(image_id, x) for image_id in (1, 2) for x in range(-2, 3)]
    store.load(archive(spark, images, pixels, [GRID, *make_extra_grids(1)]))
    stored_archive = replace(
        store.read(), scenes=filter_usable_scenes(store.scenes.read())
    )
    neighbourhood_df = cells.build_site_cells(
        table(spark, "stations", [station()]), ["site"], stored_archive
    ).surroundings(1)
    assert collect_sorted(neighbourhood_df, "image_id", "x") == list(
        product((1, 2), (-1, 0, 1))
    )


def test_joining_sites_to_global_grid_avoids_key_skew(spark, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    global_grid = GRID | {
        "origin_lon": -180.0,
        "origin_lat": -90.0,
        "step_lon": 10.0,
        "step_lat": 10.0,
    }
    coords = list(product(range(36), range(18)))
    reanalysis_archive = archive(
        spark,
        [make_scene(1, "reanalysis")],
        [make_pixel(1, x, y, vv=float(x * y)) for x, y in coords],
        [global_grid],
    )
    sites = [
        station(f"{x} {y}", longitude=10.0 * x - 175, latitude=10.0 * y - 85)
        for x, y in coords
    ]
    with configured(spark, LARGE_DATA_CONF):
        site_cells = cells.build_site_cells(
            table(spark, "stations", sites), ["site"], reanalysis_archive
        )
        samples = collect_sorted(site_cells.match(site_cells.pixels()), "site", "vv")
    assert samples == sorted((f"{x} {y}", x * y) for x, y in coords)
    join_key = ["side", "square_lon", "square_lat"]
    key_counts_df = (
        cells._explode_site_bins(site_cells.rows)
        .join(cells._explode_image_bins(site_cells.images), join_key)
        .groupBy(join_key)
        .count()
    )
    assert max(collect_sorted(key_counts_df, "count")) <= (16,)


def test_z_order_interleaves_bits(spark):
    coords = [
        (0, 0),
        (1, 0),
        (0, 1),
        (5, 9),
        (-1, 0),
        (-3, -70_000),
        (2**31 - 1, 12_345),
    ]
    keys = (
        create_small_dataframe(spark, coords, "x int, y int")
        .selectExpr(pruning.z_order("x", "y", 16))
        .collect()
    )
    expected = [
        sum(
            (x >> bit & 1) << 2 * bit | (y >> bit & 1) << 2 * bit + 1
            for bit in range(16)
        )
        for x, y in coords
    ]
    assert [key for (key,) in keys] == expected


def test_distant_tiles_are_pruned_even_when_many_tiles_are_requested(
    spark, tmp_path, monkeypatch
):
    # Sites occupy every second tile in 150 rows of 300 tiles. The last four stored tiles fall between occupied ones.
    tiles = [(0, 0), (0, 1), (2, 0), (298, 149), (1, 0), (3, 1), (151, 70), (297, 3)]
    pixels = [
        make_pixel(1, STORAGE_TILE_SIZE * column + x, STORAGE_TILE_SIZE * row)
        for column, row in tiles
        for x in range(10)
    ]
    store = SceneStore(spark, str(tmp_path))
    store.load(
        archive(
            spark,
            [make_scene(1, "radar")],
            pixels,
            [GRID | {"step_lon": 2.0**-12, "step_lat": 2.0**-12}],
        )
    )
    sites_df = spark.range(150 * 150).selectExpr(
        "id AS site",
        "(id % 150) / 2 + 9.5D / 4096 AS longitude",
        "(id div 150) / 4 AS latitude",
        "DATE'2019-01-01' AS start_date",
        "start_date AS end_date",
    )
    for max_keys, expected_tiles_read in (pruning.MAX_FOLDER_KEYS, 4), (3, 6):
        monkeypatch.setattr(pruning, "MAX_FOLDER_KEYS", max_keys)
        samples_df = sample_at_sites(sites_df, ["site"], store.read())
        assert count_scanned_rows(samples_df) == 10 * expected_tiles_read
        assert collect_sorted(samples_df, "site") == [(0,), (1,), (150,), (22_499,)]


def test_scan_skips_most_rows_between_sites_in_opposite_tile_corners(spark, tmp_path):
    radar_archive = archive(spark, [make_scene(1, "radar")], [])
    format_coord_expr = f"int(id {{}} {STORAGE_TILE_SIZE}) - {STORAGE_TILE_SIZE}".format
    tile_df = spark.range(STORAGE_TILE_SIZE**2).selectExpr(
        "1L AS image_id",
        f"{format_coord_expr('%')} AS x",
        f"{format_coord_expr('div')} AS y",
    )
    pixels_df = radar_archive.pixels.unionByName(
        tile_df.selectExpr("*", "double(x * y) AS vv"), allowMissingColumns=True
    )
    store = SceneStore(spark, str(tmp_path))
    store.load(replace(radar_archive, pixels=pixels_df))

    site_coords = {
        "A": (-STORAGE_TILE_SIZE, -STORAGE_TILE_SIZE),
        "B": (-300, -700),
        "C": (-1, -1),
    }
    sites_df = table(
        spark,
        "stations",
        [station(name, *coords) for name, coords in site_coords.items()],
    )
    samples_df = sample_at_sites(sites_df, ["site"], store.read())
    assert count_scanned_rows(samples_df) < STORAGE_TILE_SIZE**2 / 10
    assert collect_sorted(samples_df, "site", "vv") == [
        (name, x * y) for name, (x, y) in site_coords.items()
    ]


def test_load_scans_and_shuffles_batch_once_even_if_it_overlaps_stored_data(
    spark, tmp_path
):
    store = SceneStore(spark, str(tmp_path / "store"))
    pixels = [make_pixel(1, x, vv=float(x)) for x in (0, 0, 1, 1, 5000)]
    store.load(archive(spark, [make_scene(1, "radar")], pixels[:1]))
    table(spark, "pixels", [*pixels, make_pixel(7)]).write.orc(
        str(tmp_path / "delivery")
    )
    batch = replace(
        archive(spark, [make_scene(1, "radar")], []),
        pixels=spark.read.orc(str(tmp_path / "delivery")),
    )
    with recorded_plans(spark) as plans:
        store.load(batch)
    [plan] = [plan for plan in plans if "FileScan orc" in plan]
    assert plan.count("FileScan orc") == 1 and plan.count("- Exchange ") == 1
    assert collect_sorted(store.read().pixels, "x", "vv") == [
        (0, 0),
        (1, 1),
        (5000, 5000),
    ]
    assert collect_sorted(store.quarantine.read(), "image_id") == [(7,)]


def test_retrying_load_that_failed_after_pixel_write_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    store = SceneStore(spark, str(tmp_path))
    batch = archive(spark, [make_scene(1, "radar")], [make_pixel(1)])
    original_write = Table._write

    def failing_write(output_table, *args):
        if output_table.path.endswith("footprints"):
            raise ConnectionError
        return original_write(output_table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", failing_write)
        store.load(batch)
    store.load(batch)
    assert collect_sorted(store.account(), "images", "cells") == [(1, 1)]
