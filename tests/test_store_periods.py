"""Tests that reading date ranges from a scene store neither lists nor loads the rest of its history."""

import re

import pytest

from fieldseries.jobs.project import Project
from fieldseries.jobs.scene_store import SceneStore
from fieldseries.operators import placement
from fieldseries.plans.scenes import SceneArchive
from fieldseries.settings import Settings
from fieldseries.sources.tables import create_small_dataframe
from tests.building import (
    archive,
    day,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)

# Image 2 is the cloud probability image paired with image 1, although it is dated months later.
IMAGES = [
    make_scene(1, "reflectance", 2, scene_id="s"),
    make_scene(2, "cloud_probability", 100, scene_id="s"),
    make_scene(3, "radar", 2, hour=0),
    make_scene(4, "radar", 3, hour=0),
    make_scene(5, "radar", 1),
    make_scene(6, "odd {name}/*", 200),
    make_scene(7, "radar", 300),
]
PIXELS = [
    make_pixel(1, b4=1000.0, b8=3000.0),
    make_pixel(2, probability=99.0),
    *(make_pixel(image_id, vv=-7.0) for image_id in range(3, 8)),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> SceneStore:
    scene_store = SceneStore(spark, str(tmp_path_factory.mktemp("store")))
    scene_store.load(archive(spark, IMAGES, PIXELS))
    return scene_store


def during(store: SceneStore, *periods: tuple) -> SceneArchive:
    rows = [tuple(day_no and day(day_no) for day_no in period) for period in periods]
    return store.during(
        create_small_dataframe(store.spark, rows, "start_date date, end_date date")
    )


def get_input_file_months(scene_archive: SceneArchive) -> set[str]:
    return {
        re.search(r"obs_month=(\d+-\d+)", path)[1]
        for path in scene_archive.pixels.inputFiles()
    }


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_period_filter_reads_only_matching_and_paired_images(
    store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", broadcast_bytes)
    filtered_archive = during(
        store, (2, 2), (2, 2), (150, 250), (None, 300), (301, 299)
    )
    assert (
        collect_sorted(filtered_archive.scenes, "image_id")
        == collect_sorted(filtered_archive.footprints, "image_id")
        == [(1,), (2,), (3,), (6,)]
    )
    assert get_input_file_months(filtered_archive) == {"2019-01", "2019-04", "2019-07"}


def test_project_reads_only_month_partitions_within_station_periods(
    spark, store, tmp_path
):
    project = Project(spark, Settings(str(tmp_path), scene_dir=store.folder))
    catalog_df = table(spark, "stations", [station(first=290, last=310)])
    assert get_input_file_months(project.scenes(periods=catalog_df)) == {"2019-10"}


def test_period_covering_all_dates_matches_full_read(store):
    filtered_archive = during(store, (1, 300))
    full_archive = store.read()
    for name in "scenes", "pixels", "footprints":
        assert collect_sorted(getattr(filtered_archive, name)) == collect_sorted(
            getattr(full_archive, name)
        )


def test_no_periods_returns_empty_archive_with_same_pixel_schema(store):
    filtered_archive = during(store)
    assert (
        filtered_archive.scenes.isEmpty()
        and filtered_archive.pixels.isEmpty()
        and filtered_archive.pixels.dtypes == store.read().pixels.dtypes
    )
