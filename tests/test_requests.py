"""Tests for serving point requests from a scene store and compiling the results. All input files are synthetic."""

from dataclasses import replace

import pytest

from fieldseries.__main__ import JOBS
from fieldseries.jobs.project import Project
from fieldseries.jobs.scene_store import SceneStore
from fieldseries.settings import Settings
from tests.building import (
    archive,
    day,
    make_pixel,
    make_scene,
    collect_sorted,
    write_files,
)

HEADER = "network,site,longitude,latitude,start_date,end_date,remarks\n"
REQUEST_LINE = "N,A,0.0078125,0.0078125,2019-01-01,2019-01-03,\n"
OTHER_REQUEST_LINES = """N,near,0.0078125,0.0078125,2019-01-02,2019-01-02,
N,far,50,50,2019-01-01,2019-01-03,
N,nowhere,,0,2019-01-01,2019-01-03,
N,never,0,0,2019-01-03,2019-01-01,
N,garbled,east,0,2019-01-01,2019-01-03,
"""
SENSOR_FILE_CONTENT = "N N A 0.0078125 0.0078125 10 0 0.05 Probe\n2019/01/01 00:00 0.25 G\n2019/01/03 00:00 0.5 G\n"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> SceneStore:
    """Build a store with one cloudy pixel on day 1, three radar images (one unusable) on day 2 and full cloud on day 3."""
    images = [
        make_scene(4, "radar", 2, 1),
        make_scene(5, "radar", 2),
        make_scene(6, "radar", 2, instrument_mode="EW"),
    ]
    pixels = [
        make_pixel(image_id, vv=-1e-5 * image_id, b4=1.0) for image_id in (4, 5, 6)
    ]
    for day_no, cloudy_xs in (1, [0]), (3, [0, 1, 2]):
        images += [
            make_scene(day_no, "reflectance", day_no),
            make_scene(-day_no, "cloud_probability", day_no),
        ]
        pixels += [
            make_pixel(day_no, x, b4=2000.0, b8=b8)
            for x, b8 in enumerate([3000.0, 2000.0, 20_000.0])
        ]
        pixels += [make_pixel(-day_no, x, probability=99.0) for x in cloudy_xs]
    scene_store = SceneStore(spark, str(tmp_path_factory.mktemp("store")))
    scene_store.load(archive(spark, images, pixels))
    return scene_store


def test_answer_job_raises_when_scene_store_is_empty(spark, tmp_path):
    path_settings = dict.fromkeys(
        ("scene_dir", "points_dir", "requests_file"), str(tmp_path)
    )
    with pytest.raises(FileNotFoundError, match="no images"):
        JOBS["answer"](Project(spark, Settings(str(tmp_path), **path_settings)))
