"""End-to-end tests for the settings-driven jobs, including failures, restarts and reruns. All inputs are synthetic."""

from dataclasses import replace
from datetime import date
from math import nan
from pathlib import Path

import numpy as np
import pytest
from fieldseries.jobs.harmonise import harmonise
from fieldseries.jobs.predict import load_trained_model
from fieldseries.jobs.project import Project
from fieldseries.jobs.refresh import DailyStore
from fieldseries.jobs.scene_store import SceneStore
from fieldseries.model.training import TrainingConfig
from fieldseries.plans import features, network
from fieldseries.plans.sampling import sample_at_sites
from fieldseries.queries import models
from fieldseries.schemas import STATION_KEY
from fieldseries.settings import Settings
from fieldseries.sources.outputs import KeyedTable
from fieldseries.sources.tables import WRITE_OPTIONS
from tests.building import (
    GRID,
    archive,
    day,
    make_timestamp,
    make_pixel,
    make_reading,
    make_scene,
    station,
    table,
    collect_sorted,
    write_files,
    write_tables,
)

TOWER_FILES = {
    "_2019/A/T_A_METEO_01.csv": "TIMESTAMP_START,P,SWC_1\n201901010000,1,20\nbroken\n201901020000,0,30\n",
    "2019/A/T_A_METEO_02.csv": "TIMESTAMP_START,P\n201901090000,1\n",
    "T_C_METEO_01.csv": "",
    ".old/A/T_A_SITEINFO.csv": 'VARIABLE,DATAVALUE\nSITE_NAME,"Bog, ""old"" "\nLOCATION_LAT,1\nLOCATION_LONG,2\n',
    "2019/A/T_A_VARINFO_METEO_01.csv": "VARIABLE,UNIT\nP,mm\n",
    "2019/A/photos.gz": "not really compressed",
    "T_B_METEO_01.csv": "TIMESTAMP_START,P\n201901010000,1\n",
}

format_sensor_header = (
    "N  N  {}  41.5  -5.25  720.00  0.00  0.05  Made-up Probe\r".format
)
SENSOR_FILES = {
    "N/A/N_N_A_sm_0.000000_0.050000_Probe.stm": format_sensor_header("A")
    + "2019/01/01 00:00   0.2500 G M\r"
    "2019/01/01 01:00   0.9000 D01,D03 M\rbroken\r2019/01/02 23:00   nan G\r",
    "N/_A/N_N_A_ts_0.000000_0.050000_Probe.stm": format_sensor_header("A")
    + "2019/01/02 00:00  -1.5000 G M\r",
    "N/B/N_N_B_sm_0.000000_0.050000_Probe.stm": format_sensor_header("B")
    + "2019/01/01 00:00   0.5000 G M\r",
    "N/C/N_N_C_sm_0.000000_0.050000_Probe.stm": "cut short\n2019/01/01 00:00   0.5000 G M\n",
    "Readme.txt": "Not a sensor.\nNor this.\n",
}


def create_project(spark, work_dir, input_dir: str, **settings) -> Project:
    input_settings = {
        "station_dir": input_dir,
        "station_format": "parquet",
        "scene_dir": input_dir,
    }
    return Project(spark, Settings(str(work_dir), **input_settings, **settings))


def with_settings(project: Project, **overrides) -> Project:
    return Project(project.spark, replace(project.settings, **overrides))


def write_csv(df, path) -> str:
    df.write.options(**WRITE_OPTIONS["csv"]).csv(str(path))
    return str(path)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "s.toml",
            'work_dir = "w"\nvariables = ["TS", "dd"]\nrecipe.rate.mode = "halving"\ncalendar.end = 2019-01-01',
        ),
        (
            "s.yml",
            "work_dir: w\nvariables: [TS, dd]\nrecipe: {rate: {mode: halving}}\ncalendar: {end: '2019-01-01'}",
        ),
    ],
)
def test_settings_files_support_nested_keys(tmp_path, name, text):
    if name.endswith(".yml"):
        pytest.importorskip("yaml")
    settings = Settings.from_file(f"{write_files(tmp_path, {name: text})}/{name}")
    assert (settings.variables, settings.calendar.end) == (
        ("ts", "dd"),
        date(2019, 1, 1),
    )
    assert (settings.recipe.rate.mode, settings.recipe.network.inputs) == ("halving", 2)


@pytest.mark.parametrize(
    "line",
    [
        'source = "buoys"',
        'variables = ["wind"]',
        "depth_range = [1, 0]",
        'project = "../x"',
        'drop_frozen = "no"',
        "typo = 1",
    ],
)
def test_invalid_setting_raises_error_naming_the_key(tmp_path, line):
    settings_dir = write_files(tmp_path, {"s.toml": f'work_dir = "w"\n{line}'})
    with pytest.raises(ValueError, match=line.split()[0]):
        Settings.from_file(f"{settings_dir}/s.toml")


def test_example_settings_match_defaults():
    example = Settings.from_file(Path(__file__).parent.parent / "settings.example.toml")
    assert example == Settings(
        example.work_dir, station_dir=example.station_dir, scene_dir=example.scene_dir
    )


def test_harmonise_filters_by_configured_networks_and_depths(spark, tmp_path):
    deep_layer = {"depth_from": 0.1, "depth_to": 0.2}
    readings = [
        make_reading(1, 0.25),
        make_reading(1, 0.5, sensor_id=2, **deep_layer),
        make_reading(1, 0.75, network="other", **deep_layer),
    ]
    write_csv(
        table(spark, "sensor_readings", readings), tmp_path / "sensor_readings.csv"
    )
    write_csv(
        table(spark, "stations", [station(), station("B")]), tmp_path / "stations.csv"
    )
    settings = Settings(
        str(tmp_path),
        station_dir=str(tmp_path),
        networks=("N",),
        depth_range=(0.1, 0.3),
    )
    project = Project(spark, settings)
    assert collect_sorted(harmonise(project), "network", "swc") == [("N", 50)]
    assert collect_sorted(
        project.published("network/rejected_stations"), "site", "reason"
    ) == [("B", "no_daily_rows")]


def test_harmonise_processes_sensor_files_for_configured_sites(spark, tmp_path):
    download_dir = write_files(tmp_path / "download", SENSOR_FILES)
    project = Project(
        spark,
        Settings(
            str(tmp_path),
            station_dir=download_dir,
            station_format="stm",
            sites=("A", "C"),
        ),
    )
    assert collect_sorted(harmonise(project)) == [
        (day(1), "N", "A", 25, None),
        (day(2), "N", "A", None, -1.5),
    ]
    assert collect_sorted(project.catalog.read()) == [
        ("N", "A", 41.5, -5.25, day(1), day(2), 2)
    ]
    assert collect_sorted(
        project.published("network/rejected_lines"), "line_no", "reason"
    ) == [(4, "field_count")]
    rejected_files = collect_sorted(
        project.published("network/rejected_files"), "status", "data_lines"
    )
    assert rejected_files == [("bad_header", 1), ("ignored", None)]


def test_harmonise_fails_before_commit_when_too_many_lines_are_rejected(
    spark, tmp_path
):
    input_settings = {
        "station_dir": write_files(tmp_path / "download", SENSOR_FILES),
        "station_format": "stm",
    }
    project = Project(
        spark, Settings(str(tmp_path), **input_settings, max_rejected_share=0.1)
    )
    with pytest.raises(ValueError, match="1 of 6 lines"):
        harmonise(project)
    assert (
        not project.daily.commits()
        and project.published("network/rejected_lines").count() == 1
    )


def test_footprints_are_computed_once_per_export_version(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        grids=[GRID],
        scenes=[make_scene(1, "radar")],
        pixels=[make_pixel(1)],
    )
    project = create_project(spark, tmp_path, input_dir)
    first_files, second_files = (
        project.scenes().footprints.inputFiles() for _ in range(2)
    )
    assert first_files == second_files
    table(spark, "pixels", [make_pixel(1, x=9)]).write.mode("append").parquet(
        f"{input_dir}/pixels.parquet"
    )
    assert collect_sorted(project.scenes().footprints, "min_x", "max_x") == [(0, 9)]


def test_run_all_stages_predicts_every_station_day_and_beats_mean_baseline(
    spark, small_tables
):
    predictions = models.run_all_stages(spark, small_tables).toPandas()
    assert (
        predictions.predicted_swc.between(-20, 100).all()
        and predictions.groupby(list(STATION_KEY)).split.nunique().max() == 1
    )
    labelled = predictions.dropna(subset="swc")
    assert set(labelled.split) == {"train", "validation", "test"}
    holdout = labelled[labelled.split != "train"]
    train_mean = labelled[labelled.split == "train"].swc.mean()
    assert (holdout.predicted_swc - holdout.swc).abs().mean() < (
        train_mean - holdout.swc
    ).abs().mean()


def test_scene_store_deduplicates_images_across_partial_loads(spark, tmp_path, capsys):
    images = [
        make_scene(1, "radar"),
        make_scene(2, "reanalysis", 400),
        make_scene(3, "radar", grid_id="unknown"),
    ]
    pixels = [
        make_pixel(1, vv=-7.0),
        make_pixel(1, vv=-7.0),
        make_pixel(3),
        make_pixel(4),
        make_pixel(1, x=1),
        make_pixel(2),
    ]
    store = SceneStore(spark, str(tmp_path))
    for pixel_count in 4, 6, 6:
        store.load(archive(spark, images, pixels[:pixel_count]))
    assert collect_sorted(store.account()) == [
        ("radar", day(1), 2, 1, 2, 1),
        ("reanalysis", day(400), 1, 0, 1, 0),
    ]
    assert collect_sorted(store.quarantine.read(), "image_id", "reason") == [
        (3, "unknown_grid"),
        (4, "unknown_image"),
    ]

    january_radar = store.read(day(1), day(31)).only(["radar"])
    assert collect_sorted(
        sample_at_sites(
            table(spark, "stations", [station()]), STATION_KEY, january_radar
        ),
        "vv",
    ) == [(-7,)]
    january_radar.pixels.explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "radar" in partition_filters and "2019" in partition_filters


def test_pixels_can_arrive_before_or_after_their_image(spark, tmp_path):
    store = SceneStore(spark, str(tmp_path))
    store.load(
        archive(
            spark,
            [make_scene(1, "radar")],
            [make_pixel(1), make_pixel(2), make_pixel(3)],
        )
    )
    store.load(
        archive(
            spark,
            [make_scene(2, "radar")],
            [make_pixel(1), make_pixel(1, x=1)],
            grids=[],
        )
    )
    assert collect_sorted(store.read().pixels, "image_id", "x") == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    assert collect_sorted(store.quarantine.read(), "image_id") == [(3,)]


@pytest.mark.parametrize("failing_table", ["spans", "daily"])
def test_late_readings_upsert_and_delete_days_when_retried_after_failure(
    spark, tmp_path, monkeypatch, failing_table
):
    first_batch = [
        make_reading(3, 0.25),
        make_reading(4, 0.25),
        make_reading(6, 9.0, "soil_temperature"),
    ]
    late_batch = [
        make_reading(3, 0.75, delivered_at=make_timestamp(99)),
        make_reading(4, 5.0, "snow_depth"),
        make_reading(1, 0.5),
        make_reading(7, None),
    ]
    first_batch, late_batch = (
        table(spark, "sensor_readings", batch) for batch in (first_batch, late_batch)
    )
    store = DailyStore(spark, str(tmp_path))
    original_merge = KeyedTable.merge

    def failing_merge(output_table, changes, label):
        if output_table.path.endswith(failing_table):
            raise ConnectionError
        original_merge(output_table, changes, label)

    store.apply(first_batch, "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", failing_merge)
        store.apply(late_batch, "late")
    with pytest.raises(RuntimeError, match="interrupted"):
        store.apply(first_batch, "next")
    store.apply(late_batch, "late")
    store.apply(late_batch, "late")

    assert store.daily.labels() == ["first", "late"]
    columns = "obs_date", "swc", "ts"
    assert collect_sorted(store.daily.read(), *columns) == collect_sorted(
        network.network_days(first_batch.union(late_batch)), *columns
    )
    assert collect_sorted(store.daily.read(), "obs_date", "last_delivered_at")[1:3] == [
        (day(2), None),
        (day(3), make_timestamp(99)),
    ]
