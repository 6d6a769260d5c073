"""Tests for streams with late, duplicate and out-of-order rows, restarting the stream for each batch."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from fieldseries.model.network import Model, Network
from fieldseries.model.scoring import fill_moisture_gaps
from fieldseries.schemas import STATION_KEY
from fieldseries.sources.outputs import KeyedTable
from fieldseries.sources.tables import stream_files
from fieldseries.streaming.estimates import moisture_estimate_stream
from fieldseries.streaming.imagery import scene_pair_stream, site_sample_stream
from fieldseries.streaming.points import dry_day_stream, first_sample_stream
from fieldseries.streaming.stations import station_daily_stream, tower_file_stream
from tests import building
from tests.building import (
    answer,
    day,
    make_timestamp,
    make_pixel,
    make_reading,
    make_scene,
    table,
    collect_sorted,
)
from tests.comparing import assert_same_rows
from tests.modelling import CALENDAR, HOLDOUT_ROWS, build_dataset, generate_panel_rows
from tests.scans import recorded_plans


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that streams batches of rows in order, yielding the output table after each."""

    def run_batches(
        table_name: str, open_stream: Callable, *batches: list[dict]
    ) -> Iterator[DataFrame]:
        for batch_id, rows in enumerate(batches):
            table(spark, table_name, rows).write.mode("ignore").parquet(
                str(tmp_path / "incoming" / str(batch_id))
            )
            stream = open_stream(
                stream_files(spark, str(tmp_path / "incoming"), table_name),
                str(tmp_path / "stream"),
            )
            stream.catch_up()
            yield stream.table.read()

    return run_batches


def test_late_readings_update_daily_aggregates(replay):
    first_batch = [
        make_reading(1, 0.25),
        make_reading(2, 4.0, "soil_temperature"),
        make_reading(3, None),
    ]
    late_batch = [
        make_reading(1, 0.25),
        make_reading(1, 1.0),
        make_reading(1, 5.0, "snow_depth"),
        make_reading(2, 0.125),
    ]
    snapshots = replay("sensor_readings", station_daily_stream, first_batch, late_batch)
    before, after = (collect_sorted(df.drop(*STATION_KEY)) for df in snapshots)
    assert before == [(day(1), 1, 25, None, False)]
    assert after == [(day(1), 3, 50, None, True), (day(2), 1, 12.5, 4, False)]


def test_batch_retry_after_partial_write_is_idempotent(replay, monkeypatch):
    def failing_merge(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", failing_merge)
        list(replay("sensor_readings", station_daily_stream, [make_reading(1, 0.25)]))
    *_, daily_df = replay(
        "sensor_readings",
        station_daily_stream,
        [make_reading(1, 0.25)],
        [make_reading(1, 0.75)],
    )
    assert collect_sorted(daily_df, "moisture_readings", "swc") == [(2, 50)]


def test_tower_files_aggregate_across_batches_and_rejects_accumulate(spark, tmp_path):
    # Synthetic data with a malformed line, a file with no timestamp column, an empty file and a file of another type.
    batches = (
        {
            "_a/T_A_METEO_01.csv": "TIMESTAMP_START,P,TA\n201901010000,1,10\nbroken\n",
            "T_A_METEO_02.csv": "P\n",
        },
        {},
        {"T_C_METEO_01.csv": ""},
        {
            "b/.c/N_A_METEO_01.csv": "TA,TIMESTAMP_START,P\n20,201901010600,-9999\n",
            "T_B_METEO_01.csv": "P\n",
        },
    )
    attributes = table(spark, "site_attributes", building.make_tower_attributes("A"))
    for files in batches:
        download_dir = building.write_files(tmp_path / "download", files)
        stream = tower_file_stream(download_dir, attributes, str(tmp_path / "stream"))
        stream.catch_up()
    assert collect_sorted(stream.table.read()) == [
        ("A", "P", day(1), 1, 1, 1),
        ("A", "TA", day(1), 2, 0, 15),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{stream.folder}/rejected_lines"), "line_no"
    ) == [(3,)]
    rejected = collect_sorted(
        spark.read.parquet(f"{stream.folder}/rejected_files"), "site_id", "status"
    )
    assert rejected == [("A", "ignored"), ("B", "no_timestamp"), ("C", "no_timestamp")]


def test_regular_tower_files_use_file_source_and_are_parsed_once(spark, tmp_path):
    paths = (
        "a b+/T_A_METEO_01.csv",
        "a/.T_A_METEO_01.csv",
        "a/T:2_A_METEO_01.csv",
        "_year=1/T_A_METEO_01.csv",
    )
    files = dict.fromkeys(paths, "TIMESTAMP_START,P\n201901010000,1\n")
    download_dir = building.write_files(tmp_path / "down[load]", files)
    stream = tower_file_stream(
        download_dir,
        table(spark, "site_attributes", building.make_tower_attributes("A")),
        str(tmp_path),
    )
    with recorded_plans(spark) as plans:
        stream.catch_up()
    assert collect_sorted(stream.table.read(), "readings") == [(4,)]
    assert collect_sorted(
        spark.read.parquet(f"{stream.folder}/other_files"), "file_path"
    ) == sorted(zip(paths[1:]))
    assert sum("split(line_text" in plan for plan in plans) == 1


def test_tower_files_arriving_before_batch_retry_are_counted_exactly_once(
    spark, tmp_path, monkeypatch
):
    def ingest_file(path: str):
        download_dir = building.write_files(
            tmp_path / "download", {path: "TIMESTAMP_START,P\n201901010000,1\n"}
        )
        attributes = table(
            spark, "site_attributes", building.make_tower_attributes("A")
        )
        stream = tower_file_stream(download_dir, attributes, str(tmp_path / "stream"))
        stream.catch_up()
        return stream.table.read()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "merge")
        ingest_file("a/T_A_METEO_01.csv")
    assert collect_sorted(
        ingest_file("b/T_A_METEO_01.csv"), "readings", "daily_value"
    ) == [(2, 2)]


def test_images_are_paired_regardless_of_arrival_order(replay):
    first_batch = [
        make_scene(1, "reflectance", 1),
        make_scene(9, "cloud_probability", 2),
        make_scene(3, "reflectance", 2, cloudy_pct=None),
    ]
    cloud_images = [
        make_scene(9 - n, "cloud_probability", n, delivered_at=make_timestamp(400))
        for n in (1, 2)
    ]
    late_batch = [make_scene(2, "reflectance", 2), *cloud_images]
    before, after = (
        collect_sorted(df.drop("scene_id"))
        for df in replay("scenes", scene_pair_stream, first_batch, late_batch)
    )
    assert before == [(1, "waiting", None, None)]
    assert after == [
        (1, "paired", 8, make_timestamp(400)),
        (2, "paired", 7, make_timestamp(3)),
    ]


@pytest.mark.parametrize("grids", [5, 200])
def test_pixels_are_deduplicated_across_batches(spark, replay, grids):
    static_archive = building.archive(
        spark,
        [make_scene(1, "radar")],
        [],
        [building.GRID, *building.make_extra_grids(grids - 1)],
    )
    sites = table(
        spark, "stations", [building.station("A"), building.station("B", x=1)]
    )

    def open_stream(pixels, output_dir):
        return site_sample_stream(
            replace(static_archive, pixels=pixels), sites, STATION_KEY, output_dir
        )

    pixel_a = make_pixel(1, vv=-7.0, vh=-14.0)
    *_, samples = replay(
        "pixels",
        open_stream,
        [pixel_a, pixel_a],
        [make_pixel(1, x=9)],
        [pixel_a, make_pixel(1, x=1, vv=-8.0)],
    )
    assert collect_sorted(samples, "site", "band", "band_value") == [
        ("A", "vh", -14),
        ("A", "vv", -7),
        ("B", "vv", -8),
    ]


def test_sample_with_earlier_event_time_replaces_stored_sample(replay):
    noon_sample = answer(1, "radar", hour=12, vv="-7")
    snapshots = replay(
        "point_samples",
        first_sample_stream,
        [noon_sample],
        [answer(1, "radar", hour=6, vv="None")],
        [noon_sample],
    )
    assert [collect_sorted(df, "vv") for df in snapshots] == [
        [(-7,)],
        [(None,)],
        [(None,)],
    ]


@pytest.mark.parametrize("open_stream", [first_sample_stream, dry_day_stream])
def test_stream_recovers_from_failure_after_final_write(
    replay, monkeypatch, open_stream
):
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise ConnectionError

    dry_morning = [answer(1, hour=6, total_precipitation="0")]
    wet_noon = [answer(1, total_precipitation="1")]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        list(replay("point_samples", open_stream, dry_morning))
    before, after = (
        collect_sorted(df)
        for df in replay("point_samples", open_stream, dry_morning, wet_noon)
    )
    assert before == after and len(after) == 1


def test_late_sample_can_retract_last_rain_date(replay):
    first_batch = [
        answer(n, total_precipitation=rain)
        for n, rain in ((2, "0.1"), (5, "0.1"), (9, "0"))
    ]
    second_batch = [answer(9, hour=23, total_precipitation="0.1"), answer(10)]
    late_batches = [answer(5, hour=1)], [answer(2, hour=1), answer(20, "radar")]
    snapshots = replay(
        "point_samples", dry_day_stream, first_batch, second_batch, *late_batches
    )
    states = [
        row for df in snapshots for row in collect_sorted(df, "last_rain_date", "dd")
    ]
    assert states == [(day(5), 4), (day(5), 5), (day(2), 8), (None, 9)]


def test_streaming_estimates_match_batch_estimates(spark, replay, tmp_path):
    rows = [
        row
        for row in generate_panel_rows(5)
        if row["site"] != "s4" or row["date_text"].endswith("5/02/2019")
    ]
    dataset = build_dataset(spark, rows)
    model = Model(Network(), Network().initial_weights(seed=0))

    def open_stream(panel_stream, output_dir):
        holdout = table(spark, "holdout_sites", HOLDOUT_ROWS)
        return moisture_estimate_stream(
            panel_stream, holdout, dataset.scaler, model, output_dir, CALENDAR
        )

    january, february = (
        [row for row in rows if (row["date_text"][3:5] == "01") == is_january]
        for is_january in (True, False)
    )
    invalid_rows = [
        january[0] | {"row_id": 9001, "ts": 99.0},
        february[0] | {"row_id": 9002},
        {"row_id": 9003, "site": "s0"},
    ]
    *_, estimates = replay("model_panel", open_stream, january, february + invalid_rows)
    assert_same_rows(
        estimates,
        fill_moisture_gaps(dataset.panel, dataset.scaler, model, CALENDAR).select(
            estimates.columns
        ),
    )
    rejected = spark.read.parquet(str(tmp_path / "stream" / "rejected_rows"))
    assert collect_sorted(rejected, "row_id", "reason") == [
        (9001, "late"),
        (9002, "superseded"),
        (9003, "bad_date"),
    ]
