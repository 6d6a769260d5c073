"""Tests for behaviour that only matters at cluster scale: data skew, pruning, shuffle counts and spilling."""

import re

import pytest

from fieldseries.jobs.scene_store import SceneStore
from fieldseries.operators import placement
from fieldseries.plans import cells, masks, network, sampling, scenes
from fieldseries.plans.remote import remote_features
from fieldseries.plans.scenes import SceneArchive
from fieldseries.queries import load_sql, points, remote
from fieldseries.sources.tables import read_table
from tests import building
from tests.building import GRID, make_pixel, make_scene, station, table
from tests.comparing import assert_same_rows, run_sql
from tests.scans import count_scanned_rows
from tests.sessions import LARGE_DATA_CONF, configured


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_bands(plan: str) -> list[str]:
    """Return the band columns read by each pixel scan in the plan."""
    return re.findall(r"ReadSchema: struct<image_id:bigint,x:int,y:int,(.*)>", plan)


def test_scene_pairing_uses_skew_join_for_hot_scene_id(spark, plan_of):
    images_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS image_id",
        "IF(id % 2 = 0, 'reflectance', 'cloud_probability') AS product",
        "IF(id div 2 % 3 = 0, 'hot', string(id div 2)) AS scene_id",
        "'g' AS grid_id",
        "id AS time_ms",
        "0D AS cloudy_pct",
        "180D AS solar_azimuth",
    )
    with configured(spark, LARGE_DATA_CONF):
        pairs_df = scenes.pair_optical_scenes(images_df)
        assert pairs_df.toArrow().num_rows == 30_000
        assert "skew=true" in plan_of(pairs_df)


def test_hot_cell_uses_skew_join_when_sites_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    cell_expr = "int(id * sign(id % 3))"
    pixels_df = spark.range(60_000, numPartitions=8).selectExpr(
        "1L AS image_id", "xxhash64(id)", f"{cell_expr} AS x", "x AS y"
    )
    archive = SceneArchive(
        table(spark, "grids", [GRID]),
        table(spark, "scenes", [make_scene(1, "radar")]),
        pixels_df,
    )
    sites_df = table(spark, "stations", [station(str(i), i, i) for i in (0, 1, 59_999)])
    with configured(spark, LARGE_DATA_CONF):
        site_pixels_df = cells.build_site_cells(sites_df, ["site"], archive).pixels()
        assert site_pixels_df.toArrow().num_rows == 20_002
        assert "skew=true" in plan_of(site_pixels_df)


def test_cell_shared_by_many_sites_is_salted_across_partitions(spark):
    colocated_sites = [station(str(i)) for i in range(10 * cells.SITES_PER_SALT)]
    sites_df = table(spark, "stations", [*colocated_sites, station("B", x=1)])
    weather_archive = building.archive(
        spark, [make_scene(1, "reanalysis")], [make_pixel(1), make_pixel(1, x=1)]
    )
    samples = sampling.sample_at_sites(sites_df, ["site"], weather_archive)
    samples = samples.selectExpr("site", "spark_partition_id() AS task").toPandas()
    assert samples.site.is_unique and len(samples) == 10 * cells.SITES_PER_SALT + 1
    assert samples.task.value_counts().max() < len(samples) / 2


def test_store_scan_prunes_unneeded_tiles_months_and_products(
    spark, tmp_path, monkeypatch
):
    images = [
        make_scene(1, "radar"),
        make_scene(2, "radar", 40),
        make_scene(3, "reanalysis"),
        make_scene(4, "radar", 70),
    ]
    coords = [
        (tile_x * scenes.STORAGE_TILE_SIZE + x, y)
        for tile_x in range(5)
        for x in range(20)
        for y in range(20)
    ]
    store = SceneStore(spark, str(tmp_path))
    store.load(
        building.archive(
            spark,
            images,
            [
                make_pixel(image_id, x, y, vv=-7.0)
                for image_id in range(1, 5)
                for x, y in coords
            ],
        )
    )
    sites = [
        station("A", last=1),
        station("B", x=4 * scenes.STORAGE_TILE_SIZE + 19, y=19, first=70, last=70),
    ]
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    with configured(spark, LARGE_DATA_CONF):
        series_df = remote_features(
            table(spark, "stations", sites), ["site"], store.read(), ["vv"]
        )
        assert count_scanned_rows(series_df) == 2 * 400
        assert building.collect_sorted(series_df, "site", "vv") == [
            ("A", -7),
            ("B", -7),
        ]


def test_legacy_and_current_ndvi_are_sampled_in_one_pass(spark, tiny_tables, plan_of):
    plan = plan_of(remote.vegetation_index_literal(spark, tiny_tables), "formatted")
    assert get_scanned_bands(plan) == [
        "b4:double,b8:double",
        "b8:double,scl:int",
        "probability:double",
    ]


def test_readings_use_predicate_pushdown_and_partial_aggregation_before_first_shuffle(
    spark, small_tables, plan_of
):
    daily_df = network.network_days(read_table(spark, small_tables, "sensor_readings"))
    plan = plan_of(daily_df, "formatted")
    assert "EqualTo(flag,G)" in plan and "delivered_at" not in plan
    assert "partial_sum" in plan_of(daily_df).rsplit("Exchange", 1)[1]


def test_sampling_prunes_bands_and_pushes_down_site_bounds(
    spark, small_tables, plan_of
):
    plan = plan_of(remote.radar_series(spark, small_tables), "formatted")
    assert get_scanned_bands(plan) == ["vv:double,vh:double"]
    assert "GreaterThanOrEqual(x," in plan


def test_mask_scans_each_band_once_and_does_not_shuffle_after_tiling(
    spark, small_tables, plan_of
):
    mask_words_df = masks.build_mask_words(SceneArchive.read(spark, small_tables))
    plan = plan_of(mask_words_df, "formatted")
    assert get_scanned_bands(plan) == ["b8:double,scl:int", "probability:double"]
    assert "GreaterThan(probability,50.0)" in plan
    assert "tile_x" in re.search(r"Exchange .*", plan_of(mask_words_df)).group()


def test_mask_codegen_stays_below_jit_method_size_limit(spark, small_tables, plan_of):
    mask_words_df = masks.build_mask_words(SceneArchive.read(spark, small_tables))
    mask_words_df.collect()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", plan_of(mask_words_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_window_results_are_unchanged_by_spilling(spark, tiny_tables):
    spill_conf = {
        f"spark.sql.windowExec.buffer.{limit}.threshold": "50"
        for limit in ("in.memory", "spill")
    }
    with configured(spark, spill_conf):
        assert_same_rows(
            points.point_features(spark, tiny_tables),
            run_sql(load_sql("point_features"), tiny_tables),
        )
