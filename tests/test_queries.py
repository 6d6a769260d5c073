"""Compare each query and plan that can be expressed in plain SQL with its reference SQL."""

import pytest

from fieldseries.model.dataset import Dataset
from fieldseries.plans import panel, towers
from fieldseries.plans.points import first_sample_per_day, parse_samples
from fieldseries.plans.towers import TowerDownload
from fieldseries.queries import imagery, models, load_sql, points, remote, stations
from fieldseries.sources.lines import TextFiles
from fieldseries.sources.outputs import Table
from fieldseries.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql

QUERIES = {
    stations.quarantine_tower_lines: "quarantine_tower_lines",
    stations.tower_column_census: "tower_column_census",
    stations.tower_site_catalog: "tower_site_catalog",
    stations.moisture_since_rain: "moisture_since_rain",
    stations.harmonise_network: "network_days",
    stations.network_site_catalog: "network_site_catalog",
    stations.left_out_stations: "left_out_stations",
    stations.harmonise_network_literal: "legacy_network_days",
    stations.moisture_by_depth_layer: "moisture_by_depth_layer",
    stations.daily_snow_cover: "daily_snow_cover",
    stations.refresh_station_daily: "delivered_network_days",
    stations.sensor_daily_means: "sensor_daily_means",
    stations.sensor_flag_report: "sensor_flag_report",
    stations.sensor_outages: "sensor_outages",
    stations.probe_disagreement: "probe_disagreement",
    stations.combined_station_daily: "combined_station_daily",
    stations.excluded_station_days: "excluded_station_days",
    stations.smooth_station_series: "smooth_station_series",
    imagery.pair_optical_scenes: "pair_optical_scenes",
    imagery.cloud_mask: "cloud_mask",
    imagery.masked_reflectance: "masked_reflectance",
    imagery.project_cloud_shadow: "project_cloud_shadow",
    imagery.scene_mask_summary: "scene_mask_summary",
    imagery.rescale_grid: "rescale_grid",
    imagery.masked_index_rasters: "masked_index_rasters",
    imagery.monthly_index_composite: "monthly_index_composite",
    imagery.ingest_scene_archive: "scene_account",
    remote.sample_at_sites: "sample_at_sites",
    remote.sample_at_scale: "sample_at_scale",
    remote.unsampled_stations: "unsampled_stations",
    remote.sample_site_buffers: "sample_site_buffers",
    remote.site_product_availability: "site_product_availability",
    remote.surface_temperature_series: "surface_temperature_series",
    remote.radar_series: "radar_series",
    remote.weather_series: "weather_series",
    remote.vegetation_index_series: "vegetation_index_series",
    remote.vegetation_index_literal: "legacy_ndvi_audit",
    remote.remote_features: "remote_features",
    remote.answer_point_requests: "point_answers",
    points.clean_point_samples: "clean_point_samples",
    points.point_samples_daily: "point_samples_daily",
    points.interpolate_observations: "interpolate_observations",
    points.point_features: "point_features",
    points.dry_spells: "dry_spells",
    models.split_sites: "split_sites",
    models.rejected_panel_rows: "rejected_panel_rows",
    models.fit_scaler: "scaler_statistics",
    models.pack_sequences: "pack_sequences",
    models.panel_stats: "panel_stats",
    models.feature_target_correlation: "feature_target_correlation",
}


def download(load_table):
    return TowerDownload(
        TextFiles.of_lines(load_table("tower_lines")), load_table("site_attributes")
    )


PLANS = {
    "tower_sites": lambda load_table: towers.pivot_site_attributes(
        load_table("site_attributes")
    ),
    "tower_files": lambda load_table: download(load_table).intake(),
    "tower_readings": lambda load_table: download(load_table).readings().drop("site"),
    "tower_days": lambda load_table: towers.tower_days(download(load_table).readings()),
    "first_point_samples": lambda load_table: first_sample_per_day(
        parse_samples(load_table("point_samples"))
    ),
    "clean_panel": lambda load_table: panel.clean_panel(load_table("model_panel")),
    "prepared_days": lambda load_table: panel.unpack_sequences(
        Dataset.from_file_rows(
            load_table("model_panel"), load_table("holdout_sites")
        ).sequences,
        ["site", "split"],
    ),
}


@pytest.fixture
def explaining_steps(spark, monkeypatch):
    """Print the plan of every write and checkpoint, since a query's final plan may only read that output back."""
    dataframe_cls = type(spark.range(0))

    def with_explain(method, df_arg_index: int):
        return lambda *args, **kwargs: args[df_arg_index].explain() or method(
            *args, **kwargs
        )

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_explain(dataframe_cls.checkpoint, 0)
    )
    monkeypatch.setattr(Table, "_write", with_explain(Table._write, 1))


@pytest.mark.usefixtures("explaining_steps")
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_and_avoids_unscalable_operators(
    spark, small_tables, capsys, query
):
    result = query(spark, small_tables)
    expected = run_sql(load_sql(QUERIES[query]), small_tables)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Python", "InArrow", "InPandas")
    )
    assert "SinglePartition" not in plan or query is models.fit_scaler
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(spark, small_tables, name):
    result = PLANS[name](lambda table_name: read_table(spark, small_tables, table_name))
    assert_same_rows(result, run_sql(load_sql(name), small_tables))
