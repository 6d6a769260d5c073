"""Tests that sampling scales with sites and days by adding tasks rather than increasing task size."""

import pytest

from fieldseries.plans import cells
from fieldseries.plans.sampling import sample_at_sites
from fieldseries.streaming import imagery
from fieldseries.streaming.imagery import site_sample_stream
from tests.building import (
    archive,
    make_pixel,
    make_scene,
    station,
    table,
    collect_sorted,
)
from tests.scans import recorded_plans


@pytest.fixture
def many(spark, monkeypatch):
    """Build more daily images than there are cores and one site spanning them, with a limit of one pixel-day per task."""
    monkeypatch.setattr(cells, "PIXEL_DAYS_PER_TASK", 1)
    days = range(1, spark.sparkContext.defaultParallelism + 4)
    radar_archive = archive(
        spark,
        [make_scene(n, "radar", n) for n in days],
        [make_pixel(n, vv=-7.0) for n in (*days, *days)],
    )
    return len(days), table(spark, "stations", [station(last=9999)]), radar_archive


@pytest.mark.parametrize(("scale_m", "pixels"), [(0, 1), (40, 4)])
def test_deduplication_partition_count_scales_with_samples(
    spark, many, scale_m, pixels
):
    num_days, sites_df, radar_archive = many
    with recorded_plans(spark) as plans:
        assert (
            collect_sorted(
                sample_at_sites(sites_df, ["site"], radar_archive, scale_m), "vv"
            )
            == [(-7,)] * num_days
        )
    assert f", {num_days * pixels}), REPARTITION_BY_NUM" in plans[-1]


def test_micro_batch_partition_count_scales_with_samples(spark, many, tmp_path):
    num_days, sites_df, radar_archive = many
    stream = site_sample_stream(radar_archive, sites_df, ["site"], str(tmp_path))
    with recorded_plans(spark) as plans:
        stream.apply(radar_archive.pixels, "first")
    assert (
        f", {num_days}), REPARTITION_BY_NUM" in plans[-1]
        and stream.table.read().count() == num_days
    )


def test_merge_partition_count_scales_with_batch_and_stored_samples(
    spark, many, tmp_path, monkeypatch
):
    monkeypatch.setattr(imagery, "SAMPLES_PER_TASK", 1)
    num_days, sites_df, radar_archive = many
    stream = site_sample_stream(radar_archive, sites_df, ["site"], str(tmp_path))
    stream.apply(radar_archive.pixels, "first")
    with recorded_plans(spark) as plans:
        stream.apply(radar_archive.pixels, "again")
    assert (
        plans[-1].count(f", {2 * num_days}), REPARTITION_BY_NUM") == 2
        and stream.table.read().count() == num_days
    )
