"""Queries that sample the image archive at the listed stations, over their declared date ranges."""

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs.answer import answer
from fieldseries.plans import remote, sampling
from fieldseries.plans.scenes import SceneArchive
from fieldseries.queries import create_scratch_project
from fieldseries.schemas import STATION_KEY
from fieldseries.sources.files import create_scratch_folder
from fieldseries.sources.tables import read_table


def _load_station_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...], SceneArchive]:
    return (
        read_table(spark, data_dir, "stations"),
        STATION_KEY,
        SceneArchive.read(spark, data_dir),
    )


def sample_at_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the bands at each station from every image acquired within its date range."""
    return sampling.sample_at_sites(*_load_station_inputs(spark, data_dir))


def sample_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each station with finer images downsampled to 50 m, so that optical and radar footprints are comparable."""
    return sampling.sample_at_sites(*_load_station_inputs(spark, data_dir), scale_m=50)


def unsampled_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that cannot be sampled because they lack a valid date range or coordinates."""
    return sampling.unsampled_sites(
        read_table(spark, data_dir, "stations"), STATION_KEY
    )


def sample_site_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's mean within a 50 m buffer around every station, per image."""
    return sampling.sample_buffers(*_load_station_inputs(spark, data_dir))


def site_product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that apply to each station's date range, with their usable image counts."""
    return sampling.product_availability(*_load_station_inputs(spark, data_dir))


def surface_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily land-surface temperature in degrees Celsius."""
    return remote.product_series(
        *_load_station_inputs(spark, data_dir), "surface_temperature"
    )


def radar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily dual-polarised radar backscatter in decibels."""
    return remote.product_series(*_load_station_inputs(spark, data_dir), "radar")


def weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily air temperature, precipitation and dry day count from the reanalysis."""
    return remote.remote_features(
        *_load_station_inputs(spark, data_dir), ["ta", "p", "dd"]
    )


def vegetation_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily cloud-masked, gap-filled vegetation and water indices."""
    return remote.remote_features(
        *_load_station_inputs(spark, data_dir), remote.INDICES
    )


def vegetation_index_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cloud-masked vegetation index with the legacy unmasked one."""
    return remote.legacy_ndvi_audit(*_load_station_inputs(spark, data_dir))


def remote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily series of all remote variables, and report stations that cannot be sampled."""
    create_scratch_project(spark, data_dir).publish(
        "unsampled_sites", unsampled_stations(spark, data_dir)
    )
    return remote.remote_features(*_load_station_inputs(spark, data_dir))


def answer_point_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all images, then treat each station as a point request and return its usable, cloud-masked 50 m samples."""
    folders = {
        name: create_scratch_folder(spark, name) for name in ("scene_dir", "points_dir")
    }
    project = create_scratch_project(
        spark, data_dir, **folders, requests_file=f"{data_dir}/stations.parquet"
    )
    project.scene_store.load(SceneArchive.read(spark, data_dir))
    return answer(project)
