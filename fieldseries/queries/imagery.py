"""Queries on whole images."""

from pyspark.sql import DataFrame, SparkSession

from fieldseries.jobs.scene_store import SceneStore
from fieldseries.plans import masks, rasters, scenes
from fieldseries.plans.scenes import SceneArchive
from fieldseries.sources.files import create_scratch_folder
from fieldseries.sources.tables import read_table


def pair_optical_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each optical image that passes the cloud cover filter to its cloud-probability image."""
    return scenes.pair_optical_scenes(read_table(spark, data_dir, "scenes"))


def cloud_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cloud, dark land, shadow and final mask flags for every pixel of the usable optical images."""
    return masks.cloud_mask(SceneArchive.read(spark, data_dir), bands=())


def masked_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable optical images with the mask flags added as extra bands."""
    return masks.cloud_mask(SceneArchive.read(spark, data_dir))


def project_cloud_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 m blocks that are cloudy or may be shaded by a cloud up to 1 km towards the sun."""
    return masks.shadow_blocks(SceneArchive.read(spark, data_dir))


def scene_mask_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each optical image is masked."""
    return masks.mask_summary(SceneArchive.read(spark, data_dir))


def cloud_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of cloud and shadow, flagging those that remain after despeckling."""
    return masks.cloud_patches(SceneArchive.read(spark, data_dir))


def rescale_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every optical image from 20 m to 100 m cells."""
    return rasters.rescale_reflectance(SceneArchive.read(spark, data_dir))


def masked_index_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cloud-masked vegetation and water index rasters for every usable optical image."""
    return rasters.index_rasters(SceneArchive.read(spark, data_dir))


def monthly_index_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one vegetation and water index composite per grid and month."""
    return rasters.monthly_composite(SceneArchive.read(spark, data_dir))


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each band per product and year."""
    return rasters.band_quantiles(SceneArchive.read(spark, data_dir))


def ingest_scene_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all images into a store partitioned by product and date, and return a reconciliation report."""
    store = SceneStore(spark, create_scratch_folder(spark, "scenes"))
    store.load(SceneArchive.read(spark, data_dir))
    return store.account()
