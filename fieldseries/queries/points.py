"""Queries on raw point samples returned by an imagery service."""

from pyspark.sql import DataFrame, SparkSession

from fieldseries.plans import points
from fieldseries.sources.tables import read_table


def _load_point_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_samples")


def clean_point_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw responses into typed, dated and deduplicated samples."""
    return points.clean_samples(_load_point_samples(spark, data_dir))


def point_samples_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample per point, product and day, with no missing dates."""
    return points.daily_samples(_load_point_samples(spark, data_dir))


def interpolate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short runs of missing values in the samples."""
    return points.interpolate_observations(_load_point_samples(spark, data_dir)).drop(
        "obs_date"
    )


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series of all remote variables for each point."""
    return points.point_features(_load_point_samples(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive dry days per point, with the vegetation index at its start and end."""
    return points.dry_spells(
        points.point_features(
            _load_point_samples(spark, data_dir), ["p", "dd", "ndvi"]
        ),
        ["site"],
    )
