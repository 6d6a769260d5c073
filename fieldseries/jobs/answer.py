"""Serve a file of point requests from the scene store instead of an external image service."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.jobs.project import Project
from fieldseries.plans.requests import (
    SAMPLE_SCALE_M,
    sample_requests,
    find_unmatched_requests,
)
from fieldseries.schemas import POINT_BANDS, STATION_KEY
from fieldseries.session import run_concurrently
from fieldseries.sources.routing import route
from fieldseries.sources.tables import (
    REJECTED_RECORD_TYPE,
    read_validated_csv,
    read_files,
)


def answer(project: Project) -> DataFrame:
    """Sample the store in ``scene_dir`` at the points in ``requests_file`` and return the samples with numeric bands.

    The store is not modified. The results overwrite the point samples in ``points_dir``, which the compile job reads.
    The cell size is ``remote.scale_m`` (default 50 m). Malformed and unmatched requests are written with their reasons.
    """
    settings = project.settings
    store = project.scene_store
    settings.require("requests_file", "points_dir")
    if not store.scenes.commits():
        raise FileNotFoundError(f"no images are loaded in {store.folder}")
    requests = route(_read_requests(project))
    remote_config = replace(
        settings.remote, scale_m=settings.remote.scale_m or SAMPLE_SCALE_M
    )
    samples = sample_requests(
        requests.accepted(),
        STATION_KEY,
        store.during(requests.accepted()),
        remote_config,
    )
    stored_samples = project.own_answers.replace(_cast_bands(samples, "string"))
    run_concurrently(
        project.spark,
        lambda: project.publish("requests/rejected_rows", requests.rejected()),
        lambda: project.publish(
            "requests/unanswered",
            find_unmatched_requests(requests.accepted(), STATION_KEY, stored_samples),
        ),
    )
    return _cast_bands(stored_samples, "double").select(samples.columns)


def _read_requests(project: Project) -> DataFrame:
    spark = project.spark
    path = project.settings.requests_file
    if path.endswith(".parquet"):
        return read_files(spark, path, "stations").selectExpr(
            "*", f"CAST(NULL AS {REJECTED_RECORD_TYPE}) AS rejected"
        )
    return read_validated_csv(
        spark.read, path, "stations", multiLine=project.settings.multiline_csv
    )


def _cast_bands(samples: DataFrame, data_type: str) -> DataFrame:
    return samples.withColumns(
        {band: F.col(band).cast(data_type) for band in POINT_BANDS}
    )
