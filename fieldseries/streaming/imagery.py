"""Streaming jobs that pair and sample images as they are exported."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.operators.incremental import fold_in, near_values_of
from fieldseries.operators.placement import (
    measured,
    allow_skew_join,
    task_count_for_rows,
)
from fieldseries.operators.summaries import unpivot_bands
from fieldseries.plans.sampling import sample_at_sites
from fieldseries.plans.scenes import MAX_CLOUDY_PCT, SceneArchive, is_within_cloud_limit
from fieldseries.schemas import PIXEL_BANDS
from fieldseries.sources.outputs import KeyedTable, Table, to_schema_ddl
from fieldseries.streaming import Stream

SAMPLES_PER_TASK = 1_000_000

_IS_CLOUD_PROBABILITY = "product = 'cloud_probability'"


def scene_pair_stream(
    scenes: DataFrame, folder: str, max_cloudy_pct: float = MAX_CLOUDY_PCT
) -> Stream:
    """Build a stream that marks each clear optical image as ``paired`` or ``waiting`` for a cloud-probability image."""
    spark = scenes.sparkSession
    images_df = scenes.filter(
        f"{_IS_CLOUD_PROBABILITY} OR {is_within_cloud_limit(max_cloudy_pct)}"
    ).select("image_id", "product", "scene_id", "delivered_at")
    history_table = Table.like(
        images_df, f"{folder}/seen", cluster_by=("scene_id", "image_id")
    )
    schema = "image_id bigint, scene_id string, status string, probability_image_id bigint, ready_at timestamp_ntz"
    pairs_table = KeyedTable(spark, f"{folder}/pairs", schema, keys=("image_id",))
    return Stream(
        images_df,
        folder,
        pairs_table,
        lambda batch_df, label: fold_in(
            batch_df,
            label,
            history_table,
            pairs_table,
            ["scene_id"],
            _pair_with_cloud_probability,
        ),
    )


def _pair_with_cloud_probability(images_df: DataFrame) -> DataFrame:
    cloud_probability_df = (
        images_df.filter(_IS_CLOUD_PROBABILITY)
        .groupBy("scene_id")
        .agg(
            *named_columns(
                probability_image_id="min(image_id)",
                first_partner_at="min(delivered_at)",
            )
        )
    )
    return (
        images_df.filter(f"NOT {_IS_CLOUD_PROBABILITY}")
        .join(allow_skew_join(cloud_probability_df), "scene_id", "left")
        .selectExpr(
            "image_id",
            "scene_id",
            "IF(probability_image_id IS NULL, 'waiting', 'paired') AS status",
            "probability_image_id",
            "IF(probability_image_id IS NULL, NULL, greatest(delivered_at, first_partner_at)) AS ready_at",
        )
    )


def site_sample_stream(
    archive: SceneArchive, sites: DataFrame, keys: Sequence[str], folder: str
) -> Stream:
    """Build a stream of deduplicated band values at each site. ``archive.pixels`` must be a streaming DataFrame."""
    sample_key = [*keys, "image_id"]
    value_schema = (
        "image_id bigint, band string, product string, obs_date date, band_value double"
    )
    schema = f"{to_schema_ddl(sites.select(*keys))}, {value_schema}"
    samples_table = Table(
        sites.sparkSession,
        f"{folder}/samples",
        schema,
        cluster_by=("obs_date", *sample_key),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        samples_df = sample_at_sites(
            sites, keys, replace(archive, pixels=batch_df, footprints=None)
        )
        if samples_table.commits():
            samples_df, metrics = measured(samples_df, samples="count(*)")
            existing_df = near_values_of(samples_table.read(), samples_df).selectExpr(
                *sample_key, "true AS stored"
            )
            num_partitions = task_count_for_rows(
                samples_table.spark,
                metrics.samples + existing_df.count(),
                SAMPLES_PER_TASK,
            )
            samples_df, existing_df = (
                df.repartition(num_partitions, *sample_key)
                for df in (samples_df, existing_df)
            )
            # Use a left join and filter, because Spark would push an anti join below the repartition.
            samples_df = samples_df.join(
                existing_df.hint("merge"), sample_key, "left"
            ).filter("stored IS NULL")
        samples_table.append(
            unpivot_bands(
                samples_df, [*sample_key, "product", "obs_date"], PIXEL_BANDS
            ),
            label,
        )

    return Stream(archive.pixels, folder, samples_table, process_batch)
