"""Soil-moisture maps for locations without sensors."""

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double, floor_div
from fieldseries.model.network import Model
from fieldseries.model.scoring import predict_rows
from fieldseries.operators.placement import broadcast_if_small, materialise
from fieldseries.plans.masks import BLOCK_SIZE
from fieldseries.plans.panel import LABEL, Scaler
from fieldseries.plans.remote import RemoteRules, remote_features
from fieldseries.plans.scenes import MAX_CLOUDY_PCT, SceneArchive, pair_optical_scenes

LOCATION_KEY = ("grid_id", "block_x", "block_y")
# Side length, in blocks, of the square areas whose locations are processed together.
AREA_BLOCKS = 16


def imaged_blocks(
    archive: SceneArchive, max_cloudy_pct: float = MAX_CLOUDY_PCT
) -> DataFrame:
    """Return one site per 100 m block in the usable optical images, with its centre and first and last image dates."""
    blocks = archive.only(["reflectance"]).pixels.select(
        "image_id",
        *named_columns(
            block_x=floor_div("x", BLOCK_SIZE), block_y=floor_div("y", BLOCK_SIZE)
        ),
    )
    images = pair_optical_scenes(archive.scenes, max_cloudy_pct).select(
        "image_id", "grid_id", "obs_date"
    )
    date_ranges = (
        blocks.distinct()
        .join(broadcast_if_small(images), "image_id")
        .groupBy(*LOCATION_KEY)
        .agg(*named_columns(start_date="min(obs_date)", end_date="max(obs_date)"))
    )
    return date_ranges.join(archive.grids, "grid_id").selectExpr(
        *date_ranges.columns,
        f"origin_lon + ({BLOCK_SIZE}L * block_x + {double(BLOCK_SIZE / 2)}) * step_lon AS longitude",
        f"origin_lat + ({BLOCK_SIZE}L * block_y + {double(BLOCK_SIZE / 2)}) * step_lat AS latitude",
    )


def build_moisture_maps(
    archive: SceneArchive,
    scaler: Scaler,
    model: Model,
    rules: RemoteRules = RemoteRules(),
) -> DataFrame:
    """Predict daily moisture for each imaged block from remote features only, with a count of non-null features."""
    area_expr = f"xxhash64(grid_id, {floor_div('block_x', AREA_BLOCKS)}, {floor_div('block_y', AREA_BLOCKS)}) AS area"
    locations = materialise(
        imaged_blocks(archive, rules.mask.max_cloudy_pct).selectExpr("*", area_expr)
    )
    keys = ["area", *LOCATION_KEY]
    non_null_count_expr = " + ".join(
        f"int({feature} IS NOT NULL)" for feature in scaler.features
    )
    panel = remote_features(
        locations, keys, archive, scaler.features, rules, area="area"
    ).selectExpr(
        "*", f"double(NULL) AS {LABEL}", f"{non_null_count_expr} AS known_features"
    )
    return predict_rows(
        panel, keys, scaler, model, calendar=None, carry=["known_features"]
    ).drop("area")
