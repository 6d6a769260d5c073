"""Rasters and statistics derived from whole images."""

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import finite_or_null, floor_div
from fieldseries.functions.times import epoch_ms_to_date
from fieldseries.functions.units import ndvi, ndwi
from fieldseries.operators.placement import broadcast_if_small
from fieldseries.operators.summaries import (
    unpivot_bands,
    is_median_row,
    value_distribution,
)
from fieldseries.plans.masks import BLOCK_SIZE, WATER_CLASS, MaskRules, cloud_mask
from fieldseries.plans.scenes import SceneArchive
from fieldseries.schemas import PIXEL_KEY, PIXEL_BANDS, REFLECTANCE_BANDS


def rescale_reflectance(archive: SceneArchive, factor: int = BLOCK_SIZE) -> DataFrame:
    """Downsample optical images to ``factor`` x ``factor`` blocks, with band means and a flag for any water cell."""
    archive = archive.only(["reflectance"])
    pixels = archive.pixels.join(
        broadcast_if_small(archive.scenes.select("image_id")), "image_id", "left_semi"
    )
    mean_exprs = {band: f"avg({finite_or_null(band)})" for band in REFLECTANCE_BANDS}
    return (
        pixels.dropDuplicates(list(PIXEL_KEY))
        .groupBy(
            "image_id",
            *named_columns(
                block_x=floor_div("x", factor), block_y=floor_div("y", factor)
            ),
        )
        .agg(
            *named_columns(
                cells="count(*)", **mean_exprs, water=f"bool_or(scl <=> {WATER_CLASS})"
            )
        )
    )


def index_rasters(archive: SceneArchive, rules: MaskRules = MaskRules()) -> DataFrame:
    """Compute NDVI and NDWI for every unmasked pixel of the usable optical images."""
    clear_pixels = cloud_mask(archive, rules, REFLECTANCE_BANDS).filter("NOT cloudmask")
    return clear_pixels.selectExpr(*PIXEL_KEY, f"{ndvi()} AS ndvi", f"{ndwi()} AS ndwi")


def monthly_composite(
    archive: SceneArchive, rules: MaskRules = MaskRules()
) -> DataFrame:
    """Build one index composite per grid and month, with exact medians of all cloud-free observations.

    Each group is one cell in one month, so its size depends on the satellite revisit rate, not the archive size.
    """
    image_months = archive.only(["reflectance"]).scenes.selectExpr(
        "image_id",
        "grid_id",
        f"trunc({epoch_ms_to_date('time_ms')}, 'month') AS month_start",
    )
    cell_month_key = ["x", "y", "month_start", "grid_id"]
    return (
        index_rasters(archive, rules)
        .join(broadcast_if_small(image_months), "image_id")
        .select(
            "*",
            *named_columns(
                middle_ndvi=is_median_row("ndvi", cell_month_key),
                middle_ndwi=is_median_row("ndwi", cell_month_key),
            ),
        )
        .groupBy("grid_id", "month_start", "x", "y")
        .agg(
            *named_columns(
                looks="count(*)",
                ndvi_median="avg(ndvi) FILTER (WHERE middle_ndvi)",
                ndvi_max="max(ndvi)",
                ndwi_median="avg(ndwi) FILTER (WHERE middle_ndwi)",
            )
        )
    )


def band_quantiles(archive: SceneArchive) -> DataFrame:
    """Compute each band's distribution per product and year, for checking mask thresholds and detecting drift."""
    image_years = archive.scenes.selectExpr(
        "image_id", "product", f"year({epoch_ms_to_date('time_ms')}) AS obs_year"
    )
    pixels = archive.without_repeats().pixels.join(
        broadcast_if_small(image_years), "image_id"
    )
    band_values = unpivot_bands(pixels, ["product", "obs_year"], PIXEL_BANDS)
    quantiles = {"q02": 0.02, "q50": 0.5, "q98": 0.98}
    return value_distribution(
        band_values, ["product", "band", "obs_year"], "band_value", quantiles
    )
