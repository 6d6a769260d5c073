"""Sample band values at sites. See :mod:`fieldseries.plans.cells` for the site schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import finite_or_null
from fieldseries.plans.cells import SiteCells, build_site_cells
from fieldseries.plans.scenes import (
    MAX_CLOUDY_PCT,
    SceneArchive,
    is_product_available,
    filter_usable_scenes,
)
from fieldseries.schemas import PIXEL_KEY, PIXEL_BANDS, REFLECTANCE_BANDS

SAMPLED_PRODUCTS = ("surface_temperature", "reanalysis", "radar", "reflectance")

# The reason a site cannot be sampled, or null if the site is valid.
UNSAMPLED_REASON_EXPR = f"""CASE WHEN (start_date <= end_date) IS NOT TRUE THEN 'unusable_period'
    WHEN {finite_or_null('longitude + latitude')} IS NULL THEN 'no_coordinates' END"""


def get_cell_pixels(cells: SiteCells) -> DataFrame:
    """Return the dated pixels in the site cells, including duplicates. Non-finite band values become null."""
    return cells.pixels().withColumns(
        {band: F.expr(finite_or_null(band)) for band in PIXEL_BANDS}
    )


def downsample_pixels(
    pixels: DataFrame, bands: Sequence[str] = PIXEL_BANDS, tasks: int | None = None
) -> DataFrame:
    """Downsample dated pixels to cells that are ``factor`` times as wide.

    Each band is averaged, weighting pixels by their area of overlap with the cell. The scene class (``scl``) is kept
    only if all its non-null values agree. Deduplication and aggregation share a single shuffle, into ``tasks``
    partitions if given.
    """
    fragments = pixels
    cell_key = ("image_id", "cell_x", "cell_y")
    for axis in "xy":
        cells_expr = f"explode(sequence(int(floor({axis} / factor)), int(floor(({axis} + 1D) / factor)))) AS cell_{axis}"
        overlap_expr = f"least({axis} + 1D, (cell_{axis} + 1D) * factor) - greatest({axis}, cell_{axis} * factor)"
        fragments = (
            fragments.selectExpr("*", cells_expr)
            .selectExpr("*", f"{overlap_expr} AS along_{axis}")
            .filter(f"along_{axis} > 0")
        )
    fragments = (
        fragments.repartition(tasks, *cell_key)
        if tasks
        else fragments.repartition(*cell_key)
    ).distinct()
    area_expr = "along_x * along_y"
    mean_exprs = {
        band: f"sum({band} * {area_expr}) / sum({area_expr}) FILTER (WHERE {band} IS NOT NULL)"
        for band in bands
    }
    image_columns = "image_id", "grid_id", "product", "time_ms", "obs_date"
    return fragments.groupBy(
        *image_columns, *named_columns(x="cell_x", y="cell_y")
    ).agg(*named_columns(**mean_exprs, scl="IF(min(scl) = max(scl), min(scl), NULL)"))


def _sample_pixels(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    radius_m: float = 0,
    scale_m: float = 0,
) -> DataFrame:
    cells = build_site_cells(sites, keys, archive, radius_m, scale_m)
    pixels = get_cell_pixels(cells)
    if scale_m:
        return cells.match(downsample_pixels(pixels, tasks=cells.tasks()))
    return cells.match(pixels.repartition(cells.tasks(), *PIXEL_KEY).distinct())


def sample_at_sites(
    sites: DataFrame, keys: Sequence[str], archive: SceneArchive, scale_m: float = 0
) -> DataFrame:
    """Return the raw band values at each site from every image in its period, including the start and end dates.

    If ``scale_m`` is set, finer grids are first reduced to that scale by :func:`downsample_pixels`, at the sites only.
    """
    bands = [*REFLECTANCE_BANDS, "scl", *PIXEL_BANDS[len(REFLECTANCE_BANDS) :]]
    samples = _sample_pixels(sites, keys, archive, scale_m=scale_m)
    return samples.select(*keys, "image_id", "product", "time_ms", "obs_date", *bands)


def sample_buffers(
    sites: DataFrame, keys: Sequence[str], archive: SceneArchive, radius_m: float = 50
) -> DataFrame:
    """Average each band within ``radius_m`` of each site, per image. This is less noisy than sampling one cell."""
    mean_structs = ", ".join(
        f"struct('{b}' AS band, count({b}) AS cells, avg({b}) AS mean_value)"
        for b in PIXEL_BANDS
    )
    return (
        _sample_pixels(sites, keys, archive, radius_m)
        .groupBy(*keys, "image_id", "obs_date")
        .agg(*named_columns(means=f"array({mean_structs})"))
        .selectExpr("*", "inline(means)")
        .filter("cells > 0")
        .select(*keys, "image_id", "band", "obs_date", "cells", "mean_value")
    )


def product_availability(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    max_cloudy_pct: float = MAX_CLOUDY_PCT,
) -> DataFrame:
    """Report whether each product is available for each site's period, with image and usable day counts."""
    usable_images = filter_usable_scenes(archive.scenes, max_cloudy_pct).selectExpr(
        "image_id", "true AS usable"
    )
    counts = (
        sample_at_sites(sites, keys, archive.only(SAMPLED_PRODUCTS))
        .join(usable_images, "image_id", "left")
        .groupBy(*keys, "product")
        .agg(
            *named_columns(
                images="count(*)",
                usable="count(usable)",
                days="count(DISTINCT IF(usable, obs_date, NULL))",
            )
        )
    )
    product_literals = ", ".join(f"'{product}'" for product in SAMPLED_PRODUCTS)
    site_products = sites.selectExpr(
        "*", f"explode(array({product_literals})) AS product"
    ).selectExpr(
        *keys,
        "product",
        f"coalesce(start_date <= end_date AND {is_product_available()}, false) AS available",
    )
    return site_products.join(counts, [*keys, "product"], "left").selectExpr(
        *site_products.columns,
        "coalesce(images, 0) AS images",
        "IF(available, coalesce(usable, 0), 0) AS usable_images",
        "IF(available, coalesce(days, 0), 0) AS usable_days",
    )


def unsampled_sites(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sites that cannot be sampled because of an invalid period or coordinates, with the ``reason``."""
    return sites.selectExpr(*keys, f"{UNSAMPLED_REASON_EXPR} AS reason").filter(
        "reason IS NOT NULL"
    )
