"""Daily series of satellite and reanalysis variables at sites."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns, units
from fieldseries.operators import bitmaps
from fieldseries.operators.series import (
    calendar,
    densify_daily,
    add_dry_streak,
    first_row_per_key,
    interpolate_daily,
)
from fieldseries.plans.cells import CELL_KEY, SiteCells, build_site_cells
from fieldseries.plans.masks import MaskRules, build_mask_words
from fieldseries.plans.sampling import get_cell_pixels, downsample_pixels
from fieldseries.plans.scenes import (
    SceneArchive,
    is_product_available,
    filter_usable_scenes,
)
from fieldseries.schemas import PIXEL_BANDS, REFLECTANCE_BANDS

ProductVariables = dict[str, dict[str, str]]

# Product -> variable -> SQL expression that derives the variable from the product's bands.
PRODUCT_VARIABLES = {
    "surface_temperature": {"ts": units.thermal_counts_to_celsius("lst_day_1km")},
    "reanalysis": {
        "ta": units.kelvin_to_celsius("mean_2m_air_temperature"),
        "p": units.metres_to_mm("total_precipitation"),
    },
    "radar": {"vv": "vv", "vh": "vh"},
    "reflectance": {"ndvi": units.ndvi(), "ndwi": units.ndwi()},
}
INDICES = tuple(PRODUCT_VARIABLES["reflectance"])
REMOTE_VARIABLES = ("ts", "ta", "p", "dd", "vv", "vh", "ndvi", "ndwi")

INDEX_FILL_DAYS = 30

_SAMPLE_ORDER = ("time_ms", "image_id")
_UNMASKED_BANDS = {"unmasked_b4": "b4", "unmasked_b8": "b8"}


@dataclass(frozen=True)
class RemoteRules:
    """Options for deriving daily values from images.

    Attributes:
        interpolate_index: Interpolate gaps in the indices up to 30 days from a cloud-free observation.
        apply_mask: Treat masked pixels as null. Legacy series were generated without this.
        end_inclusive: Include images acquired on a site's end date. Legacy series were generated without this.
        scale_m: Downsample finer images to this cell size, excluding masked pixels. 0 samples single pixels.
        mask: Cloud and shadow detection rules.
    """

    interpolate_index: bool = True
    apply_mask: bool = True
    end_inclusive: bool = True
    scale_m: float = 0
    mask: MaskRules = MaskRules()

    def __post_init__(self) -> None:
        if self.scale_m < 0:
            raise ValueError("scale_m must not be negative")


def get_required_products(variables: Sequence[str]) -> ProductVariables:
    """Return the subset of ``PRODUCT_VARIABLES`` needed for ``variables``. Dry days require precipitation."""
    if unknown := set(variables) - set(REMOTE_VARIABLES):
        raise ValueError(
            f"unknown variables {sorted(unknown)}; choose from {REMOTE_VARIABLES}"
        )
    required = {"p" if variable == "dd" else variable for variable in variables}
    selected = {
        p: {v: sql for v, sql in exprs.items() if v in required}
        for p, exprs in PRODUCT_VARIABLES.items()
    }
    return {product: exprs for product, exprs in selected.items() if exprs}


def convert_bands(
    samples: DataFrame, extra_columns: Sequence[str], products: ProductVariables
) -> DataFrame:
    """Replace the band columns with the variables derived from them."""
    variable_exprs = (
        f"{sql} AS {name}" for exprs in products.values() for name, sql in exprs.items()
    )
    return samples.selectExpr(*extra_columns, "product", "obs_date", *variable_exprs)


def merge_variables(
    samples: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    products: ProductVariables,
    interpolate_index: bool,
) -> DataFrame:
    """Pivot converted samples into a dense daily series per site, then interpolate indices and count dry days.

    Each day uses each product's first sample by ``order_by``, which is also retained in a struct column named
    after the product. ``samples`` must already be reduced to a few rows per site, product and day.
    """
    return _finalise_series(
        _pivot_samples(samples.repartition(*keys), keys, order_by, products),
        keys,
        products,
        interpolate_index,
    )


def _finalise_series(
    daily: DataFrame,
    keys: Sequence[str],
    products: ProductVariables,
    interpolate_index: bool,
) -> DataFrame:
    daily = densify_daily(daily, keys)
    if interpolate_index and "reflectance" in products:
        daily = interpolate_daily(
            daily, keys, list(products["reflectance"]), INDEX_FILL_DAYS
        )
    return (
        add_dry_streak(daily, keys) if "p" in products.get("reanalysis", ()) else daily
    )


def _pivot_samples(
    samples: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    products: ProductVariables,
) -> DataFrame:
    first_sample_exprs = {
        product: f"min(struct({', '.join([*order_by, *names])})) FILTER (WHERE product = '{product}')"
        for product, names in products.items()
    }
    daily = samples.groupBy(*keys, "obs_date").agg(*named_columns(**first_sample_exprs))
    return daily.selectExpr(
        "*",
        *(f"{product}.{name}" for product, names in products.items() for name in names),
    )


def filter_eligible_samples(samples: DataFrame, rules: RemoteRules) -> DataFrame:
    """Filter samples by product availability and ``rules.end_inclusive``, based on the site's ``end_date``."""
    return samples.filter(_is_eligible_sample(rules))


def _is_eligible_sample(rules: RemoteRules) -> str:
    return (
        is_product_available()
        if rules.end_inclusive
        else f"{is_product_available()} AND obs_date < end_date"
    )


def merge_over_periods(
    samples: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    products: ProductVariables,
    rules: RemoteRules,
) -> DataFrame:
    """Apply :func:`merge_variables` to the eligible samples, extending each series to the site's full period."""
    boundary_rows = sites.filter("start_date <= end_date").selectExpr(
        *keys, "explode(array(start_date, end_date)) AS obs_date"
    )
    padded_samples = filter_eligible_samples(samples, rules).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return merge_variables(
        padded_samples, keys, order_by, products, rules.interpolate_index
    )


def remote_features(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    variables: Sequence[str] = REMOTE_VARIABLES,
    rules: RemoteRules = RemoteRules(),
    area: str | None = None,
) -> DataFrame:
    """Return one row per site and day of its period with the requested variables, null where no image is usable.

    If sites are spaced more closely than the coarser products' cells, set ``area`` to a key column shared by at
    most a few hundred neighbouring sites. Shared values are then shuffled once per area instead of once per site.
    """
    if not variables:
        return calendar(sites, keys)
    daily = _build_daily_samples(
        sites, keys, archive, get_required_products(variables), rules, area
    )
    return daily.select(*keys, "obs_date", *variables)


def get_sampled_days(
    periods: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    variables: Sequence[str],
    rules: RemoteRules,
) -> DataFrame:
    """Return the days of :func:`remote_features` within ``periods`` that have a sample, before any gap filling.

    A site's periods must not overlap, and each must include ``last_day``, the end of the site's full period.
    """
    products = get_required_products(variables)
    samples = _get_first_samples(periods, [*keys, "last_day"], archive, products, rules)
    samples = filter_eligible_samples(
        samples.withColumn("end_date", F.col("last_day")), rules
    )
    return _pivot_samples(samples, keys, _SAMPLE_ORDER, products).select(
        *keys, "obs_date", *variables
    )


def product_series(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    product: str,
    rules: RemoteRules = RemoteRules(),
) -> DataFrame:
    """Compute :func:`remote_features` for one product, including each day's source ``image_id``."""
    daily = _build_daily_samples(
        sites, keys, archive, {product: PRODUCT_VARIABLES[product]}, rules
    )
    return daily.select(
        *keys, "obs_date", f"{product}.image_id", *PRODUCT_VARIABLES[product]
    )


def legacy_ndvi_audit(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    rules: RemoteRules = RemoteRules(),
) -> DataFrame:
    """Compare NDVI with the legacy calculation, which ignored the cloud mask and excluded a site's end date."""
    products = {
        "reflectance": {
            "ndvi": units.ndvi(),
            "legacy_ndvi": units.ndvi("unmasked_b8", "unmasked_b4"),
        }
    }
    samples = _get_first_samples(sites, keys, archive, products, rules)
    samples = samples.withColumn(
        "legacy_ndvi", F.expr("IF(obs_date < end_date, legacy_ndvi, NULL)")
    )
    daily = merge_over_periods(samples, sites, keys, _SAMPLE_ORDER, products, rules)
    return daily.selectExpr(
        *keys, "obs_date", "ndvi", "legacy_ndvi", "legacy_ndvi - ndvi AS difference"
    )


def _build_daily_samples(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    products: ProductVariables,
    rules: RemoteRules,
    area: str | None = None,
) -> DataFrame:
    if not area:
        return merge_over_periods(
            _get_first_samples(sites, keys, archive, products, rules),
            sites,
            keys,
            _SAMPLE_ORDER,
            products,
            rules,
        )
    cells, cell_samples = _get_first_cell_samples(sites, keys, archive, products, rules)
    samples = cells.match_by_area(cell_samples, sites, keys, area).filter(
        f"obs_date IS NULL OR ({_is_eligible_sample(rules)})"
    )
    exploded_dates = F.expr(
        "explode(IF(obs_date IS NULL, array(start_date, end_date), array(obs_date)))"
    )
    daily = _pivot_samples(
        samples.withColumn("obs_date", exploded_dates), keys, _SAMPLE_ORDER, products
    )
    return _finalise_series(daily, keys, products, rules.interpolate_index)


def get_usable_pixels(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    products: Collection[str],
    rules: RemoteRules,
) -> tuple[SiteCells, DataFrame]:
    """Return the site cells and their pixels from the products' usable images, masked and downsampled per ``rules``."""
    usable_scenes = filter_usable_scenes(
        archive.scenes, rules.mask.max_cloudy_pct
    ).filter(F.col("product").isin(*products))
    cells = build_site_cells(
        sites, keys, replace(archive, scenes=usable_scenes), scale_m=rules.scale_m
    )
    pixels = get_cell_pixels(cells).select("*", *named_columns(**_UNMASKED_BANDS))
    if rules.apply_mask and "reflectance" in products:
        pixels = _nullify_masked_pixels(pixels, cells, rules.mask)
    return cells, (
        downsample_pixels(pixels, [*PIXEL_BANDS, *_UNMASKED_BANDS])
        if rules.scale_m
        else pixels
    )


def _get_first_samples(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    products: ProductVariables,
    rules: RemoteRules,
) -> DataFrame:
    """Return the first usable sample per site, product and day, in a single pass over all products' pixels."""
    cells, cell_samples = _get_first_cell_samples(sites, keys, archive, products, rules)
    return cells.match(cell_samples)


def _get_first_cell_samples(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    products: ProductVariables,
    rules: RemoteRules,
) -> tuple[SiteCells, DataFrame]:
    """Return the site cells and the first sample per cell, product and day, before the join fans out to sites."""
    cells, pixels = get_usable_pixels(sites, keys, archive, products, rules)
    cell_samples = convert_bands(pixels, [*CELL_KEY, *_SAMPLE_ORDER], products)
    return cells, first_row_per_key(
        cell_samples, [*CELL_KEY, "product", "obs_date"], _SAMPLE_ORDER
    )


def _nullify_masked_pixels(
    pixels: DataFrame, cells: SiteCells, rules: MaskRules
) -> DataFrame:
    """Set masked pixels' reflectance to null. Rows are kept so that a later same-day image is not selected instead."""
    nearby_pixels = cells.surroundings(rules.reach, **rules.reach_by_side)
    mask_words = build_mask_words(
        replace(cells.archive, pixels=nearby_pixels), rules, pairs=cells.pairs()
    )
    nonzero_words = mask_words.filter("cloudmask != 0").select(
        *bitmaps.WORD_KEY, "cloudmask"
    )
    joined = pixels.selectExpr("*", f"{bitmaps.WORD_X_EXPR} AS word_x").join(
        nonzero_words, list(bitmaps.WORD_KEY), "left"
    )
    masked_exprs = {
        band: f"IF({bitmaps.is_bit_set('cloudmask')}, NULL, {band}) AS {band}"
        for band in REFLECTANCE_BANDS
    }
    return joined.selectExpr(
        *(masked_exprs.get(column, column) for column in pixels.columns)
    )
