"""Serve requests for a point and date range from an image archive, emulating an image service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldseries.plans.remote import (
    RemoteRules,
    filter_eligible_samples,
    get_usable_pixels,
)
from fieldseries.plans.sampling import UNSAMPLED_REASON_EXPR
from fieldseries.plans.scenes import SceneArchive
from fieldseries.schemas import REFLECTANCE_BANDS

SAMPLE_SCALE_M = 50

# The bands returned for each product.
PRODUCT_BANDS = {
    "reflectance": REFLECTANCE_BANDS,
    "surface_temperature": ("lst_day_1km",),
    "radar": ("vv", "vh"),
    "reanalysis": ("mean_2m_air_temperature", "total_precipitation"),
}


def sample_requests(
    requests: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    rules: RemoteRules = RemoteRules(scale_m=SAMPLE_SCALE_M),
) -> DataFrame:
    """Return raw band values, one row per request and usable image that covers its point within its period.

    Masked pixels are excluded from means, and a fully masked cell keeps its row with null bands. Multiple images
    from the same day are all kept. Each request's results are independent of the other requests.
    """
    cells, pixels = get_usable_pixels(
        requests, [*keys, "longitude", "latitude"], archive, PRODUCT_BANDS, rules
    )
    samples = filter_eligible_samples(
        cells.match(pixels if rules.scale_m else pixels.distinct()), rules
    )
    band_exprs = (
        f"IF(product = '{product}', {band}, NULL) AS {band}"
        for product, bands in PRODUCT_BANDS.items()
        for band in bands
    )
    return samples.join(
        archive.scenes.select("image_id", "scene_id"), "image_id"
    ).selectExpr(
        *keys,
        "image_id",
        "product",
        "scene_id",
        "time_ms",
        "longitude",
        "latitude",
        *band_exprs,
    )


def find_unmatched_requests(
    requests: DataFrame, keys: Sequence[str], responses: DataFrame
) -> DataFrame:
    """Return the requests with no response and the ``reason``: the request is invalid or no usable image covers it."""
    unmatched = requests.join(
        responses.select(*keys).distinct(), list(keys), "left_anti"
    )
    return unmatched.selectExpr(
        *keys, f"coalesce({UNSAMPLED_REASON_EXPR}, 'no_usable_image') AS reason"
    )
