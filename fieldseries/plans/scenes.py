"""The image archive and the filters that select its usable images."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double
from fieldseries.functions.times import date_literal, epoch_ms_to_date
from fieldseries.operators.placement import (
    broadcast_if_small,
    measured,
    estimate_row_bytes,
    allow_skew_join,
)
from fieldseries.operators.pruning import z_order
from fieldseries.schemas import PIXEL_KEY
from fieldseries.sources.tables import read_table

EXPORT_TABLES = ("grids", "scenes", "pixels")
MAX_CLOUDY_PCT = 80.0

# First date of each satellite's record. A site that ends on or before it is not sampled for that product.
PRODUCT_START_DATES = {"radar": date(2014, 10, 3), "reflectance": date(2017, 3, 28)}

OBS_DATE_EXPR = f"{epoch_ms_to_date('time_ms')} AS obs_date"
OBS_MONTH_EXPR = "trunc(obs_date, 'month') AS obs_month"

# Side length, in cells, of the square tiles that stored pixels are partitioned by.
STORAGE_TILE_SIZE = 1024
PARTITION_COLUMNS = ("product", "obs_month", "tile")
# Each tile is divided into 16 x 16 blocks. Within a file, pixels are sorted by ``block``.
STORAGE_BLOCK_SIZE = STORAGE_TILE_SIZE // 16
BLOCK_NUMBERS = range(16 * 16)

_BOUNDS_AGGS = {
    "min_x": "min(min_x)",
    "max_x": "max(max_x)",
    "min_y": "min(min_y)",
    "max_y": "max(max_y)",
}

# Require interferometric wide swath mode with both polarisations, even if only one is requested.
_IS_DUAL_POLARISED = """instrument_mode = 'IW'
    AND array_contains(polarisations, 'VV') AND array_contains(polarisations, 'VH')"""


@dataclass(frozen=True)
class SceneArchive:
    """An image archive: regular grids, scenes (one row per image) and pixels (one row per image and cell).

    The optional ``footprints`` table holds each image's bounds in one or more rows. In a store, footprints and
    pixels are both partitioned by ``PARTITION_COLUMNS``, and pixels also have a ``block`` column.
    """

    grids: DataFrame
    scenes: DataFrame
    pixels: DataFrame
    footprints: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SceneArchive":
        """Read the three Parquet tables of an export."""
        return cls(*(read_table(spark, folder, name) for name in EXPORT_TABLES))

    def only(self, products: Collection[str]) -> "SceneArchive":
        """Filter the scenes to ``products``. Pixels are pruned too if they are partitioned by product."""
        product_filter = F.col("product").isin(*products)
        pixels = (
            self.pixels.filter(product_filter)
            if "product" in self.pixels.columns
            else self.pixels
        )
        return replace(self, scenes=self.scenes.filter(product_filter), pixels=pixels)

    def without_repeats(self) -> "SceneArchive":
        """Drop the storage layout columns and deduplicate pixels by ``PIXEL_KEY``."""
        return replace(
            self,
            pixels=self.pixels.drop(*PARTITION_COLUMNS, "block").dropDuplicates(
                list(PIXEL_KEY)
            ),
        )

    def image_bounds(self) -> DataFrame:
        """Return ``image_id, min_x, max_x, min_y, max_y``. Scans the pixel coordinates if no footprints are stored."""
        pixel_bounds = self.pixels.select(
            "image_id", *named_columns(min_x="x", max_x="x", min_y="y", max_y="y")
        )
        return (
            (pixel_bounds if self.footprints is None else self.footprints)
            .groupBy("image_id")
            .agg(*named_columns(**_BOUNDS_AGGS))
        )


def block_number(block_x: str, block_y: str) -> str:
    """Return a SQL expression for a block's Z-order index within its tile, from its grid-wide block coordinates."""
    return z_order(f"int({block_x} & 15)", f"int({block_y} & 15)", 4)


def is_product_available() -> str:
    """Return a SQL predicate for whether a site's ``end_date`` is after the start date of ``product``, if any."""
    cases = (
        f"WHEN '{product}' THEN end_date > {date_literal(start)}"
        for product, start in PRODUCT_START_DATES.items()
    )
    return f"CASE product {' '.join(cases)} ELSE true END"


def is_within_cloud_limit(max_cloudy_pct: float = MAX_CLOUDY_PCT) -> str:
    """Return a SQL predicate for optical images whose provider-reported cloud cover is known and within the limit."""
    return f"product = 'reflectance' AND cloudy_pct <= {double(max_cloudy_pct)}"


def pair_optical_scenes(
    scenes: DataFrame, max_cloudy_pct: float = MAX_CLOUDY_PCT
) -> DataFrame:
    """Join each optical image within the cloud limit to the first cloud-probability image of its acquisition."""
    probability_images = (
        scenes.filter("product = 'cloud_probability'")
        .groupBy("scene_id")
        .agg(*named_columns(probability_image_id="min(image_id)", partners="count(*)"))
    )
    paired = scenes.filter(is_within_cloud_limit(max_cloudy_pct)).join(
        allow_skew_join(probability_images), "scene_id"
    )
    return paired.selectExpr(
        "image_id",
        "scene_id",
        "grid_id",
        OBS_DATE_EXPR,
        "cloudy_pct",
        "solar_azimuth",
        "probability_image_id",
        "partners",
    )


def with_companion_scenes(
    selected: DataFrame, scenes: DataFrame, of: str, product: str
) -> DataFrame:
    """Add to ``selected`` any missing ``product`` scenes that share an acquisition with its ``of`` product scenes."""
    selected, size = measured(
        selected, bytes=f"sum({estimate_row_bytes(['scene_id'], others=1)})"
    )
    acquisitions = broadcast_if_small(
        selected.filter(F.col("product") == of).select("scene_id").distinct(),
        size.bytes,
    )
    companions = scenes.filter(F.col("product") == product).join(
        acquisitions, "scene_id", "left_semi"
    )
    missing_companions = companions.join(
        broadcast_if_small(selected.select("image_id"), size.bytes),
        "image_id",
        "left_anti",
    )
    return selected.unionByName(missing_companions)


def filter_usable_scenes(
    scenes: DataFrame, max_cloudy_pct: float = MAX_CLOUDY_PCT
) -> DataFrame:
    """Drop optical images that are too cloudy or cannot be masked, and radar images that are not dual-polarised.

    Optical images get a ``partner`` struct with their probability image's ``image_id``, ``grid_id`` and ``time_ms``.
    """
    probability_groups = scenes.filter("product = 'cloud_probability'").groupBy(
        "scene_id"
    )
    probability_images = probability_groups.agg(
        *named_columns(partner="min(struct(image_id, grid_id, time_ms))")
    )
    optical = scenes.filter(is_within_cloud_limit(max_cloudy_pct)).join(
        allow_skew_join(probability_images), "scene_id"
    )
    non_optical = scenes.filter(
        f"product != 'reflectance' AND (product != 'radar' OR {_IS_DUAL_POLARISED})"
    )
    return optical.unionByName(non_optical, allowMissingColumns=True)
