"""Cloud and cloud-shadow masks for optical images at 20 m resolution."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double, finite_or_null, floor_div
from fieldseries.operators import bitmaps
from fieldseries.operators.components import find_raster_patches
from fieldseries.operators.placement import is_broadcastable, allow_skew_join
from fieldseries.plans.scenes import MAX_CLOUDY_PCT, SceneArchive, pair_optical_scenes
from fieldseries.schemas import PIXEL_KEY, REFLECTANCE_BANDS

CELL_SIZE_M = 20
# Side length, in cells, of the 100 m blocks used for shadow projection.
BLOCK_SIZE = 5
# Scene classification (SCL) code for water, which is dark even when not in shadow.
WATER_CLASS = 6

MASK_BANDS = ("cloud", "dark", "shadow", "cloudmask")

_SUN_ANGLE_EXPR = f"radians(90 - {finite_or_null('solar_azimuth')})"


@dataclass(frozen=True)
class MaskRules:
    """Thresholds for cloud and shadow detection. Distances are rounded down to whole cells or blocks.

    Attributes:
        max_cloudy_pct: Images whose provider-reported cloud cover exceeds this are excluded.
        cloud_probability: Cells above this probability, in percent, are classified as cloud.
        dark_below: Land below this near-infrared reflectance (scaled by 10,000, as stored) is classified as dark.
        shadow_distance_m: Maximum distance from a cloud, away from the sun, at which dark land counts as shadow.
        speck_radius_m: Erosion radius. Patches too small to contain a disc of this radius are not masked.
        margin_m: Dilation radius, applied after erosion.
    """

    max_cloudy_pct: float = MAX_CLOUDY_PCT
    cloud_probability: float = 50.0
    dark_below: float = 1500.0
    shadow_distance_m: int = 1000
    speck_radius_m: int = 40
    margin_m: int = 100

    def __post_init__(self) -> None:
        if min(self.shadow_distance_m, self.speck_radius_m, self.margin_m) < 0:
            raise ValueError("mask distances must not be negative")
        if max(self.speck_cells, self.margin_cells) > bitmaps.WORD_BITS:
            raise ValueError(
                f"speck_radius_m and margin_m can be at most {bitmaps.WORD_BITS * CELL_SIZE_M}"
            )

    @property
    def shadow_blocks(self) -> int:
        return int(self.shadow_distance_m // (BLOCK_SIZE * CELL_SIZE_M))

    @property
    def speck_cells(self) -> int:
        return int(self.speck_radius_m // CELL_SIZE_M)

    @property
    def margin_cells(self) -> int:
        return int(self.margin_m // CELL_SIZE_M)

    @property
    def reach(self) -> int:
        """Maximum distance, in cells along either axis, at which one pixel can affect another's mask."""
        return (
            self.margin_cells
            + self.speck_cells
            + (self.shadow_blocks + 1) * BLOCK_SIZE
            - 1
        )

    @property
    def reach_by_side(self) -> dict[str, str]:
        """SQL expressions for the reach on each side of a pixel, given the image's ``solar_azimuth``.

        Only clouds between the pixel and the sun can shade it. With the default rules, this reduces the area to
        between a ninth and a quarter of the square defined by :attr:`reach`.
        """
        base_reach = self.reach - self.shadow_blocks * BLOCK_SIZE
        east, north = (
            f"{BLOCK_SIZE} * int(round({self.shadow_blocks} * {trig_func}({_SUN_ANGLE_EXPR})))"
            for trig_func in ("cos", "sin")
        )
        sun_offsets = {
            "west": f"-{east}",
            "east": east,
            "south": f"-{north}",
            "north": north,
        }
        return {
            side: f"{base_reach} + greatest({offset}, 0)"
            for side, offset in sun_offsets.items()
        }


def _build_flag_words(
    archive: SceneArchive, rules: MaskRules, pairs: DataFrame | None
) -> DataFrame:
    """Pack usable images into words with ``present``, ``dark`` and ``cloud`` bit planes and the ``to_sun`` angle."""
    optical = archive.only(["reflectance"]).pixels
    if pairs is None:
        pairs = pair_optical_scenes(archive.scenes, rules.max_cloudy_pct)
        pairs = pairs.select("image_id", "probability_image_id", "solar_azimuth")
        # Avoid shuffling raw pixels: if even the image ids are too large to broadcast, pack before joining.
        if is_broadcastable(pairs):
            pairs = F.broadcast(pairs)
            optical = optical.join(pairs, "image_id", "left_semi")
        elif is_broadcastable(image_ids := pairs.select("image_id")):
            optical = optical.join(F.broadcast(image_ids), "image_id", "left_semi")
    words = bitmaps.pack_pixels(
        optical,
        dark=f"{finite_or_null('b8')} < {double(rules.dark_below)} AND scl != {WATER_CLASS}",
    )

    is_cloudy = f"probability > {double(rules.cloud_probability)} AND {finite_or_null('probability')} IS NOT NULL"
    cloud_words = bitmaps.pack_pixels(
        archive.only(["cloud_probability"]).pixels.filter(is_cloudy)
    ).withColumnsRenamed({"image_id": "probability_image_id", "present": "cloudy"})
    # Joining at word level adds no overhead when many images share one large probability image.
    return (
        words.join(pairs, "image_id")
        .join(
            allow_skew_join(cloud_words).hint("merge"),
            ["probability_image_id", "word_x", "y"],
            "left",
        )
        .selectExpr(
            *words.columns,
            "coalesce(cloudy, 0L) & present AS cloud",
            f"{_SUN_ANGLE_EXPR} AS to_sun",
        )
    )


def _project_cloud_shadows(
    archive: SceneArchive,
    rules: MaskRules,
    tile_size: int,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Split :func:`_build_flag_words` into overlapping tiles and add a bit plane of the cells a cloud can shade."""
    tiles = bitmaps.with_halo(
        _build_flag_words(archive, rules, pairs), rules.reach, tile_size
    )
    return bitmaps.project_blocks(
        tiles, "cloud", BLOCK_SIZE, "to_sun", rules.shadow_blocks, into="projected"
    )


def build_mask_words(
    archive: SceneArchive,
    rules: MaskRules = MaskRules(),
    tile_size: int = bitmaps.TILE_SIZE,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Pack usable images into words with bit planes for ``MASK_BANDS`` and ``core``, the eroded mask.

    If the pixels are already filtered to certain images, pass those as ``pairs``, in ``pair_optical_scenes`` format.
    """
    words = _project_cloud_shadows(archive, rules, tile_size, pairs)
    words = words.selectExpr("* EXCEPT (projected)", "dark & projected AS shadow")
    words = bitmaps.erode(words, "cloud | shadow", rules.speck_cells, into="core")
    words = bitmaps.dilate(words, "core", rules.margin_cells, into="cloudmask")
    return bitmaps.drop_halo(words, tile_size)


def cloud_mask(
    archive: SceneArchive,
    rules: MaskRules = MaskRules(),
    bands: Sequence[str] = (*REFLECTANCE_BANDS, "scl"),
) -> DataFrame:
    """Return every pixel of the usable optical images with the requested ``bands`` and the mask bands."""
    mask = bitmaps.unpack_pixels(build_mask_words(archive, rules), MASK_BANDS)
    if not bands:
        return mask
    has_any_band = " OR ".join(f"{band} IS NOT NULL" for band in bands)
    pixels = (
        archive.only(["reflectance"])
        .pixels.select(*PIXEL_KEY, *bands)
        .filter(has_any_band)
    )
    # A single aggregation deduplicates the pixels and attaches the mask, whereas a join would shuffle twice.
    band_aggs = {band: f"any_value({band}, true)" for band in (*bands, *MASK_BANDS)}
    merged = (
        pixels.unionByName(mask, allowMissingColumns=True)
        .groupBy(*PIXEL_KEY)
        .agg(*named_columns(**band_aggs))
    )
    return merged.filter("cloudmask IS NOT NULL")


def shadow_blocks(archive: SceneArchive, rules: MaskRules = MaskRules()) -> DataFrame:
    """Return cloud and projected-shadow flags for each 100 m block of the usable images."""
    words = bitmaps.drop_halo(_project_cloud_shadows(archive, rules, bitmaps.TILE_SIZE))
    # Including the tile in the grouping key preserves the partitioning; a block never spans two tiles.
    block_rows = words.groupBy(
        *bitmaps.TILE_KEY, "word_x", *named_columns(block_y=floor_div("y", BLOCK_SIZE))
    ).agg(
        *named_columns(
            present="bit_or(present)",
            cloud="bit_or(cloud)",
            projected="bit_or(projected)",
        )
    )
    blocks_per_word = bitmaps.WORD_BITS // BLOCK_SIZE
    block_bitmask = f"shiftleft({(1 << BLOCK_SIZE) - 1}L, slot * {BLOCK_SIZE})"
    return (
        block_rows.selectExpr(
            "*", f"explode(sequence(0, {blocks_per_word - 1})) AS slot"
        )
        .filter(f"(present & {block_bitmask}) != 0")
        .selectExpr(
            "image_id",
            f"word_x * {blocks_per_word} + slot AS block_x",
            "block_y",
            f"(cloud & {block_bitmask}) != 0 AS cloudy",
            f"(projected & {block_bitmask}) != 0 AS projected",
        )
    )


def mask_summary(archive: SceneArchive, rules: MaskRules = MaskRules()) -> DataFrame:
    """Summarise the mask coverage of each usable image, alongside the provider-reported cloud cover."""
    bit_planes = {
        "cells": "present",
        "cloud_cells": "cloud",
        "shadow_cells": "shadow",
        "masked_cells": "cloudmask",
        "speck_cells": "(cloud | shadow) & ~cloudmask",
    }
    count_aggs = {
        name: f"sum(bit_count({plane}))" for name, plane in bit_planes.items()
    }
    counts = (
        build_mask_words(archive, rules)
        .groupBy("image_id")
        .agg(*named_columns(**count_aggs))
    )
    return (
        pair_optical_scenes(archive.scenes, rules.max_cloudy_pct)
        .join(counts, "image_id", "left")
        .selectExpr(
            "image_id",
            "obs_date",
            "cloudy_pct",
            *(f"coalesce({name}, 0) AS {name}" for name in bit_planes),
            "100 * masked_cells / cells AS masked_pct",
        )
    )


def cloud_patches(archive: SceneArchive, rules: MaskRules = MaskRules()) -> DataFrame:
    """Find the connected components of cloud and shadow, and flag those large enough to survive erosion."""
    patches = find_raster_patches(
        build_mask_words(archive, rules), plane="cloud | shadow", marker="core"
    )
    return patches.withColumnRenamed("marked", "survives")
