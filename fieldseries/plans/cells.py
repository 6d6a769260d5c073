"""Map sites to image grid cells and find the images and pixels that cover them.

A site is a row with ``keys``, ``longitude``, ``latitude``, ``start_date`` and ``end_date``. It is joined only to grids
that have an image in the same spatial bin. Its coordinates are then converted to cell indices and its date range to
months, which turns a spatial and temporal range join into equi-joins.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double, finite_or_null, floor_div
from fieldseries.operators.placement import (
    broadcast_if_small,
    is_broadcastable,
    materialise,
    measured,
    repartition_for_compute,
    estimate_row_bytes,
    bloom_filter_rows,
    allow_skew_join,
    task_count_for_rows,
)
from fieldseries.operators.pruning import prune_partitions, prune_pages
from fieldseries.plans.scenes import (
    BLOCK_NUMBERS,
    OBS_DATE_EXPR,
    OBS_MONTH_EXPR,
    STORAGE_BLOCK_SIZE,
    PARTITION_COLUMNS,
    STORAGE_TILE_SIZE,
    SceneArchive,
    block_number,
)

CELL_KEY = ("grid_id", "x", "y")

# Cells with more sites than this are salted to spread their join across several tasks.
SITES_PER_SALT = 512
# Target number of pixel-days per task.
PIXEL_DAYS_PER_TASK = 2_000_000

# Spatial bin sizes in degrees. An image uses the smallest bin at least as large as itself, or else the largest.
_BIN_SIZES_DEG = (0.125, 2.0, 32.0)
_BIN_KEY = ("side", "square_lon", "square_lat")
_AXES = {"x": "lon", "y": "lat"}
_SIDES = {"x": ("west", "east"), "y": ("south", "north")}
_IMAGE_COLUMNS = ("image_id", "grid_id", "product", "time_ms", "obs_date", "factor")
_SITE_CELL_COLUMNS = ("site_key", "start_date", "end_date", *CELL_KEY)
_BBOX_AGGS = {
    "low_x": "min(low_x)",
    "high_x": "max(high_x)",
    "low_y": "min(low_y)",
    "high_y": "max(high_y)",
}
_EXTENT_AGGS = {
    **_BBOX_AGGS,
    "start_date": "min(start_date)",
    "end_date": "max(end_date)",
}
_EXPLODE_MONTHS_EXPR = "explode(sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)) AS obs_month"
# True when an image overlaps a bounding box of cells and falls within its date range.
_OVERLAP_CONDITIONS = (
    *(f"min_{axis} <= high_{axis} AND max_{axis} >= low_{axis}" for axis in _AXES),
    "obs_date BETWEEN start_date AND end_date",
)


@dataclass(frozen=True)
class SiteCells:
    """Two small materialised tables of site cells and images, with methods to join them to an archive's pixels.

    Together they define which pixels to read: for each image, the patches around the sites on its grid that were
    active on its acquisition date. That mapping is never materialised, since it has a row per site and image. Instead,
    each pixel is joined to its image to get a grid and date, which are then used to look up its patch.

    Attributes:
        rows: ``site_key``, its date range and the ``CELL_KEY`` of a cell covering the pixels from ``low_x, low_y`` to
            ``high_x, high_y``. A cell is a single pixel unless it is coarsened by a ``factor``.
        images: The archive's scenes, possibly filtered to those near a site and within its date range.
        image_bytes: Upper bound on the broadcast size of ``images``.
        extent: The bounding box of all cells, and the size estimates used to choose join strategies.
    """

    archive: SceneArchive
    rows: DataFrame
    images: DataFrame
    image_bytes: int
    extent: Row

    def pixels(self) -> DataFrame:
        """Return the cells' pixels, including duplicates, with their image's grid, product, time and ``factor``."""
        images = self.images.selectExpr(
            *_IMAGE_COLUMNS, "obs_date AS first_date", "obs_date AS last_date"
        )
        return self._wanted(images, reach=0).drop("first_date", "last_date")

    def tasks(self) -> int:
        """Return the task count needed to hold :meth:`pixels` in memory, assuming one image per cell per day."""
        return task_count_for_rows(
            self.rows.sparkSession, self.extent.pixel_days, PIXEL_DAYS_PER_TASK
        )

    def imaged_days(self) -> DataFrame:
        """Return each site's keys with every ``obs_date`` on which an image's bounds cover it. Reads no pixels."""
        join_keys = ["grid_id", *_BIN_KEY]
        bound_cols = (f"{prefix}_{axis}" for axis in _AXES for prefix in ("min", "max"))
        image_bboxes = (
            _explode_image_bins(self.images)
            .selectExpr(*join_keys, *bound_cols, "obs_date", OBS_MONTH_EXPR)
            .distinct()
        )
        candidates = (
            _explode_site_bins(self.rows)
            .selectExpr("*", _EXPLODE_MONTHS_EXPR)
            .join(allow_skew_join(image_bboxes), [*join_keys, "obs_month"])
        )
        return (
            candidates.filter(" AND ".join(_OVERLAP_CONDITIONS))
            .select("site_key.*", "obs_date")
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return the paired optical images with their ``probability_image_id``, with a broadcast hint if small."""
        pairs = self.images.filter("partner IS NOT NULL")
        pairs = pairs.selectExpr(
            "image_id", "solar_azimuth", "partner.image_id AS probability_image_id"
        )
        return broadcast_if_small(pairs, self.image_bytes)

    def surroundings(self, reach: int, **reach_by_side: str) -> DataFrame:
        """Return the pixels within ``reach`` of a cell for both images in each of :meth:`pairs`.

        The result may include a few extra pixels. ``west``, ``east``, ``south`` and ``north`` may each set a shorter
        reach, as a SQL expression on the optical image's row.
        """
        pairs = self.images.filter("partner IS NOT NULL")
        optical_cols = named_columns(
            first_date="obs_date",
            last_date="obs_date",
            product="'reflectance'",
            **reach_by_side,
        )
        # A probability image uses the grids, dates and per-side reach of its paired optical images, not its own.
        max_reach_aggs = {
            side: f"max({reach_expr})" for side, reach_expr in reach_by_side.items()
        }
        probability_images = pairs.groupBy("partner.image_id", "grid_id").agg(
            *named_columns(
                first_date="min(obs_date)",
                last_date="max(obs_date)",
                product="'cloud_probability'",
                **max_reach_aggs,
            )
        )
        images = pairs.select("image_id", "grid_id", *optical_cols).unionByName(
            probability_images
        )
        return self._wanted(images, reach, reach_by_side).drop(
            "grid_id", "first_date", "last_date", *reach_by_side
        )

    def _wanted(
        self, images: DataFrame, reach: int, sides: Collection[str] = ()
    ) -> DataFrame:
        """Join images to their pixels near the cells of their ``grid_id`` active from ``first_date`` to ``last_date``.

        For each of ``sides``, the image column of that name overrides ``reach``. A pixel store is pruned to the
        partitions that hold such pixels and, within those, to the blocks needed in any tile. An export can only be
        filtered by the overall bounding box.
        """
        pixels = self.archive.pixels
        extent = self.extent
        join_keys = ["image_id"]
        if "tile" in pixels.columns:
            partitions = self.archive.footprints.join(
                images.drop("product"), "image_id"
            )
            tiles = self._patches(
                reach,
                STORAGE_TILE_SIZE,
                "trunc(start_date, 'month')",
                "trunc(end_date, 'month')",
            )
            join_condition = (
                _is_in_patch(STORAGE_TILE_SIZE, reach, sides, "min_", "max_")
                & _is_patch_active()
            )
            partitions = partitions.join(
                allow_skew_join(tiles), join_condition, "left_semi"
            )
            blocks = self._patches(reach, STORAGE_BLOCK_SIZE).select(
                *named_columns(block=block_number("patch_x", "patch_y"))
            )
            pixels = prune_partitions(
                prune_pages(pixels, blocks, "block", BLOCK_NUMBERS),
                partitions,
                PARTITION_COLUMNS,
            )
            pixels = pixels.drop("obs_month", "tile", "block").fillna("", "product")
            join_keys.append("product")
        for axis in _AXES:
            low = extent[f"low_{axis}"] - reach
            high = extent[f"high_{axis}"] + reach
            pixels = pixels.filter(f"{axis} BETWEEN {low} AND {high}")

        # A pixel's neighbourhood overlaps at most four patches of this size.
        patch_size = 2 * reach + 1
        patches = self._patches(reach, patch_size)
        can_broadcast_patches = is_broadcastable(patches, extent.patch_bytes)
        can_broadcast_images = is_broadcastable(images, 2 * self.image_bytes)
        if can_broadcast_patches and not can_broadcast_images:
            # The image join will shuffle the pixels, so first drop those that are not needed on any grid.
            patch_bboxes = patches.groupBy("patch_x", "patch_y").agg(
                *named_columns(**_BBOX_AGGS)
            )
            pixels = pixels.join(
                F.broadcast(patch_bboxes), _is_in_patch(patch_size, reach), "left_semi"
            )
        elif not can_broadcast_patches:
            patch_index_exprs = [floor_div(axis, patch_size) for axis in _AXES]
            pixels = bloom_filter_rows(
                pixels, patch_index_exprs, patches.select("patch_x", "patch_y")
            )
        image_pixels = pixels.join(
            (
                F.broadcast(images)
                if can_broadcast_images
                else allow_skew_join(images).hint("merge")
            ),
            join_keys,
        )
        patches = (
            F.broadcast(patches)
            if can_broadcast_patches
            else allow_skew_join(patches).hint("merge")
        )
        return image_pixels.join(
            patches,
            _is_in_patch(patch_size, reach, sides) & _is_patch_active(),
            "left_semi",
        )

    def _patches(
        self, reach: int, patch_size: int, *extra_group_exprs: str
    ) -> DataFrame:
        """Return each grid's ``patch_size`` squares within ``reach`` of a cell, with their cells' ``_EXTENT_AGGS``."""
        patches = self.rows
        for axis in _AXES:
            low = f"floor((low_{axis} - {reach}) / {patch_size})"
            high = f"floor((high_{axis} + {reach}) / {patch_size})"
            patches = patches.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS patch_{axis}"
            )
        patch_extents = patches.groupBy(
            "grid_id", "patch_x", "patch_y", *map(F.expr, extra_group_exprs)
        ).agg(*named_columns(**_EXTENT_AGGS))
        return patch_extents.selectExpr(
            "grid_id AS patch_grid", "patch_x", "patch_y", *_EXTENT_AGGS
        )

    def match(self, pixels: DataFrame) -> DataFrame:
        """Join :meth:`pixels` to the sites in the same cell whose date range contains the observation date.

        The join key includes the month, so a pixel is compared only with the sites active in that month.
        """
        sites = self.rows.select(*_SITE_CELL_COLUMNS)
        join_keys = [*CELL_KEY, "obs_month"]
        pixels = pixels.selectExpr("*", OBS_MONTH_EXPR)
        if (
            self.extent.sites > SITES_PER_SALT
            and (skewed_cells := _find_skewed_cells(sites)) is not None
        ):
            sites, pixels = _salt_skewed_cells(sites, pixels, skewed_cells)
            join_keys.append("share")
            # Repartition explicitly: AQE sees only this join's small input, not its much larger output.
            pixels = repartition_for_compute(pixels, *join_keys)
        matched = pixels.join(
            broadcast_if_small(
                sites.selectExpr("*", _EXPLODE_MONTHS_EXPR), self.extent.month_bytes
            ),
            join_keys,
        )
        return matched.filter("obs_date BETWEEN start_date AND end_date").selectExpr(
            "site_key.*", f"* EXCEPT (site_key, {', '.join(join_keys)})"
        )

    def match_by_area(
        self, pixels: DataFrame, sites: DataFrame, keys: Sequence[str], area: str
    ) -> DataFrame:
        """Like :meth:`match`, but for dense sites where many share a cell. The result is partitioned by ``area``.

        ``area`` is one of the ``keys`` and groups a bounded number of neighbouring sites. A cell's values are shuffled
        once per area and only then exploded per site. Each of the ``sites`` also gets rows with a null ``obs_date``.
        """
        value_cols = [column for column in pixels.columns if column not in CELL_KEY]
        area_cell_exprs = f"site_key.{area} AS area", *CELL_KEY
        date_range_aggs = named_columns(
            start_date="min(start_date)", end_date="max(end_date)"
        )
        area_pixels = pixels.join(
            allow_skew_join(
                self.rows.groupBy(*map(F.expr, area_cell_exprs)).agg(*date_range_aggs)
            ),
            list(CELL_KEY),
        )
        area_pixels = area_pixels.filter("obs_date BETWEEN start_date AND end_date")
        all_sites = sites.selectExpr(
            f"struct({', '.join(keys)}) AS site_key", "start_date", "end_date"
        )
        area_sites = self.rows.select(*_SITE_CELL_COLUMNS).unionByName(
            all_sites, allowMissingColumns=True
        )
        area_sites = area_sites.selectExpr(
            *area_cell_exprs, "struct(site_key, start_date, end_date) AS site"
        )
        key_exprs = (
            f"area AS {key}" if key == area else f"site_key.{key}" for key in keys
        )
        return (
            area_pixels.selectExpr(
                "area", *CELL_KEY, f"struct({', '.join(value_cols)}) AS sample"
            )
            .unionByName(area_sites, allowMissingColumns=True)
            .repartition(self.tasks(), "area")
            .groupBy("area", *CELL_KEY)
            .agg(
                *named_columns(
                    sites="collect_list(site)", samples="collect_list(sample)"
                )
            )
            .selectExpr("area", "samples", "inline(sites)")
            .selectExpr("* EXCEPT (samples)", "inline_outer(samples)")
            .filter("coalesce(obs_date, start_date) BETWEEN start_date AND end_date")
            .selectExpr(*key_exprs, "start_date", "end_date", *value_cols)
        )


def _is_in_patch(
    size: int, reach: int, sides: Collection[str] = (), low: str = "", high: str = ""
) -> Column:
    """Test whether a pixel, or a box with column prefixes ``low`` and ``high``, is in a patch and near its cells."""
    conditions = []
    for axis, axis_sides in _SIDES.items():
        low_reach, high_reach = (
            side if side in sides else reach for side in axis_sides
        )
        conditions.append(f"patch_{axis} = {floor_div(low + axis, size)}")
        conditions.append(
            f"{high}{axis} >= low_{axis} - {low_reach} AND {low}{axis} <= high_{axis} + {high_reach}"
        )
    return F.expr(" AND ".join(conditions))


def _is_patch_active() -> Column:
    """Test whether a patch is on an image's grid and their date ranges overlap."""
    return F.expr(
        "grid_id = patch_grid AND first_date <= end_date AND last_date >= start_date"
    )


def _find_skewed_cells(sites: DataFrame) -> DataFrame | None:
    """Return the cells that need several salts (``shares``), with a broadcast hint if small, or None if none do."""
    salt_counts = sites.groupBy(*CELL_KEY).agg(
        *named_columns(shares=f"ceil(count(*) / {SITES_PER_SALT})")
    )
    skewed_cells, stats = measured(
        salt_counts.filter("shares > 1"),
        bytes=f"sum({estimate_row_bytes(salt_counts.columns)})",
    )
    return broadcast_if_small(skewed_cells, stats.bytes) if stats.bytes else None


def _salt_skewed_cells(
    sites: DataFrame, pixels: DataFrame, skewed_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each site in a skewed cell a salt (``share``), and replicate that cell's pixels for every salt."""
    salt_count = "coalesce(shares, 1)"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(skewed_cells, list(CELL_KEY), "left").selectExpr(
            *df.columns, f"{salt_expr} AS share"
        )

    site_salt = f"pmod(xxhash64(site_key), {salt_count})"
    all_salts = f"explode(sequence(0, {salt_count} - 1))"
    return add_salt(sites, site_salt), add_salt(pixels, all_salts)


def build_site_cells(
    sites: DataFrame,
    keys: Sequence[str],
    archive: SceneArchive,
    radius_m: float = 0,
    scale_m: float = 0,
) -> SiteCells:
    """Find each site's cell, and the cells within ``radius_m`` of it, on every grid with images nearby.

    On grids finer than ``scale_m``, cells are coarsened to that size.
    """
    image_bounds = _get_image_bounds(archive, radius_m, scale_m)
    grid_cols = [*archive.grids.columns, "factor"]
    bins_per_axis = (
        f"(abs({_bin_index(f'to_{coord}')} - {_bin_index(f'from_{coord}')}) + 1)"
        for coord in _AXES.values()
    )
    images, image_stats = measured(
        image_bounds,
        images=f"sum({estimate_row_bytes(['grid_id', 'product'], others=8)})",
        days="hll_sketch_estimate(hll_sketch_agg(unix_date(obs_date)))",
        squares=f"sum({estimate_row_bytes(['grid_id'], others=len(grid_cols) + 2)} * {' * '.join(bins_per_axis)})",
    )
    grid_bins = broadcast_if_small(
        _explode_image_bins(images).select(*_BIN_KEY, *grid_cols).distinct(),
        image_stats.squares,
    )
    # Nest the keys in a struct so that their names cannot collide with grid or pixel columns.
    valid_sites = sites.filter(
        f"start_date <= end_date AND {finite_or_null('longitude + latitude')} IS NOT NULL"
    ).selectExpr(
        f"struct({', '.join(keys)}) AS site_key",
        "longitude",
        "latitude",
        "start_date",
        "end_date",
    )
    site_grids = (
        _explode_site_bins(valid_sites)
        .join(grid_bins, list(_BIN_KEY))
        .drop(*_BIN_KEY)
        .distinct()
    )
    day_count = f"least(datediff(end_date, start_date) + 1D, {image_stats.days})"
    cells, extent = measured(
        _build_cell_rows(site_grids, radius_m),
        **_BBOX_AGGS,
        sites="hll_sketch_estimate(hll_sketch_agg(xxhash64(site_key, start_date)))",
        patch_bytes=f"4 * sum({estimate_row_bytes(['grid_id'], others=8)} * (high_x - low_x + 1) * (high_y - low_y + 1))",
        pixel_days=f"sum({day_count} * (high_x - low_x + 1) * (high_y - low_y + 1))",
        month_bytes=f"sum({estimate_row_bytes(_SITE_CELL_COLUMNS)} * (datediff(end_date, start_date) div 28 + 2))",
    )
    if not is_broadcastable(images.select(*_IMAGE_COLUMNS), image_stats.images):
        images = materialise(_find_overlapping_images(images, cells))
    return SiteCells(archive, cells, images, image_stats.images, extent)


def _get_image_bounds(
    archive: SceneArchive, radius_m: float, scale_m: float
) -> DataFrame:
    """Return each image with its grid, its bounds in cells, and its bounds in degrees padded by the sampling distance."""
    scenes = archive.scenes
    if "partner" not in scenes.columns:
        scenes = scenes.selectExpr(
            "*", "IF(false, struct(image_id, grid_id, time_ms), NULL) AS partner"
        )
    scenes = scenes.selectExpr(
        "image_id",
        "grid_id",
        "product",
        "time_ms",
        OBS_DATE_EXPR,
        "solar_azimuth",
        "partner",
    )
    margin = f"({_metres_to_cells(radius_m + scale_m, 'cell_m')} + 1D)"
    bound_exprs = {}
    for axis, coord in _AXES.items():
        bound_exprs[f"from_{coord}"] = (
            f"origin_{coord} + (min_{axis} - {margin}) * step_{coord}"
        )
        bound_exprs[f"to_{coord}"] = (
            f"origin_{coord} + (max_{axis} + {margin} + 1) * step_{coord}"
        )
    max_span = "greatest(abs(to_lon - from_lon), abs(to_lat - from_lat))"
    bin_size_cases = " ".join(
        f"WHEN {max_span} <= {double(bin_size)} THEN {double(bin_size)}"
        for bin_size in _BIN_SIZES_DEG[:-1]
    )
    return (
        scenes.join(archive.image_bounds(), "image_id")
        .join(archive.grids, "grid_id")
        .select(
            "*",
            *named_columns(
                **bound_exprs,
                factor=f"greatest(try_divide({double(scale_m)}, {finite_or_null('cell_m')}), 1D)",
            ),
        )
        .filter(f"{finite_or_null(max_span)} IS NOT NULL")
        .selectExpr(
            "*", f"CASE {bin_size_cases} ELSE {double(_BIN_SIZES_DEG[-1])} END AS side"
        )
    )


def _bin_index(degrees: str) -> str:
    """Return SQL for the bin index of a longitude or latitude, clamped to the range -360 to 360 degrees."""
    return f"floor(least(greatest({degrees}, -360D), 360D) / side)"


def _explode_image_bins(images: DataFrame) -> DataFrame:
    """Explode each image into one row per overlapping bin: at most four, unless it exceeds the largest bin size."""
    for coord in _AXES.values():
        bins_expr = f"explode(sequence({_bin_index(f'from_{coord}')}, {_bin_index(f'to_{coord}')})) AS square_{coord}"
        images = images.selectExpr("*", bins_expr)
    return images


def _explode_site_bins(sites: DataFrame) -> DataFrame:
    """Explode each site into one row per bin size, with the indices of the bin that contains it."""
    exploded = sites.selectExpr(
        "*", f"explode(array({', '.join(map(double, _BIN_SIZES_DEG))})) AS side"
    )
    return exploded.select(
        "*",
        *named_columns(
            square_lon=_bin_index("longitude"), square_lat=_bin_index("latitude")
        ),
    )


def _build_cell_rows(site_grids: DataFrame, radius_m: float) -> DataFrame:
    """Build :attr:`SiteCells.rows` from sites joined to their grids."""
    x = "floor(try_divide(longitude - origin_lon, step_lon * factor))"
    y = "floor(try_divide(latitude - origin_lat, step_lat * factor))"
    if radius_m:
        radius_cells = _metres_to_cells(radius_m, "cell_m * factor")
        site_grids = (
            site_grids.selectExpr(
                "*", f"explode(sequence(-{radius_cells}, {radius_cells})) AS dx"
            )
            .selectExpr(
                "*", f"explode(sequence(-{radius_cells}, {radius_cells})) AS dy"
            )
            .filter(
                f"(dx * dx + dy * dy) * (cell_m * factor) * (cell_m * factor) <= {double(radius_m**2)}"
            )
        )
        x, y = f"try_add({x}, dx)", f"try_add({y}, dy)"
    cells = site_grids.selectExpr(
        "*", f"try_cast({x} AS int) AS x", f"try_cast({y} AS int) AS y"
    ).dropna(subset=["x", "y"])
    pixel_bounds = {f"low_{axis}": f"floor({axis} * factor)" for axis in _AXES}
    pixel_bounds |= {
        f"high_{axis}": f"ceil(({axis} + 1D) * factor) - 1" for axis in _AXES
    }
    return cells.select(
        "site_key",
        "longitude",
        "latitude",
        "start_date",
        "end_date",
        *CELL_KEY,
        *named_columns(**pixel_bounds),
    )


def _find_overlapping_images(images: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the images that overlap, in space and time, the extent of any tile's cells in one of their bins."""
    join_keys = ["grid_id", *_BIN_KEY]
    tile_cols = (F.expr(f"low_{axis} div {STORAGE_TILE_SIZE}") for axis in _AXES)
    tile_extents = (
        _explode_site_bins(cells)
        .groupBy(*join_keys, *tile_cols)
        .agg(*named_columns(**_EXTENT_AGGS))
    )
    tile_extents = tile_extents.withColumnsRenamed(
        {column: f"site_{column}" for column in join_keys}
    )
    conditions = [
        *(f"{column} = site_{column}" for column in join_keys),
        *_OVERLAP_CONDITIONS,
    ]
    overlapping = _explode_image_bins(images).join(
        allow_skew_join(tile_extents), F.expr(" AND ".join(conditions)), "left_semi"
    )
    return overlapping.select(*images.columns).distinct()


def _metres_to_cells(metres: float, cell_m: str) -> str:
    """Return SQL for the number of cells needed to cover a distance."""
    return f"coalesce(ceil(try_divide({double(metres)}, abs({cell_m}))), 0)"
