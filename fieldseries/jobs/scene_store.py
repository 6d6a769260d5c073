"""An image store partitioned so that reads can be pruned by product, month or location."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.functions.times import DAY_MS, date_literal
from fieldseries.operators.placement import (
    broadcast_if_small,
    is_broadcastable,
    materialise,
    measured,
    estimate_row_bytes,
    allow_skew_join,
    task_count_for_rows,
)
from fieldseries.operators.pruning import prune_partitions, z_order
from fieldseries.plans.scenes import (
    OBS_DATE_EXPR,
    OBS_MONTH_EXPR,
    STORAGE_BLOCK_SIZE,
    PARTITION_COLUMNS,
    STORAGE_TILE_SIZE,
    SceneArchive,
    block_number,
    with_companion_scenes,
)
from fieldseries.schemas import PIXEL_KEY, PIXEL_BANDS, TABLE_SCHEMAS
from fieldseries.session import run_concurrently
from fieldseries.sources.downloads import escape_glob
from fieldseries.sources.files import list_names
from fieldseries.sources.outputs import KeyedTable, Table

# A bucket covers a sixteenth of a tile for at most roughly this many images of one product and month.
IMAGES_PER_BUCKET = 1024
# Tiles with fewer pixels per load, product and month are coalesced with neighbours into partitions of about this size.
PIXELS_PER_FOLDER = 1 << 18
# Loads with at most this many images skip the pixel count and write one partition per tile.
SMALL_IMAGE_COUNT = 16
_PIXELS_PER_TASK = 1_000_000

_PARTITION_SCHEMA = "product string, obs_month date, tile bigint"
_PLACEMENT_COLUMNS = ("image_id", "grid_id", "product", "obs_date", "share")
# Aggregate that collects the partition directory name of each calendar month.
_MONTH_PARTITIONS_SQL = "collect_set('obs_month=' || coalesce(string(obs_month), '__HIVE_DEFAULT_PARTITION__'))"


def _square_coordinates(cells: int) -> list[str]:
    return [f"shiftright({axis}, {cells.bit_length() - 1})" for axis in "xy"]


_SQUARE_SQL = z_order(*_square_coordinates(STORAGE_TILE_SIZE), 16)
# Hash collisions are harmless: tiles with the same key are just read together.
_TILE_SQL = f"shiftleft(pmod(xxhash64(grid_id), {1 << 24}), 32) | square"
_BLOCK_SQL = block_number(*_square_coordinates(STORAGE_BLOCK_SIZE))


@dataclass(frozen=True)
class SceneStore:
    """Deduplicated pixels in Parquet, partitioned by product, month and tile, and Z-ordered within each file.

    Sparse tiles share a neighbour's partition. The footprints table maps each part of an image to its partition.
    """

    spark: SparkSession
    folder: str

    @property
    def grids(self) -> Table:
        return Table(self.spark, f"{self.folder}/grids", TABLE_SCHEMAS["grids"])

    @property
    def scenes(self) -> Table:
        """Scene metadata. A load writes this table last, so its labels identify the completed loads."""
        return Table(
            self.spark,
            f"{self.folder}/scenes",
            TABLE_SCHEMAS["scenes"],
            cluster_by=("product", "time_ms"),
        )

    @property
    def pixels(self) -> Table:
        """Pixel data. Rows with a null ``tile`` were staged by a load that did not include their metadata."""
        schema = f"{TABLE_SCHEMAS['pixels']}, copies bigint, obs_date date, block bigint, {_PARTITION_SCHEMA}"
        layout = {
            "partition_by": PARTITION_COLUMNS,
            "cluster_by": ("block", "image_id", "y", "x"),
        }
        return Table(
            self.spark,
            f"{self.folder}/pixels",
            schema,
            **layout,
            page_rows=STORAGE_BLOCK_SIZE**2,
        )

    @property
    def footprints(self) -> Table:
        """The bounding box and partition of the pixels added by each write, per image and tile."""
        schema = f"image_id bigint, {_PARTITION_SCHEMA}, min_x int, max_x int, min_y int, max_y int"
        return Table(
            self.spark, f"{self.folder}/footprints", schema, cluster_by=("image_id",)
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Pixels with an unknown image or grid, and the ``reason``. They are stored once the metadata arrives."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/quarantine",
            f"{TABLE_SCHEMAS['pixels']}, reason string",
            keys=PIXEL_KEY,
        )

    def load(self, export: SceneArchive, load_id: str | None = None) -> None:
        """Append the records that are not already stored. The incoming bands are scanned once and shuffled once.

        Loads with more than ``SMALL_IMAGE_COUNT`` images first scan only the coordinates to count pixels per tile.
        Pixels may arrive before or after their image and grid. A failed load can be rerun, and a completed ``load_id``
        is skipped.
        """
        label = load_id or uuid.uuid4().hex
        self._record_footprints()
        if label in self.scenes.labels():
            return
        grids, scenes = self.grids.read(), self.scenes.read()
        new_grids = export.grids.join(grids, "grid_id", "left_anti")
        new_scenes = export.scenes.join(scenes, "image_id", "left_anti")
        scenes = scenes.unionByName(new_scenes)
        scenes_with_grid = scenes.join(
            grids.unionByName(new_grids), "grid_id", "left_semi"
        )

        incoming_scenes = scenes_with_grid.join(export.scenes, "image_id", "left_semi")
        unmatched = self._add(
            export.pixels.selectExpr("*", "1L AS copies"), incoming_scenes, label
        ).filter("tile IS NULL")
        run_concurrently(
            self.spark,
            lambda: self._settle(unmatched, scenes, scenes_with_grid, label),
            lambda: self.grids.append(new_grids, label),
        )
        self.scenes.append(new_scenes, label)

    def _add(self, pixels: DataFrame, images: DataFrame, label: str) -> DataFrame:
        """Deduplicate and append new pixels, and return the written rows. Only pixels of ``images`` are assigned a tile.

        A single shuffle by bucket co-locates a pixel's incoming duplicates, its already stored row, and the rows of
        each output file.
        """
        salt_count_sql = f"ceil(count(*) OVER (PARTITION BY grid_id, product, obs_month) / {IMAGES_PER_BUCKET})"
        placements = images.selectExpr("*", OBS_DATE_EXPR).selectExpr(
            "*", OBS_MONTH_EXPR
        )
        placements = placements.selectExpr(
            "*", f"pmod(xxhash64(image_id), {salt_count_sql}) AS share"
        ).select(*_PLACEMENT_COLUMNS)
        placements, stats = measured(
            placements,
            bytes=f"sum({estimate_row_bytes(_PLACEMENT_COLUMNS)})",
            images="count(*)",
        )
        placements = broadcast_if_small(placements, stats.bytes)
        incoming_pixels = pixels

        stored_footprints, overlap = measured(
            self.footprints.read().join(placements, "image_id", "left_semi"),
            months=_MONTH_PARTITIONS_SQL,
        )
        if overlap.months:
            stored_keys = prune_partitions(
                self._months(overlap.months), stored_footprints, PARTITION_COLUMNS
            ).join(placements, "image_id", "left_semi")
            stored_keys = stored_keys.filter("tile IS NOT NULL").selectExpr(
                *PIXEL_KEY, "0L AS copies"
            )
            pixels = pixels.unionByName(stored_keys, allowMissingColumns=True)

        pixels = pixels.selectExpr(
            "*", f"{_SQUARE_SQL} AS square", f"{_BLOCK_SQL} AS block"
        )
        if stats.images > SMALL_IMAGE_COUNT:
            placements, plan_stats = _plan_partitions(incoming_pixels, placements)
            tasks = [
                task_count_for_rows(self.spark, plan_stats.pixels, _PIXELS_PER_TASK)
            ]
            assigned = _assign_partitions(pixels, placements, plan_stats.bytes, *tasks)
        else:
            assigned = pixels.join(placements, "image_id", "left")
            tasks = []
            assigned = assigned.selectExpr(
                "*", f"IF(grid_id IS NULL, NULL, {_TILE_SQL}) AS tile"
            )
        bucket_sql = "IF(tile IS NULL, xxhash64(image_id, block), coalesce(16 * share + shiftright(block, 4), 0)) AS bucket"
        bucketed = assigned.selectExpr("*", OBS_MONTH_EXPR, bucket_sql).repartition(
            *tasks, *PARTITION_COLUMNS, "bucket"
        )
        band_aggs = {band: f"max({band})" for band in ("scl", *PIXEL_BANDS)}
        deduplicated = bucketed.groupBy(
            *PARTITION_COLUMNS, "bucket", "block", *PIXEL_KEY, "obs_date"
        ).agg(
            *named_columns(**band_aggs, copies="sum(copies)", is_new="min(copies) > 0")
        )
        new_pixels = deduplicated.filter("is_new").select(self.pixels.columns)
        written = self.pixels.append(
            new_pixels.sortWithinPartitions(
                *PARTITION_COLUMNS, *self.pixels.cluster_by
            ),
            label,
        )
        self.footprints.append(_compute_footprints(written), label)
        return written

    def _record_footprints(self) -> None:
        """Backfill footprints for any load that was interrupted after writing its pixels."""
        for label in sorted(set(self.pixels.labels()) - set(self.footprints.labels())):
            self.footprints.append(
                _compute_footprints(self.pixels.written(label)), label
            )

    def _settle(
        self,
        unmatched: DataFrame,
        scenes: DataFrame,
        scenes_with_grid: DataFrame,
        label: str,
    ) -> None:
        """Store the unmatched and quarantined pixels whose image and grid are now known, and quarantine the rest."""
        quarantined = self.quarantine.read()
        pending = unmatched.select(*quarantined.drop("reason").columns, "copies")
        pending = pending.unionByName(
            quarantined.selectExpr("* EXCEPT (reason)", "1L AS copies")
        )
        if pending.isEmpty():
            return
        resolved_scenes = materialise(
            scenes_with_grid.join(
                pending.select("image_id").distinct(), "image_id", "left_semi"
            )
        )
        if not resolved_scenes.isEmpty():
            self._add(
                pending.join(resolved_scenes, "image_id", "left_semi"),
                resolved_scenes,
                f"{label}+late",
            )
        unresolved = unmatched.join(resolved_scenes, "image_id", "left_anti")
        unresolved = unresolved.join(
            scenes.selectExpr("image_id", "'unknown_grid' AS reason"),
            "image_id",
            "left",
        )
        unresolved = unresolved.fillna({"reason": "unknown_image"}).select(
            quarantined.columns
        )
        tombstones = quarantined.join(
            resolved_scenes, "image_id", "left_semi"
        ).selectExpr("*", "true AS deleted")
        self.quarantine.merge(
            unresolved.unionByName(tombstones, allowMissingColumns=True), label
        )

    def position(self) -> tuple[int, int]:
        """Return the store's current offsets: the number of completed loads and the number of pixel writes."""
        return len(self.scenes.labels()), len(self.footprints.labels())

    def changed_since(self, position: tuple[int, int]) -> DataFrame:
        """Return the ``image_id`` of every image that was added or gained pixels since the given :meth:`position`."""
        tables = self.scenes, self.footprints
        added = (
            table.written(*table.labels()[offset:]).select("image_id")
            for table, offset in zip(tables, position)
        )
        return DataFrame.union(*added)

    def read(self, start: date = date.min, end: date = date.max) -> SceneArchive:
        """Read the images acquired from ``start`` to ``end``. Call ``only`` on the result to prune by product."""
        date_filter = f"obs_date BETWEEN {date_literal(start)} AND {date_literal(end)}"
        month_filter = f"obs_month BETWEEN {date_literal(start.replace(day=1))} AND {date_literal(end)}"
        pixels = (
            self.pixels.read()
            .filter(f"{month_filter} AND {date_filter}")
            .drop("copies", "obs_date")
        )
        scenes = (
            self.scenes.read()
            .selectExpr("*", OBS_DATE_EXPR)
            .filter(date_filter)
            .drop("obs_date")
        )
        return SceneArchive(
            self.grids.read(),
            scenes,
            pixels,
            self.footprints.read().filter(month_filter),
        )

    def during(self, periods: DataFrame) -> SceneArchive:
        """Read a superset of the images acquired in ``periods``, with their companion cloud probability images.

        ``periods`` has ``start_date`` and ``end_date`` columns. Only those images' month partitions are listed, and
        the scan skips the rows of other images, so a long history adds little to the cost.
        """
        explode_months_sql = "explode(sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)) AS month"
        months = periods.filter("start_date <= end_date").selectExpr(
            "start_date", "end_date", explode_months_sql
        )
        months, month_stats = measured(
            months.groupBy("month").agg(
                *named_columns(since="min(start_date)", until="max(end_date)")
            ),
            first="min(unix_date(since))",
            last="max(unix_date(until))",
            bytes=f"sum({estimate_row_bytes(['month'], others=2)})",
        )
        scenes = (
            self.scenes.read()
            .selectExpr("*", OBS_DATE_EXPR)
            .selectExpr("*", OBS_MONTH_EXPR)
        )
        period_scenes = scenes.filter(
            f"time_ms >= {month_stats.first * DAY_MS}L AND time_ms < {(month_stats.last + 1) * DAY_MS}L"
        )
        in_period = F.expr("obs_month = month AND obs_date BETWEEN since AND until")
        period_scenes = period_scenes.join(
            broadcast_if_small(months, month_stats.bytes), in_period, "left_semi"
        )
        selected, scene_stats = measured(
            with_companion_scenes(
                period_scenes, scenes, of="reflectance", product="cloud_probability"
            ),
            months=_MONTH_PARTITIONS_SQL,
            bytes=f"sum({estimate_row_bytes(['image_id'])})",
        )
        image_ids = broadcast_if_small(selected.select("image_id"), scene_stats.bytes)
        footprints = self.footprints.read().join(image_ids, "image_id", "left_semi")
        pixels = self._months(scene_stats.months or []).drop("copies", "obs_date")
        return SceneArchive(
            self.grids.read(),
            selected.drop("obs_date", "obs_month"),
            pixels,
            footprints,
        )

    def around(self, images: DataFrame) -> SceneArchive:
        """Call :meth:`during` for the dates whose samples may depend on ``images``, identified by ``image_id``."""
        image_ids, stats = measured(
            images.select("image_id").distinct(),
            bytes=f"sum({estimate_row_bytes(['image_id'])})",
        )
        scenes = self.scenes.read().selectExpr(
            "image_id", "product", "scene_id", OBS_DATE_EXPR
        )
        selected = scenes.join(
            broadcast_if_small(image_ids, stats.bytes), "image_id", "left_semi"
        )
        affected = with_companion_scenes(
            selected, scenes, of="cloud_probability", product="reflectance"
        )
        return self.during(
            affected.select(*named_columns(start_date="obs_date", end_date="obs_date"))
        )

    def _months(self, partition_names: list[str]) -> DataFrame:
        """Read the pixels in the named month partitions. Opening the whole table would list every stored tile."""
        folders = [
            f"{commit}/{escape_glob(product)}/{month}"
            for commit in self.pixels.folders()
            for product in list_names(self.spark, commit)
            if product.startswith("product=")
            for month in sorted(
                set(partition_names).intersection(
                    list_names(self.spark, f"{commit}/{product}")
                )
            )
        ]
        return self.pixels.within(folders)

    def account(self) -> DataFrame:
        """Count images, empty images, stored pixels and dropped duplicates per product and date."""
        pixel_counts = self.pixels.read().filter("tile IS NOT NULL").groupBy("image_id")
        pixel_counts = pixel_counts.agg(
            *named_columns(cells="count(*)", repeats="sum(copies - 1)")
        )
        images = (
            self.scenes.read()
            .selectExpr("image_id", "product", OBS_DATE_EXPR)
            .join(pixel_counts, "image_id", "left")
        )
        return images.groupBy("product", "obs_date").agg(
            *named_columns(
                images="count(*)",
                empty_images="count_if(cells IS NULL)",
                cells="coalesce(sum(cells), 0)",
                repeated_rows="coalesce(sum(repeats), 0)",
            )
        )


def _plan_partitions(pixels: DataFrame, placements: DataFrame) -> tuple[DataFrame, Row]:
    """Return the target partition of each image and ``square``, and the plan's total ``bytes`` and ``pixels``.

    Sparse tiles are coalesced in Z-order under the first tile's key, so partition and file counts scale with the number
    of pixels rather than the number of locations. The ``share`` salt is null in coalesced partitions.
    """
    image_tiles = (
        pixels.groupBy("image_id", *named_columns(square=_SQUARE_SQL))
        .count()
        .join(placements, "image_id")
    )
    # A struct join key is null-safe: it matches even if its product or month is null.
    image_tiles = image_tiles.selectExpr(
        "*", f"struct(product, {OBS_MONTH_EXPR}, {_TILE_SQL} AS tile) AS place"
    ).drop("grid_id")
    image_tiles, stats = measured(
        image_tiles,
        bytes=f"sum({estimate_row_bytes(['product'], others=5)})",
        pixels="sum(count)",
    )
    partition_clause = "PARTITION BY place.product, place.obs_month, sparse"
    preceding_cells_sql = (
        f"(sum(cells) OVER ({partition_clause} ORDER BY place.tile) - cells)"
    )
    tile_partitions = (
        image_tiles.groupBy("place")
        .agg(
            *named_columns(
                cells="sum(count)", sparse=f"sum(count) < {PIXELS_PER_FOLDER}"
            )
        )
        .selectExpr("*", f"{preceding_cells_sql} div {PIXELS_PER_FOLDER} AS pool")
        .selectExpr(
            "place",
            "sparse",
            f"min(place.tile) OVER ({partition_clause}, pool) AS tile",
        )
    )
    columns = (
        "image_id",
        "square",
        "product",
        "obs_date",
        "tile",
        "IF(sparse, NULL, share) AS share",
    )
    plan = materialise(
        image_tiles.join(allow_skew_join(tile_partitions), "place").selectExpr(*columns)
    )
    return plan, stats


def _assign_partitions(
    pixels: DataFrame, plan: DataFrame, plan_bytes: int, tasks: int
) -> DataFrame:
    """Join pixels to the output of :func:`_plan_partitions` with a hash join, to avoid sorting them.

    Each join key covers at most one tile, and a task has fewer keys than pixels, so its hash table fits in memory.
    """
    join_keys = ["image_id", "square"]
    if is_broadcastable(plan, plan_bytes):
        return pixels.join(F.broadcast(plan), join_keys, "left")
    return pixels.repartition(tasks, *join_keys).join(
        plan.repartition(tasks, *join_keys).hint("shuffle_hash"), join_keys, "left"
    )


def _compute_footprints(pixels: DataFrame) -> DataFrame:
    bounds = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in "xy" for agg in ("min", "max")
    }
    grouped = pixels.filter("tile IS NOT NULL").groupBy(
        "image_id",
        *PARTITION_COLUMNS,
        *map(F.expr, _square_coordinates(STORAGE_TILE_SIZE)),
    )
    return grouped.agg(*named_columns(**bounds)).select(
        "image_id", *PARTITION_COLUMNS, *bounds
    )
