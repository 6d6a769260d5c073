"""Connected components of graphs and of boolean rasters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import floor_div
from fieldseries.operators.bitmaps import TILE_KEY, WORD_BITS, WORD_KEY
from fieldseries.operators.placement import (
    materialise,
    repartition_for_compute,
    allow_skew_join,
)

LABELLING_TILE_SIZE = 8 * WORD_BITS

_RUNS_SCHEMA = "image_id bigint, x int, min_y int, max_y int, marked boolean, anchor_x int, anchor_y int"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converge quickly even on long chains.
    """
    links_df = materialise(
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(links_df):
        links_df = materialise(_small_star(_large_star(links_df)))
    return links_df


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = links_df.groupBy(*named_columns(root="node")).agg(
        *named_columns(lowest="min(root)")
    )
    return links_df.join(allow_skew_join(min_neighbour_df), "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = links_df.groupBy("node").agg(*named_columns(lowest="min(root)"))
    joined_df = links_df.join(allow_skew_join(min_neighbour_df), "node")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    by_endpoint = links_df.selectExpr(
        "posexplode(array(root, node)) AS (is_child, end)"
    ).groupBy("end")
    return (
        by_endpoint.agg(*named_columns(unsettled="max(is_child) = 1 AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def find_raster_patches(
    words: DataFrame, plane: str, marker: str, tile: int = LABELLING_TILE_SIZE
) -> DataFrame:
    """Return one row per 4-connected patch of ``plane``, with its size, bounds and whether it overlaps ``marker``.

    A patch is identified by its anchor, the cell with the minimum ``y`` at its minimum ``x``. Tiles are labelled
    independently, and only components that touch across tile boundaries enter the graph used to merge them.
    """
    tiled_df = words.selectExpr(
        *WORD_KEY,
        f"{floor_div('word_x', tile // WORD_BITS)} AS tile_x",
        f"{floor_div('y', tile)} AS tile_y",
        f"{plane} AS plane",
        f"{marker} AS marker",
    )
    by_tile = repartition_for_compute(tiled_df.filter("plane != 0"), *TILE_KEY).groupBy(
        *TILE_KEY
    )
    runs_df = materialise(by_tile.applyInArrow(_label_runs, _RUNS_SCHEMA))
    runs_df = runs_df.selectExpr("*", "struct(image_id, anchor_x, anchor_y) AS node")

    common_aggs = {
        "min_y": "min(min_y)",
        "max_y": "max(max_y)",
        "marked": "bool_or(marked)",
    }
    tile_components_df = runs_df.groupBy("node").agg(
        *named_columns(cells="sum(max_y - min_y + 1)", max_x="max(x)", **common_aggs)
    )
    return (
        tile_components_df.join(
            connected_components(_find_cross_tile_edges(runs_df, tile)), "node", "left"
        )
        .groupBy(*named_columns(patch="coalesce(root, node)"))
        .agg(*named_columns(cells="sum(cells)", max_x="max(max_x)", **common_aggs))
        .selectExpr("patch.*", "* EXCEPT (patch)")
    )


def _find_cross_tile_edges(runs_df: DataFrame, tile: int) -> DataFrame:
    """Return edges between per-tile components whose cells are adjacent across a tile boundary."""
    last_idx = tile - 1
    boundary_df = runs_df.selectExpr(
        "image_id",
        "node",
        "x",
        f"explode(IF(pmod(x, {tile}) IN (0, {last_idx}), sequence(min_y, max_y), array(min_y, max_y))) AS y",
    ).filter(
        f"pmod(x, {tile}) IN (0, {last_idx}) OR pmod(y, {tile}) IN (0, {last_idx})"
    )
    east_df = boundary_df.filter(f"pmod(x, {tile}) = {last_idx}").selectExpr(
        "image_id", "node AS a", "x + 1 AS x", "y"
    )
    north_df = boundary_df.filter(f"pmod(y, {tile}) = {last_idx}").selectExpr(
        "image_id", "node AS a", "x", "y + 1 AS y"
    )
    return (
        east_df.unionByName(north_df)
        .join(boundary_df, ["image_id", "x", "y"])
        .selectExpr("a", "node AS b")
    )


def _label_runs(words: pa.Table) -> pa.Table:
    """Run-length encode a tile's set cells along ``y``, labelling each run with its per-tile component's anchor."""
    word_x, word_y, plane, marker = (
        words[name].to_numpy() for name in ("word_x", "y", "plane", "marker")
    )
    word_idx, bit_idx = np.nonzero((plane[:, None] >> np.arange(WORD_BITS)) & 1)
    x = word_x[word_idx].astype(np.int64) * WORD_BITS + bit_idx
    y = word_y[word_idx].astype(np.int64)
    # Pad each column by one cell so that a run cannot continue into the next column.
    height = y.max() - y.min() + 2
    flat_idx = (x - x.min()) * height + (y - y.min())
    order = np.argsort(flat_idx)
    flat_idx = flat_idx[order]
    x = x[order]
    y = y[order]
    marked = ((marker[word_idx] >> bit_idx) & 1)[order]

    is_run_start = np.diff(flat_idx, prepend=-2) != 1
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)
    east_idx = np.minimum(
        np.searchsorted(flat_idx, flat_idx + height), len(flat_idx) - 1
    )
    has_east_neighbour = flat_idx[east_idx] == flat_idx + height
    anchors = run_starts[
        find_component_roots(
            len(run_starts),
            run_ids[has_east_neighbour],
            run_ids[east_idx[has_east_neighbour]],
        )
    ]
    return pa.table(
        {
            "image_id": pa.repeat(words["image_id"][0], len(run_starts)),
            "x": x[run_starts].astype(np.int32),
            "min_y": y[run_starts].astype(np.int32),
            "max_y": np.maximum.reduceat(y, run_starts).astype(np.int32),
            "marked": np.maximum.reduceat(marked, run_starts) > 0,
            "anchor_x": x[anchors].astype(np.int32),
            "anchor_y": y[anchors].astype(np.int32),
        }
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges ``src[i], dst[i]``.

    Nodes are numbered 0 to ``num_nodes - 1``.
    """
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
