"""Exact near-duplicate detection for embeddings, using an epsilon grid order join.

Distinct vectors are sorted by grid cell and split into blocks. Intervals of that sequence are then joined
recursively: by bounding box down to single blocks, and within a task below that. Each task processes a tile of
neighbouring block pairs and returns link counts and a spanning forest rather than the links themselves.
Blocks are written once to shared storage, and only file references are shuffled to the tiles.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import sizes_to_offsets, factorize, find_runs
from fieldseries.llm.frames import (
    NULL_ID_SENTINEL,
    chunked_arrow_udf,
    quoted_col,
    id_nulls_last,
    join_lookup,
)
from fieldseries.llm.grid_order import Grid, unit_vectors
from fieldseries.llm.links import UnionFind
from fieldseries.llm.samples import collect_sample
from fieldseries.operators.components import connected_components
from fieldseries.operators.placement import materialise, repartition_for_compute
from fieldseries.sources.files import qualified, create_scratch_folder
from fieldseries.sources.storage import create_file, open_file

# One node per distinct vector: the smallest id among its duplicates, and a 128-bit digest of its label and components.
_NODE_TYPE = "struct<id: bigint, digest: struct<high: bigint, low: bigint>>"
_ARROW_NODE_TYPE = pa.struct(
    {"id": pa.int64(), "digest": pa.struct({"high": pa.int64(), "low": pa.int64()})}
)
_FILE_REF_TYPE = "struct<file: string, offset: bigint, size: bigint>"
_BLOCK_SCHEMA = f"group string, number bigint, low array<double>, high array<double>, members {_FILE_REF_TYPE}"
_FAN_OUT = 32


def find_embedding_duplicates(
    df: DataFrame,
    min_cosine: float = 0.93,
    dimensions: int = 8,
    block_size: int = 2048,
    tile_blocks: int = 8,
    axes_sample: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` (the row has that id).

    Two rows are linked if they have the same label and vector length and their cosine similarity, in double precision,
    is at least ``min_cosine``. Without ``label_col``, all rows are compared. Rows whose label is null, or whose vector
    is null, empty, zero or has a null or non-finite component, are never linked. Repeated rows link to each other like
    any other duplicates, and all get the same result. Null ids sort last.

    The grid uses ``dimensions`` principal axes fitted on at most ``axes_sample`` vectors. Every link is found regardless
    of the axes, but the less variance they explain, the fewer blocks can be pruned. A task holds at most twice
    ``tile_blocks`` blocks of ``block_size`` vectors: larger tiles reduce I/O but need more memory.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    if min(dimensions, block_size, tile_blocks) < 1:
        raise ValueError("dimensions, block_size and tile_blocks must be positive")
    row_id = id_nulls_last(id_col)
    vector = quoted_col(vector_col)
    label = quoted_col(label_col).cast("string") if label_col else F.lit("")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = F.xxhash64(label, vector).alias("high"), F.xxhash64(
        F.lit(1), vector, label
    ).alias("low")
    digest = F.when(is_valid, F.struct(*hashes))
    group = F.concat_ws(":", F.size(vector), label)

    vectors = df.select(
        row_id.alias("id"),
        digest.alias("digest"),
        group.alias("group"),
        vector.alias("vector"),
    )
    grouped = vectors.filter("digest IS NOT NULL").groupBy("digest", "group", "vector")
    distinct = materialise(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    sample = collect_sample(
        distinct.select("digest", "vector"), "digest", axes_sample, distinct.count()
    )
    grid = Grid.fit(sample["vector"].combine_chunks(), min_cosine, dimensions)

    blocks, block_id_bound = _build_sorted_blocks(distinct, grid, block_size)
    tile_results = materialise(
        _join_blocks(blocks, block_id_bound, grid, tile_blocks), release_shuffles=True
    )
    roots = connected_components(tile_results.selectExpr("node AS a", "root AS b"))
    lookup = (
        tile_results.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        min_id = F.coalesce(lookup_row.lowest, row_id)
        return {
            "n_links": F.coalesce(lookup_row.links, F.lit(0)),
            "component_id": F.when(min_id != NULL_ID_SENTINEL, min_id),
            "kept": min_id == row_id,
        }

    lookup = lookup.selectExpr(
        "node.digest AS key", "links", "coalesce(root.id, node.id) AS lowest"
    )
    return join_lookup(df, digest, lookup, build_output_columns)


def _build_sorted_blocks(
    vectors: DataFrame, grid: Grid, block_size: int
) -> tuple[DataFrame, int]:
    """Return blocks of the vectors with ``block`` ids in grid order, and an exclusive upper bound on those ids."""
    folder = qualified(
        vectors.sparkSession, create_scratch_folder(vectors.sparkSession, "blocks")
    )

    def write_blocks(batches):
        # Each task attempt writes its own file, so references never point into another attempt's blocks.
        file = f"{folder}/{uuid.uuid4().hex}.arrows"
        with create_file(file) as stream:
            for block_index, block in enumerate(
                _split_into_blocks(batches, block_size)
            ):
                points, group = (
                    grid.project(unit_vectors(block["vector"])),
                    block["group"][0],
                )
                bbox = {
                    "low": points.min(axis=0).tolist(),
                    "high": points.max(axis=0).tolist(),
                }
                file_ref = {"file": file, "offset": stream.tell()}
                file_ref["size"] = stream.write(
                    _serialise_batch(block.drop_columns(["group"]))
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "group": group,
                            "number": block_index,
                            **bbox,
                            "members": file_ref,
                        }
                    ]
                )

    sort_keys = ("group", "cell", "id")
    # Materialise first: range partitioning reads its input twice, once to sample it.
    with_cells = materialise(
        vectors.withColumn(
            "cell", chunked_arrow_udf(grid.cells, "array<int>")("vector")
        )
    )
    ordered = with_cells.repartitionByRange(*sort_keys, "digest").sortWithinPartitions(
        *sort_keys, "digest"
    )
    blocks = ordered.selectExpr(
        "group", "struct(id, digest) AS node", "copies", "vector"
    ).mapInArrow(write_blocks, _BLOCK_SCHEMA)
    blocks = materialise(
        blocks.withColumn("part", F.spark_partition_id()), release_shuffles=True
    )
    [(num_partitions, stride)] = blocks.selectExpr(
        "coalesce(max(part), 0) + 1", "coalesce(max(number), 0) + 1"
    ).collect()
    return (
        blocks.withColumn("block", F.expr(f"part * {stride}L + number")),
        num_partitions * stride,
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into single-group blocks of ``block_size`` rows. A group's last block may be smaller."""
    runs = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*find_runs(factorize(batch["group"])[0]))
    )
    for _, group_runs in groupby(runs, lambda run: run["group"][0].as_py()):
        remainder = []
        for run in group_runs:
            rows = pa.concat_batches([*remainder, run])
            *full_blocks, last_block = (
                rows.slice(start, block_size)
                for start in range(0, len(rows), block_size)
            )
            yield from full_blocks
            remainder = [last_block]
        yield from remainder


def find_candidate_block_pairs(
    blocks: DataFrame, block_id_bound: int, grid: Grid
) -> DataFrame:
    """Return the block pairs ``left <= right`` in each group whose bounding boxes are within epsilon.

    Each group starts as one interval paired with itself. Each remaining pair is expanded into pairs of its
    subintervals, so a distant pair of long intervals is pruned in one step.
    """
    axes = range(grid.axes.shape[1])
    low, high = (
        F.array(*(agg(F.col(name)[axis]) for axis in axes))
        for agg, name in ((F.min, "low"), (F.max, "high"))
    )
    gap_template = "greatest(left_box.low[{0}] - right_box.high[{0}], right_box.low[{0}] - left_box.high[{0}], 0)"
    within_epsilon = f"{' + '.join(f'pow({gap_template.format(axis)}, 2)' for axis in axes)} <= {grid.epsilon**2!r}D"

    width = 1
    while width * _FAN_OUT < block_id_bound:
        width *= _FAN_OUT
    pairs = blocks.selectExpr("group", "0L AS left", "0L AS right").distinct()
    while width:
        intervals = blocks.groupBy("group", F.expr(f"block div {width} AS interval"))
        intervals = intervals.agg(
            F.struct(low.alias("low"), high.alias("high")).alias("box")
        )
        for side in ("left", "right"):
            parent_sql = f"interval div {_FAN_OUT} AS {side}"
            children = intervals.selectExpr(
                "group", parent_sql, "interval", f"box AS {side}_box"
            )
            pairs = (
                pairs.join(children, ["group", side])
                .drop(side)
                .withColumnRenamed("interval", side)
            )
        pairs = pairs.filter(f"left <= right AND {within_epsilon}").select(
            "group", "left", "right"
        )
        width //= _FAN_OUT
    return pairs.drop("group")


def group_pairs_by_tile(pairs: DataFrame, tile_blocks: int) -> DataFrame:
    """Group block pairs into one row per ``tile`` and ``block``, with the block's right-hand ``partners``.

    A tile is a pair of intervals of ``tile_blocks`` blocks, so one read of a block serves up to that many pairs.
    """
    tile_sql = f"struct(left div {tile_blocks} AS left, right div {tile_blocks} AS right) AS tile"
    sides_sql = "inline(array(struct(left AS block, right AS partner), struct(right AS block, NULL AS partner)))"
    return (
        pairs.selectExpr(tile_sql, sides_sql)
        .groupBy("tile", "block")
        .agg(F.collect_list("partner").alias("partners"))
    )


def _join_blocks(
    blocks: DataFrame, block_id_bound: int, grid: Grid, tile_blocks: int
) -> DataFrame:
    """Return each ``node`` per tile, with its number of ``links`` and its component ``root`` within that tile."""

    def compare(tile: pa.Table) -> pa.Table:
        # Sort for determinism, so that a retried task chooses the same roots.
        return _compare_tile(grid, tile.sort_by("block"))

    required_blocks = group_pairs_by_tile(
        find_candidate_block_pairs(blocks, block_id_bound, grid), tile_blocks
    )
    block_refs = required_blocks.join(
        blocks.select("block", "group", "members"), "block"
    )
    tiles = repartition_for_compute(block_refs, "group", "tile").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(
        compare, f"node {_NODE_TYPE}, links bigint, root {_NODE_TYPE}"
    )


def _compare_tile(grid: Grid, tile: pa.Table) -> pa.Table:
    """Join a tile's block pairs. A self-paired block emits all its vectors and counts links among exact duplicates."""
    blocks = [_read_batch(**file_ref) for file_ref in tile["members"].to_pylist()]
    members = pa.Table.from_batches(blocks)
    offsets = sizes_to_offsets([len(block) for block in blocks]).tolist()
    slices = dict(zip(tile["block"].to_pylist(), map(slice, offsets, offsets[1:])))
    pairs = [
        (slices[left], slices[right])
        for left, partners in zip(slices, tile["partners"].to_pylist())
        for right in partners
    ]
    is_self_paired = np.zeros(len(members), bool)
    for left, right in pairs:
        is_self_paired[left] |= left == right

    copies = members["copies"].to_numpy()
    union_find = UnionFind(len(members))
    link_counts = (copies - 1) * is_self_paired
    for left, right in grid.join(
        np.concatenate([unit_vectors(block["vector"]) for block in blocks]), pairs
    ):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    roots = np.arange(len(members))
    np.put(roots, *union_find.edges())
    nodes = members["node"].combine_chunks().cast(_ARROW_NODE_TYPE)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
    ).filter(is_self_paired | (link_counts > 0))


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read_batch(file: str, offset: int, size: int) -> pa.RecordBatch:
    with open_file(file) as reader:
        return pa.ipc.open_stream(reader.read_at(size, offset)).read_next_batch()
