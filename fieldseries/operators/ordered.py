"""Order-dependent operators for groups that may be too large for a single task.

Each operator processes rows in blocks and exchanges only a one-row summary per block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.operators.placement import materialise
from fieldseries.operators.series import interpolate

_NUM_HASH_BLOCKS = 1024


def interpolate_by_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    limit: int,
) -> DataFrame:
    """Interpolate each column's nulls by row position within ``keys``, up to ``limit`` rows from a non-null value.

    ``order_by`` must be unique within a key. Range partitioning splits a hot key into as many blocks as its size
    requires. The partition boundaries are sampled, so the result is materialised before it is reused.
    """
    if limit <= 0:
        return df
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    blocks_df = materialise(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS block", "monotonically_increasing_id() AS id"
        )
    )
    # IDs are consecutive within a block. Only relative positions matter, so they need not restart for each key.
    block_stats = sorted(
        blocks_df.groupBy("block")
        .agg(*named_columns(first_id="min(id)", size="count(*)"))
        .collect()
    )
    offsets = accumulate((stats.size for stats in block_stats), initial=0)
    id_shifts = {
        stats.block: offset - stats.first_id
        for stats, offset in zip(block_stats, offsets)
    }
    numbered_df = blocks_df.selectExpr(
        "*", f"id + {_lookup_by_block(id_shifts)} AS position"
    )

    block_window = f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY position)"
    padded_df = numbered_df.unionByName(
        _find_boundary_values(numbered_df, keys, columns), allowMissingColumns=True
    )
    return (
        interpolate(padded_df, block_window, "position", columns, limit)
        .filter("id IS NOT NULL")
        .select(*df.columns)
    )


def _find_boundary_values(
    numbered_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each key, block and column, return rows with the nearest non-null values before and after the block."""
    non_null_position = "IF(value IS NULL, NULL, position)"
    first_expr, last_expr = (
        f"IF(count(value) > 0, struct({agg}({non_null_position}) AS position, {agg}_by(value, {non_null_position}) AS value), NULL)"
        for agg in ("min", "max")
    )
    cross_block_window = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)}, at ORDER BY block)"
    )
    return (
        numbered_df.selectExpr(
            *keys,
            "block",
            "position",
            f"posexplode(array({', '.join(columns)})) AS (at, value)",
        )
        .groupBy(*keys, "block", "at")
        .agg(*named_columns(first=first_expr, last=last_expr))
        .selectExpr(
            "*",
            f"array_compact(array(lag(last) {cross_block_window}, lead(first) {cross_block_window})) AS nearest",
        )
        .selectExpr("*", "inline(nearest)")
        .selectExpr(
            *keys,
            "block",
            "position",
            *(f"IF(at = {idx}, value, NULL) AS {c}" for idx, c in enumerate(columns)),
        )
    )


def _lookup_by_block(values: Mapping[int, int]) -> str:
    """Return a SQL expression that looks up the ``block`` column in ``values``."""
    return f"array({', '.join(f'{values.get(block, 0)}L' for block in range(max(values, default=0) + 1))})[block]"


def assign_balanced_buckets(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    output_col: str,
    seed: int = 0,
    first: str = "true",
) -> DataFrame:
    """Assign rows with distinct ``keys`` to buckets 1 to ``num_buckets``, whose sizes differ by at most one.

    The assignment is pseudo-random but depends only on the keys and the seed, not on partitioning. Rows matching
    the ``first`` predicate are assigned before the others, so they are also evenly distributed.
    """
    key_list = ", ".join(keys)
    hash_expr = f"xxhash64({key_list}, {seed})"
    blocks_df = df.selectExpr(
        "*",
        f"int(pmod({hash_expr}, {_NUM_HASH_BLOCKS})) + IF({first}, 0, {_NUM_HASH_BLOCKS}) AS block",
    )
    block_sizes = dict(sorted(blocks_df.groupBy("block").count().collect()))
    offset_expr = _lookup_by_block(
        dict(zip(block_sizes, accumulate(block_sizes.values(), initial=0)))
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY block ORDER BY {hash_expr}, {key_list})"
    )
    return blocks_df.selectExpr(
        *df.columns,
        f"int(({offset_expr} + {rank_expr} - 1) % {num_buckets}) + 1 AS {output_col}",
    )
