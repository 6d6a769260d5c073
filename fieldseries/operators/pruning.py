"""Partition and Parquet page pruning for a stored table, driven by the keys in another table."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.operators.placement import measured

# Maximum number of distinct partition keys used for pruning. Each is broadcast as a single number.
MAX_FOLDER_KEYS = 2_000_000

# Lookup table of each 4-bit value with zeros interleaved between its bits.
_SPREAD_BITS = (
    f"array({', '.join(f'{int(f"{nibble:b}", 4)}L' for nibble in range(16))})"
)


def z_order(x: str, y: str, num_bits: int) -> str:
    """Return a SQL expression that interleaves the low ``num_bits`` bits (a multiple of 4) of two integers.

    Dropping the lowest two bits of the result gives the key of the enclosing square, which is twice as wide.
    """
    nibble_exprs = (
        f"shiftleft(get({_SPREAD_BITS}, shiftright({coord}, {shift}) & 15), {2 * shift + axis})"
        for shift in range(0, num_bits, 4)
        for axis, coord in enumerate((x, y))
    )
    return f"({' | '.join(nibble_exprs)})"


def prune_partitions(
    table_df: DataFrame, keys_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter ``table_df`` to a superset of the partitions in ``keys_df``. Dynamic partition pruning skips the rest.

    The last partition column must be a bigint. While the key count exceeds ``MAX_FOLDER_KEYS``, two more of its low
    bits are dropped, so with a :func:`z_order` key the extra partitions read are the nearest neighbours.
    """
    *leading_cols, last_col = partition_by
    for dropped_bits in (*range(0, 64, 2), None):
        key_expr = (
            "0L"
            if dropped_bits is None
            else f"xxhash64({', '.join([*leading_cols, f'shiftright({last_col}, {dropped_bits})'])})"
        )
        partition_keys_df, metrics = measured(
            keys_df.selectExpr(f"{key_expr} AS folder_key")
            .groupBy("folder_key")
            .count(),
            keys="count(*)",
        )
        if metrics.keys <= MAX_FOLDER_KEYS:
            break
    if not metrics.keys:
        return table_df.filter("false")
    # Spark applies dynamic partition pruning only if the other side of the join has a filter.
    return table_df.join(
        F.broadcast(partition_keys_df.filter("count > 0")),
        F.expr(f"{key_expr} = folder_key"),
        "left_semi",
    )


def prune_pages(
    table_df: DataFrame, keys_df: DataFrame, sort_col: str, values: range
) -> DataFrame:
    """Filter ``table_df`` to the ``sort_col`` values in ``keys_df``, so the scan skips pages with no match.

    ``values`` is the column's domain, which must be small. Parquet checks an IN list only by its minimum and
    maximum, so the filter is pushed down as range predicates instead.
    """
    requested_values = {
        value for (value,) in keys_df.select(sort_col).distinct().collect()
    }
    runs = (
        list(run)
        for is_requested, run in groupby(values, requested_values.__contains__)
        if is_requested
    )
    range_predicates = (
        f"({sort_col} >= {run[0]} AND {sort_col} <= {run[-1]})" for run in runs
    )
    return table_df.filter(" OR ".join(range_predicates) or "false")
