"""Helpers for checkpointing, size-aware broadcast joins and partitioning of compute-heavy steps."""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.sources import files

MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32


def materialise(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder, so that it survives executor loss.

    Spark keeps shuffle files until the next garbage collection. ``release_shuffles`` deletes those upstream of
    ``df`` immediately, which is worthwhile when they are much larger than the result.
    """
    files.get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if release_shuffles:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def observed(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed when ``df`` is next written, without an extra job."""
    observation = Observation()
    return df.observe(observation, *named_columns(**metrics)), observation


def measured(df: DataFrame, **metrics: str) -> tuple[DataFrame, Row]:
    """:func:`materialise` ``df`` and return it with its :func:`observed` metrics, which are 0 if it is empty."""
    observed_df, observation = observed(df, **metrics)
    return materialise(observed_df), Row(
        **{name: value or 0 for name, value in observation.get.items()}
    )


def estimate_row_bytes(columns: Sequence[str], others: int = 0) -> str:
    """Return a SQL expression that conservatively estimates a row's broadcast size in bytes.

    The row consists of ``columns`` plus ``others`` additional numeric fields.
    """
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * (len(columns) + others)
    return f"({fixed_bytes}L + octet_length(string(struct({', '.join(columns)}))))"


def is_broadcastable(lookup_df: DataFrame, upper_bound_bytes: float = inf) -> bool:
    """Return whether ``lookup_df`` fits in ``MAX_BROADCAST_BYTES``.

    The table is measured unless ``upper_bound_bytes`` is already within the limit. Measuring triggers a job, so
    :func:`materialise` an expensive table first.
    """
    if upper_bound_bytes > MAX_BROADCAST_BYTES:
        [(upper_bound_bytes,)] = lookup_df.selectExpr(
            f"coalesce(sum({estimate_row_bytes(lookup_df.columns)}), 0)"
        ).collect()
    return upper_bound_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    lookup_df: DataFrame, upper_bound_bytes: float = inf
) -> DataFrame:
    """Hint a broadcast join if :func:`is_broadcastable`, otherwise a sort-merge join with :func:`allow_skew_join`.

    Spark's size estimate for a derived table is unreliable, and by the time adaptive execution has the actual
    size, the large side has already been shuffled.
    """
    return (
        F.broadcast(lookup_df)
        if is_broadcastable(lookup_df, upper_bound_bytes)
        else allow_skew_join(lookup_df).hint("merge")
    )


def bloom_filter_rows(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Keep rows whose integer ``keys`` match a row of ``keys_df``, plus some false positives, without shuffling ``df``.

    The Bloom filter sets two bits per key in a single word. It fits in a broadcast however large ``keys_df`` is.
    """
    if not (num_words := MAX_BROADCAST_BYTES // (4 * _ROW_OVERHEAD_BYTES)):
        return df

    def hash_to_word_and_mask(key_cols: Sequence[str]) -> tuple[str, str]:
        hash_expr = (
            f"xxhash64({', '.join(f'bigint({key_col})' for key_col in key_cols)})"
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6)
        )
        return f"pmod(shiftright({hash_expr}, 12), {num_words})", f"({mask})"

    (build_word, build_mask), (probe_word, probe_mask) = hash_to_word_and_mask(
        keys_df.columns
    ), hash_to_word_and_mask(keys)
    bloom_df = materialise(
        keys_df.groupBy(*named_columns(sieve_word=build_word)).agg(
            *named_columns(sieve_bits=f"bit_or({build_mask})")
        )
    )
    might_contain = F.expr(
        f"{probe_word} = sieve_word AND ({probe_mask} & ~sieve_bits) = 0"
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def allow_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Enable adaptive skew join handling for a lookup table that was aggregated by the join key.

    Adaptive execution splits hot keys only when both sides come directly from a shuffle. Such a lookup is already
    partitioned and would not be shuffled again, so all rows for a hot key on the other side would go to one task.
    """
    return lookup_df.hint("rebalance")


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy step.

    The core count alone is not enough, because an autoscaling cluster may still have few cores.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a CPU-heavy step, where adaptive execution's size-based coalescing would leave cores idle."""
    return df.repartition(default_task_count(df.sparkSession), *keys)


def task_count_for_rows(
    spark: SparkSession, num_rows: float, rows_per_task: int
) -> int:
    """Return a task count that uses every core and limits each task to about ``rows_per_task`` rows.

    Adaptive execution sizes tasks by compressed bytes, but sorts and aggregations can need many times that memory.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(num_rows / rows_per_task))
