"""Filter interaction audit: count what each filter removes at each step of every possible filter order.

A single aggregation reduces the corpus to counts per part and bitmask of failed filters. A part has at most
``2 ** len(filters)`` such rows regardless of its document count. These rows form a decision diagram, and swapping
adjacent levels enumerates all filter orders. For each order, the all-pass path gives the per-step counts.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import Ragged, factorize, sorted_distinct, to_struct_array
from fieldseries.llm.decision_diagram import DecisionDiagram, adjacent_swaps
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    struct_fields,
    id_nulls_last,
    join_lookup,
    text_of,
)
from fieldseries.llm.words import Words
from fieldseries.operators.placement import repartition_for_compute, allow_skew_join

# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8

PROFILE_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)

_METRICS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    tracked: Mapping[str, Column] | None = None,
    part_col: str = "source",
    separator: str = "",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` (names joined by ``separator``) and 1-based ``step``.

    ``filters`` maps each name to the condition under which a document fails. The metrics count the part's documents
    that are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed earlier) and
    ``unique_fails`` (fail only its filter). For each ``tracked`` condition, ``<name>_lost`` counts the removed
    documents that match it. ``shapley`` is the number removed by the step's filter, summed over all orders.

    Null conditions are treated as false, a null part becomes the empty string, and duplicate rows are counted
    separately. No other columns are returned, and empty input produces no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    tracked_conditions = {
        f"{name}_lost": condition for name, condition in (tracked or {}).items()
    }
    mask = reduce(
        add,
        (
            F.when(fails, 1 << bit).otherwise(0)
            for bit, fails in enumerate(filters.values())
        ),
    )
    tracked_cols = (
        condition.alias(name) for name, condition in tracked_conditions.items()
    )
    flagged_df = docs.select(
        text_of(part_col).alias("part"), mask.alias("mask"), *tracked_cols
    )
    counts = F.array(
        F.count("*"), *(F.count_if(quoted_col(name)) for name in tracked_conditions)
    )
    mask_counts_df = flagged_df.groupBy("part", "mask").agg(counts.alias("counts"))
    filter_names = list(filters)
    metric_names = [*_METRICS, *tracked_conditions, "shapley"]

    def audit_part(mask_counts: pa.Table) -> pa.Table:
        return _evaluate_filter_orders(
            mask_counts, filter_names, metric_names, separator
        )

    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"`{name}` bigint" for name in metric_names),
        ]
    )
    return (
        repartition_for_compute(mask_counts_df, "part")
        .groupBy("part")
        .applyInArrow(audit_part, schema)
    )


def _evaluate_filter_orders(
    mask_counts: pa.Table,
    filter_names: Sequence[str],
    metric_names: Sequence[str],
    separator: str,
) -> pa.Table:
    counts_by_mask = dict(
        zip(
            mask_counts["mask"].to_pylist(),
            map(tuple, mask_counts["counts"].to_pylist()),
        )
    )
    diagram = DecisionDiagram(counts_by_mask, len(filter_names))
    steps = list(diagram.all_pass_path())
    for level in adjacent_swaps(len(filter_names)):
        diagram.swap(level)
        steps += diagram.all_pass_path()
    filter_ids, kept_counts, removed_counts = map(np.array, zip(*steps))
    step = np.arange(len(steps), dtype=np.int32) % len(filter_names) + 1
    removed = removed_counts[:, 0]

    # Applied first, a filter removes every document that fails it. Applied last, it removes only its unique failures.
    total_fails, unique_fails, shapley = np.zeros((3, len(filter_names)), np.int64)
    total_fails[filter_ids[step == 1]] = removed[step == 1]
    unique_fails[filter_ids[step == len(filter_names)]] = removed[
        step == len(filter_names)
    ]
    np.add.at(shapley, filter_ids, removed)
    metrics = (
        kept_counts[:, 0],
        removed,
        total_fails[filter_ids] - removed,
        unique_fails[filter_ids],
        *removed_counts.T[1:],
        shapley[filter_ids],
    )

    orders = [
        separator.join(filter_names[i] for i in order)
        for order in filter_ids.reshape(-1, len(filter_names))
    ]
    key_columns = {
        "part": pa.repeat(mask_counts["part"][0], len(steps)),
        "filter_order": np.repeat(orders, len(filter_names)),
    }
    return pa.table({**key_columns, "step": step, **dict(zip(metric_names, metrics))})


def with_text_profile(
    docs: DataFrame, symbols: str = "#$%&*|", text_col: str = "text"
) -> DataFrame:
    """Add the ``PROFILE_COLUMNS`` counts used by common filters, and the text's SHA-256 as ``digest``.

    Word comparison is case-sensitive, capitals are A to Z, and ``symbols`` must be ASCII. Null text is treated as
    empty. Each text is processed in full by a single task, using about 20 times its size in memory.
    """
    result_type = f"struct<{', '.join(f'{name}: bigint' for name in PROFILE_COLUMNS)}>"
    profile = chunked_arrow_udf(
        partial(_compute_profile, symbols.encode("ascii")), result_type
    )(text_of(text_col))
    digest = F.unhex(F.sha2(text_of(text_col), 256))
    return with_derived_columns(
        docs,
        profile.withField("digest", digest),
        struct_fields(*PROFILE_COLUMNS, "digest"),
    )


def _compute_profile(symbols: bytes, texts: pa.Array) -> pa.StructArray:
    words, (data, offsets) = Words.of(texts), Ragged.of_bytes(texts)
    distinct_word_keys = sorted_distinct(
        words.texts() << 32 | factorize(words.binaries())[0]
    )

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    return to_struct_array(
        n_words=words.counts,
        n_distinct_words=np.bincount(distinct_word_keys >> 32, minlength=len(texts)),
        n_capitals=count_per_text(data - ord("A") < 26),
        n_code_points=np.diff(offsets) - count_per_text(data & 0xC0 == 0x80),
        n_symbols=count_per_text(
            reduce(np.logical_or, (data == symbol for symbol in symbols), False)
        ),
    )


def flag_duplicates(
    df: DataFrame, digest_col: str = "digest", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``later_copy``, which is true if a row with a smaller id has the same digest. The input is scanned twice.

    Rows tied for the smallest id all count as originals, and null ids sort last. Large duplicate groups are safe:
    the minimum id uses partial aggregation, and adaptive query execution splits skewed join partitions.
    """
    by_digest = df.groupBy(quoted_col(digest_col).alias("key"))
    min_ids_df = by_digest.agg(
        F.min(id_nulls_last(id_col)).alias("id"), F.count("*").alias("n")
    )
    duplicate_groups_df = allow_skew_join(min_ids_df.filter("n > 1").drop("n"))

    def build_outputs(original: Column) -> dict[str, Column]:
        return {
            "later_copy": F.coalesce(
                original["id"] < id_nulls_last(id_col), F.lit(False)
            )
        }

    return join_lookup(df, quoted_col(digest_col), duplicate_groups_df, build_outputs)
