"""Reshaping and summarising measurement columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns
from fieldseries.functions.numbers import double, finite_or_null

# A KLL sketch of this size is exact for up to this many values. Beyond that, the rank error is about 0.15%.
_SKETCH_SIZE = 2048


def unpivot_bands(
    df: DataFrame, keys: Sequence[str], bands: Sequence[str]
) -> DataFrame:
    """Unpivot the band columns into ``band, band_value`` rows, keeping only finite values."""
    return df.unpivot(list(keys), list(bands), "band", "band_value").filter(
        f"{finite_or_null('band_value')} IS NOT NULL"
    )


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count, min and max per key, and estimate the named quantiles with a KLL sketch."""
    summary = df.groupBy(*keys).agg(
        *named_columns(
            value_count=f"count({value_col})",
            min_value=f"min({value_col})",
            max_value=f"max({value_col})",
            sketch=f"kll_sketch_agg_double({value_col}, {_SKETCH_SIZE})",
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {double(q)}) AS {name}"
        for name, q in quantiles.items()
    )
    return summary.selectExpr("* EXCEPT (sketch)", *quantile_exprs)


def is_median_row(value_col: str, keys: Sequence[str]) -> str:
    """Return a SQL predicate matching the middle one or two rows of each group, whose mean is the exact median.

    Unlike the ``median`` aggregate, this uses a sort, so it can spill to disk instead of holding a group in memory.
    """
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} NULLS LAST"
    return f"abs(2L * row_number() OVER ({window_spec}) - 1 - count({value_col}) OVER ({window_spec} {unbounded_frame})) <= 1"
