"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities to target margins.

A cell is one combination of dimension values, and its supply is the number of tokens available in it. Small inputs
can be raked in memory with NumPy, and inputs of any size as a DataFrame. Both implementations apply the same updates
and produce the same probabilities.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.operators.placement import materialise, allow_skew_join
from fieldseries.sources.tables import create_small_dataframe

_MAX_SWEEPS = 2000
_TOLERANCE = 1e-9
_LARGEST_LOG_FACTOR = 50.0


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each value's token count raised to ``exponent``: 1 keeps the mix, 0 is uniform.

    Each target is capped at the value's available tokens, and the shortfall is redistributed to the other values.
    """

    exponent: float


Target = TemperedTarget | Mapping[str | None, float]


def rake_in_memory(
    cells: DataFrame, targets: Sequence[Target], token_budget: float
) -> tuple[DataFrame, float]:
    """Rake ``key, supply`` cells on the driver. Return ``key, probability`` rows and the max margin error in tokens.

    Each key is an array with one value per target, and ``token_budget`` is the total number of tokens to sample.
    """
    keys, supply = zip(*cells.orderBy("key").select("key", "supply").collect())
    supply = np.array(supply, float)
    margins = [
        _build_margin(values, supply, target, token_budget)
        for values, target in zip(zip(*keys), targets)
    ]
    probabilities, max_error = rake(supply, margins)
    rows = list(zip(keys, probabilities.tolist()))
    return (
        create_small_dataframe(
            cells.sparkSession, rows, "key array<string>, probability double"
        ),
        max_error,
    )


def rake_as_table(
    cells: DataFrame, targets: Sequence[Target], token_budget: float
) -> tuple[DataFrame, float]:
    """Distributed version of :func:`rake_in_memory`. Each margin update is a partial aggregation and a join."""
    margins = [
        materialise(_build_margin_table(cells, dim, target, token_budget))
        for dim, target in enumerate(targets)
    ]
    probability = F.exp(F.least("factor", F.lit(0.0)))
    step_sql = "CASE WHEN wanted = 0 THEN double('-inf') WHEN expected > 0 THEN ln(wanted / expected) ELSE 0D END AS step"

    def join_totals_to_targets(state_df: DataFrame, dim: int) -> DataFrame:
        totals_df = state_df.groupBy(_dimension_value(dim)).agg(
            F.sum(F.col("supply") * probability).alias("expected")
        )
        return totals_df.join(margins[dim], "value")

    state_df = cells.withColumn("factor", F.lit(0.0))
    for _ in range(_MAX_SWEEPS):
        state_df = state_df.withColumn("previous", F.col("factor"))
        for dim in range(len(margins)):
            steps_df = allow_skew_join(
                join_totals_to_targets(state_df, dim).selectExpr("value", step_sql)
            )
            state_df = state_df.select("*", _dimension_value(dim)).join(
                steps_df, "value"
            )
            log_factor = F.least(
                F.col("factor") + F.col("step"), F.lit(_LARGEST_LOG_FACTOR)
            )
            state_df = materialise(
                state_df.select("key", "supply", "previous", log_factor.alias("factor"))
            )
        if state_df.filter(
            f"factor != previous AND abs(factor - previous) > {_TOLERANCE}"
        ).isEmpty():
            break
    errors = (
        join_totals_to_targets(state_df, dim)
        .selectExpr("max(abs(expected - wanted))")
        .first()[0]
        for dim in range(len(margins))
    )
    return state_df.select("key", probability.alias("probability")), max(errors)


def rake(
    supply: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, float]:
    """Return sampling probabilities for cells with ``supply`` tokens, and the max absolute margin error in tokens.

    Each margin holds the value index of each cell and the target token count of each value. Probabilities are clipped
    at 1, and later iterations redistribute the resulting shortfall to other cells.
    """
    log_factors, probabilities = np.zeros(len(supply)), np.ones(len(supply))
    for _ in range(_MAX_SWEEPS):
        prev_log_factors = log_factors
        for value_indices, target_tokens in margins:
            expected = np.bincount(value_indices, supply * probabilities)
            ratios = np.divide(
                target_tokens, expected, out=np.sign(target_tokens), where=expected > 0
            )
            steps = np.log(ratios, out=np.full(len(ratios), -np.inf), where=ratios > 0)
            log_factors = np.minimum(
                log_factors + steps[value_indices], _LARGEST_LOG_FACTOR
            )
            probabilities = np.exp(np.minimum(log_factors, 0))
        if np.allclose(log_factors, prev_log_factors, rtol=0, atol=_TOLERANCE):
            break
    errors = (
        np.abs(np.bincount(value_indices, supply * probabilities) - target_tokens).max()
        for value_indices, target_tokens in margins
    )
    return probabilities, float(max(errors))


def _build_margin(
    values: tuple, supply: np.ndarray, target: Target, token_budget: float
) -> tuple[np.ndarray, np.ndarray]:
    index_by_value = {value: index for index, value in enumerate(dict.fromkeys(values))}
    value_indices = np.array([index_by_value[value] for value in values])
    if isinstance(target, TemperedTarget):
        return value_indices, _tempered_targets(
            np.bincount(value_indices, supply), target.exponent, token_budget
        )
    weights = np.array([target.get(value, 0.0) for value in index_by_value], float)
    _validate_weights(weights.min(), weights.sum())
    return value_indices, token_budget * weights / weights.sum()


def _tempered_targets(
    available: np.ndarray, exponent: float, token_budget: float
) -> np.ndarray:
    target_tokens = available.copy()
    is_uncapped = available > 0
    while is_uncapped.any():
        weights = available[is_uncapped] ** exponent
        target_tokens[is_uncapped] = (
            (token_budget - available[~is_uncapped].sum()) * weights / weights.sum()
        )
        if not (target_tokens > available).any():
            break
        is_uncapped &= target_tokens <= available
        target_tokens = np.minimum(target_tokens, available)
    return target_tokens


def _build_margin_table(
    cells: DataFrame, dim: int, target: Target, token_budget: float
) -> DataFrame:
    """Return each ``value`` of one dimension with its target token count in ``wanted``."""
    values_df = materialise(
        cells.groupBy(_dimension_value(dim)).agg(F.sum("supply").alias("available"))
    )
    if isinstance(target, TemperedTarget):
        return values_df.select(
            "value",
            _tempered_target_column(values_df, target.exponent, token_budget).alias(
                "wanted"
            ),
        )
    weight_rows = [([value], float(weight)) for value, weight in target.items()]
    weights_df = create_small_dataframe(
        cells.sparkSession, weight_rows, "value array<string>, weight double"
    )
    weighted_df = values_df.join(weights_df, "value", "left").fillna({"weight": 0.0})
    min_weight, total_weight = weighted_df.selectExpr(
        "min(weight)", "sum(weight)"
    ).first()
    _validate_weights(min_weight, total_weight)
    return weighted_df.select(
        "value", (token_budget * F.col("weight") / total_weight).alias("wanted")
    )


def _tempered_target_column(
    values_df: DataFrame, exponent: float, token_budget: float
) -> Column:
    """Compute targets by water-filling: raise tokens per unit weight until uncapped values cover the remaining budget."""
    available = F.col("available")
    tokens_per_weight = 0.0
    prev_n_uncapped = None
    weight = F.when(available > 0, available**exponent).otherwise(0.0)
    while True:
        is_uncapped = tokens_per_weight * weight < available
        agg_exprs = (
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(is_uncapped, 0).otherwise(available)),
        )
        n_uncapped, uncapped_weight, capped_tokens = values_df.select(
            *agg_exprs
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return F.least(tokens_per_weight * weight, available)
        tokens_per_weight = max(
            tokens_per_weight, (token_budget - capped_tokens) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _validate_weights(min_weight: float, total_weight: float) -> None:
    if min_weight < 0 or not total_weight:
        raise ValueError(
            "weights must not be negative, and one of the values that occur must have some"
        )


def _dimension_value(dim: int) -> Column:
    """Extract one dimension of the key as a single-element array, which makes joins on it null-safe."""
    return F.slice("key", dim + 1, 1).alias("value")
