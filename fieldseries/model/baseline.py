"""A same-day linear regression with absolute-error loss, used as the baseline for sequence models."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.model.dataset import Dataset
from fieldseries.operators.placement import materialise
from fieldseries.plans.panel import LABEL, filter_training_rows
from fieldseries.sources.tables import create_small_dataframe

# Residuals below this fraction of the mean absolute error all get the same weight. This keeps the weights finite
# and increases the error by at most half this fraction.
_SMOOTHING = 0.005
_TOLERANCE = 5e-5


def fit_linear_baseline(dataset: Dataset, max_passes: int = 200) -> DataFrame:
    """Fit the baseline and return one row per term, with its coefficient on standardised features and the training MAE.

    Uses iteratively reweighted least squares (IRLS). Each pass is a single aggregation that collects the weighted
    normal equations, only a few dozen values. Raises ``ArithmeticError`` if not converged after ``max_passes``.
    """
    terms = ["intercept", *dataset.features]
    select_exprs = (
        f"{sql} AS x{i}"
        for i, sql in enumerate(["1D", *dataset.scaler.standardised(), LABEL])
    )
    train_df = materialise(
        filter_training_rows(dataset.panel, dataset.calendar).selectExpr(*select_exprs)
    )

    best_coefficients = np.zeros(len(terms))
    n_rows, best_mae, candidate = _run_irls_iteration(train_df, best_coefficients, None)
    mae_history = [np.inf, best_mae]
    # Each pass's weights depend on the previous pass's error, so convergence requires three consecutive passes to agree.
    while best_mae and np.ptp(mae_history[-3:]) > _TOLERANCE * best_mae + 1e-12:
        if len(mae_history) > max_passes:
            raise ArithmeticError(
                f"the linear baseline has not converged after {max_passes} passes"
            )
        _, mae, next_candidate = _run_irls_iteration(
            train_df, candidate, _SMOOTHING * best_mae
        )
        if mae < best_mae:
            best_coefficients, best_mae = candidate, mae
        candidate = next_candidate
        mae_history.append(mae)
    rows = [
        (term, float(coefficient), n_rows, best_mae)
        for term, coefficient in zip(terms, best_coefficients)
    ]
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "term string, coefficient double, train_days bigint, train_mae double",
    )


def _run_irls_iteration(
    train_df: DataFrame, coefficients: np.ndarray, residual_floor: float | None
) -> tuple[int, float | None, np.ndarray]:
    """Return the row count, the MAE of ``coefficients`` and the next estimate (unweighted if no ``residual_floor``)."""
    n_terms = len(coefficients)
    # Pass the values as one array literal so that codegen treats them as data and compiles only once.
    parameterised_df = train_df.withColumn(
        "given", F.lit(np.append(coefficients, residual_floor or 0.0))
    )
    residual = f"abs(x{n_terms} - ({' + '.join(f'given[{i}] * x{i}' for i in range(n_terms))}))"
    weight = f"1 / greatest(residual, given[{n_terms}])" if residual_floor else "1D"
    pairs = list(combinations_with_replacement(range(n_terms + 1), 2))
    products = ", ".join(f"coalesce(sum(weight * x{i} * x{j}), 0D)" for i, j in pairs)
    [(n_rows, mae, sums)] = (
        parameterised_df.selectExpr(
            "*", f"{residual} AS residual", f"{weight} AS weight"
        )
        .selectExpr("count(*)", "avg(residual)", f"array({products})")
        .collect()
    )
    moments = np.zeros((n_terms + 1, n_terms + 1))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total
    return (
        n_rows,
        mae,
        np.linalg.lstsq(moments[:n_terms, :n_terms], moments[:n_terms, n_terms])[0],
    )
