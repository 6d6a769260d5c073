"""Sparse logistic regression with a penalty on the score differences between paired examples."""

from typing import NamedTuple

import numpy as np

from fieldseries.llm.descent import minimise


class SparseRows(NamedTuple):
    """Deduplicated rows of a sparse matrix in COO format, with the number of examples each row represents."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.counts)
        )

    def back(self, row_values: np.ndarray, width: int) -> np.ndarray:
        """Return ``X' @ row_values``, weighting each row by its count."""
        return np.bincount(
            self.columns, self.values * (self.counts * row_values)[self.rows], width
        )

    def curvature(self, width: int) -> np.ndarray:
        """Return the diagonal of ``X'X``."""
        return self._replace(values=self.values**2).back(
            np.ones(len(self.counts)), width
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    width: int,
    pairing: float,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias. Raises an error if the fit does not converge.

    The objective is the total log loss of the examples, plus ``pairing / 2`` times the sum of squares of
    ``pair_diffs @ weights``, plus ``l1 * sum(weights) + l2 / 2 * sum(weights ** 2)``.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = examples.times(weights) + bias
        score_diffs = pair_diffs.times(weights)
        loss = examples.counts @ (np.logaddexp(0, logits) - labels * logits)
        penalty = (
            pairing / 2 * pair_diffs.counts @ score_diffs**2
            + l1 * weights.sum()
            + l2 / 2 * weights @ weights
        )
        residuals = sigmoid(logits) - labels
        gradient = (
            examples.back(residuals, width)
            + pairing * pair_diffs.back(score_diffs, width)
            + l1
            + l2 * weights
        )
        return loss + penalty, np.append(gradient, examples.counts @ residuals)

    curvature = np.append(
        examples.curvature(width) / 20 + pairing * pair_diffs.curvature(width),
        examples.counts.sum() / 20,
    )
    solution = minimise(
        objective, curvature + l2, floor=np.append(np.zeros(width), -np.inf)
    )
    return solution[:-1], float(solution[-1])
