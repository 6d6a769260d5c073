"""Projected L-BFGS for minimising a smooth convex function subject to lower bounds."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_HISTORY_SIZE = 20
_ROUNDING_TOLERANCE = 1e-14


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    curvature: np.ndarray,
    floor: np.ndarray | float = -np.inf,
    tolerance: float = 1e-5,
    max_steps: int = 20_000,
) -> np.ndarray:
    """Minimise from 0 until no projected gradient component exceeds ``tolerance * sqrt(curvature)`` in magnitude.

    ``objective`` returns the value and gradient at a point, and ``curvature`` approximates the diagonal of the
    Hessian. Raises ``ArithmeticError`` if the search does not converge within ``max_steps``.
    """
    point = np.zeros(len(curvature))
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_steps):
        free = np.flatnonzero((point > floor) | (gradient < 0))
        if np.all(np.abs(gradient[free]) <= tolerance * np.sqrt(curvature[free])):
            return point
        step = np.zeros(len(point))
        step[free] = _lbfgs_step(
            gradient[free], curvature[free], ((s[free], y[free]) for s, y in history)
        )
        while True:
            new_point = np.maximum(point + step, floor)
            new_value, new_gradient = objective(new_point)
            if new_value <= value + 1e-4 * min(
                gradient @ (new_point - point), 0
            ) + _ROUNDING_TOLERANCE * abs(value):
                break
            step /= 2
        history.append((new_point - point, new_gradient - gradient))
        point = new_point
        value = new_value
        gradient = new_gradient
    raise ArithmeticError(f"the fit has not converged in {max_steps} steps")


def _lbfgs_step(
    gradient: np.ndarray,
    curvature: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
):
    """Compute the search direction by two-loop recursion over recent steps ``s`` and gradient differences ``y``."""
    pairs = [(s, y, sy) for s, y in history if (sy := s @ y) > 0]
    step, alphas = -gradient, []
    for s, y, sy in reversed(pairs):
        alphas.append(s @ step / sy)
        step -= alphas[-1] * y
    step /= curvature
    if pairs:
        _, y, sy = pairs[-1]
        step *= sy / (y @ (y / curvature))
    for (s, y, sy), alpha in zip(pairs, reversed(alphas)):
        step += (alpha - y @ step / sy) * s
    return step
