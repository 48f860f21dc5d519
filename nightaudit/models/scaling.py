"""Solver for iterative proportional fitting. There are few factors, but each evaluation scans the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Vector = np.ndarray

MAX_STEPS = 1_000
MAX_TRIES_PER_STEP = 12
LBFGS_HISTORY_SIZE = 100
MAX_STEP_SIZE = 5.0


def solve_factors(
    target: Vector, weight_fn: Callable[[Vector], Vector], tolerance: float
) -> Vector:
    """Find factors such that ``factors * weight_fn(factors)`` equals ``target`` within a relative tolerance.

    Proportional rescaling is used while each iteration at least halves the error, which typically holds until
    convergence. It converges slowly when hotels have few dates in common, so the solver then switches to L-BFGS. This
    works because the residual (fitted minus target) is the gradient of a convex function of the log factors.
    """

    def predict(log_values: Vector) -> Vector:
        return np.exp(log_values) * weight_fn(np.exp(log_values))

    log_factors = np.log(target)
    fitted = predict(log_factors)
    error = np.inf
    use_lbfgs = False
    history: deque[tuple[Vector, Vector]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        rescaling_step = np.log(target / fitted)
        error, prev_error = np.abs(rescaling_step).max(initial=0), error
        if error <= tolerance:
            return np.exp(log_factors)
        use_lbfgs = use_lbfgs or error > prev_error / 2
        search_result = (
            _line_search(predict, log_factors, fitted, target, history)
            if use_lbfgs
            else None
        )
        if not search_result:
            history.clear()
        step, new_fitted = search_result or (
            rescaling_step,
            predict(log_factors + rescaling_step),
        )
        history.append((step, new_fitted - fitted))
        log_factors = log_factors + step
        fitted = new_fitted
    raise ArithmeticError(f"The factors did not converge in {MAX_STEPS} steps.")


def _line_search(
    predict: Callable[[Vector], Vector],
    log_factors: Vector,
    fitted: Vector,
    target: Vector,
    history: Sequence[tuple],
) -> tuple[Vector, Vector] | None:
    """Search for a step that shrinks the directional derivative with limited overshoot.

    Return the step and the new fitted values, or None if no acceptable step is found.
    """
    direction = _lbfgs_direction(fitted - target, np.sqrt(fitted * target), history)
    max_step_size = MAX_STEP_SIZE / np.abs(direction).max()
    lower_bound = 0.0
    step_size = min(1.0, max_step_size)
    upper_bound = np.inf
    for _ in range(MAX_TRIES_PER_STEP):
        new_fitted = predict(log_factors + step_size * direction)
        slope_ratio = (
            (new_fitted - target) @ direction / ((fitted - target) @ direction)
        )
        if slope_ratio > 0.9 and step_size < max_step_size:
            lower_bound = step_size
        elif -0.5 <= slope_ratio < 1:
            return step_size * direction, new_fitted
        else:
            upper_bound = step_size
        step_size = min((lower_bound + upper_bound) / 2, 4 * step_size, max_step_size)
    return None


def _lbfgs_direction(
    gradient: Vector, scale: Vector, history: Sequence[tuple[Vector, Vector]]
) -> Vector:
    """Compute the search direction with the L-BFGS two-loop recursion over past steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / scale
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
