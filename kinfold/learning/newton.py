"""Newton's method for many regularised linear models at once, with one query per iteration.

Tasks emit the non-zero entries of each problem's gradient and Hessian as rows. Spark sums them and solves each Newton
step on an executor, so the cost scales with the co-occurring categories, not the square of the category count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kinfold.learning.blocks import Block
from kinfold.learning.training_set import TrainingSet

MAX_STEPS = 60
# Sentinel row index for gradient entries. The entry that also has it as its column index holds the loss.
GRADIENT = -1
STEP = "problem bigint, objective double, promise double, step array<double>"


class LossSums(NamedTuple):
    """A block's partial loss, gradient and upper-triangular Hessian (``values`` at ``rows`` <= ``columns``)."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


# Computes the loss sums for a block, given a model variant and its coefficients.
Objective = Callable[[Block, int, np.ndarray], LossSums]


def minimise(
    table: TrainingSet,
    objective: Objective,
    coef_counts: Sequence[int],
    cost: float,
    tolerance: float,
    num_variants: int = 1,
    warm_start_objective: Objective | None = None,
) -> list[list[np.ndarray]]:
    """Return the ``coef_counts[fit]`` coefficients minimising ``cost`` * loss + L2 penalty, per variant and fit.

    The penalty is half the sum of squared coefficients, excluding the first, which is the intercept. A step that
    increases the objective is halved. A problem converges when its squared Newton decrement, relative to the
    objective, falls below ``tolerance``. The search starts at 0 or at the minimum of ``warm_start_objective``, a
    quadratic approximation of the loss.
    """
    best = [
        np.zeros(num_coefs) for _ in range(num_variants) for num_coefs in coef_counts
    ]
    if warm_start_objective:
        best = [
            best[problem] - step
            for problem, _, _, step in _steps(
                table, warm_start_objective, dict(enumerate(best)), cost
            )
        ]
    best_values = np.full(len(best), np.inf)
    trials = dict(enumerate(best))
    for _ in range(MAX_STEPS):
        for problem, value, decrement, step in _steps(
            table, objective, dict(trials), cost
        ):
            weights = trials.pop(problem)
            if value > best_values[problem] * (1 + tolerance):
                trials[problem] = (weights + best[problem]) / 2
            elif decrement > tolerance * (1 + value):
                best[problem], best_values[problem], trials[problem] = (
                    weights,
                    value,
                    weights - step,
                )
            else:
                best[problem] = weights - step
        if not trials:
            return [
                best[start : start + len(coef_counts)]
                for start in range(0, len(best), len(coef_counts))
            ]
    raise ArithmeticError(
        f"{len(trials)} fits did not converge in {MAX_STEPS} Newton steps."
    )


def compute_dense_loss_sums(
    regressors: np.ndarray, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> LossSums:
    """Compute loss sums from per-row losses and derivatives, for ``regressors`` shaped (coefficients, rows)."""
    weighted = regressors * np.sqrt(hessian)
    upper_indices = np.triu_indices(len(regressors))
    return LossSums(
        loss.sum(),
        regressors @ gradient,
        *upper_indices,
        (weighted @ weighted.T)[upper_indices],
    )


def _steps(
    table: TrainingSet,
    objective: Objective,
    trials: Mapping[int, np.ndarray],
    cost: float,
) -> Iterable[tuple]:
    """Compute one ``STEP`` row per trial. A fit with no passengers gets a zero step."""

    def solve(entries: pa.Table) -> pa.Table:
        return _solve_newton_step(trials, cost, entries)

    compute_entries = partial(
        _compute_objective_entries, objective, trials, len(table.encoders)
    )
    entries_df = table.summarize(
        compute_entries, "problem bigint, row bigint, column bigint, value double"
    )
    summed_df = entries_df.groupBy("problem", "row", "column").agg(
        F.sum("value").alias("value")
    )
    steps_by_problem = {
        row.problem: row
        for row in summed_df.groupBy("problem").applyInArrow(solve, STEP).collect()
    }
    return (
        steps_by_problem.get(problem, (problem, 0.0, 0.0, 0.0)) for problem in trials
    )


def _compute_objective_entries(
    objective: Objective, trials: Mapping[int, np.ndarray], fits: int, block: Block
) -> Iterable[Mapping[str, np.ndarray | int]]:
    for problem in (problem for problem in trials if problem % fits == block.fit):
        sums = objective(block, problem // fits, trials[problem])
        rows = np.concatenate([np.full(len(sums.gradient) + 1, GRADIENT), sums.rows])
        columns = np.concatenate(
            [np.arange(GRADIENT, len(sums.gradient)), sums.columns]
        )
        values = np.concatenate([[sums.loss], sums.gradient, sums.values])
        is_nonzero = values != 0
        yield {
            "problem": problem,
            "row": rows[is_nonzero],
            "column": columns[is_nonzero],
            "value": values[is_nonzero],
        }


def _solve_newton_step(
    trials: Mapping[int, np.ndarray], cost: float, entries: pa.Table
) -> pa.Table:
    problem = entries["problem"][0].as_py()
    weights = trials[problem]
    rows, columns, values = (
        entries[name].to_numpy() for name in ("row", "column", "value")
    )
    loss, *loss_gradient = np.bincount(
        columns[rows == GRADIENT] + 1, values[rows == GRADIENT], len(weights) + 1
    )
    penalty = (np.arange(len(weights)) > 0) / cost
    gradient = loss_gradient + penalty * weights

    is_diag = (rows == columns) & (rows != GRADIENT)
    is_off_diag = (rows != columns) & (rows != GRADIENT)
    # Add jitter: with billions of passengers the penalty is lost to rounding, and regressors may be collinear.
    diagonal = (
        np.bincount(rows[is_diag], values[is_diag], len(weights)) * (1 + 1e-12)
        + penalty
        + 1e-10
    )
    row_indices = np.append(rows[is_off_diag], columns[is_off_diag])
    col_indices = np.append(columns[is_off_diag], rows[is_off_diag])
    off_diag_values = np.tile(values[is_off_diag], 2)

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return diagonal * direction + np.bincount(
            row_indices, off_diag_values * direction[col_indices], len(weights)
        )

    step = _solve_conjugate_gradient(apply_hessian, diagonal, gradient)
    objective = loss + penalty @ weights**2 / 2
    return pa.table(
        {
            "problem": [problem],
            "objective": [objective],
            "promise": [step @ gradient],
            "step": [step],
        }
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= 1e-16 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
