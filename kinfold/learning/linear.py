"""Logistic regression on standardised numeric features and sparse one-hot encoded categories."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np

from kinfold.learning.blocks import Block
from kinfold.learning.newton import LossSums, minimise
from kinfold.learning.training_set import Model, TrainingSet

# Sized so that a chunk's regressors stay in the CPU cache while they are summed.
ROWS_PER_CHUNK = 3_072
TOLERANCE = 1e-11


@dataclass(frozen=True)
class Logistic:
    """Minimises ``cost`` times the total log loss plus half the squared L2 norm of the coefficients.

    Numeric features listed in ``unscaled`` keep their original scale.
    """

    cost: float
    unscaled: tuple[str, ...] = ()

    def fit(self, training_set: TrainingSet, seeds: Sequence[int] = ()) -> Model:
        """Train each fit to its optimum. The solver is deterministic, so ``seeds`` is ignored."""
        return self.fit_without(training_set, [()])[0]

    def fit_without(
        self, training_set: TrainingSet, ablations: Sequence[Collection[str]]
    ) -> list[Model]:
        """Train one model per set of excluded features in ``ablations``, sharing the passes over the data."""
        return [
            partial(self._probabilities, weights)
            for weights in self.solve(training_set, ablations)
        ]

    def solve(
        self, training_set: TrainingSet, ablations: Sequence[Collection[str]] = ((),)
    ) -> list[list[np.ndarray]]:
        """Return the weights per ablation and fit: the unpenalised intercept, then one coefficient per input.

        Excluding a feature barely changes most log-odds, so multiple ablations warm-start from those of the full model.
        """
        widths = [encoder.width + 1 for encoder in training_set.encoders]
        loss_fn = partial(self._sums, ablations)
        approx_loss_fn = (
            partial(loss_fn, around=self.solve(training_set)[0])
            if len(ablations) > 1
            else None
        )
        return minimise(
            training_set.without_lots(),
            loss_fn,
            widths,
            self.cost,
            TOLERANCE,
            len(ablations),
            approx_loss_fn,
        )

    def _inputs(
        self, block: Block, excluded: Collection[str] = ()
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each regressor's scale and, per categorical feature, the coefficient index for each run of codes.

        Runs with a null or unseen category get the index one past the last coefficient.
        """
        encoder = block.encoder
        features = block.encoder.features
        scales = np.where(
            [name in self.unscaled for name in features.numeric], encoder.deviation, 1.0
        )
        scales *= [name not in excluded for name in features.numeric]
        offsets = len(scales) + np.cumsum(encoder.sizes) - encoder.sizes
        coef_indices = [
            np.where(codes > 0, offset + codes, encoder.width + 1)
            for name, offset, codes in zip(
                features.categorical,
                offsets,
                (row_codes[block.code_runs] for row_codes in block.codes),
            )
            if name not in excluded
        ]
        return np.append(1.0, scales), coef_indices

    def _sums(
        self,
        ablations: Sequence[Collection[str]],
        block: Block,
        variant: int,
        weights: np.ndarray,
        around: Sequence[np.ndarray] | None = None,
    ) -> LossSums:
        """Sum the loss and its derivatives, using a second-order expansion at the full-model weights ``around`` if given."""
        scales, coef_indices = self._inputs(block, ablations[variant])
        logits = _compute_log_odds(block, scales, coef_indices, weights)
        base_logits = (
            _compute_log_odds(block, *self._inputs(block), around[block.fit])
            if around
            else logits
        )
        loss, numeric_gradient, numeric_hessian, run_gradients, run_hessians = (
            _compute_loss_derivatives(block, logits, base_logits)
        )
        size = len(weights) + 1
        upper_indices = np.triu_indices(len(scales))
        gradient = np.append(scales * numeric_gradient, np.zeros(size - len(scales)))
        hessian_entries = [
            (
                *upper_indices,
                (np.outer(scales, scales) * numeric_hessian)[upper_indices],
            )
        ]
        for indices in coef_indices:
            gradient += np.bincount(indices, run_gradients, size)
            cross_terms = scales[:, None] * [
                np.bincount(indices, hessian_row, size) for hessian_row in run_hessians
            ]
            rows, columns = np.nonzero(cross_terms)
            hessian_entries += [
                (rows, columns, cross_terms[rows, columns]),
                (np.arange(size), np.arange(size), cross_terms[0]),
            ]
        for left_indices, right_indices in combinations(coef_indices, 2):
            pairs, pair_ids = np.unique(
                left_indices * size + right_indices, return_inverse=True
            )
            hessian_entries.append(
                (*np.divmod(pairs, size), np.bincount(pair_ids, run_hessians[0]))
            )
        rows, columns, values = map(np.concatenate, zip(*hessian_entries))
        return LossSums(
            loss,
            gradient[:-1],
            *[array[columns < len(weights)] for array in (rows, columns, values)],
        )

    def _probabilities(self, weights: Sequence[np.ndarray], block: Block) -> np.ndarray:
        return sigmoid(
            _compute_log_odds(block, *self._inputs(block), weights[block.fit])
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


def log_loss(
    logits: np.ndarray, block: Block, row_slice: slice = slice(None)
) -> list[np.ndarray]:
    """Return the log loss and its first two derivatives for each row in ``row_slice``, weighted by passenger count."""
    probs = sigmoid(logits)
    survived = block["survived"][row_slice]
    loss = np.maximum((1 - 2 * survived) * logits, 0) + np.log1p(
        np.exp(-np.abs(logits))
    )
    return [
        block.members[row_slice] * term
        for term in (loss, probs - survived, probs * (1 - probs))
    ]


def _compute_loss_derivatives(
    block: Block, logits: np.ndarray, base_logits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the loss, the regressors' gradient and Hessian, and the gradient and Hessian terms for each run of codes."""
    run_starts = block.code_runs
    loss = gradient = hessian = 0.0
    run_gradients = np.zeros(len(run_starts))
    run_hessians = np.zeros((len(block.regressors), len(run_starts)))
    for start in range(0, len(block), ROWS_PER_CHUNK):
        row_slice = slice(start, start + ROWS_PER_CHUNK)
        losses, row_gradients, row_hessians = log_loss(
            base_logits[row_slice], block, row_slice
        )
        row_gradients += row_hessians * (logits[row_slice] - base_logits[row_slice])
        regressors = block.regressors[:, row_slice]
        weighted = regressors * row_hessians
        loss = loss + losses.sum()
        gradient = gradient + regressors @ row_gradients
        hessian = hessian + weighted @ regressors.T
        run_slice = slice(
            run_starts.searchsorted(start, "right") - 1,
            run_starts.searchsorted(row_slice.stop),
        )
        local_starts = np.maximum(run_starts[run_slice] - start, 0)
        run_gradients[run_slice] += np.add.reduceat(row_gradients, local_starts)
        run_hessians[:, run_slice] += np.add.reduceat(weighted, local_starts, axis=1)
    return loss, gradient, hessian, run_gradients, run_hessians


def _compute_log_odds(
    block: Block,
    scales: np.ndarray,
    coef_indices: Sequence[np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    categorical_logits = sum(
        (np.append(weights, 0)[indices] for indices in coef_indices),
        np.zeros(len(block.code_runs)),
    )
    numeric_logits = (scales * weights[: len(scales)]) @ block.regressors
    return numeric_logits + np.repeat(
        categorical_logits, np.diff(block.code_runs, append=len(block))
    )
