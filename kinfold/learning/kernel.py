"""A support vector classifier with an RBF kernel, approximated from landmark rows (the Nystroem method)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from kinfold.learning.blocks import Block
from kinfold.learning.folded_set import CrossValidationSet
from kinfold.learning.linear import log_loss, sigmoid
from kinfold.learning.newton import LossSums, compute_dense_loss_sums, minimise
from kinfold.learning.training_set import Model

# Inputs are built one chunk at a time. Tiles are sized so that their kernel values fit in the CPU cache.
ROWS_PER_CHUNK = 16_384
TILE_ROWS = 512
TOLERANCE = 1e-4


@dataclass(frozen=True)
class KernelMachine:
    """Minimises ``cost`` times the squared hinge loss plus half the squared norm of the decision function.

    The decision function is a weighted sum of kernels centred on ``landmarks`` rows sampled from the fit's training
    data, while the loss covers all training rows. Gamma is 1 / (number of inputs * input variance). Margins are
    calibrated to probabilities with a logistic curve fitted on the same rows (Platt scaling).
    """

    cost: float = 1.0
    landmarks: int = 128

    def fit(self, training_set: CrossValidationSet, seeds: Sequence[int]) -> Model:
        """Train each fit, sampling its landmarks with its entry in ``seeds``."""
        kernels = training_set.rows.sparkSession.sparkContext.broadcast(
            self._kernels(training_set, seeds)
        )
        training_set = training_set.without_lots()
        widths = [
            1 + (len(kernels.value[fit].basis) if fit in kernels.value else 0)
            for fit in range(len(seeds))
        ]

        def compute_loss_sums(block: Block, _: int, weights: np.ndarray) -> LossSums:
            return _compute_hinge_loss_sums(kernels.value[block.fit], block, weights)

        (weights,) = minimise(
            training_set, compute_loss_sums, widths, self.cost, TOLERANCE
        )

        def compute_margins(block: Block) -> np.ndarray:
            kernel = kernels.value.get(block.fit)
            return (
                kernel.margins(block, weights[block.fit])
                if kernel
                else np.zeros(len(block))
            )

        with training_set.derived(
            lambda block: {"margin": compute_margins(block)},
            ["margin"],
            ["survived", "members"],
        ) as scored_set:
            (platt_params,) = minimise(
                scored_set, _compute_calibration_sums, [2] * len(seeds), 1.0, TOLERANCE
            )
        return lambda block: sigmoid(
            platt_params[block.fit][0]
            + platt_params[block.fit][1] * compute_margins(block)
        )

    def _kernels(
        self, training_set: CrossValidationSet, seeds: Sequence[int]
    ) -> dict[int, _Kernel]:
        sums_df = training_set.summarize(
            _compute_input_sums, "fit bigint, rows bigint, plain double, squared double"
        )
        total_variances = {}
        for fit, num_rows, input_sum, squared_sum in (
            sums_df.groupBy("fit").sum("rows", "plain", "squared").collect()
        ):
            total_variances[fit] = squared_sum / num_rows - (
                input_sum / num_rows
            ) ** 2 / max(training_set.encoders[fit].width, 1)

        landmarks = training_set.first_drawn(seeds, self.landmarks)
        return {
            block.fit: _Kernel(
                block,
                (
                    1 / total_variances[block.fit]
                    if total_variances[block.fit] > 1e-12
                    else 1.0
                ),
            )
            for block in landmarks
        }


class _Kernel:
    """RBF kernels centred on one fit's landmarks, with an orthonormal ``basis`` for the functions they span."""

    def __init__(self, landmarks: Block, gamma: float):
        self.gamma = gamma
        self.categories = [np.unique(codes[codes > 0]) for codes in landmarks.codes]
        self.centres = self._inputs(landmarks)
        self.centres[-2:] = -self.centres[[-1, -2]] / 2
        eigenvalues, eigenvectors = np.linalg.eigh(self.values(landmarks))
        self.basis = (
            eigenvectors[:, eigenvalues > 1e-6]
            / np.sqrt(eigenvalues[eigenvalues > 1e-6])
        ).T

    def values(self, block: Block) -> np.ndarray:
        """Compute exp(-gamma * |row - landmark|**2), with shape (landmarks, rows)."""
        return np.exp((2 * self.gamma * self.centres.T) @ self._inputs(block))

    def tiles(self, block: Block) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices and their :meth:`values`, with a leading row of ones. Each tile overwrites the previous one."""
        centres = np.pad(2 * self.gamma * self.centres.T, ((1, 0), (0, 0)))
        buffer = np.empty(len(centres) * TILE_ROWS)
        offset = 0
        for inputs in map(self._inputs, block.parts(ROWS_PER_CHUNK)):
            for start in range(0, inputs.shape[1], TILE_ROWS):
                num_rows = min(TILE_ROWS, inputs.shape[1] - start)
                tile = buffer[: len(centres) * num_rows].reshape(-1, num_rows)
                np.exp(
                    np.matmul(centres, inputs[:, start : start + num_rows], out=tile),
                    out=tile,
                )
                yield slice(offset, offset + num_rows), tile
                offset += num_rows

    def margins(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """Evaluate the decision function. ``weights`` holds the intercept followed by the coefficients."""
        kernel_weights = np.append(weights[0], weights[1:] @ self.basis)
        return np.concatenate([kernel_weights @ tile for _, tile in self.tiles(block)])

    def _inputs(self, block: Block) -> np.ndarray:
        """Stack the numeric inputs, indicators for the landmarks' categories, the squared norm of all inputs, and 1."""
        indicators = [
            codes == landmark_codes[:, None]
            for codes, landmark_codes in zip(block.codes, self.categories)
        ]
        return np.vstack(
            [block.numbers, *indicators, _squared_norms(block), np.ones(len(block))]
        )


def _squared_norms(block: Block) -> np.ndarray:
    return sum((codes > 0 for codes in block.codes), (block.numbers**2).sum(axis=0))


def _compute_input_sums(block: Block) -> list[Mapping[str, np.ndarray | int]]:
    row_sums = sum((codes > 0 for codes in block.codes), block.numbers.sum(axis=0))
    sums = {
        "plain": [block.members @ row_sums],
        "squared": block.members @ _squared_norms(block),
    }
    return [{"fit": block.fit, "rows": block.members.sum(), **sums}]


def _compute_hinge_loss_sums(
    kernel: _Kernel, block: Block, weights: np.ndarray
) -> LossSums:
    """Sum the loss and its derivatives over margin violations, accumulating per kernel before projecting onto the basis."""
    projection = np.pad(kernel.basis, (1, 0))
    projection[0, 0] = 1
    loss = gradient = hessian = 0.0
    kernel_weights = weights @ projection
    signs = 2.0 * block["survived"] - 1
    for row_slice, regressors in kernel.tiles(block):
        sample_weights = block.members[row_slice]
        slack = np.maximum(1 - signs[row_slice] * (kernel_weights @ regressors), 0)
        loss += sample_weights @ slack**2
        gradient -= 2 * (regressors @ (sample_weights * signs[row_slice] * slack))
        regressors *= np.sqrt(sample_weights * (slack > 0))
        hessian += 2 * (regressors @ regressors.T)
    upper_indices = np.triu_indices(len(weights))
    return LossSums(
        loss,
        projection @ gradient,
        *upper_indices,
        (projection @ hessian @ projection.T)[upper_indices],
    )


def _compute_calibration_sums(block: Block, _: int, curve: np.ndarray) -> LossSums:
    regressors = np.vstack([np.ones(len(block)), block["margin"]])
    return compute_dense_loss_sums(regressors, *log_loss(curve @ regressors, block))
