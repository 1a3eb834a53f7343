"""Gradient-boosted trees with log loss. One *step* grows one level of the current tree for every model and fit.

Each step depends on the previous step's splits, and running one query per step would be dominated by query planning.
Instead, each task picks splits speculatively from its local rows, continues with the following steps, and tags each
histogram with a hash of the tree state it assumed. Spark selects every split from the histograms aggregated over all
tasks, and a step is accepted only if every task assumed the selected trees. Speculation therefore reduces the number of
queries without changing the model. It succeeds as long as each fit runs in a single task; after the first
misprediction, each query runs a single step.

A *cell* is a row that aggregates passengers with the same label, bins and codes. When a fit has many passengers but few
cells, each tree's per-cell sample counts are computed in parallel tasks, and only those counts are brought together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np

from kinfold.learning.blocks import Block
from kinfold.learning.linear import sigmoid
from kinfold.learning.training_set import Model, TrainingSet
from kinfold.learning.trees import (
    HISTOGRAM_SCHEMA,
    SplitEvaluator,
    LeafRegularization,
    SplitFinder,
    Splits,
    allocate_trees,
    find_speculative_splits,
    concat_histograms,
    derive_model_seed,
    sample_features,
)

# Refresh the cached log-odds after this many levels; each query applies the trees completed since the last refresh.
LEVELS_PER_CACHE = 60
# Number of steps the first query attempts, as a cheap check of whether speculation succeeds.
TRIAL_STEPS = 6
# Fixed-point unit for residuals and Hessians, chosen so that a 64-bit sum can hold two trillion passengers.
FIXED_POINT_UNIT = 2.0**-22
# Sized so that a chunk's residuals and Hessians stay in the CPU cache while they are computed.
CELLS_PER_CHUNK = 12_288


@dataclass(frozen=True)
class BoostedTrees:
    """Second-order boosting parameters. Each tree samples ``row_share`` of the rows and ``input_share`` of the inputs.

    ``l1`` and ``l2`` regularize leaf values. Each leaf requires a Hessian sum of at least ``min_curvature`` and at
    least ``min_leaf`` sampled passengers.
    """

    trees: int
    depth: int = 3
    rate: float = 0.05
    row_share: float = 1.0
    input_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    min_leaf: int = 1
    min_curvature: float = 0.0

    @property
    def steps(self) -> int:
        """The total number of levels across all trees."""
        return self.trees * self.depth

    @property
    def leaf_rule(self) -> LeafRegularization:
        """The regularization parameters that affect split selection."""
        return LeafRegularization(self.l1, self.l2, self.min_leaf, self.min_curvature)


@dataclass(frozen=True)
class _Booster:
    """The trees of one model, starting at ``first_tree``.

    ``questions`` holds the split conditions and ``leaves`` the leaf values, both with shape (fits, trees, nodes).
    """

    settings: BoostedTrees
    questions: np.ndarray
    leaves: np.ndarray
    first_tree: int = 0

    def during(self, steps: range) -> _Booster:
        """Return a view of the trees grown during ``steps``. An incomplete tree has no leaf values yet."""
        tree_slice = slice(self.tree_of(steps[0]), self.tree_of(steps[-1]) + 1)
        return _Booster(
            self.settings,
            self.questions[:, tree_slice],
            self.leaves[:, tree_slice],
            self.first_tree + tree_slice.start,
        )

    def tree_of(self, step: int) -> int:
        """Return the index of the tree grown in ``step``, relative to ``first_tree``."""
        return step // self.settings.depth - self.first_tree

    def premise(self, fit: int) -> int:
        """Return a hash of the current tree state for ``fit``."""
        state = self.questions[fit].tobytes() + self.leaves[fit].tobytes()
        return int.from_bytes(hashlib.blake2b(state, digest_size=8).digest()) >> 1

    def log_odds(
        self, evaluator: SplitEvaluator, tree_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return the contribution of the trees in ``tree_slice`` to each row's log-odds."""
        return evaluator.summed_leaves(
            self.questions[evaluator.fit, tree_slice],
            self.leaves[evaluator.fit, tree_slice],
        )

    def grow(
        self,
        step: int,
        fit: np.ndarray | int,
        node: np.ndarray,
        condition: np.ndarray,
        *leaf_values: np.ndarray,
    ) -> None:
        """Record the splits for ``step``. On a tree's last level, also record its ``leaf_values``."""
        tree = self.tree_of(step)
        level = step % self.settings.depth
        self.questions[fit, tree, 2**level - 1 + node] = condition
        if level == self.settings.depth - 1:
            for side, value in enumerate(leaf_values):
                self.leaves[fit, tree, 2 * node + side] = self.settings.rate * value


class _PackedGradientStats:
    """Packs each cell's count, residual and Hessian into a complex number so that one pass sums all three exactly.

    The real part is the residual times ``base``, the imaginary part is the Hessian times ``base + 1``, and the count
    is added to both. The total count is recovered from the remainders of the two sums. If the block has enough
    passengers for those sums to lose precision, the count is summed in a separate pass.
    """

    def __init__(self, block: Block):
        self.survived = block["survived"]
        num_passengers = int(block.members.sum())
        self.base = math.isqrt(num_passengers) + 1
        self.holds_size = num_passengers * (self.base / FIXED_POINT_UNIT + 1) < 2**53

    def packed(
        self, log_odds: np.ndarray, sample_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the packed histogram weights, given the number of passengers sampled from each cell."""
        packed_stats = np.empty(len(sample_counts), dtype=complex)
        for start in range(0, len(sample_counts), CELLS_PER_CHUNK):
            rows = slice(start, start + CELLS_PER_CHUNK)
            probs = sigmoid(log_odds[rows])
            counts = sample_counts[rows].astype(float)
            components = (packed_stats.real, self.survived[rows] - probs), (
                packed_stats.imag,
                probs * (1 - probs),
            )
            for base, (component, values) in enumerate(components, self.base):
                quantized = np.rint(values * (1 / FIXED_POINT_UNIT))
                np.multiply(
                    counts,
                    quantized * base + 1 if self.holds_size else quantized,
                    out=component[rows],
                )
        return (
            [packed_stats]
            if self.holds_size
            else [sample_counts.astype(float), packed_stats]
        )

    def unpacked(self, sums: np.ndarray) -> np.ndarray:
        """Unpack ``sums`` of :meth:`packed` weights into counts, residuals and Hessians."""
        if not self.holds_size:
            return sums
        (real, imaginary), base = sums.astype(np.int64), self.base
        counts = real % base + base * ((real % base - imaginary) % (base + 1))
        return np.array(
            [counts, (real - counts) // base, (imaginary - counts) // (base + 1)],
            dtype=float,
        )


def fit_boosted_trees(
    training_set: TrainingSet, seeds: Sequence[int], configs: Sequence[BoostedTrees]
) -> list[Model]:
    """Train one model per config in shared passes over the pooled ``training_set``. ``seeds`` has one seed per fit."""
    label_counts = np.full((len(seeds), 2), 0.5)
    cells_df = training_set.passengers("survived", "members")
    for fit, survived, count in (
        cells_df.groupBy("fit", "survived").sum("members").collect()
    ):
        label_counts[fit, survived] += count
    priors = np.log(label_counts[:, 1] / label_counts[:, 0])
    boosters = [
        _Booster(config, *allocate_trees(len(seeds), config.trees, config.depth))
        for config in configs
    ]
    find_splits = SplitFinder(
        [config.leaf_rule for config in configs], FIXED_POINT_UNIT
    )

    steps = range(max(config.steps for config in configs))
    lookahead = TRIAL_STEPS
    for first_step in steps[::LEVELS_PER_CACHE]:
        pending_steps = steps[first_step : first_step + LEVELS_PER_CACHE]
        window_boosters = [booster.during(pending_steps) for booster in boosters]
        # Always score from the base training set to keep the lineage short in case an executor is lost.
        fitted_boosters = {
            model_idx: booster.during(steps[: first_step + 1])
            for model_idx, booster in _get_active_boosters(boosters, first_step)
        }
        draws = (
            _get_subsample_specs(window_boosters, first_step)
            if training_set.is_compact
            else {}
        )
        derived_cols = [
            *[f"log_odds_{model_idx}" for model_idx in fitted_boosters],
            *draws,
        ]
        needs_sampling_keys = not training_set.is_compact and any(
            booster.settings.row_share < 1 for booster in fitted_boosters.values()
        )
        passthrough_cols = (
            [*training_set.cell_columns, "lot"]
            if needs_sampling_keys
            else training_set.cell_columns
        )
        derived_set = training_set.derived(
            partial(_compute_boosting_columns, seeds, priors, fitted_boosters, draws),
            derived_cols,
            passthrough_cols,
        )
        with (
            derived_set.compacted() if training_set.is_compact else derived_set
        ) as scored_set:
            while attempted_steps := pending_steps[:lookahead]:
                splits = find_splits(
                    scored_set.summarize(
                        partial(_histograms, seeds, window_boosters, attempted_steps),
                        HISTOGRAM_SCHEMA,
                    )
                )
                num_accepted = _apply_speculative_steps(
                    window_boosters, attempted_steps, splits
                )
                pending_steps = pending_steps[num_accepted:]
                lookahead = (
                    LEVELS_PER_CACHE
                    if lookahead > 1 and num_accepted == len(attempted_steps)
                    else 1
                )
    return [partial(_probabilities, priors, booster) for booster in boosters]


def _get_active_boosters(
    boosters: Sequence[_Booster], step: int
) -> list[tuple[int, _Booster]]:
    return [
        (model_idx, booster)
        for model_idx, booster in enumerate(boosters)
        if step < booster.settings.steps
    ]


def _get_subsample_specs(
    boosters: Sequence[_Booster], step: int
) -> dict[str, tuple[BoostedTrees, int]]:
    """Return the config and index of each tree that subsamples rows, keyed by its sample count column."""
    return {
        f"drawn_{model_idx}_{tree}": (booster.settings, booster.first_tree + tree)
        for model_idx, booster in _get_active_boosters(boosters, step)
        for tree in range(booster.questions.shape[1])
        if booster.settings.row_share < 1
    }


def _seed(
    config: BoostedTrees, seeds: Sequence[int], fit: int, tree: int
) -> tuple[int, ...]:
    return derive_model_seed(config), seeds[fit], fit, tree


def _apply_speculative_steps(
    boosters: Sequence[_Booster], steps: range, splits: Splits
) -> int:
    """Apply ``splits`` until a step depends on a misprediction, and return the number of steps accepted."""
    for num_accepted, step in enumerate(steps):
        updates = [
            (booster, splits.of_tree(step * len(boosters) + model_idx))
            for model_idx, booster in _get_active_boosters(boosters, step)
        ]
        if num_accepted and not all(
            _premise_matches(level_splits, booster) for booster, level_splits in updates
        ):
            return num_accepted
        for booster, level_splits in updates:
            booster.grow(
                step,
                level_splits.fit,
                level_splits.node,
                level_splits.question,
                level_splits.no,
                level_splits.yes,
            )
    return len(steps)


def _premise_matches(level_splits: Splits, booster: _Booster) -> bool:
    state_hashes = np.array(
        [booster.premise(fit) for fit in range(len(booster.questions))]
    )
    return np.array_equal(level_splits.premise, state_hashes[level_splits.fit])


def _histograms(
    seeds: Sequence[int], boosters: Sequence[_Booster], steps: range, block: Block
) -> Iterator[Mapping[str, np.ndarray]]:
    """Yield the block's histograms for ``steps``. Their ``tree`` column is ``step * len(boosters) + model_idx``."""
    evaluator = SplitEvaluator(block)
    gradient_stats = _PackedGradientStats(block)
    num_features = block.encoder.width
    for model_idx, booster in _get_active_boosters(deepcopy(boosters), steps.start):
        config = booster.settings
        log_odds_delta = booster.log_odds(
            evaluator, slice(booster.tree_of(steps.start))
        )
        histograms = []
        features_per_tree = max(1, int(config.input_share * num_features))
        for tree, tree_steps in groupby(
            range(steps.start, min(steps.stop, config.steps)), booster.tree_of
        ):
            seed = _seed(config, seeds, block.fit, booster.first_tree + tree)
            count_col = f"drawn_{model_idx}_{tree}"
            sample_counts = (
                block[count_col]
                if count_col in block.columns
                else block.drawn(config.row_share, *seed)
            )
            weights = gradient_stats.packed(
                block[f"log_odds_{model_idx}"] + log_odds_delta, sample_counts
            )
            candidates = evaluator.about(
                sample_features(
                    np.random.default_rng([*seed, 1]),
                    1,
                    num_features,
                    features_per_tree,
                )
            )
            packed_sums = None
            for step in tree_steps:
                level = step % config.depth
                state_hash = booster.premise(block.fit)
                nodes = evaluator.nodes(booster.questions[block.fit, tree], level)
                if packed_sums is None:
                    packed_sums = evaluator.sums(nodes, 2**level, weights, candidates)
                else:
                    packed_sums = evaluator.child_sums(
                        nodes, packed_sums, weights, candidates
                    )
                sums = gradient_stats.unpacked(packed_sums)
                histograms.append(
                    evaluator.histogram(
                        step * len(boosters) + model_idx, sums, candidates, state_hash
                    )
                )
                booster.grow(
                    step,
                    block.fit,
                    *find_speculative_splits(
                        config.leaf_rule, FIXED_POINT_UNIT, sums, candidates
                    ),
                )
            if step < steps[-1]:
                log_odds_delta += booster.log_odds(evaluator, slice(tree, tree + 1))
        yield concat_histograms(histograms)


def _compute_boosting_columns(
    seeds: Sequence[int],
    priors: np.ndarray,
    boosters: Mapping[int, _Booster],
    draws: Mapping[str, tuple[BoostedTrees, int]],
    block: Block,
) -> dict[str, np.ndarray]:
    """Compute each cell's log-odds under ``boosters`` and its sample count for each tree in ``draws``."""
    evaluator = SplitEvaluator(block)
    columns = {
        f"log_odds_{model_idx}": priors[block.fit] + booster.log_odds(evaluator)
        for model_idx, booster in boosters.items()
    }
    for name, (config, tree) in draws.items():
        columns[name] = block.drawn(
            config.row_share, *_seed(config, seeds, block.fit, tree)
        )
    return columns


def _probabilities(priors: np.ndarray, booster: _Booster, block: Block) -> np.ndarray:
    cells, cell_indices = block.cells
    return sigmoid(priors[block.fit] + booster.log_odds(SplitEvaluator(cells)))[
        cell_indices
    ]
