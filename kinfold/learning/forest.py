"""Random forests and extremely randomised trees. Each query grows one level of every tree across all fits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from kinfold.learning.blocks import Block
from kinfold.learning.training_set import Model, TrainingSet
from kinfold.learning.trees import (
    NO_SPLIT,
    HISTOGRAM_SCHEMA,
    KEPT_ANSWERS,
    SplitEvaluator,
    LeafRegularization,
    SplitFinder,
    pack_bits,
    allocate_trees,
    concat_histograms,
    derive_model_seed,
    sample_features,
)

TREES_PER_BATCH = 50
# Each cached bootstrap sample takes one or two bytes per cell.
SAMPLES_PER_CACHE = 100
# At this many passengers per cell or more, drawing a bootstrap sample costs more than one tree level's histograms.
DENSE_CELL_THRESHOLD = 6
# Lookup table of per-row bootstrap counts, built from evenly spaced quantiles of the Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
BOOTSTRAP_BITS = 12
BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**BOOTSTRAP_BITS) + 0.5) / 2**BOOTSTRAP_BITS
).astype(np.int32)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that chooses each split by Gini impurity from a per-node random subset of sqrt(n) inputs.

    By default, each tree trains on a bootstrap sample and evaluates every threshold of those inputs. With
    ``random_cuts``, each tree trains on all rows but evaluates only one threshold per input, drawn from all its thresholds.
    """

    trees: int
    depth: int
    min_leaf: int
    random_cuts: bool = False

    def fit(self, training_set: TrainingSet, seeds: Sequence[int]) -> Model:
        """Train a forest for each fit of the pooled ``training_set``, using its entry in ``seeds``.

        When there are far fewer cells than passengers, bootstrap counts are computed once per tree and reused per level.
        """
        questions, rates = allocate_trees(len(seeds), self.trees, self.depth)
        if (
            training_set.is_compact or training_set.cell_size >= DENSE_CELL_THRESHOLD
        ) and not self.random_cuts:
            for start in range(0, self.trees, SAMPLES_PER_CACHE):
                tree_ids = range(self.trees)[start : start + SAMPLES_PER_CACHE]
                weight_cols = [f"copies_{tree}" for tree in tree_ids]
                with training_set.derived(
                    partial(self._samples, seeds, tree_ids),
                    weight_cols,
                    training_set.cell_columns,
                ) as bootstrapped_set:
                    self._grow(bootstrapped_set, seeds, tree_ids, questions, rates)
        else:
            self._grow(
                training_set.without_lots() if self.random_cuts else training_set,
                seeds,
                range(self.trees),
                questions,
                rates,
            )
        return partial(_probabilities, questions, rates)

    def _grow(
        self,
        training_set: TrainingSet,
        seeds: Sequence[int],
        tree_ids: range,
        questions: np.ndarray,
        rates: np.ndarray,
    ) -> None:
        find_splits = SplitFinder([LeafRegularization(min_size=self.min_leaf)])
        for level in range(self.depth):
            histogram_fn = partial(
                self._histograms, seeds, tree_ids, questions[..., : 2**level - 1], level
            )
            tree, fit, node, split, left_rate, right_rate, _ = find_splits(
                training_set.summarize(histogram_fn, HISTOGRAM_SCHEMA)
            )
            questions[fit, tree, 2**level - 1 + node] = split
        rates[fit, tree, 2 * node], rates[fit, tree, 2 * node + 1] = (
            left_rate,
            right_rate,
        )

    def _histograms(
        self,
        seeds: Sequence[int],
        tree_ids: range,
        questions: np.ndarray,
        level: int,
        block: Block,
    ) -> Iterator[Mapping[str, np.ndarray]]:
        evaluator = SplitEvaluator(block)
        survived = block["survived"].astype(np.min_scalar_type(2 ** (level + 1)))
        bit_counter = (
            _BitSlicedCounter(block)
            if self.random_cuts and len(evaluator.inputs) < KEPT_ANSWERS
            else None
        )

        def build_histogram(tree: int) -> np.ndarray:
            seed = self._seed(seeds, block.fit, tree)
            rng = np.random.default_rng([*seed, level + 1])
            width = block.encoder.width
            candidate_mask = evaluator.about(
                sample_features(rng, 2**level, width, math.isqrt(width))
            )
            if self.random_cuts:
                sampled_bins = rng.integers(
                    1,
                    np.maximum(evaluator.counts, 2),
                    size=(2**level, len(evaluator.counts)),
                )
                candidate_mask &= (evaluator.features >= evaluator.numeric) | (
                    sampled_bins[:, evaluator.features] == evaluator.levels
                )
            if bit_counter:
                counts = bit_counter.counts(
                    questions[block.fit, tree], level, candidate_mask
                )
            else:
                group_ids = (
                    2
                    * evaluator.nodes(questions[block.fit, tree], level).astype(
                        survived.dtype
                    )
                    + survived
                )
                weight_col = f"copies_{tree}"
                sample_weights = (
                    block[weight_col]
                    if weight_col in block.columns
                    else self._copies(block, seed)
                )
                (counts,) = evaluator.sums(
                    group_ids,
                    2 ** (level + 1),
                    [sample_weights.astype(np.uint32)],
                    candidate_mask,
                )
            totals = counts[::2] + counts[1::2]
            survivors = counts[1::2]
            return evaluator.histogram(
                tree, np.array([totals, survivors, totals]), candidate_mask
            )

        for start in range(0, len(tree_ids), TREES_PER_BATCH):
            yield concat_histograms(
                [
                    build_histogram(tree)
                    for tree in tree_ids[start : start + TREES_PER_BATCH]
                ]
            )

    def _seed(self, seeds: Sequence[int], fit: int, tree: int) -> tuple[int, ...]:
        return derive_model_seed(self), seeds[fit], fit, tree

    def _samples(
        self, seeds: Sequence[int], tree_ids: range, block: Block
    ) -> dict[str, np.ndarray]:
        return {
            f"copies_{tree}": self._copies(block, self._seed(seeds, block.fit, tree))
            for tree in tree_ids
        }

    def _copies(self, block: Block, seed: Sequence[int]) -> np.ndarray:
        return (
            block.members if self.random_cuts else block.tally(bootstrap_copies, *seed)
        )


class _BitSlicedCounter:
    """Sums cell sizes 64 cells at a time using popcount, which is fast when a node has few candidate splits.

    There is one bit slice per label and bit position, holding a bit for each cell whose size has that bit set.
    """

    def __init__(self, block: Block):
        bit_slices, slice_weights = [], []
        for label, bit_position in np.ndindex(2, int(block.members.max()).bit_length()):
            cell_indices = np.flatnonzero(
                (block["survived"] == label) & (block.members & 2**bit_position > 0)
            )
            if len(cell_indices):
                bit_slices.append(
                    np.pad(
                        cell_indices, (0, -len(cell_indices) % 64), constant_values=-1
                    )
                )
                slice_weights.append(2**bit_position * np.eye(2)[label])
        cell_indices = np.concatenate(bit_slices)
        self.answers = SplitEvaluator(
            Block(block.fit, block.binned(), block.encoder).take(cell_indices)
        )
        self.is_cell = pack_bits(cell_indices >= 0)
        self.worths = np.array(slice_weights)
        self.starts = np.cumsum([0, *map(len, bit_slices[:-1])]) // 64

    def counts(
        self, tree: np.ndarray, level: int, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Count the rows satisfying each candidate split, per node at ``level`` and label. The last column has totals."""
        node_masks = self.answers.reached(tree, level) & self.is_cell
        counts = np.zeros((len(node_masks), candidate_mask.shape[1] + 1, 2))
        for node in np.flatnonzero(node_masks.any(axis=1)):
            split_ids = [*np.flatnonzero(candidate_mask[node]).tolist(), NO_SPLIT]
            match_bits = np.array(list(map(self.answers.bits, split_ids)))
            match_bits &= node_masks[node]
            slice_counts = np.add.reduceat(
                np.bitwise_count(match_bits), self.starts, axis=1, dtype=np.uint32
            )
            counts[node, split_ids] = slice_counts @ self.worths
        return counts.transpose(0, 2, 1).reshape(2 * len(node_masks), -1)


def bootstrap_copies(bits: np.ndarray) -> np.ndarray:
    """Return each passenger's bootstrap sample count, given 64 random ``bits`` per passenger."""
    return BOOTSTRAP_COUNT_TABLE.take(
        (bits >> np.uint64(64 - BOOTSTRAP_BITS)).view(np.int64), mode="clip"
    )


def _probabilities(
    questions: np.ndarray, rates: np.ndarray, block: Block
) -> np.ndarray:
    cells, cell_indices = block.cells
    return np.minimum(
        SplitEvaluator(cells).summed_leaves(questions[block.fit], rates[block.fit])
        / rates.shape[1],
        1.0,
    )[cell_indices]
