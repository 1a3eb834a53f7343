"""Histogram-based split finding for forests and boosting: tasks emit histograms, Spark sums them and picks splits.

A candidate split (``question``) tests ``bin >= threshold`` for a numeric feature or ``code == category`` for a
categorical one. Each fit's splits are indexed feature by feature. A tree of depth d is an array of 2**d - 1 split
indices in level order. Node i sends a row to node 2i of the next level (left, ``no``) if the test is false and to node
2i + 1 (right, ``yes``) if it is true.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinfold.learning.blocks import Block

# Sentinel split that is true for every row. It marks an unsplit node, and its sums are the node's totals.
NO_SPLIT = -1
NODE_KEY_COLUMNS = ("tree", "fit", "node")
# Aggregates over the rows that go right: their count, and the numerator and denominator of their leaf value.
SUM_COLUMNS = ("size", "target", "weight")
# The premise column is a non-negative digest of the trees that a task assumed when it computed the row.
HISTOGRAM_SCHEMA = StructType(
    [
        StructField(name, LongType(), False)
        for name in (*NODE_KEY_COLUMNS, "question", *SUM_COLUMNS, "premise")
    ]
)
CONFLICTING_PREMISE = -1
# Features share a joint histogram as long as its cells average this many rows and fit in the CPU cache.
ROWS_PER_CELL = 48
MAX_JOINT_CELLS = 4_096
# Features with higher cardinality than this are not bundled.
MAX_BUNDLED_VALUES = 64
# Number of split bitmaps (one bit per row) that a task caches.
KEPT_ANSWERS = 512
# Leaf values are summed in chunks of this many rows so that they stay in the CPU cache.
LEAVES_PER_CHUNK = 16_000

ColumnOrArray = Column | np.ndarray


class LeafRegularization(NamedTuple):
    """L1 and L2 penalties on leaf values, and the minimum size and weight of a leaf."""

    l1: float = 0.0
    l2: float = 0.0
    min_size: float = 1.0
    min_weight: float = 0.0


class Splits(NamedTuple):
    """Each node's chosen split, left and right leaf values, and premise (``CONFLICTING_PREMISE`` if tasks differ)."""

    tree: np.ndarray
    fit: np.ndarray
    node: np.ndarray
    question: np.ndarray
    no: np.ndarray
    yes: np.ndarray
    premise: np.ndarray

    def of_tree(self, tree: int) -> Splits:
        """Return the splits of one ``tree`` across all fits."""
        rows = np.flatnonzero(self.tree == tree)
        return Splits(*[column[rows] for column in self])


class SplitFinder:
    """Finds the best split for each node. Entries of ``regularizations`` are assigned to trees round-robin.

    Targets and weights are integer multiples of ``scale``, so sums and tie-breaking do not depend on partitioning.
    """

    def __init__(
        self, regularizations: Sequence[LeafRegularization], scale: float = 1.0
    ):
        reg = LeafRegularization(
            *[
                F.lit(list(map(float, values)))[F.col("tree") % len(regularizations)]
                for values in zip(*regularizations)
            ]
        )
        node_window = (
            Window.partitionBy(*NODE_KEY_COLUMNS)
            .orderBy("question")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        digest = F.when(
            F.min("premise") == F.max("premise"), F.min("premise")
        ).otherwise(CONFLICTING_PREMISE)
        self._sums = [
            *[F.sum(name).alias(name) for name in SUM_COLUMNS],
            digest.alias("premise"),
        ]
        self._rest = {
            f"other_{name}": F.first(name).over(node_window) - F.col(name)
            for name in SUM_COLUMNS
        }
        left, right = (
            _LeafStats.of(reg, scale, *[F.col(prefix + name) for name in SUM_COLUMNS])
            for prefix in ("other_", "")
        )
        self._is_allowed = (F.col("question") == NO_SPLIT) | (
            left.is_allowed & right.is_allowed
        )
        sort_key = F.struct(
            -(left.merit + right.merit),
            "question",
            left.value.alias("no"),
            right.value.alias("yes"),
        )
        self._best = [
            *[F.min(sort_key)[name].alias(name) for name in ("question", "no", "yes")],
            F.min("premise"),
        ]

    def __call__(self, histograms_df: DataFrame) -> Splits:
        """Sum ``HISTOGRAM_SCHEMA`` rows and pick the best splits. Only one row per node is collected to the driver."""
        summed_df = (
            histograms_df.groupBy(*NODE_KEY_COLUMNS, "question")
            .agg(*self._sums)
            .withColumns(self._rest)
        )
        best_splits_df = (
            summed_df.where(self._is_allowed)
            .groupBy(*NODE_KEY_COLUMNS)
            .agg(*self._best)
        )
        return Splits(*map(np.asarray, best_splits_df.toArrow().columns))


def find_speculative_splits(
    reg: LeafRegularization, scale: float, sums: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nodes, splits and leaf values that :class:`SplitFinder` will pick if no other task adds to ``sums``."""
    totals_first = np.roll(sums, 1, axis=2)
    left, right = (
        _LeafStats.of(reg, scale, *side)
        for side in (totals_first[..., :1] - totals_first, totals_first)
    )
    gains = left.merit + right.merit
    gains[:, 1:][
        ~(candidate_mask & (left.is_allowed & right.is_allowed)[:, 1:])
    ] = -np.inf
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    return nodes, best + NO_SPLIT, left.value[nodes, best], right.value[nodes, best]


class _LeafStats(NamedTuple):
    value: ColumnOrArray
    merit: ColumnOrArray
    is_allowed: ColumnOrArray

    @classmethod
    def of(
        cls,
        reg: LeafRegularization,
        scale: float,
        size: ColumnOrArray,
        target: ColumnOrArray,
        weight: ColumnOrArray,
    ) -> _LeafStats:
        """Compute leaf statistics. ``merit`` is the reduction in second-order loss (Gini impurity for plain counts)."""
        soft_thresholded = _clip_lower(target * scale - reg.l1, 0.0) - _clip_lower(
            -target * scale - reg.l1, 0.0
        )
        value = soft_thresholded / _clip_lower(weight * scale + reg.l2, scale)
        return cls(
            value,
            soft_thresholded * value,
            (size >= reg.min_size) & (weight * scale >= reg.min_weight),
        )


def _clip_lower(values: ColumnOrArray, lower_bound: float) -> ColumnOrArray:
    return (
        np.maximum(values, lower_bound)
        if isinstance(values, np.ndarray)
        else F.greatest(values, F.lit(lower_bound))
    )


class _FeatureBundle(NamedTuple):
    """Features aggregated in one pass, with each row's joint code and each code's split outcomes (``answers``)."""

    features: list[int]
    codes: np.ndarray
    questions: np.ndarray
    answers: np.ndarray


class SplitEvaluator:
    """Evaluates a fit's candidate splits on the rows of a block."""

    def __init__(self, block: Block):
        encoder = block.encoder
        self.fit = block.fit
        self.values = [*block.bins().values(), *block.codes]
        self.counts = [len(cuts) + 1 for cuts in encoder.cuts] + (
            encoder.sizes + 1
        ).tolist()
        self.features = np.repeat(np.arange(len(self.counts)), self.counts)
        self.levels = np.concatenate([np.arange(count) for count in self.counts])
        self.starts = np.cumsum([0, *self.counts])
        self.numeric = len(encoder.cuts)
        # Map each split to the encoded input it tests. Bin 0 and code 0 are not real splits and map past the last input.
        one_hot_offsets = np.maximum(
            np.cumsum((self.features >= self.numeric) & (self.levels > 0)) - 1, 0
        )
        self.inputs = np.where(
            self.levels > 0,
            np.minimum(self.features, self.numeric) + one_hot_offsets,
            encoder.width,
        )
        self.to = partial(
            _evaluate_split, self.values, self.features, self.levels, self.numeric
        )
        self.bits = lru_cache(KEPT_ANSWERS)(
            partial(_evaluate_split_bitmap, self.to, len(self.values[0]))
        )

    def reached(self, tree: np.ndarray, level: int) -> np.ndarray:
        """Return a :func:`pack_bits` bitmap of the rows that reach each node at ``level``."""
        bitmaps = np.empty((2**level, len(self.bits(NO_SPLIT))), dtype=np.uint64)
        bitmaps[0] = self.bits(NO_SPLIT)
        for depth in range(level):
            stride = 2 ** (level - depth)
            left = bitmaps[::stride]
            right = bitmaps[stride // 2 :: stride]
            for question, parent, child in zip(
                tree[2**depth - 1 : 2 ** (depth + 1) - 1].tolist(), left, right
            ):
                np.bitwise_and(parent, self.bits(question), out=child)
            left ^= right
        return bitmaps

    def nodes(self, tree: np.ndarray, level: int) -> np.ndarray:
        """Return the index of the node that each row reaches at ``level``."""
        nodes = np.zeros(len(self.values[0]), dtype=np.min_scalar_type(2**level))
        bitmaps = self.reached(tree, level)
        right_bitmaps = []
        for _ in range(level):
            right_bitmaps.append(np.bitwise_or.reduce(bitmaps[1::2]))
            bitmaps = np.bitwise_or(bitmaps[::2], bitmaps[1::2], out=bitmaps[::2])
        for bitmap in reversed(right_bitmaps):
            nodes += nodes
            nodes += np.unpackbits(bitmap.view(np.uint8), count=len(nodes))
        return nodes

    def summed_leaves(self, trees: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across ``trees``."""
        total = np.zeros(len(self.values[0]))
        for tree, values in zip(trees, leaves):
            nodes = self.nodes(tree, len(tree).bit_length())
            for start in range(0, len(total), LEAVES_PER_CHUNK):
                rows = slice(start, start + LEAVES_PER_CHUNK)
                total[rows] += values.take(nodes[rows], mode="clip")
        return total

    def about(self, input_mask: np.ndarray) -> np.ndarray:
        """Convert each row of ``input_mask`` to a mask of the splits that test the selected inputs."""
        return np.column_stack([input_mask, np.zeros(len(input_mask), dtype=bool)])[
            :, self.inputs
        ]

    def sums(
        self,
        groups: np.ndarray,
        num_groups: int,
        weights: Sequence[np.ndarray | None],
        candidate_mask: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Sum each of ``weights`` over the rows that go right, returning an array shaped (weights, groups, splits).

        Features with no split in ``candidate_mask`` may be skipped. The totals come last, at index ``NO_SPLIT``.
        ``groups`` and ``weights`` are aligned with ``rows``. A complex weight is treated as two real weights.
        """
        num_weights = len(weights) + sum(map(np.iscomplexobj, weights))
        sums = np.zeros((num_weights * num_groups, len(self.inputs) + 1))
        pending_features = set(self.features[candidate_mask.any(axis=0)].tolist()) or {
            0
        }

        def sum_by_code(codes: np.ndarray, num_codes: int) -> np.ndarray:
            cells = (
                groups.astype(np.min_scalar_type(num_groups * num_codes)) * num_codes
                + codes[rows]
            )
            return np.vstack(
                [
                    _sum_by_cell(cells, weight, num_groups * num_codes)
                    for weight in weights
                ]
            ).reshape(-1, num_codes)

        for features, codes, split_ids, answers in self._bundles:
            if not pending_features.isdisjoint(features):
                sums[:, split_ids] = sum_by_code(codes, len(answers)) @ answers
                pending_features.difference_update(features)
        for feature in pending_features:
            feature_sums = sum_by_code(self.values[feature], self.counts[feature])
            sums[:, NO_SPLIT] = feature_sums.sum(axis=1)
            if feature < self.numeric:
                feature_sums = feature_sums[:, ::-1].cumsum(axis=1)[:, ::-1]
            sums[:, self.starts[feature] : self.starts[feature + 1]] = feature_sums
        return sums.reshape(num_weights, num_groups, -1)

    def child_sums(
        self,
        nodes: np.ndarray,
        parent_sums: np.ndarray,
        weights: Sequence[np.ndarray],
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Compute :meth:`sums` for ``nodes`` by histogram subtraction, scanning only the smaller of two siblings."""
        num_parents = parent_sums.shape[1]
        node_masks = [nodes == node for node in range(2 * num_parents)]
        smaller = 2 * np.arange(num_parents) + np.reshape(
            list(map(np.count_nonzero, node_masks)), (num_parents, 2)
        ).argmin(axis=1)
        rows = np.flatnonzero(
            reduce(np.logical_or, [node_masks[node] for node in smaller])
        )
        sums = np.repeat(parent_sums, 2, axis=1)
        sums[:, smaller] = self.sums(
            nodes[rows] // 2,
            num_parents,
            [weight[rows] for weight in weights],
            candidate_mask,
            rows,
        )
        sums[:, smaller ^ 1] -= sums[:, smaller]
        return sums

    def histogram(
        self, tree: int, sums: np.ndarray, candidate_mask: np.ndarray, digest: int = 0
    ) -> np.ndarray:
        """Build the ``HISTOGRAM_SCHEMA`` columns for each node's candidate splits that send at least one row right."""
        keep_mask = sums[0] > 0
        keep_mask[:, :-1] &= candidate_mask
        nodes, split_ids = np.nonzero(keep_mask)
        split_ids[split_ids == len(self.inputs)] = NO_SPLIT
        *keys, digests = np.full((3, len(nodes)), [[tree], [self.fit], [digest]])
        return np.vstack(
            [
                *keys,
                nodes,
                split_ids,
                sums[:, nodes, split_ids].astype(np.int64),
                digests,
            ]
        )

    @cached_property
    def _bundles(self) -> list[_FeatureBundle]:
        """Bundles of low-cardinality features, each as large as the number of observed value combinations allows."""
        max_cells = min(len(self.values[0]) // ROWS_PER_CELL, MAX_JOINT_CELLS)
        pending_features = [
            feature
            for feature in np.argsort(self.counts).tolist()
            if self.counts[feature] <= MAX_BUNDLED_VALUES
        ]
        bundles = []
        while pending_features:
            codes, values, num_codes = (
                np.zeros(len(self.values[0]), dtype=np.uint16),
                {},
                1,
            )
            while pending_features:
                cardinality = self.counts[pending_features[0]]
                if values and num_codes * cardinality > max_cells:
                    is_observed = np.zeros(num_codes, dtype=bool)
                    is_observed[codes] = True
                    if is_observed.sum() * cardinality > max_cells:
                        break
                    codes = (is_observed.cumsum() - 1).astype(np.uint16).take(codes)
                    num_codes = int(is_observed.sum())
                    values = {
                        feature: lookup[is_observed]
                        for feature, lookup in values.items()
                    }
                values = {
                    feature: lookup.repeat(cardinality)
                    for feature, lookup in values.items()
                }
                values[pending_features[0]] = np.tile(np.arange(cardinality), num_codes)
                codes = codes * cardinality + self.values[
                    pending_features.pop(0)
                ].astype(np.uint16)
                num_codes = num_codes * cardinality
            split_ids = np.flatnonzero(np.isin(self.features, list(values)))
            answers = [
                _evaluate_split(
                    values, self.features, self.levels, self.numeric, split_id
                )
                for split_id in split_ids
            ]
            matrix = np.array([*answers, np.ones(num_codes)]).T
            bundles.append(
                _FeatureBundle(
                    list(values), codes, np.append(split_ids, NO_SPLIT), matrix
                )
            )
        return bundles


def _sum_by_cell(
    cells: np.ndarray, weight: np.ndarray | None, num_cells: int
) -> np.ndarray:
    if weight is None or weight.dtype == float:
        return np.bincount(cells, weight, num_cells)
    sums = np.zeros(num_cells, dtype=weight.dtype)
    np.add.at(sums, cells, weight)
    return (
        np.array([sums.real, sums.imag])
        if np.iscomplexobj(sums)
        else sums.astype(float)
    )


def _evaluate_split(
    values: Sequence[np.ndarray] | Mapping[int, np.ndarray],
    features: np.ndarray,
    levels: np.ndarray,
    numeric: int,
    question: int,
) -> np.ndarray:
    feature_values = values[features[question]]
    split_value = int(levels[question])
    return (
        feature_values >= split_value
        if features[question] < numeric
        else feature_values == split_value
    )


def _evaluate_split_bitmap(
    answers: Callable[[int], np.ndarray], rows: int, question: int
) -> np.ndarray:
    return pack_bits(
        np.ones(rows, dtype=bool) if question == NO_SPLIT else answers(question)
    )


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean ``mask`` into 64-bit words, zero-padding the last word."""
    packed = np.packbits(mask)
    return np.concatenate([packed, np.zeros(-len(packed) % 8, dtype=np.uint8)]).view(
        np.uint64
    )


def allocate_trees(
    num_fits: int, num_trees: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate the split indices and leaf values of unsplit trees, each shaped (fits, trees, nodes)."""
    return np.full(
        (num_fits, num_trees, 2**depth - 1), NO_SPLIT, dtype=np.int32
    ), np.zeros((num_fits, num_trees, 2**depth))


def concat_histograms(histograms: Sequence[np.ndarray]) -> Mapping[str, np.ndarray]:
    """Concatenate results of :meth:`SplitEvaluator.histogram` into named columns."""
    return dict(zip(HISTOGRAM_SCHEMA.names, np.hstack(histograms)))


def sample_features(
    rng: np.random.Generator, num_nodes: int, num_inputs: int, sample_size: int
) -> np.ndarray:
    """Return a mask that randomly selects ``sample_size`` of ``num_inputs`` inputs for each node."""
    random_keys = rng.random((num_nodes, num_inputs))
    return random_keys <= np.sort(random_keys, axis=1)[:, sample_size - 1 : sample_size]


def derive_model_seed(config: object) -> int:
    """Derive a model-specific seed from ``config`` that is stable across runs."""
    return zlib.crc32(repr(config).encode())
