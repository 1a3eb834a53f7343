"""Compare per-task histograms with naive sums over the rows that satisfy each split condition."""

import tracemalloc

import numpy as np
import pytest

from kinfold.learning.blocks import Block
from kinfold.learning.encoding import Encoder
from kinfold.learning.trees import NO_SPLIT, SplitEvaluator
from kinfold.operators.features import FeatureSet


@pytest.mark.parametrize("rows", [1, 300, 40_000])
@pytest.mark.parametrize("nodes", [1, 4, 64])
@pytest.mark.parametrize("offered_share", [0, 0.02, 1])
def test_sums_are_exact_regardless_of_feature_grouping(rows, nodes, offered_share):
    rng = np.random.default_rng(rows)
    features = FeatureSet.of("age fare pclass sex ticket_prefix")
    thresholds = [np.linspace(0.1, 0.9, count) for count in (32, 0, 2)]
    cardinalities = np.array([2, 300])
    columns = {name: rng.random(rows) for name in features.numeric}
    columns |= {
        f"{name}_code": rng.integers(size + 1, size=rows)
        for name, size in zip(features.categorical, cardinalities)
    }
    evaluator = SplitEvaluator(
        Block(
            0,
            columns,
            Encoder(features, np.zeros(3), np.ones(3), thresholds, cardinalities),
        )
    )
    node_ids = rng.integers(nodes, size=rows, dtype=np.uint8)
    weights = np.rint(rng.normal(0, 2**20, rows))
    candidate_mask = rng.random((1, len(evaluator.inputs))) < offered_share

    sums = evaluator.sums(node_ids, nodes, [None, weights], candidate_mask)
    for split in [NO_SPLIT, *np.flatnonzero(candidate_mask)]:
        split_mask = (
            np.ones(rows, dtype=bool) if split == NO_SPLIT else evaluator.to(split)
        )
        assert np.array_equal(
            sums[..., split],
            [
                np.bincount(node_ids, split_mask * weight, nodes)
                for weight in (1, weights)
            ],
        )


def make_correlated_features(num_rows):
    """Build a SplitEvaluator over three correlated features with 33 bins each."""
    features = FeatureSet.of("age age_pclass fare")
    age = np.random.default_rng(0).random(num_rows)
    encoder = Encoder(
        features,
        np.zeros(3),
        np.ones(3),
        [np.linspace(0.1, 0.9, 32)] * 3,
        np.array([], dtype=int),
    )
    return SplitEvaluator(
        Block(0, {"age": age, "age_pclass": age**2, "fare": 1 - age}, encoder)
    )


def test_correlated_features_are_counted_in_one_pass(monkeypatch):
    evaluator = make_correlated_features(200_000)
    original_bincount = np.bincount
    input_sizes = []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda bin_ids, *args: input_sizes.append(len(bin_ids))
        or original_bincount(bin_ids, *args),
    )
    sums = evaluator.sums(
        np.arange(200_000) % 8, 8, [None], np.ones((1, 99), dtype=bool)
    )
    assert input_sizes == [200_000]
    assert sums[0].sum(axis=0).tolist() == [
        *[evaluator.to(split).sum() for split in range(99)],
        200_000,
    ]


@pytest.mark.parametrize(
    "tree", [[5, 40, 90], [30, NO_SPLIT, 31], [NO_SPLIT, NO_SPLIT, NO_SPLIT]]
)
def test_histogram_subtraction_matches_direct_sums(tree):
    evaluator = make_correlated_features(10_000)
    candidate_mask = np.ones((1, 99), dtype=bool)
    weights = np.rint(np.random.default_rng(1).normal(0, 2**20, (3, 10_000)))
    parent_ids, child_ids = (evaluator.nodes(np.array(tree), level) for level in (1, 2))
    actual = evaluator.child_sums(
        child_ids,
        evaluator.sums(parent_ids, 2, weights, candidate_mask),
        weights,
        candidate_mask,
    )
    assert np.array_equal(actual, evaluator.sums(child_ids, 4, weights, candidate_mask))


@pytest.mark.parametrize("rows", [1, 64, 1_001])
@pytest.mark.parametrize("depth", [0, 3, 9])
def test_node_assignment_matches_naive_tree_traversal(rows, depth):
    evaluator = make_correlated_features(rows)
    tree = np.random.default_rng(depth).integers(NO_SPLIT, 99, 2**depth - 1)
    split_masks = np.array([*map(evaluator.to, range(99)), np.ones(rows, dtype=bool)])
    expected = np.zeros(rows, dtype=int)
    for level in range(depth):
        expected = (
            2 * expected + split_masks[tree[2**level - 1 + expected], np.arange(rows)]
        )
    assert np.array_equal(evaluator.nodes(tree, depth), expected)


def test_scoring_caches_one_bit_per_row_and_split():
    evaluator = make_correlated_features(80_000)
    tracemalloc.start()
    evaluator.summed_leaves(np.arange(99).reshape(33, 3), np.ones((33, 4)))
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 1.2 * 99 * 80_000 / 8


def test_integer_weights_are_summed_without_upcasting(monkeypatch):
    evaluator = make_correlated_features(10_000)
    candidate_mask = np.ones((1, 99), dtype=bool)
    node_ids = np.arange(10_000) % 4
    weights = np.random.default_rng(1).integers(100_000, size=10_000, dtype=np.uint32)
    expected = evaluator.sums(node_ids, 4, [weights.astype(float)], candidate_mask)
    monkeypatch.delattr(np, "bincount")
    assert np.array_equal(
        evaluator.sums(node_ids, 4, [weights], candidate_mask), expected
    )
