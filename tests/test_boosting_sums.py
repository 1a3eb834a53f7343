"""Tests for the per-task histogram computation at each boosting level."""

import numpy as np
import pytest

from kinfold.learning import boosting
from kinfold.learning.blocks import Block
from kinfold.learning.encoding import Encoder
from kinfold.learning.linear import sigmoid
from kinfold.learning.trees import NO_SPLIT, SUM_COLUMNS, SplitEvaluator, allocate_trees
from kinfold.operators.features import FeatureSet


def cells(members, survived, log_odds):
    """Build a block of 20,000 aggregated rows, each representing ``members`` passengers."""
    encoder = Encoder(
        FeatureSet.of("age"),
        np.zeros(1),
        np.ones(1),
        [np.linspace(0.1, 0.9, 32)],
        np.zeros(0, int),
    )
    columns = {
        "age": np.linspace(0, 1, 20_000),
        "members": members,
        "survived": survived,
        "log_odds_0": log_odds,
    }
    return Block(
        0,
        {name: np.resize(values, 20_000) for name, values in columns.items()},
        encoder,
    )


def first_levels(block, num_levels):
    booster = boosting._Booster(boosting.BoostedTrees(2), *allocate_trees(1, 2, 3))
    (histograms,) = boosting._histograms([1], [booster], range(num_levels), block)
    return histograms


@pytest.mark.parametrize(
    ("members", "further_passes"), [(1, 0), (83, 0), (84, 1), (50_000, 1)]
)
@pytest.mark.parametrize(
    ("survived", "log_odds"),
    [(1, -14.0), (0, 14.0), (0, 0.01), ([0, 1], [-2.3, 0.4, 1.7])],
)
def test_counts_residuals_and_hessians_are_summed_exactly_in_shared_pass(
    members, further_passes, survived, log_odds, monkeypatch
):
    block = cells(members, survived, log_odds)
    original_bincount = np.bincount
    calls = []
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    histograms = first_levels(block, 1)
    probs = sigmoid(block["log_odds_0"])
    assert len(calls) == further_passes

    fixed_point_stats = [
        np.rint(stat / boosting.FIXED_POINT_UNIT).astype(int)
        for stat in (block["survived"] - probs, probs * (1 - probs))
    ]
    split_masks = np.array(
        [
            SplitEvaluator(block).to(split) | (split == NO_SPLIT)
            for split in histograms["question"]
        ]
    )
    assert len(split_masks) == 33
    for name, stat in zip(SUM_COLUMNS, [1, *fixed_point_stats]):
        assert np.array_equal(histograms[name], split_masks @ (block.members * stat))


@pytest.mark.parametrize(("levels", "needed"), [(1, 0), (3, 0), (4, 1)])
def test_tree_is_applied_only_when_later_level_in_query_needs_it(
    levels, needed, monkeypatch
):
    original_summed_leaves = SplitEvaluator.summed_leaves
    applied_trees = []

    def spy_summed_leaves(evaluator, trees, leaves):
        applied_trees.extend(trees)
        return original_summed_leaves(evaluator, trees, leaves)

    monkeypatch.setattr(SplitEvaluator, "summed_leaves", spy_summed_leaves)
    assert set(first_levels(cells(1, [0, 1, 1], 0.0), levels)["tree"]) == set(
        range(levels)
    )
    assert len(applied_trees) == needed
