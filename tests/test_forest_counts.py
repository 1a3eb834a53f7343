"""Compare forest histograms computed by bitwise counting with row-by-row aggregation."""

import numpy as np
import pytest

from kinfold.learning.blocks import Block
from kinfold.learning.encoding import Encoder
from kinfold.learning.forest import Forest
from kinfold.learning.trees import NO_SPLIT, SplitEvaluator
from kinfold.operators.features import FeatureSet


@pytest.mark.parametrize(("passengers", "survival"), [(1, 0), (64, 1), (100_000, 0.3)])
def test_random_split_histograms_are_exact_without_per_feature_pass(
    passengers, survival, monkeypatch
):
    rng = np.random.default_rng(0)
    thresholds = [np.linspace(0.1, 0.9, 32)]
    columns = {
        "lot": rng.integers(-(2**63), 2**63, passengers),
        "survived": (rng.random(passengers) < survival).astype(int),
        "age": rng.random(passengers) ** 20,
        "deck_code": rng.geometric(0.7, passengers) % 9,
    }
    block = Block(
        0,
        columns,
        Encoder(
            FeatureSet.of("age deck"),
            np.zeros(1),
            np.ones(1),
            thresholds,
            np.array([8]),
        ),
    ).pooled()
    forest = Forest(6, 4, 1, random_cuts=True)
    splits = rng.integers(NO_SPLIT, 42, (1, 6, 15))

    def compute_histograms():
        levels = (
            forest._histograms([1], range(6), splits, level, block)
            for level in range(4)
        )
        return [
            {name: column.tolist() for name, column in batch.items()}
            for level in levels
            for batch in level
        ]

    with monkeypatch.context() as high_cardinality_patch:
        high_cardinality_patch.setattr("kinfold.learning.forest.KEPT_ANSWERS", 0)
        expected = compute_histograms()
    monkeypatch.delattr(SplitEvaluator, "sums")
    assert compute_histograms() == expected
