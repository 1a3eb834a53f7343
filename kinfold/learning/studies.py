"""Configuration for each cross-validation experiment: features, models, folds and seeds."""

from dataclasses import replace

from kinfold.learning.boosting import BoostedTrees
from kinfold.learning.cross_validation import Experiment
from kinfold.learning.forest import Forest
from kinfold.learning.kernel import KernelMachine
from kinfold.learning.linear import Logistic
from kinfold.operators.features import (
    ANY_OTHER_FEATURE_SET,
    BASIC_FEATURE_SET,
    CORE_FEATURE_SET,
    GROUPED_FEATURE_SET,
    PERSONAL_FEATURE_SET,
)

FIVE_MODELS = {
    "forest": Forest(trees=300, depth=6, min_leaf=2),
    "kernel": KernelMachine(cost=1.5),
    "boost_a": BoostedTrees(
        200,
        depth=4,
        rate=0.03,
        row_share=0.8,
        input_share=0.8,
        l1=0.5,
        l2=1,
        min_curvature=1,
    ),
    "boost_b": BoostedTrees(
        200, depth=4, rate=0.03, input_share=0.8, l1=0.5, l2=1, min_leaf=20
    ),
    "boost_c": BoostedTrees(300, depth=4, rate=0.03, l2=3),
}

SIX_MODELS = {
    "logistic": Logistic(cost=0.5),
    "forest": Forest(trees=300, depth=5, min_leaf=4),
    "kernel": KernelMachine(cost=1.0),
    "boost_a": BoostedTrees(100, row_share=0.8),
    "boost_b": BoostedTrees(100, row_share=0.8, input_share=0.8, l2=1, min_curvature=1),
    "boost_c": BoostedTrees(150, l2=5, min_leaf=10),
}

SEVEN_MODELS = {
    "logistic": Logistic(cost=0.8),
    "forest": Forest(trees=500, depth=5, min_leaf=4),
    "kernel": KernelMachine(cost=1.0),
    "boost_a": BoostedTrees(150, row_share=0.8, min_leaf=5),
    "boost_b": BoostedTrees(
        150, row_share=0.8, input_share=0.7, l1=1, l2=2, min_curvature=5
    ),
    "boost_c": BoostedTrees(150, input_share=0.7, l1=1, l2=2, min_leaf=10),
    "boost_d": BoostedTrees(200, l2=5, min_leaf=10),
}

EXTRA_TREES = Forest(trees=500, depth=6, min_leaf=3, random_cuts=True)

EIGHT_MODELS = {
    "logistic": SEVEN_MODELS["logistic"],
    "forest": SEVEN_MODELS["forest"],
    "extra_trees": EXTRA_TREES,
} | SEVEN_MODELS

LONGER_BOOSTING = {
    "boost_a": replace(SEVEN_MODELS["boost_a"], trees=200),
    "boost_b": replace(SEVEN_MODELS["boost_b"], trees=200),
    "boost_c": replace(SEVEN_MODELS["boost_c"], trees=200),
    "boost_d": replace(SEVEN_MODELS["boost_d"], trees=300),
}

BASE_MODELS_EXPERIMENT = Experiment(BASIC_FEATURE_SET, FIVE_MODELS, folds=10, repeats=1)
CORE_ENSEMBLE = Experiment(CORE_FEATURE_SET, SIX_MODELS)
SEVEN_MODEL_ENSEMBLE = Experiment(GROUPED_FEATURE_SET, SEVEN_MODELS)
LEARNED_AGE_ENSEMBLE = Experiment(GROUPED_FEATURE_SET.without("pclass"), SEVEN_MODELS)
MODEL_ONLY_ENSEMBLE = Experiment(
    GROUPED_FEATURE_SET.without("pclass", "group_survival"), SEVEN_MODELS
)
STACKED_ENSEMBLE = Experiment(
    GROUPED_FEATURE_SET.without("pclass"), SEVEN_MODELS, repeats=1, refit=True
)
HYBRID_ENSEMBLE = Experiment(PERSONAL_FEATURE_SET, SEVEN_MODELS)
BLEND_OR_STACK_ENSEMBLE = Experiment(
    CORE_FEATURE_SET, EIGHT_MODELS | {"logistic": Logistic(cost=0.5)}, repeats=5
)
THREE_SEED_ENSEMBLE = Experiment(
    GROUPED_FEATURE_SET.without("pclass"),
    EIGHT_MODELS | LONGER_BOOSTING,
    repeats=5,
    seeds=(42, 123, 456),
)
TUNED_THRESHOLD_ENSEMBLE = Experiment(
    ANY_OTHER_FEATURE_SET,
    SEVEN_MODELS
    | LONGER_BOOSTING
    | {
        "logistic": Logistic(cost=0.5),
        "boost_d": replace(LONGER_BOOSTING["boost_d"], depth=4),
    },
    repeats=5,
)
TEN_SEED_ENSEMBLE = Experiment(
    CORE_FEATURE_SET,
    SIX_MODELS
    | {
        "boost_a": replace(SEVEN_MODELS["boost_a"], trees=100),
        "boost_b": replace(SEVEN_MODELS["boost_b"], trees=100, input_share=0.8),
    },
    seeds=(42, 7, 13, 99, 123, 256, 314, 512, 777, 1000),
)


def build_core_experiment(*model_names: str) -> Experiment:
    """Build an experiment that runs only the named models on the core feature set."""
    available_models = SIX_MODELS | {"extra_trees": EXTRA_TREES}
    return Experiment(
        CORE_FEATURE_SET, {name: available_models[name] for name in model_names}
    )
