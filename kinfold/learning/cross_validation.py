"""Compute out-of-fold and test probabilities for multiple models and seeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.learning.boosting import BoostedTrees, fit_boosted_trees
from kinfold.learning.folded_set import CrossValidationSet
from kinfold.learning.forest import Forest
from kinfold.learning.kernel import KernelMachine
from kinfold.learning.linear import Logistic
from kinfold.learning.training_set import Model, TrainingSet
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import (
    FULL_TRAIN_SPLIT,
    NUM_FOLDS,
    NUM_REPEATS,
    SEED,
    FoldSplit,
    make_fold_splits,
    with_stratified_folds,
)
from kinfold.session import run_concurrently
from kinfold.sources.workspace import materialize_with_cleanup, materialize

TreeLearner = Forest | BoostedTrees
Learner = Logistic | KernelMachine | TreeLearner


@dataclass(frozen=True)
class Experiment:
    """Cross-validation configuration: features, learners and folds.

    Each seed has its own folds and its own models. Test probabilities are averaged over all fits or, with
    ``refit``, come from one additional fit on the full training set.
    """

    features: FeatureSet
    learners: Mapping[str, Learner]
    folds: int = NUM_FOLDS
    repeats: int = NUM_REPEATS
    seeds: tuple[int, ...] = (SEED,)
    refit: bool = False

    @property
    def models(self) -> list[str]:
        """The model names, in order."""
        return list(self.learners)

    @property
    def fits_per_seed(self) -> int:
        """The number of fits per model and seed."""
        return self.folds * self.repeats + self.refit

    @property
    def fits(self) -> list[FoldSplit]:
        """The fold splits that each model is fitted on, in seed order."""
        repeat_offsets = range(0, len(self.seeds) * self.repeats, self.repeats)
        splits_by_seed = (
            make_fold_splits(self.folds, self.repeats, offset)
            + [FULL_TRAIN_SPLIT] * self.refit
            for offset in repeat_offsets
        )
        return [split for splits in splits_by_seed for split in splits]


def cross_validate(df: DataFrame, experiment: Experiment) -> DataFrame:
    """Run ``experiment`` on the materialized ``df``, in which ``survived`` is null for test passengers.

    Stratified folds are assigned unless ``df`` already has a ``folds`` column. The materialized result has one
    row per passenger and ``seed``, with ``split``, ``survived``, ``folds`` and a ``p_<model>`` column for
    each model. Training passengers get their mean out-of-fold probability. With ``refit``,
    ``refitted_<model>`` holds every passenger's probability from the fit on the full training set.
    """
    _require_labels(df)
    return materialize_with_cleanup(
        lambda: _run_cross_validation(df, experiment), "probabilities"
    )


def cross_validate_logistic(
    df: DataFrame,
    features: FeatureSet,
    learner: Logistic,
    ablated_features: Sequence[str] = (),
) -> DataFrame:
    """Cross-validate ``learner`` on the ``folds`` of ``df``. Features that vary by fit must be array columns.

    Return one row per passenger with ``split``, ``survived`` and the mean probability from the fits not trained on that
    passenger: ``p_none`` uses all features, and ``p_<feature>`` omits one feature from ``ablated_features``.
    """
    ablations = {"none": (), **{feature: (feature,) for feature in ablated_features}}

    def fit_and_score() -> DataFrame:
        cv_set = CrossValidationSet.store(df, features, make_fold_splits())
        models = dict(
            zip(ablations, learner.fit_without(cv_set, list(ablations.values())))
        )
        prob_cols = [f"p_{name}" for name in models]
        return cv_set.score(models, len(make_fold_splits())).select(
            "passenger_id", "split", "survived", *prob_cols
        )

    _require_labels(df)
    return materialize_with_cleanup(fit_and_score, "probabilities")


def _require_labels(df: DataFrame) -> None:
    if df.where(F.col("survived").isNotNull()).isEmpty():
        raise ValueError("There are no labelled passengers to learn from.")


def _run_cross_validation(df: DataFrame, experiment: Experiment) -> DataFrame:
    if "folds" not in df.columns:
        df = with_stratified_folds(
            df, experiment.folds, experiment.repeats, experiment.seeds
        )
    df = materialize(
        df.select("passenger_id", "survived", "folds", *experiment.features.names),
        "folded",
    )
    has_trees = any(
        isinstance(learner, TreeLearner) for learner in experiment.learners.values()
    )
    cv_set = CrossValidationSet.store(
        df, experiment.features, experiment.fits, has_trees
    )
    scored_df = cv_set.score(_fit_models(cv_set, experiment), experiment.fits_per_seed)

    is_labelled = F.col("survived").isNotNull()
    prob_cols = []
    for model in experiment.models:
        held_out_col = f"p_{model}"
        refit_col = f"refitted_{model}"
        prob_cols += (
            [F.coalesce(held_out_col, refit_col).alias(held_out_col), refit_col]
            if experiment.refit
            else [held_out_col]
        )
    metadata_cols = {
        "split": F.when(is_labelled, "train").otherwise("test"),
        "folds": F.when(
            is_labelled,
            F.slice(
                "folds", F.col("seed_no") * experiment.repeats + 1, experiment.repeats
            ),
        ),
        "seed": F.lit(list(experiment.seeds))[F.col("seed_no")].cast("bigint"),
    }
    return scored_df.withColumns(metadata_cols).select(
        "passenger_id", "survived", "folds", *prob_cols, "split", "seed"
    )


def _fit_models(cv_set: CrossValidationSet, experiment: Experiment) -> dict[str, Model]:
    seeds = [seed for seed in experiment.seeds for _ in range(experiment.fits_per_seed)]
    tree_learners = {
        name: learner
        for name, learner in experiment.learners.items()
        if isinstance(learner, TreeLearner)
    }
    other_learners = {
        name: learner
        for name, learner in experiment.learners.items()
        if name not in tree_learners
    }
    tree_models, *other_models = run_concurrently(
        cv_set.rows.sparkSession,
        lambda: (
            _fit_trees(cv_set.pooled(), seeds, tree_learners) if tree_learners else {}
        ),
        *[partial(learner.fit, cv_set, seeds) for learner in other_learners.values()],
    )
    return tree_models | dict(zip(other_learners, other_models))


def _fit_trees(
    pooled_set: TrainingSet, seeds: Sequence[int], learners: Mapping[str, TreeLearner]
) -> dict[str, Model]:
    boosted_learners = {
        name: learner
        for name, learner in learners.items()
        if isinstance(learner, BoostedTrees)
    }
    forest_learners = {
        name: learner
        for name, learner in learners.items()
        if name not in boosted_learners
    }
    with pooled_set:
        boosted_models, *forest_models = run_concurrently(
            pooled_set.rows.sparkSession,
            lambda: (
                fit_boosted_trees(pooled_set, seeds, list(boosted_learners.values()))
                if boosted_learners
                else []
            ),
            *[
                partial(learner.fit, pooled_set, seeds)
                for learner in forest_learners.values()
            ],
        )
    return dict(
        zip([*boosted_learners, *forest_learners], [*boosted_models, *forest_models])
    )
