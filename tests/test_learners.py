"""Test the learners against MLlib and reference implementations, and check cross-validation guarantees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kinfold.learning.blocks import Block
from kinfold.learning.boosting import BoostedTrees, fit_boosted_trees
from kinfold.learning.cross_validation import Experiment, cross_validate
from kinfold.learning.forest import Forest
from kinfold.learning.kernel import KernelMachine
from kinfold.learning.linear import Logistic
from kinfold.learning.training_set import TrainingSet
from kinfold.learning.trees import SUM_COLUMNS, derive_model_seed
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import (
    FULL_TRAIN_SPLIT,
    SEED,
    make_fold_splits,
    explode_fold_splits,
)
from kinfold.sources.workspace import materialize
from tests.helpers import fit_logistic, to_pandas_by_id

FEATURES = FeatureSet.of("age fare pclass sex")
LEARNERS = {
    "logistic": Logistic(cost=0.5),
    "kernel": KernelMachine(),
    "forest": Forest(trees=60, depth=5, min_leaf=4),
    "extra": Forest(trees=60, depth=6, min_leaf=3, random_cuts=True),
    "boost": BoostedTrees(24, rate=0.15, row_share=0.8, input_share=0.8, l2=1),
}
STUDY = Experiment(FEATURES, LEARNERS, folds=3, repeats=1)
PROBABILITY_COLUMNS = [f"p_{model}" for model in LEARNERS]


@pytest.fixture(scope="module")
def people():
    """Generate 4,000 labelled and 2,000 unlabelled rows with a highly nonlinear true probability, ``chance``."""
    rng, num_rows = np.random.default_rng(0), 6_000
    pdf = pd.DataFrame(
        {
            "passenger_id": np.arange(num_rows),
            "age": rng.integers(80, size=num_rows).astype(float),
            "fare": rng.exponential(30, num_rows),
            "pclass": rng.integers(1, 4, num_rows),
            "sex": rng.choice(["female", "male"], num_rows),
        }
    )
    pdf["chance"] = (
        0.1
        + 0.5 * pdf.age.between(25, 55)
        + 0.3 * ((pdf.sex == "female") & (pdf.pclass < 3))
    )
    pdf["survived"] = (
        (rng.random(num_rows) < pdf.chance).astype("Int32").mask(pdf.index >= 4_000)
    )
    pdf["folds"] = [[i % 3] if i < 4_000 else None for i in range(num_rows)]
    return pdf


def stored(spark, people):
    df = spark.createDataFrame(pa.Table.from_pandas(people, preserve_index=False))
    return materialize(
        df.withColumn("folds", F.col("folds").cast("array<int>")), "people"
    )


@pytest.fixture(scope="module")
def scores(spark, people):
    return to_pandas_by_id(cross_validate(stored(spark, people), STUDY))


def mean_probability_error(probs, people):
    """Return the RMSE between the predicted and true probabilities of the unlabelled rows."""
    return np.sqrt(((probs - people.chance)[people.survived.isna()] ** 2).mean())


def test_logistic_regression_matches_reference_fit_on_each_fold(people, scores):
    features = pd.get_dummies(people[list(FEATURES.names)], dtype=float)
    folds, test_probs = people.folds.str[0], []
    for fold in range(3):
        is_train = folds.notna() & (folds != fold)
        scaled = features.copy()
        numeric = features[FEATURES.numeric]
        scaled[FEATURES.numeric] = (numeric - numeric[is_train].mean()) / numeric[
            is_train
        ].std(ddof=0)
        probs = fit_logistic(
            scaled[is_train], people.survived[is_train].astype(int), cost=0.5
        )(scaled)
        assert np.allclose(
            scores.p_logistic[folds == fold], probs[folds == fold], atol=1e-8
        )
        test_probs.append(probs[folds.isna()])
    assert np.allclose(
        scores.p_logistic[folds.isna()], np.mean(test_probs, axis=0), atol=1e-8
    )


@pytest.mark.parametrize("model", ["kernel", "forest", "extra", "boost"])
def test_nonlinear_models_outperform_logistic_regression(people, scores, model):
    assert scores[f"p_{model}"].between(0, 1).all()
    assert mean_probability_error(
        scores[f"p_{model}"], people
    ) < 0.8 * mean_probability_error(scores.p_logistic, people)


@pytest.mark.parametrize(
    ("model", "estimator", "settings"),
    [
        (
            "forest",
            RandomForestClassifier,
            {"numTrees": 60, "minInstancesPerNode": 4, "featureSubsetStrategy": "2"},
        ),
        (
            "boost",
            GBTClassifier,
            {"maxIter": 24, "maxDepth": 3, "stepSize": 0.15, "subsamplingRate": 0.8},
        ),
    ],
)
def test_tree_models_are_as_accurate_as_mllib(
    spark, people, scores, model, estimator, settings
):
    df = stored(spark, people).withColumns(
        {sex: F.col("sex") == sex for sex in ("female", "male")}
    )
    assembled_df = VectorAssembler(
        inputCols=[*FEATURES.numeric, "female", "male"], outputCol="features"
    ).transform(df)
    mllib_model = estimator(labelCol="survived", seed=0, **settings).fit(
        assembled_df.dropna(subset="survived")
    )
    mllib_scores = to_pandas_by_id(
        mllib_model.transform(assembled_df).select(
            "passenger_id", vector_to_array("probability")[1].alias("prob")
        )
    )
    assert (
        mean_probability_error(scores[f"p_{model}"], people)
        < mean_probability_error(mllib_scores.prob, people) + 0.02
    )


def test_boosted_stumps_match_reference_implementation(spark, people):
    experiment = Experiment(
        FeatureSet.of("pclass sex"),
        {"boost": BoostedTrees(22, depth=1, rate=0.3, l2=2)},
        3,
        1,
        refit=True,
    )
    predictions = to_pandas_by_id(cross_validate(stored(spark, people), experiment))

    is_labelled = people.survived.notna().to_numpy()
    labels = people.survived.fillna(0).to_numpy(float)
    splits = np.array([people.pclass > 1, people.pclass > 2, people.sex == "male"])
    leaf_masks = np.stack([splits, ~splits], axis=1)
    log_odds = np.full(
        len(people),
        np.log((labels.sum() + 0.5) / (is_labelled.sum() - labels.sum() + 0.5)),
    )
    for _ in range(22):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = (leaf_masks & is_labelled) @ (labels - probs)
        leaf_values = residuals / (
            (leaf_masks & is_labelled) @ (probs * (1 - probs)) + 2
        )
        best_split = (residuals * leaf_values).sum(axis=1).argmax()
        log_odds += 0.3 * leaf_values[best_split] @ leaf_masks[best_split]
    assert np.allclose(
        predictions.p_boost[~is_labelled],
        1 / (1 + np.exp(-log_odds[~is_labelled])),
        atol=1e-4,
    )


def test_deep_boosting_with_row_subsampling_matches_reference_implementation(
    spark, people, monkeypatch
):
    monkeypatch.setattr("kinfold.learning.boosting.LEVELS_PER_CACHE", 7)
    model = BoostedTrees(6, rate=0.4, row_share=0.7, l2=1, min_leaf=150)
    pdf = people.assign(age=people.age // 10)
    df = stored(spark, pdf)
    predictions = to_pandas_by_id(
        cross_validate(
            df, Experiment(FEATURES.without("fare"), {"boost": model}, 3, 1, refit=True)
        )
    )

    is_labelled = pdf.survived.notna().to_numpy()
    labels = pdf.survived.fillna(0).to_numpy(float)
    splits = np.array(
        [
            *[pdf.age > age for age in range(7)],
            pdf.pclass > 1,
            pdf.pclass > 2,
            pdf.sex == "male",
        ]
    )
    log_odds = np.full(
        len(pdf),
        np.log((labels.sum() + 0.5) / (is_labelled.sum() - labels.sum() + 0.5)),
    )
    sampling_block = Block(
        3,
        {
            "lot": to_pandas_by_id(
                df.withColumn("lot", F.xxhash64("passenger_id"))
            ).lot.to_numpy()
        },
        None,
    )

    def fit_predict_tree(node, is_sampled, probs, depth):
        def leaf_value(mask):
            return (labels - probs)[mask & is_sampled].sum() / (
                (probs * (1 - probs))[mask & is_sampled].sum() + model.l2
            )

        child_pairs = [[node & split, node & ~split] for split in splits if depth]
        candidates = [
            [node],
            *[
                pair
                for pair in child_pairs
                if min((child & is_sampled).sum() for child in pair) >= model.min_leaf
            ],
        ]
        best_split = max(
            candidates,
            key=lambda masks: sum(
                leaf_value(mask) * (labels - probs)[mask & is_sampled].sum()
                for mask in masks
            ),
        )
        return (
            node * leaf_value(node)
            if len(best_split) == 1
            else sum(
                fit_predict_tree(child, is_sampled, probs, depth - 1)
                for child in best_split
            )
        )

    for tree_index in range(model.trees):
        is_sampled = is_labelled & (
            sampling_block.draw(
                derive_model_seed(model), SEED, sampling_block.fit, tree_index
            )
            <= model.row_share
        )
        log_odds += model.rate * fit_predict_tree(
            np.ones(len(pdf), bool),
            is_sampled,
            1 / (1 + np.exp(-log_odds)),
            model.depth,
        )
    assert np.allclose(
        predictions.refitted_boost, 1 / (1 + np.exp(-log_odds)), atol=1e-5
    )


def test_speculative_splits_reduce_queries_without_changing_trees(
    spark, people, monkeypatch
):
    models = [
        BoostedTrees(5, rate=0.3, row_share=0.7, l1=1, min_leaf=30),
        BoostedTrees(2, depth=4, input_share=0.8),
    ]
    df = explode_fold_splits(stored(spark, people), make_fold_splits(3, 1))
    original_summarize = TrainingSet.summarize
    query_counts = []

    def spy_summarize(training_set, *args):
        query_counts[-1] += 1
        return original_summarize(training_set, *args)

    def fit_trees(training_set, trial_steps):
        query_counts.append(0)
        monkeypatch.setattr("kinfold.learning.boosting.TRIAL_STEPS", trial_steps)
        boosters = [
            model.args[1]
            for model in fit_boosted_trees(training_set, [SEED] * 3, models)
        ]
        return [
            (booster.questions.tolist(), booster.leaves.tolist())
            for booster in boosters
        ]

    single_task_fits = TrainingSet.of(df, FEATURES, fits=3, binned=True)
    monkeypatch.setattr("kinfold.learning.training_set.MAX_ROWS_PER_TASK", 1_000)
    multi_task_fits = TrainingSet.of(df, FEATURES, fits=3, binned=True)
    monkeypatch.setattr(TrainingSet, "summarize", spy_summarize)
    assert (
        fit_trees(single_task_fits, trial_steps=1)
        == fit_trees(single_task_fits, trial_steps=6)
        == fit_trees(multi_task_fits, trial_steps=6)
    )
    baseline_queries, queries_with_hits, queries_with_misses = query_counts
    assert (baseline_queries, queries_with_hits) == (
        15,
        2,
    ) and 13 <= queries_with_misses <= 15


def test_forest_samples_rows_per_tree_and_features_per_split(spark, people):
    with TrainingSet.of(
        explode_fold_splits(stored(spark, people), [FULL_TRAIN_SPLIT]),
        FEATURES,
        fits=1,
        binned=True,
    ) as training_set:
        (splits,), _ = (
            Forest(trees=200, depth=4, min_leaf=1).fit(training_set, [SEED]).args
        )
        _, (rates,) = (
            Forest(trees=400, depth=1, min_leaf=10_000).fit(training_set, [SEED]).args
        )
        end_offsets = np.cumsum(
            [len(thresholds) + 1 for thresholds in training_set.encoders[0].cuts]
        )
    # Each split samples two of the five encoded inputs, so a level sharing one sample could not use all four features.
    assert any(
        len(set(np.searchsorted(end_offsets, level[level >= 0], "right"))) == 4
        for level in splits[:, 7:]
    )
    assert rates[:, 1].std() == pytest.approx(
        people.survived.astype(float).sem(), rel=0.15
    )


def test_kernel_approximation_is_exact_when_every_row_is_a_landmark(spark, people):
    pdf = pd.concat([people[:90], people[-20:]]).assign(
        fare=lambda subset: subset.fare**2
    )
    predictions = to_pandas_by_id(
        cross_validate(
            stored(spark, pdf),
            Experiment(FEATURES, {"kernel": KernelMachine()}, 3, 1, refit=True),
        )
    )

    features = pd.get_dummies(pdf[list(FEATURES.names)], dtype=float)
    labels = pdf.survived[:90].to_numpy(int)
    numeric = features[FEATURES.numeric]
    features[FEATURES.numeric] = (numeric - numeric[:90].mean()) / numeric[:90].std(
        ddof=0
    )
    points = features.to_numpy()
    signed_labels = 2 * labels - 1
    is_support_vector = np.ones(90, bool)
    kernel_matrix = np.exp(
        -((points[:, None] - points[:90]) ** 2).sum(axis=2) / (5 * points[:90].var())
    )
    for _ in range(20):
        system = np.pad(
            kernel_matrix[:90][is_support_vector][:, is_support_vector]
            + np.eye(is_support_vector.sum()) / 2,
            (0, 1),
            constant_values=1,
        )
        system[-1, -1] = 0
        *weights, intercept = np.linalg.solve(
            system, np.append(signed_labels[is_support_vector], 0)
        )
        margins = (kernel_matrix[:, is_support_vector] @ weights + intercept)[:, None]
        is_support_vector = signed_labels * margins[:90, 0] < 1
    assert np.allclose(
        predictions.refitted_kernel,
        fit_logistic(margins[:90], labels, cost=1)(margins),
        atol=5e-3,
    )


def test_models_learn_signal_in_rarest_category_of_high_cardinality_feature(
    spark, people
):
    is_rare = people.passenger_id % 400 == 0
    prefixes = (people.passenger_id % 307).astype(str).mask(is_rare, "")
    pdf = people.assign(ticket_prefix=prefixes, survived=people.survived * 0 + is_rare)
    learners = {
        "logistic": Logistic(cost=0.8),
        "forest": Forest(40, 5, 4),
        "boost": BoostedTrees(2, rate=0.5, l2=1),
    }
    predictions = to_pandas_by_id(
        cross_validate(
            stored(spark, pdf),
            Experiment(FeatureSet.of("ticket_prefix"), learners, 3, 1),
        )
    )
    probs = predictions[[f"p_{model}" for model in learners]]
    assert prefixes[:4_000].value_counts().index[-1] == ""
    assert (probs[is_rare].min() > 10 * probs[~is_rare].max()).all()


def test_deep_trees_predict_exact_rates_unless_limited_by_min_leaf(spark, people):
    forest = Forest(trees=3, depth=2, min_leaf=1, random_cuts=True)
    learners = {
        "deep": replace(forest, depth=9),
        "stunted": replace(forest, min_leaf=3_000),
    }
    pdf = people.assign(pclass=people.pclass.clip(lower=2))
    predictions = to_pandas_by_id(
        cross_validate(
            stored(spark, pdf),
            Experiment(FeatureSet.of("pclass"), learners, 3, 1, refit=True),
        )
    )
    is_test = pdf.survived.isna()
    labels = pdf.survived.astype(float)
    assert np.allclose(
        predictions.p_deep[is_test],
        labels.groupby(pdf.pclass).transform("mean")[is_test],
    )
    assert np.allclose(predictions.p_stunted[is_test], labels.mean())


def test_held_out_labels_do_not_leak_into_their_own_predictions(spark, people, scores):
    is_held_out = people.folds.str[0] == 0
    flipped_pdf = people.assign(
        survived=people.survived.mask(is_held_out, 1 - people.survived)
    )
    deltas = (
        to_pandas_by_id(cross_validate(stored(spark, flipped_pdf), STUDY))[
            PROBABILITY_COLUMNS
        ]
        - scores[PROBABILITY_COLUMNS]
    )
    assert (deltas[is_held_out].abs().max() < 1e-4).all()
    assert (deltas[~is_held_out].abs().mean() > 0.05).all()


def test_held_out_features_do_not_leak_into_other_predictions_in_same_fold(
    spark, people, scores
):
    is_held_out = people.folds.str[0] == 0
    is_perturbed = is_held_out & (people.passenger_id % 2 == 0)
    perturbed_pdf = people.assign(
        fare=people.fare.mask(is_perturbed, people.fare * 50),
        sex=people.sex.mask(is_perturbed, "other"),
    )
    deltas = (
        to_pandas_by_id(cross_validate(stored(spark, perturbed_pdf), STUDY))[
            PROBABILITY_COLUMNS
        ]
        - scores[PROBABILITY_COLUMNS]
    )
    assert (deltas[is_held_out & ~is_perturbed].abs().max() < 1e-6).all()
    assert (deltas[is_perturbed].abs().mean() > 0.01).all()


def test_leave_one_out_rate_of_large_group_does_not_leak_labels_to_trees(spark, people):
    in_group = people.pclass == 3
    labels = people.survived.astype(float)
    leave_one_out_rate = (labels[in_group].sum() - labels.fillna(0)) / (
        labels[in_group].count() - labels.notna()
    )
    pdf = people.assign(
        group_survival=leave_one_out_rate.where(in_group, people.passenger_id % 5 / 4)
    )
    experiment = Experiment(
        FeatureSet.of("group_survival"),
        {"boost": BoostedTrees(3, rate=1.0)},
        folds=3,
        repeats=1,
    )
    predictions = to_pandas_by_id(cross_validate(stored(spark, pdf), experiment))
    assert np.ptp(predictions[in_group].groupby("survived").p_boost.mean()) < 0.01


def test_models_are_unaffected_by_partitioning_and_cache_eviction(
    spark, people, scores, monkeypatch
):
    monkeypatch.setattr("kinfold.learning.training_set.MAX_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("kinfold.learning.training_set.PASSENGERS_PER_ROW", 300)
    original_summarize = TrainingSet.summarize

    def unpersist_and_summarize(training_set, *args):
        training_set.rows.unpersist(blocking=True)
        return original_summarize(training_set, *args)

    monkeypatch.setattr(TrainingSet, "summarize", unpersist_and_summarize)
    rerun_scores = to_pandas_by_id(cross_validate(stored(spark, people[::-1]), STUDY))
    assert np.allclose(
        rerun_scores[PROBABILITY_COLUMNS], scores[PROBABILITY_COLUMNS], atol=1e-6
    )


def test_models_stay_accurate_with_aggregates_scaled_to_a_trillion_rows(
    spark, people, scores, monkeypatch
):
    original_summarize = TrainingSet.summarize

    def summarize_and_scale(training_set, *args):
        sums_df = original_summarize(training_set, *args)
        return sums_df.withColumns(
            {
                name: sums_df[name] * 250_000_000
                for name in (*SUM_COLUMNS, "value")
                if name in sums_df.columns
            }
        )

    monkeypatch.setattr(TrainingSet, "summarize", summarize_and_scale)
    predictions = to_pandas_by_id(
        cross_validate(
            stored(spark, people), replace(STUDY, features=FEATURES.without("fare"))
        )
    )
    for column in PROBABILITY_COLUMNS:
        assert (
            mean_probability_error(predictions[column], people)
            < mean_probability_error(scores[column], people) + 0.02
        ), column


def test_each_fit_gets_its_training_rows_in_balanced_partitions(
    spark, people, monkeypatch
):
    monkeypatch.setattr("kinfold.learning.training_set.MAX_ROWS_PER_TASK", 1_000)
    passengers_df = TrainingSet.of(
        explode_fold_splits(stored(spark, people), make_fold_splits(3, 1)),
        FEATURES,
        fits=3,
    ).passengers()
    assignments = passengers_df.select(
        "fit", F.spark_partition_id().alias("task")
    ).toPandas()
    assert assignments.fit.value_counts().to_dict() == {0: 2_666, 1: 2_667, 2: 2_667}
    assert assignments.task.value_counts().between(900, 1_100).all()


@pytest.mark.parametrize("labelled", [1, 7])
def test_tiny_single_class_dataset_with_null_features_gets_probabilities(
    spark, people, labelled
):
    small_pdf = pd.concat([people[:labelled], people[-2:].assign(sex="unseen")])
    df = stored(
        spark, small_pdf.assign(survived=small_pdf.survived * 0, pclass=3)
    ).drop("folds")
    experiment = Experiment(
        FEATURES, LEARNERS | {"boost": BoostedTrees(2)}, repeats=2, seeds=(1, 2)
    )
    predictions = cross_validate(
        df.withColumn("age", F.lit(None).cast("double")), experiment
    ).toPandas()
    assert len(predictions) == 2 * len(small_pdf)
    assert (
        predictions[PROBABILITY_COLUMNS].stack(future_stack=True).between(0, 0.5).all()
    )


def test_training_without_labels_raises(spark, people):
    with pytest.raises(ValueError, match="no labelled passengers"):
        cross_validate(stored(spark, people).where(F.col("survived").isNull()), STUDY)
