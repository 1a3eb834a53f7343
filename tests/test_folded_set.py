"""Verify that storing one row per passenger gives the same results as copying the data for each fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinfold.learning import newton
from kinfold.learning.folded_set import CrossValidationSet
from kinfold.learning.kernel import KernelMachine
from kinfold.learning.linear import Logistic
from kinfold.learning.training_set import TrainingSet
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import make_fold_splits, explode_fold_splits

FEATURES = FeatureSet.of("age group_survival deck")
FOLD_SPLITS = make_fold_splits(2, 2)


@pytest.fixture(scope="module")
def tables(spark):
    """Build both datasets with duplicate feature rows, null ages and folds, a deck absent from some fits, and per-fit rates."""
    df = spark.range(900).selectExpr(
        "id AS passenger_id",
        "IF(id < 800, CAST(pmod(hash(id), 9) < id % 7 AS INT), NULL) AS survived",
        "nullif(id % 7, 3) AS age",
        "transform(array(1, 2, 3, 4), number -> id % 3 / (number + id % 3)) AS group_survival",
        "IF(id = 0, 'A', IF(id % 5 < 2, 'B', 'C')) AS deck",
        "array(pmod(hash(id, 1), 2), IF(id = 5, NULL, pmod(hash(id, 2), 2))) AS folds",
    )
    exploded_df = explode_fold_splits(df, FOLD_SPLITS).withColumn(
        "group_survival", F.col("group_survival")[F.col("fit")]
    )
    return CrossValidationSet.store(df, FEATURES, FOLD_SPLITS), TrainingSet.of(
        exploded_df, FEATURES, len(FOLD_SPLITS)
    )


def test_coefficients_match_exploded_set_for_every_fit_and_ablation(tables):
    cv_set, exploded_set = tables
    assert cv_set.rows.count() == 900
    actual, expected = (
        Logistic(0.8, unscaled=("age",)).solve(table, [(), ("age",), ("deck",)])
        for table in tables
    )
    assert len({encoder.width for encoder in exploded_set.encoders}) == 2
    for actual_weights, expected_weights in zip(actual, expected, strict=True):
        assert np.allclose(
            np.concatenate(actual_weights), np.concatenate(expected_weights), atol=1e-8
        )


def test_sample_matches_first_rows_of_each_fit_in_hash_order(tables):
    cv_set, exploded_set = tables
    sorted_pdf = (
        exploded_set.passengers().orderBy(F.xxhash64("lot", F.lit(7))).toPandas()
    )
    blocks = list(cv_set.first_drawn([7] * len(FOLD_SPLITS), 40))
    assert [block.fit for block in blocks] == [0, 1, 2, 3]
    for block in blocks:
        for name in ("age", "group_survival", "deck_code"):
            assert np.array_equal(
                block[name],
                sorted_pdf[sorted_pdf.fit == block.fit][name][:40],
                equal_nan=True,
            )


def test_ablations_converge_faster_when_warm_started_from_full_model(
    tables, monkeypatch
):
    ablations = [(), ("group_survival",), ("deck",), ("group_survival", "deck")]
    original_steps = newton._steps
    trial_counts = []

    def spy_steps(table, objective, trials, cost):
        trial_counts.append(len(trials))
        return original_steps(table, objective, trials, cost)

    monkeypatch.setattr(newton, "_steps", spy_steps)
    (cold_start_weights,) = Logistic(0.8).solve(tables[0], ablations[-1:])
    cold_start_steps = len(trial_counts)
    warm_start_weights = Logistic(0.8).solve(tables[0], ablations)
    assert np.allclose(
        np.concatenate(warm_start_weights[-1]),
        np.concatenate(cold_start_weights),
        atol=1e-8,
    )
    assert trial_counts.count(len(ablations) * len(FOLD_SPLITS)) == 2 < cold_start_steps


def test_scores_are_averaged_and_labelled_without_shuffle(tables):
    scored_df = tables[0].score(
        {"fit": lambda block: np.full(len(block), float(block.fit))}, len(FOLD_SPLITS)
    )
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    rows = scored_df.collect()
    assert sorted(row.passenger_id for row in rows) == list(range(900))
    for row in rows:
        assert (row.survived is None) == (row.passenger_id >= 800)
        scoring_fit_ids = [
            fit_id
            for fit_id, split in enumerate(FOLD_SPLITS)
            if row.survived is None or row.folds[split.repeat] == split.fold
        ]
        assert row.p_fit == np.mean(scoring_fit_ids)


def test_calibration_reads_stored_margins_without_evaluating_kernel(
    tables, monkeypatch
):
    original_steps = newton._steps
    input_columns = set()

    def spy_steps(table, objective, trials, cost):
        if all(len(weights) == 2 for weights in trials.values()):
            input_columns.update(table.rows.columns)
        return original_steps(table, objective, trials, cost)

    monkeypatch.setattr(newton, "_steps", spy_steps)
    KernelMachine(landmarks=16).fit(tables[0], [7] * len(FOLD_SPLITS))
    assert input_columns == {"fit", "survived", "members", "margin"}


@pytest.mark.parametrize(
    ("spare", "searches"), [(16, range(1, 2)), (1.5, range(2, 10))]
)
def test_sampling_avoids_ranking_all_rows(tables, spare, searches, monkeypatch):
    (cv_set, exploded_set), original_first_among, fractions = (
        tables,
        CrossValidationSet._first_among,
        [],
    )

    def spy_first_among(table, fraction, *args):
        fractions.append(fraction)
        return original_first_among(table, fraction, *args)

    monkeypatch.setattr(CrossValidationSet, "_first_among", spy_first_among)
    monkeypatch.setattr("kinfold.learning.folded_set.SPARE_DRAWS", spare)
    actual = np.concatenate(
        [block["age"] for block in cv_set.first_drawn([7] * len(FOLD_SPLITS), 10)]
    )
    sorted_pdf = (
        exploded_set.passengers().orderBy("fit", F.xxhash64("lot", F.lit(7))).toPandas()
    )
    assert np.array_equal(
        actual, sorted_pdf.groupby("fit").head(10).age, equal_nan=True
    )
    assert len(fractions) in searches and max(fractions) <= 0.2
