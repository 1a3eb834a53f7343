"""Tests for stratified fold assignment and out-of-fold scaling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinfold.operators.folds import explode_repeats, with_stratified_folds
from kinfold.operators.scaling import standardize_held_out
from kinfold.plans.features import repeated_stratified_folds
from kinfold.sources.tables import read_labels
from tests.helpers import collect_by_id


def assert_balanced(assignments, num_folds):
    for _, stratum in assignments.groupby(["repeat_no", "survived"]):
        fold_sizes = np.bincount(stratum.fold_no, minlength=num_folds)
        assert len(fold_sizes) == num_folds
        assert np.ptp(fold_sizes) <= 1


def test_folds_are_balanced_and_repeats_independent(spark, medium_dir):
    assignments = repeated_stratified_folds(spark, medium_dir).toPandas()
    assert_balanced(assignments, 5)
    folds = assignments.pivot(
        index="passenger_id", columns="repeat_no", values="fold_no"
    )
    assert folds.shape == (read_labels(spark, medium_dir).count(), 3)
    pairs = [
        (folds[0], folds[1]),
        (folds[0], folds[2]),
        (folds[1], folds[2]),
        (folds[0], folds[0].shift()),
    ]
    for first, second in pairs:
        assert (
            pd.crosstab(first, second, normalize=True).stack().between(0.03, 0.05).all()
        )


def test_folds_are_independent_of_input_order_and_partitioning(
    spark, small_dir, configure
):
    labels_df = read_labels(spark, small_dir)
    expected = collect_by_id(with_stratified_folds(labels_df), "folds")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_id(
            with_stratified_folds(
                labels_df.orderBy(F.desc("passenger_id")).repartition(17)
            ),
            "folds",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("died", "survived"), [(0, 0), (1, 0), (1, 1), (3, 7), (10, 41)]
)
def test_handles_small_strata_extreme_ids_and_unlabelled_rows(spark, died, survived):
    labels = [(-(2**63) + i, 0) for i in range(died)]
    labels += [(2**63 - 1 - i, 1) for i in range(survived)]
    df = spark.createDataFrame(
        [*labels, (0, None)], "passenger_id bigint, survived int"
    )
    folds_df = with_stratified_folds(df, folds=10, repeats=2, seeds=(1, 2))
    assignments = explode_repeats(folds_df).toPandas()
    assert collect_by_id(folds_df, "folds")[0] is None
    assert len(assignments) == 4 * len(labels)
    assert_balanced(assignments, 10)


def test_scaling_handles_constant_and_null_values_in_training_folds(spark):
    rows = [
        (1, [0], 0.1, None),
        (2, [0], 0.1, None),
        (3, [1], 0.1, None),
        (4, [2], 1e9, 5.0),
    ]
    df = spark.createDataFrame(
        rows, "passenger_id bigint, folds array<int>, age double, fare double"
    )
    scaled = collect_by_id(
        standardize_held_out(df, ["age", "fare"], folds=3, repeats=1), "age_z", "fare_z"
    )
    assert scaled[4] == (1e9 - 0.1, None)
    assert scaled[1] == (pytest.approx(-1), None)
