"""Test the jobs that fit a single model: exact logistic regression and the age imputation forest."""

import numpy as np
import pandas as pd
import pytest

from kinfold.operators.features import AGE_PREDICTORS
from kinfold.plans import features, features_sql, imputation
from kinfold.sources.schemas import TABLE_SCHEMAS
from kinfold.sources.tables import read_passengers
from tests.helpers import (
    append_rows,
    collect_by_id,
    to_pandas_by_id,
    make_passenger,
    read_csv,
    read_table_rows,
    run_sql,
)


def assert_close(actual, expected, tolerance=1e-8):
    pd.testing.assert_series_equal(
        actual, expected, check_names=False, rtol=0, atol=tolerance
    )


@pytest.fixture(scope="module", params=["few titles", "many titles"])
def titled_dir(request, odd_dir, tmp_path_factory):
    """Provide the edge-case tables, optionally adding 400 titles with two train rows and one test row each."""
    if request.param == "few titles":
        return odd_dir
    data_dir = append_rows(
        tmp_path_factory.mktemp("titles"),
        **{name: read_table_rows(odd_dir, name) for name in TABLE_SCHEMAS},
    )
    passengers = [
        make_passenger(
            passenger_id,
            full_name=f"Name{passenger_id}, Title{passenger_id % 400}. Given",
            survived=int(passenger_id % 7 < 3),
        )
        for passenger_id in range(2_000, 3_200)
    ]
    folds = [
        {"passenger_id": n, "folds": [n // step % 5 for step in (1, 3, 7)]}
        for n in range(2_000, 2_800)
    ]
    return append_rows(
        data_dir,
        train_passengers=passengers[:800],
        test_passengers=passengers[800:],
        oof_scores=folds,
    )


def test_predicted_ages_do_not_depend_on_cores_or_partitions(
    spark, odd_dir, configure, monkeypatch
):
    baseline = collect_by_id(
        imputation.impute_age_by_forest(spark, odd_dir), "predicted_age"
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        collect_by_id(imputation.impute_age_by_forest(spark, odd_dir), "predicted_age")
        == baseline
    )


def test_predicted_ages_fit_observed_ages(spark, small_dir):
    raw = to_pandas_by_id(read_passengers(spark, small_dir))
    result = to_pandas_by_id(imputation.impute_age_by_forest(spark, small_dir))
    assert (result.imputed == raw.age.isna()).all()
    assert (result.age == raw.age.fillna(result.predicted_age)).all()
    assert result.predicted_age.between(raw.age.min(), raw.age.max()).all()
    assert (
        np.sqrt(((result.predicted_age - raw.age) ** 2).mean()) <= 0.85 * raw.age.std()
    )
    assert (
        result.predicted_age.groupby(
            [raw[name] for name in AGE_PREDICTORS.names]
        ).nunique()
        == 1
    ).all()
    mean_age_by_title = result.age[result.imputed].groupby(raw.title_group).mean()
    assert mean_age_by_title["Master"] < 16 < 20 < mean_age_by_title["Mr"]


def test_learned_age_features_differ_from_baseline_only_as_intended(spark, odd_dir):
    raw = to_pandas_by_id(read_passengers(spark, odd_dir))
    actual = to_pandas_by_id(features.features_learned_age(spark, odd_dir))
    baseline = to_pandas_by_id(run_sql(odd_dir, features_sql.FEATURES_GROUPED))
    fare = raw.fare.fillna(raw.fare.median())
    age = raw.age.fillna(actual.age)

    def compute_leave_one_out_rate(key):
        grouped_labels = raw.groupby(key).survived
        label_count = grouped_labels.transform("count")
        return (grouped_labels.transform("sum") - raw.survived.fillna(0)) / (
            label_count - raw.survived.notna()
        ), label_count

    (ticket_rate, _), (surname_rate, surname_count) = compute_leave_one_out_rate(
        "ticket"
    ), compute_leave_one_out_rate("surname")
    expected = baseline.assign(
        age=age,
        log_fare=np.log1p(fare),
        log_fare_per_person=np.log1p(fare / baseline.ticket_size),
        deck=raw.cabin.str[0].fillna("U"),
        ticket_prefix=raw.raw_prefix,
        group_survival=ticket_rate.fillna(
            surname_rate[(surname_count > 1) & (raw.surname != "")]
        ).fillna(0.5),
        is_child=(age < 14).astype("int32"),
        is_young_adult=age.between(14, 30, inclusive="left").astype("int32"),
        age_pclass=age * raw.pclass,
    )
    assert age.notna().all()
    pd.testing.assert_frame_equal(actual, expected)


@pytest.mark.parametrize("known_age", [None, 0.42])
def test_age_imputation_with_at_most_one_known_age(spark, tmp_path, known_age):
    train_rows = [make_passenger(1, age=known_age, fare=None)]
    test_rows = [make_passenger(2, age=None, fare=None, sex="unknown")]
    result_df = imputation.impute_age_by_forest(
        spark,
        append_rows(tmp_path, train_passengers=train_rows, test_passengers=test_rows),
    )
    assert collect_by_id(result_df, "age") == {1: known_age, 2: known_age}
