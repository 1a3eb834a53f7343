"""Test the model validation jobs against pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from kinfold.operators.features import CATEGORICAL, GROUPED_FEATURE_SET
from kinfold.plans import features, features_sql
from kinfold.sources.tables import read_folds, read_passengers
from tests.helpers import to_pandas_by_id, run_sql, iter_stored_splits


def query_with_folds(spark, data_dir, query):
    return to_pandas_by_id(run_sql(data_dir, query)).join(
        to_pandas_by_id(read_folds(spark, data_dir))
    )


def compute_expected_metrics(probs, labels):
    probs, labels = probs.align(labels.dropna(), join="inner")
    return [
        len(probs),
        ((probs >= 0.5) == labels).mean(),
        -np.log(probs.where(labels == 1, 1 - probs)).mean(),
    ]


def test_fold_encoders_index_categories_from_training_folds_only(spark, odd_dir):
    raw = to_pandas_by_id(read_passengers(spark, odd_dir))
    expected = []
    pdf = query_with_folds(spark, odd_dir, features_sql.FEATURES_GROUPED)
    pdf = pdf.assign(deck=raw.cabin.str[0].fillna("U"), ticket_prefix=raw.raw_prefix)
    for repeat, fold, is_train, is_scored in iter_stored_splits(pdf):
        vocabulary = [
            (column, value)
            for column in CATEGORICAL
            for value in sorted(set(pdf[column][is_train].dropna()))
        ]
        for passenger_id, row in pdf[is_scored].iterrows():
            active_indices = [
                index
                for index, (column, value) in enumerate(vocabulary)
                if row[column] == value
            ]
            expected.append(
                (passenger_id, repeat, fold, row.split, len(vocabulary), active_indices)
            )
    assert sorted(features.fit_fold_encoders(spark, odd_dir).collect()) == sorted(
        expected
    )
