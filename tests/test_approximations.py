"""Tests that sketch-based jobs stay within their error bounds of the exact results."""

import numpy as np
import pytest

from kinfold.plans import exploration, imputation
from kinfold.sources.tables import read_passengers
from tests.helpers import to_pandas_by_id

IMPUTATION_LEVELS = {
    "age": [["pclass", "sex", "title_group"], ["pclass", "sex"], []],
    "fare": [["pclass"], []],
}


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile):
    assert (values <= estimate).mean() >= quantile - 0.01
    assert (values >= estimate).mean() >= 0.99 - quantile


def test_approximate_imputation_uses_median_of_most_specific_group(spark, data_dir):
    raw = to_pandas_by_id(read_passengers(spark, data_dir))
    imputed = to_pandas_by_id(imputation.impute_approximate(spark, data_dir))
    for feature, levels in IMPUTATION_LEVELS.items():
        is_missing = raw[feature].isna()
        assert (imputed[f"{feature}_imputed"] == is_missing).all()
        assert (imputed[feature] == raw[feature])[~is_missing].all()
        observed = raw[~is_missing & (raw.split == "train")]
        for _, group in raw[is_missing].groupby(levels[0]):
            values_by_level = (
                observed[feature][(observed[keys] == group[keys].iloc[0]).all(axis=1)]
                for keys in levels
            )
            (fill_value,) = imputed.loc[group.index, feature].unique()
            assert_near_rank(next(filter(len, values_by_level)), fill_value, 0.5)


def test_profiles_have_exact_moments_and_approximate_quartiles(spark, data_dir):
    raw = to_pandas_by_id(read_passengers(spark, data_dir))
    raw["fare_per_person"] = raw.fare / raw.groupby("ticket").ticket.transform("size")
    profiles = exploration.profile_features_approximate(spark, data_dir).collect()
    assert len(profiles) == 8
    for row in profiles:
        values = raw.loc[raw.split == row.split, row.feature]
        assert (row.known, row.missing) == (values.count(), values.isna().sum())
        summary_stats = [row.mean_value, row.std_value, row.min_value, row.max_value]
        assert summary_stats == pytest.approx(
            values.agg(["mean", "std", "min", "max"]).tolist()
        )
        for name, quantile in exploration.QUARTILES.items():
            assert_near_rank(values.dropna(), row[name], quantile)


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_approximate_overlap_is_within_tolerance_of_exact(spark, data_dir):
    exact_rows = sorted(exploration.split_overlap(spark, data_dir).collect())
    estimated_rows = sorted(
        exploration.split_overlap_approximate(spark, data_dir).collect()
    )
    for exact, estimate in zip(exact_rows, estimated_rows, strict=True):
        union_size = exact.train_keys + exact.test_keys - exact.shared_keys
        assert np.allclose(
            estimate[1:4], [exact.train_keys, exact.test_keys, union_size], rtol=0.05
        )
        assert abs(estimate.shared_keys - exact.shared_keys) <= 0.05 * union_size
