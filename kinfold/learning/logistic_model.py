"""A logistic regression model with one-hot encoded categories, stored as a DataFrame and applied with joins."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.votes import sigmoid
from kinfold.learning.linear import Logistic
from kinfold.learning.training_set import TrainingSet
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import FULL_TRAIN_SPLIT, explode_fold_splits
from kinfold.sources.workspace import materialize_with_cleanup

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose ``terms`` hold the ``weight`` of the intercept, each numeric ``feature`` and each ``category``.

    Rows for numeric features also hold the ``mean`` and ``deviation`` used for standardisation.
    """

    features: FeatureSet
    terms: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, cost: float
    ) -> "LogisticModel":
        """Fit the model on all rows of the materialized ``train_df``."""
        if train_df.isEmpty():
            raise ValueError("There are no labelled passengers to learn from.")
        return cls(
            features,
            materialize_with_cleanup(
                lambda: _fit_coefficients(train_df, features, cost), "terms"
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prob`` column. Nulls and unseen categories contribute 0 to the log-odds."""
        scalar_terms = {
            term.feature: term
            for term in self.terms.where(F.col("category").isNull()).collect()
        }
        joined_df = df
        contributions = [F.lit(scalar_terms[INTERCEPT].weight)]
        for name in self.features.numeric:
            term = scalar_terms[name]
            contributions.append(
                F.nanvl((F.col(name) - term.mean) / term.deviation, F.lit(0.0))
                * term.weight
            )
        for name in self.features.categorical:
            weights_df = self.terms.where(F.col("feature") == name).select(
                "category", "weight"
            )
            joined_df = joined_df.join(
                weights_df.toDF(name, f"{name}_weight"), name, "left"
            )
            contributions.append(F.col(f"{name}_weight"))
        return joined_df.select(
            *df.columns,
            sigmoid(reduce(operator.add, map(F.zeroifnull, contributions))).alias(
                "prob"
            ),
        )


def _fit_coefficients(
    train_df: DataFrame, features: FeatureSet, cost: float
) -> DataFrame:
    with TrainingSet.of(
        explode_fold_splits(train_df, [FULL_TRAIN_SPLIT]), features, fits=1
    ) as training_set:
        ((weights,),), (encoder,) = (
            Logistic(cost).solve(training_set),
            training_set.encoders,
        )
    num_scalars = 1 + len(features.numeric)
    num_indicators = encoder.sizes.sum()
    columns = {
        "feature": [INTERCEPT, *encoder.input_features],
        "code": np.concatenate(
            [
                np.zeros(num_scalars, dtype=np.int64),
                *[np.arange(size) + 1 for size in encoder.sizes],
            ]
        ),
        "mean": [None, *encoder.mean, *[None] * num_indicators],
        "deviation": [None, *encoder.deviation, *[None] * num_indicators],
        "weight": weights,
    }
    schema = "feature string, code bigint, mean double, deviation double, weight double"
    feature_col = (
        F.lit(features.categorical)
        .cast("array<string>")[F.col("feature_no")]
        .alias("feature")
    )
    categories_df = training_set.categories.codes.select(
        feature_col, "code", "category"
    )
    terms_df = train_df.sparkSession.createDataFrame(pa.table(columns), schema).join(
        categories_df, ["feature", "code"], "left"
    )
    return terms_df.select("feature", "category", "mean", "deviation", "weight")
