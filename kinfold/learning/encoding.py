"""Encode feature columns as model inputs, with separate categories, scaling and bins for each fit.

These functions expect one row per passenger and fit, as from :func:`~kinfold.operators.folds.explode_fold_splits`, and
learn only from rows where ``is_fitted`` is true, so held-out and test data never leak into an encoder.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.features import FeatureSet
from kinfold.operators.numbering import with_row_number
from kinfold.operators.quantiles import compute_exact_quantiles, value_counts
from kinfold.session import run_concurrently
from kinfold.sources.workspace import materialize_with_cleanup, materialize

# Number of quantile bins that trees use to split a numeric feature, as in MLlib.
NUM_QUANTILES = 32
# Quantiles of these features are merged into one bin when their gap is below this fraction of the median gap.
LEAVE_ONE_OUT_RATES = ("group_survival",)
MIN_GAP_SHARE = 0.2


@dataclass(frozen=True)
class CategoryIndex:
    """Maps each ``category`` to a 1-based code per ``fit`` and ``feature_no``, in lexicographic order.

    The mapping stays in the ``codes`` DataFrame regardless of cardinality. ``sizes`` holds the category counts, with
    shape (fits, features).
    """

    features: Sequence[str]
    codes: DataFrame
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], num_fits: int
    ) -> CategoryIndex:
        """Index the distinct non-null values of ``features`` for each fit."""
        values = F.posexplode(F.array(*features).cast("array<string>")).alias(
            "feature_no", "category"
        )
        distinct_df = df.where("is_fitted").select("fit", values).dropna().distinct()
        keys = ["fit", "feature_no"]
        codes = materialize_with_cleanup(
            lambda: with_row_number(
                materialize(distinct_df, "seen"), keys, ["category"], "code"
            ),
            "categories",
        )
        sizes = np.zeros((num_fits, len(features)), dtype=np.int64)
        for fit, feature_no, size in codes.groupBy(*keys).count().collect():
            sizes[fit, feature_no] = size
        return cls(features, codes, sizes)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_code`` column per feature, using 0 for nulls and for values unseen by the row's fit."""
        for feature_no, name in enumerate(self.features):
            lookup_df = self.codes.where(F.col("feature_no") == feature_no).select(
                "fit", F.col("category").alias(name), "code"
            )
            df = df.join(lookup_df, ["fit", name], "left")
            df = df.withColumn(f"{name}_code", F.zeroifnull("code").cast("int")).drop(
                "code"
            )
        return df

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector as its ``width`` and 0-based ``active`` indices, concatenated in feature order."""
        offsets = F.lit(np.pad(self.sizes, ((0, 0), (1, 0))).cumsum(axis=1).tolist())[
            F.col("fit")
        ]
        indices = [
            offsets[feature_no] + F.nullifzero(f"{name}_code") - 1
            for feature_no, name in enumerate(self.features)
        ]
        vector_cols = {
            "width": offsets[len(self.features)],
            "active": F.array_compact(F.array(*indices)),
        }
        return self.encode(df).withColumns(vector_cols)


@dataclass(frozen=True)
class Encoder:
    """Metadata that tasks need to build one fit's inputs: the numeric features, then one indicator per category.

    ``mean``, ``deviation`` and ``cuts`` have one entry per numeric feature, and ``sizes`` one per categorical feature.
    An all-null feature has a mean of NaN, and a standard deviation of 0 is stored as 1.
    """

    features: FeatureSet
    mean: np.ndarray
    deviation: np.ndarray
    cuts: list[np.ndarray]
    sizes: np.ndarray

    @property
    def width(self) -> int:
        """The number of model inputs."""
        return len(self.mean) + int(self.sizes.sum())

    @property
    def input_features(self) -> np.ndarray:
        """The source feature name of each input."""
        return np.repeat(
            [*self.features.numeric, *self.features.categorical],
            [1] * len(self.mean) + [*self.sizes],
        )


def fit_encoders(
    df: DataFrame, features: FeatureSet, num_fits: int, binned: bool
) -> tuple[CategoryIndex, list[Encoder]]:
    """Fit the category index and one encoder per fit. Split thresholds are computed only if ``binned`` is true."""
    numeric_array = F.array(
        *[F.col(name).cast("double") for name in features.numeric]
    ).cast("array<double>")
    values_df = (
        df.where("is_fitted")
        .select("fit", F.posexplode(numeric_array).alias("feature_no", "value"))
        .dropna()
    )
    categories, (means, stddevs), quantiles = run_concurrently(
        df.sparkSession,
        lambda: CategoryIndex.fit(df, features.categorical, num_fits),
        lambda: _collect_scaling_stats(values_df, (num_fits, len(features.numeric))),
        lambda: (
            compute_quantiles_by_fit(value_counts(values_df, ["fit", "feature_no"]))
            if binned
            else {}
        ),
    )
    return categories, build_encoders(
        features, means, stddevs, quantiles, categories.sizes
    )


def build_encoders(
    features: FeatureSet,
    means: np.ndarray,
    stddevs: np.ndarray,
    quantiles: Mapping[tuple[int, int], Sequence[float]],
    cardinalities: np.ndarray,
) -> list[Encoder]:
    """Build one encoder per fit from statistics indexed by fit and feature."""
    encoders = []
    for fit in range(len(means)):
        thresholds = [
            _compute_split_thresholds(name, quantiles.get((fit, feature_no), []))
            for feature_no, name in enumerate(features.numeric)
        ]
        encoders.append(
            Encoder(features, means[fit], stddevs[fit], thresholds, cardinalities[fit])
        )
    return encoders


def compute_quantiles_by_fit(
    counts_df: DataFrame,
) -> dict[tuple[int, int], list[float]]:
    """Compute quantiles per ``fit`` and ``feature_no`` from the ``count`` of each ``value``."""
    keys = ["fit", "feature_no"]
    quantiles = defaultdict(list)
    quantiles_df = compute_exact_quantiles(
        counts_df, keys, np.linspace(0, 1, NUM_QUANTILES + 1)
    )
    for fit, feature_no, value in quantiles_df.select(*keys, "value").collect():
        quantiles[fit, feature_no].append(value)
    return quantiles


def input_columns(features: FeatureSet) -> list[Column]:
    """Return the encoded columns that tasks use to build the model inputs."""
    numeric_cols = [F.col(name).cast("double") for name in features.numeric]
    return numeric_cols + [F.col(f"{name}_code") for name in features.categorical]


def _collect_scaling_stats(
    values_df: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    agg_exprs = [agg_fn("value") for agg_fn in (F.avg, F.stddev_pop, F.min, F.max)]
    means = np.full(shape, np.nan)
    stddevs = np.ones(shape)
    for fit, feature_no, mean, stddev, min_value, max_value in (
        values_df.groupBy("fit", "feature_no").agg(*agg_exprs).collect()
    ):
        means[fit, feature_no], stddevs[fit, feature_no] = (
            (mean, stddev) if min_value < max_value else (min_value, 1.0)
        )
    return means, stddevs


def _compute_split_thresholds(feature: str, quantiles: Sequence[float]) -> np.ndarray:
    """Return the midpoints between consecutive distinct ``quantiles``.

    In a very large group, the leave-one-out rates of survivors and non-survivors are nearly identical. A threshold
    between them would leak each member's label to the tree and inflate out-of-fold accuracy, so they are merged.
    """
    points = np.unique(quantiles)
    if feature in LEAVE_ONE_OUT_RATES and len(points) > 1:
        gaps = np.diff(points)
        points = points[
            np.append(
                True, gaps >= MIN_GAP_SHARE * np.quantile(gaps, 0.5, method="lower")
            )
        ]
    return (points[:-1] + points[1:]) / 2
