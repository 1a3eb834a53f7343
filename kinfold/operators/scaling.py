"""Standard scaling with separate statistics for each cross-validation split, computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.folds import (
    NUM_FOLDS,
    NUM_REPEATS,
    FoldSplit,
    make_fold_splits,
    explode_repeats,
)


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population standard deviation, each of shape (splits, columns).

    The mean is NaN where a split has no non-null training values. A standard deviation of 0 is stored as 1.
    """

    mean: np.ndarray
    deviation: np.ndarray


def fit_scaler(
    df: DataFrame, columns: Sequence[str], splits: Sequence[FoldSplit]
) -> ScalerStats:
    """Collect one small row of moments per fold, then pool them over each split's training folds."""
    moments = F.array(
        *[_aggregate_moments(F.col(name).cast("double")) for name in columns]
    )
    exploded_df = explode_repeats(df).dropna(subset="fold_no")
    fold_moments = (
        exploded_df.groupBy("repeat_no", "fold_no").agg(moments).collect()
        if splits
        else []
    )
    fold_moments.sort(key=lambda row: row[:2])
    pooled = np.empty((len(splits), len(columns), 2))
    for split_idx, split in enumerate(splits):
        train_moments = [
            stats
            for repeat, fold, stats in fold_moments
            if repeat == split.repeat and fold != split.fold
        ]
        for col_idx in range(len(columns)):
            pooled[split_idx, col_idx] = _pool_moments(
                [stats[col_idx] for stats in train_moments if stats[col_idx].known]
            )
    return ScalerStats(mean=pooled[..., 0], deviation=pooled[..., 1])


def standardize_held_out(
    df: DataFrame,
    columns: Sequence[str],
    folds: int = NUM_FOLDS,
    repeats: int = NUM_REPEATS,
) -> DataFrame:
    """Return one row per passenger and repeat, with ``<column>_z`` standardized using the repeat's other folds."""
    scaler_stats = fit_scaler(df, columns, make_fold_splits(folds, repeats))
    split_idx = F.col("repeat_no") * folds + F.col("fold_no")
    scaled_cols = {}
    for name, means, stddevs in zip(
        columns, scaler_stats.mean.T.tolist(), scaler_stats.deviation.T.tolist()
    ):
        z_score = (F.col(name) - F.lit(means)[split_idx]) / F.lit(stddevs)[split_idx]
        scaled_cols[f"{name}_z"] = F.nanvl(z_score, F.lit(None))
    return explode_repeats(df).withColumns(scaled_cols)


def _aggregate_moments(value: Column) -> Column:
    return F.struct(
        F.count(value).alias("known"),
        F.avg(value),
        F.var_pop(value),
        F.min(value),
        F.max(value),
    )


def _pool_moments(fold_moments: list[tuple]) -> tuple[float, float]:
    if not fold_moments:
        return np.nan, 1.0
    counts, means, variances, minimums, maximums = np.array(fold_moments, dtype=float).T
    if minimums.min() == maximums.max():
        return minimums[0], 1.0
    mean = np.average(means, weights=counts)
    return mean, np.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
