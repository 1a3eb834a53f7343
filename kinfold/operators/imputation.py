"""Median imputation: fit a table of medians once, then join it to any passenger DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.reshape import explode_variants, unpivot_values
from kinfold.functions.traits import is_train
from kinfold.operators.quantiles import compute_exact_quantiles, value_counts
from kinfold.sources.workspace import materialize

IMPUTATION_LEVELS = {
    "class_sex_title": ("pclass", "sex", "title_group"),
    "class_sex": ("pclass", "sex"),
    "class": ("pclass",),
    "title": ("title_group",),
    "overall": (),
}

# Placeholder values in the medians table for columns that a level does not group by.
WILDCARDS = {"pclass": 0, "sex": "*", "title_group": "*"}

MEDIAN_KEYS = ("feature", "grouped_by", *WILDCARDS)

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


@dataclass(frozen=True)
class MedianFill:
    """A rule that imputes ``feature`` from the first of ``levels`` where the passenger's group has non-null values."""

    feature: str
    levels: tuple[str, ...]


AGE_BY_LEVELS = MedianFill("age", ("class_sex_title", "class_sex", "overall"))
AGE_BY_TITLE = MedianFill("age", ("title", "overall"))
FARE_BY_CLASS = MedianFill("fare", ("class", "overall"))
FARE_OVERALL = MedianFill("fare", ("overall",))


def fit_medians(passengers: DataFrame, fills: Sequence[MedianFill]) -> DataFrame:
    """Compute exact medians for all ``fills`` in one scan, returning ``MEDIAN_KEYS``, ``known`` and ``median_value``."""
    counts = value_counts(
        _unpivot_non_null_values(passengers, fills),
        ["feature", *_get_grouping_columns(fills)],
    )
    medians = compute_exact_quantiles(
        _explode_levels(counts, fills), MEDIAN_KEYS, [0.5]
    )
    return medians.select(*MEDIAN_KEYS, "known", F.col("value").alias("median_value"))


def fit_approximate_medians(
    passengers: DataFrame, fills: Sequence[MedianFill]
) -> DataFrame:
    """Approximate :func:`fit_medians` using fixed-size sketches and a single shuffle."""
    return (
        _explode_levels(_unpivot_non_null_values(passengers, fills), fills)
        .groupBy(*MEDIAN_KEYS)
        .agg(
            F.count("value").alias("known"),
            F.percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("median_value"),
        )
    )


def impute_with_medians(
    passengers: DataFrame, medians: DataFrame, fills: Sequence[MedianFill]
) -> DataFrame:
    """Impute the nulls in each feature and record the level used in ``<feature>_source``.

    ``medians`` should be materialized, so that Spark can broadcast it if it is small and otherwise split
    the skewed partitions of the join.
    """
    for fill in fills:
        value = F.col(fill.feature)
        source_col = f"{fill.feature}_source"
        passengers = passengers.withColumn(
            source_col, F.when(value.isNotNull(), "given").otherwise("none")
        )
        for level in fill.levels:
            level_medians = medians.where(
                (F.col("feature") == fill.feature) & (F.col("grouped_by") == level)
            )
            median = F.col("median_value")
            updates = {
                source_col: F.when(
                    value.isNull() & median.isNotNull(), level
                ).otherwise(F.col(source_col)),
                fill.feature: F.coalesce(value, median),
            }
            passengers = (
                _join_level_median(passengers, level_medians, level)
                .withColumns(updates)
                .drop("median_value")
            )
    return passengers


def fit_train_medians(passengers: DataFrame, fills: Sequence[MedianFill]) -> DataFrame:
    """Fit and materialize medians on the train split only, so test values never leak into them."""
    return materialize(fit_medians(passengers.where(is_train()), fills), "medians")


def impute_with_train_medians(
    passengers: DataFrame, fills: Sequence[MedianFill]
) -> DataFrame:
    """Impute both splits with the medians from :func:`fit_train_medians`."""
    return impute_with_medians(passengers, fit_train_medians(passengers, fills), fills)


def mode_subquery(df: DataFrame, column: str) -> Column:
    """Return the most frequent non-null value of ``column`` as a scalar subquery; ties go to the smallest value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.desc("count"), column).limit(1).select(column).scalar()


def _join_level_median(
    passengers: DataFrame, medians: DataFrame, level: str
) -> DataFrame:
    join_keys = list(IMPUTATION_LEVELS[level])
    if join_keys:
        return passengers.join(
            medians.select(*join_keys, "median_value"), join_keys, "left"
        )
    return passengers.withColumn(
        "median_value", medians.select("median_value").scalar()
    )


def _get_grouping_columns(fills: Sequence[MedianFill]) -> list[str]:
    used_cols = {
        column
        for fill in fills
        for level in fill.levels
        for column in IMPUTATION_LEVELS[level]
    }
    return [column for column in WILDCARDS if column in used_cols]


def _unpivot_non_null_values(
    passengers: DataFrame, fills: Sequence[MedianFill]
) -> DataFrame:
    values = unpivot_values(
        "feature", "value", {fill.feature: F.col(fill.feature) for fill in fills}
    )
    return passengers.select(*_get_grouping_columns(fills), values).where(
        F.col("value").isNotNull()
    )


def _explode_levels(df: DataFrame, fills: Sequence[MedianFill]) -> DataFrame:
    """Replicate each row per level of its feature, with wildcards in the columns the level does not group by."""
    keys_by_level = {
        level: {
            name: (
                F.col(name)
                if name in IMPUTATION_LEVELS[level]
                else F.lit(WILDCARDS[name])
            )
            for name in WILDCARDS
        }
        for fill in fills
        for level in fill.levels
    }
    feature_levels = [
        f"{fill.feature}/{level}" for fill in fills for level in fill.levels
    ]
    passthrough_cols = [name for name in df.columns if name not in WILDCARDS]
    exploded_df = df.select(
        *passthrough_cols, explode_variants("grouped_by", keys_by_level)
    )
    return exploded_df.where(
        F.concat_ws("/", "feature", "grouped_by").isin(feature_levels)
    )
