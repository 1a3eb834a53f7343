"""Jobs that impute missing ages, fares and ports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.traits import is_train
from kinfold.learning.age import with_learned_age
from kinfold.operators.features import DEFAULT_PORT, DEFAULT_MEDIAN_FILLS
from kinfold.operators.imputation import (
    AGE_BY_LEVELS,
    AGE_BY_TITLE,
    FARE_BY_CLASS,
    FARE_OVERALL,
    mode_subquery,
    impute_with_medians,
    impute_with_train_medians,
    fit_approximate_medians,
    fit_medians,
)
from kinfold.sources.outputs import JobOutput
from kinfold.sources.tables import read_passengers, read_train_passengers
from kinfold.sources.workspace import materialize


def fit_fill_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the training set's age and fare medians at every grouping level, so scoring needs no refit.

    Returns one row per feature, level and group, with 0 or '*' in the columns the level does not group by.
    Writes the ``medians`` table.
    """
    train = read_train_passengers(spark, data_dir)
    medians = fit_medians(train, [AGE_BY_LEVELS, AGE_BY_TITLE, FARE_BY_CLASS])
    return JobOutput(spark, "fit_fill_medians", output_dir).write_table(
        "medians", medians
    )


def impute_age_by_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages from the most specific training group with known ages, and report the level used.

    The fallback order is (class, sex, title), then (class, sex), then the overall median. Medians are exact and
    never include test ages.
    """
    imputed_df = impute_with_train_medians(
        read_passengers(spark, data_dir), [AGE_BY_LEVELS]
    )
    return imputed_df.select(
        "passenger_id", "split", "age", F.col("age_source").alias("source")
    )


def impute_fare_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute fares with the class and overall medians, and ports with the mode and a constant.

    Returns one row per passenger and one column per strategy for comparison. Non-null values are preserved in
    every column.
    """
    passengers = read_passengers(spark, data_dir)
    overall_median = (
        fit_medians(passengers, [FARE_OVERALL]).select("median_value").scalar()
    )
    return impute_with_train_medians(passengers, [FARE_BY_CLASS]).select(
        "passenger_id",
        F.col("fare").alias("fare_by_class"),
        F.when(F.col("fare_source") == "given", F.col("fare"))
        .otherwise(overall_median)
        .alias("fare_overall"),
        F.coalesce(
            "embarked", mode_subquery(passengers.where(is_train()), "embarked")
        ).alias("port_by_mode"),
        F.coalesce("embarked", F.lit(DEFAULT_PORT)).alias("port_by_constant"),
    )


def impute_age_by_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with a random forest trained on class, sex, title, relative counts and fare.

    Returns one row per passenger. ``predicted_age`` is also populated for known ages, so the model's error can
    be measured.
    """
    imputed_df = with_learned_age(read_passengers(spark, data_dir))
    return imputed_df.select("passenger_id", "imputed", "predicted_age", "age")


def impute_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages and fares with approximate medians, which have a rank error of at most 0.1%.

    Approximate medians need one shuffle, whereas exact medians need several. Returns one row per passenger,
    with flags marking the imputed values.
    """
    passengers = read_passengers(spark, data_dir)
    medians = materialize(
        fit_approximate_medians(passengers.where(is_train()), DEFAULT_MEDIAN_FILLS),
        "medians",
    )
    imputed_df = impute_with_medians(passengers, medians, DEFAULT_MEDIAN_FILLS)
    imputed_flags = [
        (F.col(f"{name}_source") != "given").alias(f"{name}_imputed")
        for name in ("age", "fare")
    ]
    return imputed_df.select("passenger_id", *imputed_flags, "age", "fare")
