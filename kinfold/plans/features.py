"""Feature engineering jobs that transform raw passenger records into model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import text
from kinfold.functions.traits import is_train
from kinfold.learning.age import with_learned_age
from kinfold.learning.encoding import CategoryIndex
from kinfold.operators import features
from kinfold.operators.categories import (
    fit_vocabulary,
    with_common_prefix,
    with_one_hot,
)
from kinfold.operators.folds import (
    make_fold_splits,
    explode_fold_splits,
    explode_repeats,
    with_stratified_folds,
)
from kinfold.operators.scaling import standardize_held_out
from kinfold.sources.outputs import JobOutput
from kinfold.sources.tables import (
    read_passengers_with_folds,
    read_labels,
    read_passengers,
    with_stored_folds,
)

ONE_HOT_FEATURES = ("sex", "embarked", "title_group", "deck")


def features_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 16 basic features, including imputed values, fares, family sizes and ticket survival rate.

    Returns one row per passenger. Imputation is fitted on the training set only. Writes the ``features`` table,
    partitioned by split.
    """
    features_df = features.build_basic_features(read_passengers(spark, data_dir))
    return _write_features(
        JobOutput(spark, "features_basic", output_dir),
        features_df,
        features.BASIC_FEATURE_SET,
    )


def features_grouped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 21 main features, including interactions and group survival by ticket with a surname fallback.

    Returns one row per passenger. Imputation values and common ticket prefixes are fitted on the training set
    only. Writes the ``features`` table, partitioned by split.
    """
    features_df = features.build_grouped_features(read_passengers(spark, data_dir))
    return _write_features(
        JobOutput(spark, "features_grouped", output_dir),
        features_df,
        features.GROUPED_FEATURE_SET,
    )


def features_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the nine features used by the final ensemble, omitting redundant ones.

    Returns one row per passenger. Features never use the passenger's own label. Writes the ``features`` table,
    partitioned by split.
    """
    features_df = features.build_core_features(read_passengers(spark, data_dir))
    return _write_features(
        JobOutput(spark, "features_core", output_dir),
        features_df,
        features.CORE_FEATURE_SET,
    )


def features_any_other(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 22-feature set whose group signals indicate whether any other group member survived.

    A signal is 1 if any other member survived, 0 if all died and 0.5 if no other member is labelled. Writes the
    ``features`` table, partitioned by split.
    """
    features_df = features.build_any_other_features(read_passengers(spark, data_dir))
    return _write_features(
        JobOutput(spark, "features_any_other", output_dir),
        features_df,
        features.ANY_OTHER_FEATURE_SET,
    )


def features_learned_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 21 main features, imputing missing ages with a random forest instead of medians.

    The age model is fitted on both splits, without survival labels. Writes the ``features`` table, partitioned
    by split.
    """
    passengers = read_passengers(spark, data_dir)
    features_df = features.build_learned_age_features(
        passengers, with_learned_age(passengers)
    )
    return _write_features(
        JobOutput(spark, "features_learned_age", output_dir),
        features_df,
        features.GROUPED_FEATURE_SET,
    )


def parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse surname and title from each name, and normalize rare titles with both synonym mappings.

    Surnames identify families, and titles indicate age and social status. ``surname_key`` is the lowercased
    surname. Parsing never returns null.
    """
    title_basic = text.normalize_synonyms(F.col("title"), text.BASIC_TITLES).alias(
        "title_basic"
    )
    passengers = read_passengers(spark, data_dir)
    return passengers.select(
        "passenger_id", "surname", "surname_key", "title", "title_group", title_basic
    )


def collapse_rare_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse ticket prefixes with too few training examples into a single category.

    Returns one row per passenger with the ``raw_prefix``, its ``train_count`` and the resulting
    ``ticket_prefix``, which is 'RARE' when the count is below five.
    """
    passengers = read_passengers(spark, data_dir)
    prefixes_df = with_common_prefix(passengers, passengers)
    return prefixes_df.select(
        "passenger_id", "split", "raw_prefix", "train_count", "ticket_prefix"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex, port, title and deck as a sparse vector, using the training set's vocabulary.

    ``width`` is the vector size and ``active`` lists its non-zero indices. Categories not seen in training are
    encoded as all zeros.
    """
    passengers = read_passengers(spark, data_dir)
    vocabulary = fit_vocabulary(passengers.where(is_train()), ONE_HOT_FEATURES)
    encoded = with_one_hot(passengers, vocabulary, ONE_HOT_FEATURES)
    return encoded.select("passenger_id", "split", "width", "active")


def fit_fold_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensembles' category encoder on each training fold, and encode held-out and test passengers with it.

    Returns one row per fold and held-out or test passenger. Every category in the training folds gets an
    indicator, regardless of frequency. ``width`` is the number of indicators and ``active`` lists the non-zero
    indices.
    """
    passengers = read_passengers(spark, data_dir)
    categorical = features.FeatureSet(features.CATEGORICAL)
    # No categorical feature depends on age, so age imputation can be skipped.
    features_df = with_stored_folds(
        features.build_learned_age_features(passengers, passengers), data_dir
    )
    exploded_df = explode_fold_splits(
        features.materialize_model_input(features_df, categorical, "folds"),
        make_fold_splits(),
    )
    category_index = CategoryIndex.fit(
        exploded_df, categorical.names, len(make_fold_splits())
    )
    encoded = category_index.with_indicators(exploded_df.where(~F.col("is_fitted")))
    vector_cols = F.col("width").cast("int"), F.col("active").cast("array<int>")
    return encoded.select("passenger_id", "repeat_no", "fold_no", "split", *vector_cols)


def standardize_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize age, fare and family size of held-out passengers using statistics from the other folds.

    The held-out fold is treated as unseen data to avoid leakage. Returns one row per passenger and repeat of
    the stored folds. Missing values stay null.
    """
    scaled = standardize_held_out(
        read_passengers_with_folds(spark, data_dir), ["age", "fare", "family_size"]
    )
    return scaled.select(
        "passenger_id", "repeat_no", "fold_no", "age_z", "fare_z", "family_size_z"
    )


def repeated_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign training passengers to five label-stratified folds, with three repeats.

    Returns one row per passenger and repeat. Repeats are shuffled independently, so averaging over them reduces
    the variance caused by any single split.
    """
    assignments = explode_repeats(with_stratified_folds(read_labels(spark, data_dir)))
    return assignments.select("passenger_id", "repeat_no", "survived", "fold_no")


def _write_features(
    output: JobOutput, df: DataFrame, feature_set: features.FeatureSet
) -> DataFrame:
    output_df = df.select("passenger_id", "split", "survived", *feature_set.names)
    return output.write_table("features", output_df, partition_by=["split"])
