"""Exploratory jobs that measure group evidence coverage and compare the train and test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import protected
from kinfold.functions.reshape import unpivot_values
from kinfold.functions.traits import is_test, is_train, sex_pclass
from kinfold.operators.evidence import with_group_totals
from kinfold.operators.groups import TICKET_GROUPING, with_group_id
from kinfold.operators.imputation import SKETCH_ACCURACY
from kinfold.operators.lookup import lookup
from kinfold.operators.metrics import aggregate_variants, compute_survival_by_segment
from kinfold.operators.numbering import with_row_number
from kinfold.operators.quantiles import compute_exact_quantiles, value_counts
from kinfold.plans.groups import group_survival
from kinfold.sources.outputs import JobOutput
from kinfold.sources.tables import read_passengers
from kinfold.sources.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_COLUMNS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
GROUP_KEYS = {"ticket": "ticket", "surname": "surname_key"}
COUNTED_FEATURES = (
    "sex",
    "sex_pclass",
    "embarked",
    "title_group",
    "deck",
    "raw_prefix",
)
# HyperLogLog sketches use 2**14 registers, which keeps the standard error under 1%.
SKETCH_LG_CONFIG_K = 14


def explore_group_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the labelled women and children who share each test passenger's ticket or surname.

    Returns one row per test passenger, with a count and survival rate for each key. Writes a ``report``
    summarizing how many test passengers the rules can cover.
    """
    passengers = read_passengers(spark, data_dir)
    key_counts = materialize(_count_by_group_key(passengers), "key_counts")
    JobOutput(spark, "explore_group_evidence", output_dir).write_report(
        overlap=_compute_split_overlap(key_counts),
        test_passengers_by_evidence=_build_evidence_histogram(key_counts),
    )
    test_df = passengers.where(is_test()).select("passenger_id", *GROUP_KEYS.values())
    for kind, key in GROUP_KEYS.items():
        evidence_df = key_counts.where(
            (F.col("kind") == kind) & (F.col("test_rows") > 0)
        ).select(
            F.col("key").alias(key),
            "test_rows",
            F.col("evidence_count").alias(f"{kind}_count"),
            F.col("evidence_rate").alias(f"{kind}_rate"),
        )
        test_df = lookup(test_df, evidence_df, [key], "test_rows").drop(
            key, "test_rows"
        )
    return test_df


def evidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test passengers by the number of labelled women and children sharing their ticket or surname.

    Returns one row per group ``kind`` and ``evidence_count``, including zero. This shows how often a rule would
    depend on a single labelled passenger.
    """
    return _build_evidence_histogram(
        _count_by_group_key(read_passengers(spark, data_dir))
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets and surnames shared by train and test, and the test passengers they cover.

    Group features only help where the splits overlap. Returns one row per group ``kind``.
    """
    return _compute_split_overlap(_count_by_group_key(read_passengers(spark, data_dir)))


def split_overlap_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and shared ticket and surname counts with HyperLogLog sketches, without shuffling keys.

    Returns one row per group ``kind``. The standard error is under 1% of ``all_keys``.
    """

    def build_sketch(key: str, split_filter: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(split_filter, F.xxhash64(key)), SKETCH_LG_CONFIG_K
        )

    sketches = {
        kind: {
            "train": build_sketch(key, is_train()),
            "test": build_sketch(key, is_test()),
        }
        for kind, key in GROUP_KEYS.items()
    }
    estimates_df = aggregate_variants(
        read_passengers(spark, data_dir), "kind", sketches
    ).select(
        "kind",
        F.hll_sketch_estimate("train").alias("train_keys"),
        F.hll_sketch_estimate("test").alias("test_keys"),
        F.hll_sketch_estimate(F.hll_union("train", "test")).alias("all_keys"),
    )
    intersection = F.col("train_keys") + F.col("test_keys") - F.col("all_keys")
    clamped_intersection = F.greatest(
        F.lit(0), F.least(intersection, "train_keys", "test_keys")
    )
    return estimates_df.withColumn("shared_keys", clamped_intersection)


def shared_ticket_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and number the members of every ticket that occurs in both splits, train members first.

    These tickets link a test passenger to a known outcome. Each row also includes the ticket's member count
    in each split.
    """
    passengers = read_passengers(spark, data_dir)
    detail_cols = (
        "split",
        "full_name",
        "sex",
        "age",
        "survived",
        "train_members",
        "test_members",
    )
    members = (
        with_group_totals(passengers, passengers, TICKET_GROUPING)
        .withColumns(
            {
                "train_members": TICKET_GROUPING.labelled,
                "test_members": TICKET_GROUPING.size - TICKET_GROUPING.labelled,
            }
        )
        .where((F.col("train_members") > 0) & (F.col("test_members") > 0))
        .select("passenger_id", "ticket", *detail_cols)
    )
    numbered_df = with_row_number(
        members, ["ticket"], [is_test(), "passenger_id"], "member_no"
    )
    return numbered_df.select("passenger_id", "ticket", "member_no", *detail_cols)


def solo_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by sex and class for passengers in single-member groups.

    These passengers have no group evidence, so the rates show how well the rule's default prediction performs.
    """
    members = with_group_id(read_passengers(spark, data_dir)).where(
        F.col("booking_size") == 1
    )
    # In a single-member group, max() returns that member's value, so no join back is needed.
    member_aggs = [F.max(name).alias(name) for name in ("sex", "pclass", "survived")]
    groups_df = members.groupBy("group_id").agg(
        F.count("*").alias("members"), *member_aggs
    )
    return compute_survival_by_segment(
        groups_df.where((F.col("members") == 1) & F.col("survived").isNotNull())
    )


def compare_protected_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the five definitions of 'woman or child' to show where they disagree.

    Returns one row per observed combination of the five flags, with passenger counts and the survival rate.
    """
    flags = [
        definition().alias(definition.__name__)
        for definition in protected.PROTECTED_DEFINITIONS
    ]
    grouped = read_passengers(spark, data_dir).groupBy(*flags)
    return grouped.agg(
        F.count("*").alias("passengers"),
        F.count("survived").alias("train_passengers"),
        F.avg("survived").alias("survival_rate"),
    )


def describe_group_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the group survival feature per split, with exact quartiles, to detect distribution shift.

    The feature is computed leave-one-out for train passengers but not for test passengers, so the two
    distributions can differ.
    """
    feature_df = group_survival(spark, data_dir).select(
        "split", F.col("group_survival").alias("value")
    )
    values_df = materialize(feature_df, "group_survival")
    quantiles = compute_exact_quantiles(
        value_counts(values_df, ["split"]), ["split"], list(QUARTILES.values())
    )
    quartiles = (
        quantiles.groupBy("split")
        .pivot("quantile", list(QUARTILES.values()))
        .max("value")
    )
    summary_df = values_df.groupBy("split").agg(
        F.count("*").alias("passengers"), *_summary_aggregates()
    )
    return summary_df.join(quartiles.toDF("split", *QUARTILES), "split").select(
        "split", "passengers", *SUMMARY_COLUMNS
    )


def count_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the categorical features in both splits, with its survival rate in train.

    A value with no train passengers is an unseen category that no model can have learned.
    """
    passengers = read_passengers(spark, data_dir).withColumn(
        "sex_pclass", sex_pclass().cast("string")
    )
    unpivoted_df = passengers.select(
        "*",
        unpivot_values(
            "feature", "value", {name: F.col(name) for name in COUNTED_FEATURES}
        ),
    )
    return unpivoted_df.groupBy("feature", "value").agg(
        F.count_if(is_train()).alias("train_passengers"),
        F.count_if(is_test()).alias("test_passengers"),
        F.avg("survived").alias("survival_rate"),
    )


def profile_features_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric passenger features per split, with exact moments and approximate quartiles.

    Returns one row per split and feature. Nulls are not imputed, so ``missing`` shows how many values will
    need imputation.
    """
    passengers = read_passengers(spark, data_dir)
    features = {
        name: F.col(name).cast("double") for name in ("age", "fare", "family_size")
    }
    features["fare_per_person"] = F.col("fare") / TICKET_GROUPING.size
    unpivoted_df = with_group_totals(passengers, passengers, TICKET_GROUPING).select(
        "split", unpivot_values("feature", "value", features)
    )
    profile_df = unpivoted_df.groupBy("split", "feature").agg(
        F.count("value").alias("known"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        *_summary_aggregates(),
        F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY).alias(
            "quartiles"
        ),
    )
    quartile_cols = {
        name: F.col("quartiles")[idx] for idx, name in enumerate(QUARTILES)
    }
    return profile_df.withColumns(quartile_cols).select(
        "split", "feature", "known", "missing", *SUMMARY_COLUMNS
    )


def _summary_aggregates() -> list[Column]:
    agg_funcs = {
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]


def _count_by_group_key(passengers: DataFrame) -> DataFrame:
    """For each ticket and surname, count the rows per split and aggregate its labelled women and children."""
    unpivoted_keys = unpivot_values(
        "kind", "key", {kind: F.col(key) for kind, key in GROUP_KEYS.items()}
    )
    evidence_df = passengers.withColumn(
        "witnessed", F.when(protected.by_pattern_or_age(), F.col("survived"))
    )
    grouped = evidence_df.select("split", "witnessed", unpivoted_keys).groupBy(
        "kind", "key"
    )
    return grouped.agg(
        F.count_if(is_train()).alias("train_rows"),
        F.count_if(is_test()).alias("test_rows"),
        F.count("witnessed").alias("evidence_count"),
        F.avg("witnessed").alias("evidence_rate"),
    )


def _build_evidence_histogram(key_counts: DataFrame) -> DataFrame:
    test_key_counts = key_counts.where(F.col("test_rows") > 0)
    return test_key_counts.groupBy("kind", "evidence_count").agg(
        F.sum("test_rows").alias("passengers")
    )


def _compute_split_overlap(key_counts: DataFrame) -> DataFrame:
    def build_overlap_aggs(kind: str) -> dict[str, Column]:
        in_train = (F.col("kind") == kind) & (F.col("train_rows") > 0)
        in_test = (F.col("kind") == kind) & (F.col("test_rows") > 0)
        return {
            "train_keys": F.count_if(in_train),
            "test_keys": F.count_if(in_test),
            "shared_keys": F.count_if(in_train & in_test),
            "test_rows": F.zeroifnull(F.sum(F.when(in_test, F.col("test_rows")))),
            "covered_rows": F.zeroifnull(F.sum(F.when(in_train, F.col("test_rows")))),
        }

    return aggregate_variants(
        key_counts, "kind", {kind: build_overlap_aggs(kind) for kind in GROUP_KEYS}
    )
