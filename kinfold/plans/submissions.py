"""Jobs that export, compare and score submissions. Predictions are always matched on ``passenger_id``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.votes import prediction_change
from kinfold.operators.metrics import count_prediction_changes, evaluate_predictions
from kinfold.operators.versions import get_latest_outcomes
from kinfold.sources import schemas
from kinfold.sources.outputs import JobOutput
from kinfold.sources.tables import (
    read_raw_submission,
    read_submissions,
    read_table,
    read_test_passengers,
)
from kinfold.sources.workspace import materialize


def export_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export predictions as CSV partitioned by submission, then read them back and return row and class counts.

    IDs that are not in the test set are dropped and counted. Test passengers without a prediction are also counted.
    Writes ``submissions``.
    """
    test_ids = read_table(spark, data_dir, "test_passengers").select(
        "passenger_id", F.lit(True).alias("known")
    )
    joined_df = materialize(
        read_submissions(spark, data_dir).join(test_ids, "passenger_id", "left"),
        "matched",
    )
    output = JobOutput(spark, "export_submissions", output_dir)
    valid_df = joined_df.where("known").select("passenger_id", "survived", "submission")
    output.write_csv("submissions", valid_df, partition_by=["submission"])

    reader = spark.read.schema(f"{schemas.PREDICTIONS_SCHEMA}, submission string")
    exported_df = reader.csv(output.path("submissions"), header=True, mode="FAILFAST")
    written_counts = exported_df.groupBy("submission").agg(
        F.count("*").alias("written"),
        *[
            F.count_if(F.col("survived") == label).alias(f"predicted_{label}")
            for label in (0, 1)
        ],
    )
    unknown_counts = joined_df.groupBy("submission").agg(
        F.count_if(F.col("known").isNull()).alias("unknown_ids")
    )
    counts = unknown_counts.join(written_counts, "submission", "left").fillna(0)
    return counts.select(
        *written_counts.columns,
        F.try_divide("predicted_1", "written").alias("share_1"),
        "unknown_ids",
        (test_ids.agg(F.count("*")).scalar() - F.col("written")).alias(
            "missing_passengers"
        ),
    )


def compare_two_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: str = "baseline",
    revised: str = "revised",
) -> DataFrame:
    """Return the test passengers whose predictions differ between the ``baseline`` and ``revised`` submissions.

    Each row contains both predictions and the passenger's details. Writes ``report``, which lists the totals
    followed by the same rows as text.
    """
    predictions = _join_submissions(spark, data_dir, baseline=baseline, revised=revised)
    detail_cols = ("full_name", "sex", "age", "pclass", "ticket", "sibsp", "parch")
    diff_df = predictions.where(F.col("baseline") != F.col("revised")).join(
        read_test_passengers(spark, data_dir).select("passenger_id", *detail_cols),
        "passenger_id",
    )
    output = JobOutput(spark, "compare_two_submissions", output_dir)
    result = output.write_table("result", diff_df)
    output.write_report(
        differences=count_prediction_changes(result, "baseline", "revised"),
        passenger=result,
    )
    return result


def compare_three_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: str = "baseline",
    candidate: str = "candidate",
    revised: str = "revised",
) -> DataFrame:
    """Attribute each difference from ``baseline`` to the new model (``candidate``) or its revision (``revised``).

    Returns one row per test passenger who appears in all three submissions with differing predictions. Writes
    ``report``, which lists the change counts by direction followed by those rows.
    """
    challengers = ("candidate", "revised")
    changes = _join_submissions(
        spark, data_dir, baseline=baseline, candidate=candidate, revised=revised
    ).withColumns(
        {
            f"{name}_change": prediction_change(F.col("baseline"), F.col(name))
            for name in challengers
        }
    )
    diff_df = changes.where(
        (F.col("candidate_change") != "same") | (F.col("revised_change") != "same")
    )
    test_df = read_test_passengers(spark, data_dir)
    details_df = test_df.select("passenger_id", "full_name", "sex", "pclass", "ticket")

    output = JobOutput(spark, "compare_three_submissions", output_dir)
    result = output.write_table("result", diff_df.join(details_df, "passenger_id"))
    counts = {
        f"{name}_against_baseline": count_prediction_changes(result, "baseline", name)
        for name in challengers
    }
    output.write_report(**counts, passenger=result)
    return result


def holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submission against the latest reported outcomes, counting missing predictions as incorrect.

    Returns one row per submission, including its false positive and false negative counts.
    """
    outcomes = get_latest_outcomes(read_table(spark, data_dir, "outcome_reports"))
    return evaluate_predictions(
        read_submissions(spark, data_dir), outcomes, by=["submission"]
    )


def submission_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate and the disagreement counts by direction for every pair of submissions.

    Passengers are pre-aggregated by prediction pattern, so only the few distinct patterns are exploded into pairs.
    """
    submissions = read_table(spark, data_dir, "submissions")
    votes = F.sort_array(F.collect_set(F.struct("submission", "survived"))).alias(
        "votes"
    )
    patterns = submissions.groupBy("passenger_id").agg(votes).groupBy("votes").count()
    # Add a zero-count pattern containing every submission so that pairs with no IDs in common still get a row.
    placeholder = submissions.withColumn("survived", F.lit(0)).agg(
        votes, F.lit(0).alias("count")
    )

    exploded_df = patterns.unionByName(placeholder).select(
        "*", F.posexplode("votes").alias("position", "a")
    )
    pairs = exploded_df.withColumn(
        "b", F.explode(F.slice("votes", F.col("position") + 2, F.size("votes")))
    )
    change = prediction_change(F.col("a.survived"), F.col("b.survived"))

    def count_passengers(change_type: str) -> Column:
        return F.sum(F.when(change == change_type, F.col("count")).otherwise(0))

    group_cols = [
        F.col(f"{side}.submission").alias(f"submission_{side}") for side in "ab"
    ]
    return pairs.groupBy(*group_cols).agg(
        F.sum("count").alias("compared"),
        count_passengers("to_survive").alias("to_survive"),
        count_passengers("to_die").alias("to_die"),
        F.try_divide(count_passengers("same"), F.sum("count")).alias("agreement"),
    )


def _join_submissions(
    spark: SparkSession, data_dir: str, **submissions: str
) -> DataFrame:
    """Pivot the submissions into one prediction column each, keeping only IDs predicted by all of them."""
    dfs = [
        read_raw_submission(spark, data_dir, submission).withColumn("role", F.lit(role))
        for role, submission in submissions.items()
    ]
    pivot_cols = [
        F.max(F.when(F.col("role") == role, F.col("survived"))).alias(role)
        for role in submissions
    ]
    return (
        reduce(DataFrame.union, dfs).groupBy("passenger_id").agg(*pivot_cols).dropna()
    )
