"""Jobs that ensemble stored model probabilities using weighted voting, stacking and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.reshape import explode_variants, unpivot_values
from kinfold.functions.traits import null_as_false, is_test, is_train
from kinfold.functions.votes import (
    DEFAULT_THRESHOLD,
    apply_threshold,
    equal_vote,
    is_right,
    probabilities,
    weighted_vote,
)
from kinfold.learning.stacking import fit_stack
from kinfold.operators import blending
from kinfold.operators.folds import SEED
from kinfold.operators.metrics import (
    compute_accuracy_by_model,
    compute_class_distribution,
    correlations,
    fraction_where,
)
from kinfold.operators.numbering import with_row_number
from kinfold.operators.thresholds import sweep
from kinfold.sources.outputs import JobOutput
from kinfold.sources.schemas import STORED_MODELS
from kinfold.sources.tables import (
    read_labelled_scores,
    read_labels,
    read_passengers,
    read_table,
)
from kinfold.sources.workspace import materialize

SEGMENT_COLUMNS = ["sex", "pclass"]


def blend_stored_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
    draws: int | None = None,
) -> DataFrame:
    """Blend the test scores using the candidate weights with the best out-of-fold accuracy.

    Both score tables are read from ``scores_dir`` if given, e.g. the output of ``train_base_models``.
    If ``draws`` is set, that many candidates are sampled; otherwise they are read from ``weight_draws``.
    Writes ``predictions`` and a ``report`` with the best weights and the correlations between models.
    """
    oof_scores = read_table(spark, scores_dir or data_dir, "oof_scores")
    test_scores = read_table(spark, scores_dir or data_dir, "test_scores")
    labelled_df = oof_scores.join(read_labels(spark, data_dir), "passenger_id")
    if draws:
        blend = blending.search_weights(labelled_df, STORED_MODELS, draws, SEED)
    else:
        blend = blending.select_best_blend(
            labelled_df, read_table(spark, data_dir, "weight_draws")
        )

    output = JobOutput(spark, "blend_stored_scores", output_dir)
    result = output.write_table(
        "result",
        test_scores.select(
            "passenger_id",
            blend.prob().alias("prob"),
            apply_threshold(blend.prob()).alias("survived"),
            F.lit(blend.draw_id).cast("bigint").alias("draw_id"),
            F.lit(blend.accuracy).cast("double").alias("oof_accuracy"),
        ),
    )
    output.publish(
        result,
        winner={
            "draw_id": blend.draw_id,
            "oof_accuracy": blend.accuracy,
            **blend.weights,
        },
        predictions=compute_class_distribution(result),
        correlation=correlations(oof_scores, probabilities()),
    )
    return result


def score_weight_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every candidate weight vector on all out-of-fold scores and rank the candidates.

    Returns one row per draw with its ``correct`` count, ``accuracy`` and rank (``place``); ties go to the lowest
    ``draw_id``. The spread shows how sensitive accuracy is to the weights.
    """
    draws_df = read_table(spark, data_dir, "weight_draws")
    scored_df = blending.with_accuracy(draws_df, read_labelled_scores(spark, data_dir))
    ranked_df = with_row_number(scored_df, [], [F.desc("correct"), "draw_id"], "place")
    return ranked_df.select(
        "draw_id", "correct", "accuracy", F.col("place").cast("int")
    )


def random_weight_search(
    spark: SparkSession, data_dir: str, draws: int = 20_000, seed: int = SEED
) -> DataFrame:
    """Sample random weight vectors and return the one with the best out-of-fold accuracy.

    Random search is used because accuracy is not differentiable. Returns one row per model; the weights are
    deterministic for a given ``seed``.
    """
    blend = blending.search_weights(
        read_labelled_scores(spark, data_dir), STORED_MODELS, draws, seed
    )
    return spark.range(0, 1, numPartitions=1).select(
        unpivot_values(
            "model",
            "weight",
            {model: F.lit(weight) for model, weight in blend.weights.items()},
        ),
        F.lit(blend.passengers).cast("bigint").alias("passengers"),
        F.lit(blend.accuracy).cast("double").alias("accuracy"),
    )


def run_averaged_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best candidate weights for each run, then average the runs' blends per test passenger.

    Averaging independent runs reduces the variance from each run's folds and weights. ``runs`` is the number of
    runs that scored the passenger. Writes ``winners`` and ``report``.
    """
    run_means = materialize(
        blending.average_scores_by_run(read_table(spark, data_dir, "fold_scores")),
        "run_means",
    )
    draws_df = read_table(spark, data_dir, "weight_draws")
    labelled_df = run_means.join(read_labels(spark, data_dir), "passenger_id")
    draw_scores = blending.score_draws(labelled_df, draws_df, by=["run_no"])
    best_draws = draw_scores.groupBy("run_no").agg(
        F.min_by("draw_id", F.struct(-F.col("correct"), "draw_id")).alias("draw_id"),
        F.max(F.col("correct") / F.col("passengers")).alias("accuracy"),
    )
    runs_df = run_means.select("run_no").distinct().join(best_draws, "run_no", "left")
    selected_draws = runs_df.withColumn(
        "draw_id", F.coalesce("draw_id", draws_df.agg(F.min("draw_id")).scalar())
    )

    output = JobOutput(spark, "run_averaged_blend", output_dir)
    best_weights = output.write_table(
        "winners", selected_draws.join(draws_df, "draw_id")
    )
    output.write_report(winner=best_weights.select("run_no", "draw_id", "accuracy"))

    test_scores = run_means.join(
        read_table(spark, data_dir, "test_passengers"), "passenger_id", "left_semi"
    )
    prob = F.avg(weighted_vote([F.col(f"w_{model}") for model in STORED_MODELS]))
    return (
        test_scores.join(best_weights, "run_no")
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("runs"),
            prob.alias("prob"),
            apply_threshold(prob).alias("survived"),
        )
    )


def stack_stored_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression meta-model on the out-of-fold scores and apply it to the test scores.

    Unlike a weighted vote, it can learn an intercept and negative weights. Returns one row per test score and
    writes the accuracy on the out-of-fold rows to ``report``.
    """
    oof_scores = materialize(
        read_labelled_scores(spark, data_dir).drop("folds"), "labelled_scores"
    )
    prob = fit_stack(oof_scores, STORED_MODELS)
    output = JobOutput(spark, "stack_stored_scores", output_dir)
    output.write_report(
        out_of_fold=compute_accuracy_by_model(oof_scores, {"stack": prob})
    )
    test_scores = read_table(spark, data_dir, "test_scores")
    return test_scores.select(
        "passenger_id", prob.alias("prob"), apply_threshold(prob).alias("survived")
    )


def choose_blend_or_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between the best weighted vote and a stacking meta-model by accuracy; ties go to the vote.

    Returns one row per ``method`` ('blend' and 'stack'), exactly one of which is flagged as ``chosen``.
    """
    oof_scores = materialize(
        read_labelled_scores(spark, data_dir).drop("folds"), "labelled_scores"
    )
    blend = blending.select_best_blend(
        oof_scores, read_table(spark, data_dir, "weight_draws")
    )
    accuracy_df = oof_scores.agg(
        F.count("*").alias("passengers"),
        fraction_where(is_right(blend.prob())).alias("blend"),
        fraction_where(is_right(fit_stack(oof_scores, STORED_MODELS))).alias("stack"),
    )
    is_stack_better = null_as_false(F.col("stack") > F.col("blend"))
    methods = {
        "blend": {"accuracy": F.col("blend"), "chosen": ~is_stack_better},
        "stack": {"accuracy": F.col("stack"), "chosen": is_stack_better},
    }
    methods_df = accuracy_df.select("passengers", explode_variants("method", methods))
    return methods_df.select("method", "passengers", "accuracy", "chosen")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 40 thresholds on the out-of-fold equal-weight vote, keeping 0.5 unless another is strictly better.

    Returns one row per threshold from 0.400 to 0.595, with the number of predicted survivors and the accuracy.
    Exactly one row is flagged as ``chosen``.
    """
    return sweep(read_labelled_scores(spark, data_dir).withColumn("prob", equal_vote()))


def threshold_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold per sex and class on the out-of-fold scores and apply it to the test passengers.

    The vote may be biased differently in each segment. A segment defaults to 0.5 if no other threshold is
    strictly better or if it has no train rows.
    """
    passengers = read_passengers(spark, data_dir)
    train_df = passengers.where(is_train()).join(
        read_table(spark, data_dir, "oof_scores"), "passenger_id"
    )
    best_df = sweep(
        train_df.withColumn("prob", equal_vote()), by=SEGMENT_COLUMNS
    ).where("chosen")
    thresholds_df = materialize(
        best_df.select(*SEGMENT_COLUMNS, "threshold"), "thresholds"
    )

    test_df = passengers.where(is_test()).join(
        read_table(spark, data_dir, "test_scores"), "passenger_id"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return test_df.join(thresholds_df, SEGMENT_COLUMNS, "left").select(
        "passenger_id",
        equal_vote().alias("prob"),
        threshold.alias("threshold"),
        apply_threshold(equal_vote(), threshold).alias("survived"),
    )
