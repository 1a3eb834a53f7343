"""Jobs that store, average and evaluate predicted probabilities from previously trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.reshape import unpivot_values
from kinfold.functions.votes import equal_vote, probabilities
from kinfold.operators import metrics
from kinfold.operators.blending import average_scores_by_run
from kinfold.sources.outputs import JobOutput
from kinfold.sources.schemas import STORED_MODELS
from kinfold.sources.score_store import read_scores, write_scores
from kinfold.sources.tables import read_labelled_scores, read_labels, read_table


def store_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write out-of-fold and test probabilities to the ``scores`` table, partitioned by model, and read it back.

    Returns one row per passenger and model. Each model's partition can be read or overwritten independently.
    """
    train = (
        read_table(spark, data_dir, "oof_scores")
        .drop("folds")
        .withColumn("split", F.lit("train"))
    )
    test = read_table(spark, data_dir, "test_scores").withColumn("split", F.lit("test"))
    path = JobOutput(spark, "store_model_scores", output_dir).path("scores")
    write_scores(train.unionByName(test), STORED_MODELS, path)
    return read_scores(spark, path)


def average_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the available per-fit probabilities by passenger, run and model.

    Retried fits are deduplicated and missing fits are ignored. ``fits`` is the number of fits in each mean.
    """
    mean_scores = average_scores_by_run(read_table(spark, data_dir, "fold_scores"))
    unpivoted_df = mean_scores.select(
        "*", unpivot_values("model", "prob", probabilities())
    )
    return unpivoted_df.select("passenger_id", "run_no", "model", "fits", "prob")


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's held-out accuracy per run, repeat and fold.

    The variation across folds shows whether a difference between two models is more than noise.
    """
    scores = read_table(spark, data_dir, "fold_scores").distinct()
    held_out = scores.join(read_labels(spark, data_dir), "passenger_id")
    return metrics.compute_accuracy_by_model(
        held_out, probabilities(), by=["run_no", "repeat_no", "fold_no"]
    )


def run_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each model's out-of-fold accuracy varies across independent runs.

    Returns one row per model with the mean, population standard deviation, minimum and maximum of its per-run
    accuracies.
    """
    mean_scores = average_scores_by_run(read_table(spark, data_dir, "fold_scores"))
    held_out = mean_scores.join(read_labels(spark, data_dir), "passenger_id")
    accuracy_by_run = metrics.compute_accuracy_by_model(
        held_out, probabilities(), by=["run_no"]
    )
    agg_funcs = {"mean": F.avg, "std": F.stddev_pop, "min": F.min, "max": F.max}
    agg_exprs = [
        func("accuracy").alias(f"{name}_accuracy") for name, func in agg_funcs.items()
    ]
    return accuracy_by_run.groupBy("model").agg(F.count("*").alias("runs"), *agg_exprs)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models and their equal-weight ensemble by out-of-fold accuracy, and flag the best single model.

    An ensemble is only worth its cost if it beats that model. Ties are broken by score column order.
    """
    candidates = probabilities() | {"equal_vote": equal_vote()}
    return metrics.build_leaderboard(
        read_labelled_scores(spark, data_dir), candidates, singles=STORED_MODELS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold precision, recall and F1 per class, along with their averages.

    Accuracy alone does not distinguish false negatives from false positives. Metrics with a zero denominator
    are reported as 0.
    """
    return metrics.compute_precision_recall_f1(
        read_labelled_scores(spark, data_dir), probabilities()
    )


def model_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the models' out-of-fold probabilities.

    Less correlated models gain more from blending. Returns one row per ordered pair of models; the correlation
    is null if either model's probabilities are constant.
    """
    return metrics.correlations(
        read_table(spark, data_dir, "oof_scores"), probabilities()
    )
