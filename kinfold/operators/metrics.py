"""Prediction metrics. Each uses a single partial aggregation and returns only a few rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.reshape import (
    Variants,
    explode_variants,
    unpivot_values,
    build_variant_array,
)
from kinfold.functions.votes import apply_threshold, prediction_change, is_right

CLASS_METRICS = ("precision_value", "recall_value", "f1_value")


def fraction_where(condition: Column) -> Column:
    """Return the fraction of aggregated rows where ``condition`` is true, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def aggregate_variants(
    df: DataFrame, variant_col: str, aggregates: Variants, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in one pass and return a row per variant. Without ``by``, empty input still returns every variant."""
    totals = df.groupBy(*by).agg(
        build_variant_array(variant_col, aggregates).alias("variants")
    )
    return totals.select(*by, F.inline("variants"))


def compute_accuracy_by_model(
    scores: DataFrame, probs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``passengers``, ``correct`` and ``accuracy`` per ``model``, grouped by the ``by`` columns."""
    counts = {
        model: {"passengers": F.count("*"), "correct": F.count_if(is_right(prob))}
        for model, prob in probs.items()
    }
    accuracy = F.try_divide("correct", "passengers")
    return aggregate_variants(scores, "model", counts, by).withColumn(
        "accuracy", accuracy
    )


def build_leaderboard(
    scores: DataFrame, probs: Mapping[str, Column], singles: Sequence[str]
) -> DataFrame:
    """Rank models by accuracy in ``place``, with ties in input order. ``best_single`` flags the best of ``singles``."""
    entries = [
        F.struct(
            F.count_if(~is_right(prob)).alias("wrong"),
            F.lit(index),
            F.lit(model).alias("model"),
        )
        for index, (model, prob) in enumerate(probs.items())
    ]
    totals = scores.agg(
        F.count("*").alias("passengers"),
        F.sort_array(F.array(*entries)).alias("ranking"),
    )
    best_single = F.filter("ranking.model", lambda model: model.isin(*singles))[0]
    correct = F.col("passengers") - F.col("entry.wrong")
    return totals.select(
        "*", F.posexplode("ranking").alias("position", "entry")
    ).select(
        "entry.model",
        "passengers",
        correct.alias("correct"),
        F.try_divide(correct, "passengers").alias("accuracy"),
        (F.col("position") + 1).alias("place"),
        (F.col("entry.model") == best_single).alias("best_single"),
    )


def compute_precision_recall_f1(
    scores: DataFrame, probs: Mapping[str, Column]
) -> DataFrame:
    """Compute precision, recall and F1 per model and class, plus their 'macro' and 'weighted' averages."""
    class_metrics = {
        model: {
            "zeros": _compute_class_metrics(prob, 0),
            "ones": _compute_class_metrics(prob, 1),
        }
        for model, prob in probs.items()
    }
    class_0, class_1 = F.col("zeros"), F.col("ones")

    def average_metrics(weight_0: Column, weight_1: Column) -> dict[str, Column]:
        averages = {
            name: _divide_or_zero(
                class_0[name] * weight_0 + class_1[name] * weight_1, weight_0 + weight_1
            )
            for name in CLASS_METRICS
        }
        return averages | {"support": class_0["support"] + class_1["support"]}

    metrics_by_label = {
        "0": {name: class_0[name] for name in (*CLASS_METRICS, "support")},
        "1": {name: class_1[name] for name in (*CLASS_METRICS, "support")},
        "macro": average_metrics(F.lit(1), F.lit(1)),
        "weighted": average_metrics(class_0["support"], class_1["support"]),
    }
    return aggregate_variants(scores, "model", class_metrics).select(
        "model", explode_variants("label", metrics_by_label)
    )


def correlations(scores: DataFrame, probs: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson ``correlation`` for every ordered pair of models; null if either is constant."""

    def correlation(model_a: str, model_b: str) -> Column:
        # Sorting the pair lets Spark compute each covariance once and keeps the matrix symmetric.
        x, y = (probs[model] for model in sorted((model_a, model_b)))
        return F.try_divide(
            F.covar_pop(x, y), F.sqrt(F.covar_pop(x, x) * F.covar_pop(y, y))
        )

    matrix = aggregate_variants(
        scores, "model_a", {a: {b: correlation(a, b) for b in probs} for a in probs}
    )
    return matrix.select(
        "model_a",
        unpivot_values("model_b", "correlation", {b: F.col(b) for b in probs}),
    )


def compute_survival_by_segment(
    labelled_df: DataFrame, segment_cols: Sequence[str] = ("sex", "pclass")
) -> DataFrame:
    """Compute the passenger count, survivor count and survival rate, grouped by ``segment_cols``."""
    return labelled_df.groupBy(*segment_cols).agg(
        F.count("*").alias("passengers"),
        F.sum("survived").alias("survivors"),
        F.avg("survived").alias("survival_rate"),
    )


def compute_class_distribution(
    predictions: DataFrame, column: str = "survived"
) -> DataFrame:
    """Return one row with the number of predictions and the fraction in each class."""
    predicted = F.col(column)
    return predictions.where(predicted.isNotNull()).agg(
        F.count("*").alias("rows"),
        F.count_if(predicted == 1).alias("survivors"),
        fraction_where(predicted == 0).alias("share_0"),
        fraction_where(predicted == 1).alias("share_1"),
    )


def count_prediction_changes(
    df: DataFrame, before_col: str, after_col: str
) -> DataFrame:
    """Return one row counting the predictions that differ between two columns, in total and by direction."""
    change = prediction_change(F.col(before_col), F.col(after_col))
    return df.agg(
        F.count_if(change != "same").alias("total"),
        F.count_if(change == "to_die").alias("to_die"),
        F.count_if(change == "to_survive").alias("to_survive"),
    )


def compare_predictions(
    predictions: DataFrame, previous_predictions: DataFrame
) -> DataFrame:
    """Join to ``previous_predictions`` on passenger id and apply :func:`count_prediction_changes`."""
    previous_df = previous_predictions.select(
        "passenger_id", F.col("survived").alias("earlier")
    )
    return count_prediction_changes(
        predictions.join(previous_df, "passenger_id"), "earlier", "survived"
    )


def evaluate_predictions(
    predictions: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Score predictions against ``ground_truth``, grouped by ``by``. A missing prediction counts as an error."""
    labels = ground_truth.select("passenger_id", F.col("survived").alias("outcome"))
    predicted = F.col("survived")
    actual = F.col("outcome")
    joined_df = predictions.join(labels, "passenger_id", "left")
    counts = joined_df.groupBy(*by).agg(
        F.count(actual).alias("scored"),
        F.count_if(predicted == actual).alias("correct"),
        F.count_if(predicted > actual).alias("false_1"),
        F.count_if(predicted < actual).alias("false_0"),
    )
    label_count = labels.agg(F.count("*")).scalar().alias("outcomes")
    metrics_df = counts.select(
        *by, label_count, "scored", "correct", "false_1", "false_0"
    )
    return metrics_df.withColumn("accuracy", F.try_divide("correct", "outcomes"))


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _compute_class_metrics(prob: Column, label: int) -> Column:
    actual = F.col("survived") == label
    predicted = apply_threshold(prob) == label
    true_positives = F.count_if(actual & predicted)
    support = F.count_if(actual)
    num_predicted = F.count_if(predicted)
    return F.struct(
        _divide_or_zero(true_positives, num_predicted).alias("precision_value"),
        _divide_or_zero(true_positives, support).alias("recall_value"),
        _divide_or_zero(2 * true_positives, num_predicted + support).alias("f1_value"),
        support.alias("support"),
    )
