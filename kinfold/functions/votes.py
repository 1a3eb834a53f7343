"""Expressions for ensembling model probabilities and converting them to predictions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.sources.schemas import STORED_MODELS

DEFAULT_THRESHOLD = 0.5


def probabilities(models: Sequence[str] = STORED_MODELS) -> dict[str, Column]:
    """Return the ``p_<model>`` column of each model, keyed by model name."""
    return {model: F.col(f"p_{model}") for model in models}


def equal_vote(models: Sequence[str] = STORED_MODELS) -> Column:
    """Return the unweighted mean of the model probabilities."""
    return reduce(operator.add, probabilities(models).values()) / len(models)


def weighted_vote(
    weights: Sequence[float | Column], models: Sequence[str] = STORED_MODELS
) -> Column:
    """Return the weighted sum of the model probabilities, summed from left to right."""
    terms = [
        prob * weight
        for prob, weight in zip(probabilities(models).values(), weights, strict=True)
    ]
    return reduce(operator.add, terms)


def array_mean(probs: Column) -> Column:
    """Return the mean of a non-empty array, summed from left to right."""
    return F.aggregate(probs, F.lit(0.0), lambda acc, prob: acc + prob) / F.size(probs)


def apply_threshold(
    prob: Column, threshold: float | Column = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if ``prob`` is at least ``threshold``, else 0. Nulls are preserved."""
    return (prob >= threshold).cast("int")


def is_right(prob: Column) -> Column:
    """Return whether the prediction from ``prob`` matches the ``survived`` label."""
    return apply_threshold(prob) == F.col("survived")


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def prediction_change(before: Column, after: Column) -> Column:
    """Classify a change in prediction as 'to_survive', 'to_die' or 'same'."""
    return (
        F.when(after > before, "to_survive")
        .when(after < before, "to_die")
        .otherwise("same")
    )
