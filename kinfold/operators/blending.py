"""Random search for the ensemble weights that maximise out-of-fold accuracy.

Every candidate is evaluated on every passenger without a cross join: each task multiplies its probabilities by
the broadcast weight matrix and emits one count per candidate, so shuffle size does not grow with the data.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.votes import DEFAULT_THRESHOLD, probabilities, weighted_vote
from kinfold.sources.schemas import STORED_MODELS
from kinfold.sources.workspace import materialize

MAX_BROADCAST_DRAWS = 200_000
# Sampled weights are multiples of 2**-30, so that they sum to exactly 1.
WEIGHT_UNITS = 2**30
# Tile dimensions (passengers by candidates), chosen to fit in the CPU cache.
TILE_ROWS, TILE_DRAWS = 128, 512
# If all models are beyond this margin on the same side of the threshold, the weights cannot change the prediction.
SAFE_MARGIN = 1e-4


@dataclass(frozen=True)
class Blend:
    """The best candidate weights. ``accuracy`` is None if there were no passengers to evaluate."""

    draw_id: int
    weights: dict[str, float]
    passengers: int
    accuracy: float | None

    def prob(self) -> Column:
        """Return the blended probability computed from the ``p_<model>`` columns."""
        return weighted_vote(list(self.weights.values()), list(self.weights))


def average_scores_by_run(fold_scores: DataFrame) -> DataFrame:
    """Return the number of distinct ``fits`` and each model's mean probability per passenger and run."""
    means = [F.avg(prob).alias(f"p_{model}") for model, prob in probabilities().items()]
    return (
        fold_scores.distinct()
        .groupBy("passenger_id", "run_no")
        .agg(F.count("*").alias("fits"), *means)
    )


def sample_blend_weights(num_draws: int, num_models: int, seed: int) -> np.ndarray:
    """Sample weight vectors uniformly from the simplex by taking the gaps between sorted uniform points."""
    points = np.sort(
        np.random.default_rng(seed).integers(
            WEIGHT_UNITS + 1, size=(num_draws, num_models - 1)
        )
    )
    return np.diff(points, prepend=0, append=WEIGHT_UNITS) / WEIGHT_UNITS


def search_weights(
    scores: DataFrame, models: Sequence[str], num_draws: int, seed: int
) -> Blend:
    """Return the best of ``num_draws`` random weight vectors at predicting ``survived``; ties go to the first."""
    weights = sample_blend_weights(num_draws, len(models), seed)
    counts = count_correct(scores, models, np.arange(num_draws), weights)
    best = counts.orderBy(F.desc("correct"), "draw_id").first()
    draw_id, correct, passengers = best or (0, 0, 0)
    accuracy = correct / passengers if passengers else None
    return Blend(
        draw_id, dict(zip(models, weights[draw_id].tolist())), passengers, accuracy
    )


def score_draws(
    scores: DataFrame, draws: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`count_correct` for a table of ``draw_id`` and ``w_<model>``, in chunks if too large to broadcast."""
    weight_cols = [f"w_{model}" for model in STORED_MODELS]
    num_chunks = max(1, math.ceil(draws.count() / MAX_BROADCAST_DRAWS))
    chunk_counts = []
    for chunk_id in range(num_chunks):
        candidates = (
            draws.where(F.pmod(F.xxhash64("draw_id"), num_chunks) == chunk_id)
            .toArrow()
            .to_pandas()
        )
        counts = count_correct(
            scores,
            STORED_MODELS,
            candidates["draw_id"].to_numpy(),
            candidates[weight_cols].to_numpy(),
            by,
        )
        chunk_counts.append(
            materialize(counts, "draw_counts") if num_chunks > 1 else counts
        )
    return reduce(DataFrame.union, chunk_counts)


def with_accuracy(draws: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``correct``, ``passengers`` and ``accuracy``, evaluated on ``scores``, to every row of ``draws``."""
    with_counts = draws.join(score_draws(scores, draws), "draw_id", "left").fillna(
        0, ["correct", "passengers"]
    )
    return with_counts.withColumn("accuracy", F.try_divide("correct", "passengers"))


def select_best_blend(scores: DataFrame, draws: DataFrame) -> Blend:
    """Return the most accurate blend in ``draws``, breaking ties by smallest ``draw_id``."""
    best = with_accuracy(draws, scores).orderBy(F.desc("correct"), "draw_id").first()
    if best is None:
        raise ValueError("There are no candidate weights to choose from.")
    weights = {model: best[f"w_{model}"] for model in STORED_MODELS}
    return Blend(best.draw_id, weights, best.passengers, best.accuracy)


def count_correct(
    scores: DataFrame,
    models: Sequence[str],
    draw_ids: np.ndarray,
    weights: np.ndarray,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``correct`` predictions and total ``passengers``, grouped by the ``by`` columns and ``draw_id``."""
    if len(weights) > 2 * MAX_BROADCAST_DRAWS:
        raise ValueError(
            f"{len(weights)} candidates are too many to broadcast; pass them to score_draws."
        )
    spark = scores.sparkSession
    prob_cols = [f"p_{model}" for model in models]
    keys = list(by)
    broadcast_candidates = spark.sparkContext.broadcast((draw_ids, weights))

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, weight_matrix = broadcast_candidates.value
        correct = defaultdict(int)
        passengers = defaultdict(int)
        for batch in batches:
            for (*group, survived), rows in batch.groupby([*keys, "survived"]):
                positives = _count_positive_predictions(
                    rows[prob_cols].to_numpy(), weight_matrix
                )
                correct[tuple(group)] += (
                    positives if survived else len(rows) - positives
                )
                passengers[tuple(group)] += len(rows)
        for group, correct_counts in correct.items():
            counts = {
                "draw_id": ids,
                "correct": correct_counts,
                "passengers": passengers[group],
            }
            yield pd.DataFrame(dict(zip(keys, group)) | counts)

    key_fields = [f"{key} {scores.schema[key].dataType.simpleString()}" for key in keys]
    schema = ", ".join(
        [*key_fields, "draw_id bigint", "correct bigint", "passengers bigint"]
    )
    # Rows are narrow but CPU-intensive, so size-based partitioning would leave most cores idle.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(scores.inputFiles())
    )
    repartitioned = scores.select(*keys, "survived", *prob_cols).repartition(
        num_partitions
    )
    totals = [F.sum(name).alias(name) for name in ("correct", "passengers")]
    return (
        repartitioned.mapInPandas(count_partition, schema)
        .groupBy(*keys, "draw_id")
        .agg(*totals)
    )


def _count_positive_predictions(probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    always_positive = probs.min(axis=1) > DEFAULT_THRESHOLD + SAFE_MARGIN
    always_negative = probs.max(axis=1) < DEFAULT_THRESHOLD - SAFE_MARGIN
    ambiguous_probs = probs[~(always_positive | always_negative)]
    positives = np.full(len(weights), always_positive.sum(), dtype=np.int64)
    for draw_start in range(0, len(weights), TILE_DRAWS):
        tile = slice(draw_start, draw_start + TILE_DRAWS)
        for row_start in range(0, len(ambiguous_probs), TILE_ROWS):
            predictions = (
                ambiguous_probs[row_start : row_start + TILE_ROWS] @ weights[tile].T
                >= DEFAULT_THRESHOLD
            )
            positives[tile] += predictions.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return positives
