"""Repeated stratified k-fold assignment, stored in an array column ``folds`` with one entry per repeat."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default cross-validation settings, also used for the stored out-of-fold scores.
NUM_FOLDS = 5
NUM_REPEATS = 3
SEED = 42

NO_FOLD = -1
MIN_BUCKET_BITS = 8


class FoldSplit(NamedTuple):
    """A cross-validation split whose training set is every labelled row where ``folds[repeat]`` is not ``fold``."""

    repeat: int
    fold: int


FULL_TRAIN_SPLIT = FoldSplit(0, NO_FOLD)


def make_fold_splits(
    folds: int = NUM_FOLDS, repeats: int = NUM_REPEATS, first_repeat: int = 0
) -> list[FoldSplit]:
    """Return one split for each held-out fold of each repeat."""
    return [
        FoldSplit(first_repeat + repeat, fold)
        for repeat in range(repeats)
        for fold in range(folds)
    ]


def with_stratified_folds(
    df: DataFrame,
    folds: int = NUM_FOLDS,
    repeats: int = NUM_REPEATS,
    seeds: Sequence[int] = (SEED,),
) -> DataFrame:
    """Add a ``folds`` column with ``repeats`` entries per seed; it is null for unlabelled rows.

    In each repeat, the passengers of each class are ranked by a seeded hash of their id and split into
    equal-sized ranges. Fold sizes therefore differ by at most one, regardless of input partitioning. Only the
    range boundaries are collected; the fold is then a column expression, so the passengers are never shuffled.
    """
    # With the id as its last argument the hash is one-to-one, so there are no collisions between passengers.
    hashes = F.array(
        *[
            F.expr(f"xxhash64({seed}, {repeat}, passenger_id)")
            for seed in seeds
            for repeat in range(repeats)
        ]
    )
    is_labelled = F.col("survived").isNotNull()
    hashed_df = df.where(is_labelled).select(
        "survived", F.posexplode(hashes).alias("repeat_no", "lot")
    )
    boundaries = [[[] for _ in range(repeats * len(seeds))] for _ in (0, 1)]
    for survived, repeat, boundary in sorted(
        _compute_fold_boundaries(hashed_df, folds).collect()
    ):
        boundaries[survived][repeat].append(boundary)

    class_boundaries = F.lit(boundaries).cast("array<array<array<bigint>>>")[
        F.col("survived")
    ]
    fold_ids = F.zip_with(
        hashes,
        class_boundaries,
        lambda h, bounds: F.size(F.filter(bounds, lambda b: b <= h)),
    )
    return df.withColumn("folds", F.when(is_labelled, fold_ids))


def explode_repeats(df: DataFrame) -> DataFrame:
    """Explode ``folds`` into one row per repeat, adding ``repeat_no`` and ``fold_no``."""
    return df.select("*", F.posexplode("folds").alias("repeat_no", "fold_no"))


def explode_fold_splits(df: DataFrame, fold_splits: Sequence[FoldSplit]) -> DataFrame:
    """Replicate each row per split, adding ``fit`` (the split index), ``repeat_no``, ``fold_no`` and ``is_fitted``.

    ``is_fitted`` marks the split's training rows. The ``folds`` column is only required if a split holds out a fold.
    """
    repeats, folds = (F.lit(list(values))[F.col("fit")] for values in zip(*fold_splits))
    is_training_row = F.col("survived").isNotNull()
    if any(split != FULL_TRAIN_SPLIT for split in fold_splits):
        is_training_row &= F.col("folds")[repeats] != folds
    exploded_df = df.withColumn(
        "fit", F.explode(F.sequence(F.lit(0), F.lit(len(fold_splits) - 1)))
    )
    return exploded_df.withColumns(
        {"repeat_no": repeats, "fold_no": folds, "is_fitted": is_training_row}
    )


def _compute_fold_boundaries(hashed_df: DataFrame, folds: int) -> DataFrame:
    """Return the lowest hash of each fold after the first, per class and repeat.

    Hashes are counted per bucket, and only the buckets that contain a boundary are sorted.
    """
    num_partitions = int(
        hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # With more buckets than shuffle partitions, a bucket is smaller than what any other task sorts.
    bucket_bits = max(num_partitions.bit_length(), MIN_BUCKET_BITS)
    bucketed_df = hashed_df.withColumn("band", F.shiftright("lot", 64 - bucket_bits))
    stratum_keys = ["survived", "repeat_no"]
    stratum_window = Window.partitionBy(*stratum_keys)
    # The two classes round in opposite directions, so their remainders go to different folds.
    first_rank = F.floor(
        (F.col("total") * F.col("fold_no") + F.col("survived") * (folds - 1)) / folds
    )
    target_buckets = (
        bucketed_df.groupBy(*stratum_keys, "band")
        .count()
        .withColumn("total", F.sum("count").over(stratum_window))
        .withColumn(
            "below",
            F.sum("count").over(stratum_window.orderBy("band")) - F.col("count"),
        )
        .withColumn("fold_no", F.explode(F.lit(list(range(1, folds)))))
        .withColumn("position", first_rank - F.col("below") + 1)
        .where(F.col("position").between(1, F.col("count")))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum_keys, "fold_no").orderBy("lot")
    )
    # Safe to broadcast: there is at most one target bucket per class, repeat and fold.
    candidates_df = bucketed_df.join(
        F.broadcast(target_buckets), [*stratum_keys, "band"]
    )
    boundaries_df = candidates_df.withColumn(
        "is_first", rank_in_bucket == F.col("position")
    ).where("is_first")
    return boundaries_df.select(*stratum_keys, "lot")
