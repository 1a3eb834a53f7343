"""Exact quantiles computed without collecting a group's values in a single task.

Spark's ``percentile`` holds all distinct values of a group in memory. Here values are first counted in
narrow buckets, and only the buckets that contain a target rank are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets have equal width on a log scale: about 0.02% of the value.
BUCKETS_PER_LOG_UNIT = 4096


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, as ``count``."""
    return df.where(F.col("value").isNotNull()).groupBy(*keys, "value").count()


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return one row per group and ``quantile``, with the linearly interpolated ``value`` and sample size ``known``.

    ``counts`` must have non-null ``keys``, ``value`` and ``count`` columns; a value may appear in several rows.
    """
    value, count = F.col("value"), F.col("count")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    # A nullable bucket would add a filter to only one side of the join, and the input would be read twice.
    bucketed_df = counts.withColumn("band", F.zeroifnull(bucket))

    quantile = F.lit([float(quantile) for quantile in quantiles])[F.col("number")]
    target_rank = quantile * (F.col("known") - 1)
    low_rank = F.floor(target_rank)
    high_rank = F.ceil(target_rank)
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "known": F.sum(count).over(group_window),
                "below": F.sum(count).over(group_window.orderBy("band")) - count,
            }
        )
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.lit(len(quantiles) - 1)))
        )
        .where((F.col("below") <= high_rank) & (F.col("below") + count > low_rank))
        .drop("count")
    )

    # A quantile's low and high ranks fall in the same bucket or in two consecutive non-empty buckets.
    running_window = (
        Window.partitionBy(*keys, "number")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds_df = (
        bucketed_df.join(target_buckets, [*keys, "band"])
        .withColumn(
            "next_rank",
            F.first("below").over(running_window) + F.sum(count).over(running_window),
        )
        .groupBy(*keys, "number", "known")
        .agg(
            F.min(F.when(F.col("next_rank") > low_rank, value)).alias("low"),
            F.min(F.when(F.col("next_rank") > high_rank, value)).alias("high"),
        )
    )
    low = F.col("low")
    high = F.col("high")
    weight = target_rank - low_rank
    interpolated = F.when(low == high, low).otherwise(
        low * (1 - weight) + high * weight
    )
    return bounds_df.select(
        *keys, quantile.alias("quantile"), "known", interpolated.alias("value")
    )
