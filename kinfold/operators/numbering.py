"""Consecutive row numbers within groups of any size.

A plain window function sorts a whole group in one task. Here the data is range-partitioned instead; rows
are numbered within each partition and offset by their group's row count in the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.sources.workspace import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order, per group of non-null ``keys`` (global if ``keys`` is empty)."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    index_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    # Range boundaries are resampled on each evaluation, so materialize the partitions before counting them.
    indexed_df = materialize(sorted_df.withColumns(index_cols), "slices")

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats = indexed_df.groupBy(*keys, "slice").agg(
        F.count("*").alias("rows"), F.min("position").alias("start")
    )
    offset = F.zeroifnull(F.sum("rows").over(preceding_window)) - F.col("start") + 1
    joined_df = indexed_df.join(
        partition_stats.select(*keys, "slice", offset.alias("shift")),
        [*keys, "slice"],
        "left",
    )
    return joined_df.select(
        *df.columns, (F.col("position") + F.col("shift")).alias(output_col)
    )
