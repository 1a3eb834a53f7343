"""Tests that rule sets keep only data that can change a prediction and still log every change. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinfold.operators import rules
from kinfold.operators.groups import TICKET_GROUPING
from kinfold.sources.tables import read_passengers


@pytest.mark.parametrize(
    "overrides",
    [rules.composite_overrides, rules.conservative_overrides, rules.final_overrides],
)
def test_overrides_avoid_sort_merge_join(
    spark, small_dir, as_if_large, capsys, overrides
):
    overrides(read_passengers(spark, small_dir)).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_filtered_grouping_drops_other_totals_and_avoids_hot_key_skew(
    spark, as_if_large
):
    ticket = (
        F.when(F.col("id") < 6_000, "hot")
        .when(F.col("id") < 6_002, "pair")
        .otherwise(F.col("id").cast("string"))
    )
    passengers_df = spark.range(18_000).select(
        F.col("id").alias("passenger_id"), ticket.alias("ticket")
    )
    totals_df = TICKET_GROUPING.totals(passengers_df.withColumn("survived", F.lit(0)))
    joined_df = TICKET_GROUPING.where(TICKET_GROUPING.size == 2).attach(
        passengers_df, totals_df
    )
    partition_ids, ticket_sizes = zip(
        *joined_df.select(F.spark_partition_id(), "ticket_size").collect()
    )
    assert Counter(ticket_sizes) == {6_000: 6_000, 2: 2, None: 11_998}
    assert max(Counter(partition_ids).values()) < 3_000
