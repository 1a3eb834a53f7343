"""Test that the generic operators return exact results and spread a hot key across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinfold.operators.components import connected_components
from kinfold.operators.lookup import lookup
from kinfold.operators.numbering import with_row_number
from kinfold.operators.quantiles import compute_exact_quantiles, value_counts


def largest_partition_share(df, column):
    """Return the fraction of rows in the largest partition after computing ``column``."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), column).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Build skewed data: a third of the rows share a hot key, a third have a null key, and other keys occur twice."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.floor(F.col("id") / 6).cast("string")
    )
    return spark.range(18_000).select(
        F.col("id").alias("passenger_id"), key.alias("key")
    )


def test_lookup_matches_left_join_without_partition_skew(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    actual_df = lookup(skewed, counts_df, ["key"], "count")
    joined_df = skewed.join(counts_df, "key", "left")
    assert sorted(actual_df.collect()) == sorted(
        joined_df.select(*actual_df.columns).collect()
    )
    assert largest_partition_share(joined_df, "count") > 1 / 3
    assert largest_partition_share(actual_df, "count") < 1 / 6


def test_lookup_does_not_match_salted_null_key_to_real_key(spark):
    df = spark.createDataFrame([(1, None)], "passenger_id bigint, key string")
    lookup_df = df.select(
        F.hash("passenger_id").cast("string").alias("key"), F.lit(1).alias("size")
    )
    assert lookup(df, lookup_df, ["key"], "size").collect() == [(1, None, None)]


def test_hot_key_gets_consecutive_row_numbers_across_partitions(skewed, as_if_large):
    df = skewed.fillna("hot")
    numbered_df = with_row_number(df, ["key"], [F.desc("passenger_id")], "number")
    actual = numbered_df.toPandas()
    assert (
        actual.number == actual.groupby("key").passenger_id.rank(ascending=False)
    ).all()
    assert largest_partition_share(numbered_df, "number") < 1 / 2


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.floats(-1e12, 1e12) | st.sampled_from([0.0, 7.25, 7.2501]), min_size=1
        ),
        min_size=8,
    )
)
def test_exact_quantiles_match_numpy(spark, groups):
    quantiles = [0.0, 0.25, 0.5, 0.9, 1.0]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(rows, "key int, value double"), ["key"]
    )
    actual = sorted(compute_exact_quantiles(counts_df, ["key"], quantiles).collect())
    expected = np.ravel([np.quantile(group, quantiles) for group in groups])
    assert [row.value for row in actual] == pytest.approx(expected, rel=1e-9, abs=1e-3)
    assert [row.known for row in actual[:: len(quantiles)]] == [
        len(group) for group in groups
    ]


def test_connected_components_of_chain_and_star_graphs_spanning_many_batches(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("kinfold.operators.components.CHUNK_EDGES", 40)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    chain = random.Random(0).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_000, leaf) for leaf in range(2_000, 2_500)],
        (3_000, 3_001),
    ]
    edges += [(3_001, 3_000), (4_000, 4_000), (5_000, None)]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).toPandas()
    components = sorted(sorted(nodes) for _, nodes in actual.groupby("component").node)
    assert components == [list(range(1_000)), list(range(2_000, 2_500)), [3_000, 3_001]]
