"""Test tree training on rows pooled into cells, where cost scales with distinct inputs but every row is counted."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from kinfold.learning.blocks import Block
from kinfold.learning.boosting import BoostedTrees, fit_boosted_trees
from kinfold.learning.cross_validation import Experiment, cross_validate
from kinfold.learning.encoding import Encoder
from kinfold.learning.folded_set import CrossValidationSet
from kinfold.learning.forest import Forest, bootstrap_copies
from kinfold.learning.training_set import SAMPLING_KEYS_PER_ROW, TrainingSet
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import FULL_TRAIN_SPLIT
from tests.helpers import to_pandas_by_id


def test_boosting_needs_no_extra_queries_when_a_fit_spans_tasks(spark, monkeypatch):
    df = spark.range(6_000).select(
        F.col("id").alias("passenger_id"),
        F.pmod(F.hash("id"), F.lit(20)).alias("age"),
        (F.pmod(F.xxhash64("id", "id"), F.lit(25)) < F.col("age"))
        .cast("int")
        .alias("survived"),
        F.array((F.col("id") % 2).cast("int")).alias("folds"),
    )
    experiment = Experiment(
        FeatureSet.of("age"),
        {"boost": BoostedTrees(8, rate=0.3, row_share=0.7)},
        folds=2,
        repeats=1,
    )
    original_summarize = TrainingSet.summarize
    columns_per_query = []
    monkeypatch.setattr("kinfold.learning.boosting.LEVELS_PER_CACHE", 13)
    baseline = to_pandas_by_id(cross_validate(df, experiment))

    def spy_summarize(training_set, *args):
        columns_per_query.append(training_set.rows.columns)
        return original_summarize(training_set, *args)

    monkeypatch.setattr("kinfold.learning.training_set.MAX_ROWS_PER_TASK", 150)
    monkeypatch.setattr(TrainingSet, "summarize", spy_summarize)
    assert (
        to_pandas_by_id(cross_validate(df, experiment)).p_boost.tolist()
        == baseline.p_boost.tolist()
    )
    assert len(columns_per_query) == 3 and not any(
        "lot" in columns for columns in columns_per_query
    )


def test_pooled_sampling_matches_row_level_sampling():
    rng, num_rows = np.random.default_rng(0), 100_000
    encoder = Encoder(
        FeatureSet.of("age sex"),
        np.zeros(1),
        np.ones(1),
        [np.array([0.001, 0.9])],
        np.array([1]),
    )
    columns = {
        "lot": rng.integers(-(2**63), 2**63, num_rows),
        "survived": (rng.random(num_rows) < 0.1).astype(int),
        "age": rng.random(num_rows),
        "sex_code": (rng.random(num_rows) < 0.9).astype(int),
    }
    row_block = Block(0, columns, encoder)
    pooled_block = row_block.pooled()
    cell_ids = (
        6 * columns["survived"] + 3 * columns["sex_code"] + row_block.bins()["age_bin"]
    )
    cell_ids = np.unique(cell_ids, return_inverse=True)[1]
    assert np.array_equal(pooled_block.members, np.bincount(cell_ids))
    assert np.array_equal(
        pooled_block.drawn(0.8, 1, 2),
        np.bincount(cell_ids, row_block.draw(1, 2) <= 0.8),
    )
    bootstrap_counts = bootstrap_copies((row_block.draw(3) * 2.0**64).astype(np.uint64))
    assert np.array_equal(
        pooled_block.tally(bootstrap_copies, 3), np.bincount(cell_ids, bootstrap_counts)
    )


def build_pooled_age_dataset(spark):
    df = spark.range(6_000).selectExpr(
        "id AS passenger_id",
        "pmod(hash(id), 20) AS age",
        "CAST(pmod(hash(id, 1), 25) < age AS INT) AS survived",
    )
    return CrossValidationSet.store(
        df.withColumn("folds", F.lit([0])),
        FeatureSet.of("age"),
        [FULL_TRAIN_SPLIT],
        True,
    ).pooled()


def test_binary_encoded_columns_reach_tasks_unchanged(spark):
    def compute_totals(block):
        return [
            {
                "drawn": [int(block.drawn(0.5, 1) @ block["age_bin"].astype(int))],
                "all": block.members.sum(),
            }
        ]

    training_set = build_pooled_age_dataset(spark)
    derived_set = training_set.derived(
        lambda block: {"half": block.members / 2},
        ["half"],
        [*training_set.cell_columns, "lot"],
    )
    assert {dtype for _, dtype in derived_set.rows.dtypes[1:]} == {"binary"}
    actual, expected = (
        dataset.summarize(compute_totals, "drawn bigint, all bigint").collect()
        for dataset in (derived_set, training_set)
    )
    assert actual == expected
    assert (
        derived_set.summarize(
            lambda block: [{"half": [block["half"].sum()]}], "half double"
        )
        .first()
        .half
        == 3_000
    )


def test_large_fit_computes_each_bootstrap_sample_once_and_trains_same_forest(
    spark, monkeypatch
):
    forest = Forest(trees=5, depth=3, min_leaf=2)
    original_summarize = TrainingSet.summarize
    columns_per_query = []
    expected = forest.fit(build_pooled_age_dataset(spark), [1]).args

    def spy_summarize(training_set, *args):
        columns_per_query.append(training_set.rows.columns)
        return original_summarize(training_set, *args)

    monkeypatch.setattr("kinfold.learning.training_set.MAX_ROWS_PER_TASK", 150)
    monkeypatch.setattr("kinfold.learning.forest.SAMPLES_PER_CACHE", 3)
    monkeypatch.setattr(TrainingSet, "summarize", spy_summarize)
    assert all(
        map(
            np.array_equal,
            forest.fit(build_pooled_age_dataset(spark), [1]).args,
            expected,
        )
    )
    assert len(columns_per_query) == 6 and not any(
        "lot" in columns for columns in columns_per_query
    )


def test_sampling_keys_are_dropped_once_no_active_model_subsamples_rows(
    spark, monkeypatch
):
    models = [BoostedTrees(1, row_share=0.7), BoostedTrees(2)]
    training_set = build_pooled_age_dataset(spark)
    expected_models = fit_boosted_trees(training_set, [1], models)
    original_summarize = TrainingSet.summarize
    has_sampling_keys = []

    def spy_summarize(training_set, *args):
        has_sampling_keys.append("lot" in training_set.rows.columns)
        return original_summarize(training_set, *args)

    monkeypatch.setattr("kinfold.learning.boosting.LEVELS_PER_CACHE", 3)
    monkeypatch.setattr(TrainingSet, "summarize", spy_summarize)
    for actual, expected in zip(
        fit_boosted_trees(training_set, [1], models), expected_models, strict=True
    ):
        assert np.array_equal(actual.args[1].leaves, expected.args[1].leaves)
    assert has_sampling_keys == [True, False]


def test_partition_count_is_a_multiple_of_cores_when_fits_span_tasks(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "kinfold.learning.training_set.MAX_ROWS_PER_TASK",
        6_000 / SAMPLING_KEYS_PER_ROW / (num_cores + 0.5),
    )
    training_set = build_pooled_age_dataset(spark)
    assert training_set.rows.rdd.getNumPartitions() == 2 * num_cores
    assert training_set.passengers("members").agg(F.sum("members")).first()[0] == 6_000


def test_boosting_counts_labels_without_unpacking_features(spark, monkeypatch):
    training_set = build_pooled_age_dataset(spark)
    original_passengers = TrainingSet.passengers
    unpacked_columns = []
    label_counts = dict(
        training_set.without_lots()
        .passengers()
        .groupBy("survived")
        .sum("members")
        .collect()
    )

    def spy_passengers(*args):
        unpacked_columns.extend(original_passengers(*args).columns)
        return original_passengers(*args)

    monkeypatch.setattr(TrainingSet, "passengers", spy_passengers)
    (model,) = fit_boosted_trees(training_set, [1], [BoostedTrees(1)])
    assert np.allclose(
        model.args[0], np.log((label_counts[1] + 0.5) / (label_counts[0] + 0.5))
    )
    assert unpacked_columns == ["fit", "survived", "members"]


def test_large_cells_compute_each_bootstrap_sample_once_even_in_a_single_task(
    spark, monkeypatch
):
    forest = Forest(5, 3, 2)
    training_set = build_pooled_age_dataset(spark)
    original_summarize = TrainingSet.summarize
    columns_per_query = []
    assert not training_set.is_compact
    expected = forest.fit(replace(training_set, cell_size=1), [1]).args

    def spy_summarize(training_set, *args):
        columns_per_query.append(training_set.rows.columns)
        return original_summarize(training_set, *args)

    monkeypatch.setattr(TrainingSet, "summarize", spy_summarize)
    assert all(map(np.array_equal, forest.fit(training_set, [1]).args, expected))
    assert len(columns_per_query) == 3 and not any(
        "lot" in columns for columns in columns_per_query
    )


def test_measuring_cell_size_does_not_recompute_cells(spark, monkeypatch):
    original_mapped = TrainingSet._mapped
    rows_processed = spark.sparkContext.accumulator(0)

    def spy_mapped(training_set, func, types):
        return original_mapped(
            training_set,
            lambda block: rows_processed.add(int(block.members.sum())) or func(block),
            types,
        )

    monkeypatch.setattr(CrossValidationSet, "_mapped", spy_mapped)
    training_set = build_pooled_age_dataset(spark)
    assert rows_processed.value == 6_000
    assert training_set.cell_size == 6_000 / training_set.passengers("members").count()
