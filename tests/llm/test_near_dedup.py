"""Tests that Chosen Path trees find the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm import near_dedup
from kinfold.llm.chosen_paths import (
    LEVELS_PER_TASK,
    SimilarityConfig,
    expand_nodes,
    compute_sketches,
    sparsify_pairs,
    to_token_matrix,
)
from kinfold.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    random_words,
    connected_components,
    table,
    split_words,
)


def brute_force_dedup(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    components = connected_components(shingle_sets, edges)
    return {
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    }


def replace_random_words(rng, words, num_edits):
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        random_words(rng, 1)[0] if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-9, 10**6), len(texts)), texts))


def collect_duplicate_groups(spark, rows, config=SimilarityConfig()):
    groups = find_near_duplicate_groups(table(spark, rows), config).collect()
    assert len(groups) == len(set(groups))
    return set(map(tuple, groups))


def test_matches_brute_force_on_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(0)
    base_words = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    long_words = random_words(rng, 40_000)
    boundary_words = random_words(rng, 105)
    word_lists = [base_words] * 40 + [
        replace_random_words(rng, base_words, rng.choice([1, 1, 4, 5, 12]))
        for _ in range(160)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    word_lists += [
        long_words,
        replace_random_words(rng, long_words, 300),
        boundary_words[:79],
        boundary_words[:104],
        boundary_words[27:],
        ["same"] * 9,
        ["same"] * 90,
    ]
    texts = [
        *map(" ".join, word_lists),
        "Two  Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
        None,
        None,
        "",
        " ",
        " ",
    ]
    rows = assign_random_ids(rng, texts)
    assert collect_duplicate_groups(
        spark, [*rows, rows[0], rows[50], (None, texts[0])]
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("tile_members", [1_024, 16])
def test_oversized_nodes_are_split_within_or_across_tasks(
    spark, monkeypatch, tile_members
):
    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", tile_members)
    monkeypatch.setattr(near_dedup, "MAX_COUNTS", 2)
    rng = random.Random(1)
    template = random_words(rng, 84)
    variants = [template + random_words(rng, 20) for _ in range(100)]
    word_lists = variants + [words[:-3] + random_words(rng, 3) for words in variants]
    rows = assign_random_ids(rng, list(map(" ".join, word_lists)))
    assert collect_duplicate_groups(
        spark, rows, SimilarityConfig(node_limit=12)
    ) == brute_force_dedup(rows)


def verify_pairs_in_one_tile(spark, texts):
    """Return the verified edges among ``texts``, using identical sketches so that every pair is a candidate."""
    sketches_df = near_dedup._sketch_documents(
        table(spark, [(doc_id, "same") for doc_id in range(len(texts))]),
        SimilarityConfig(),
    )
    tile_df = sketches_df.selectExpr(
        "*", "doc_id AS component", "3 AS depth", "0L AS tile", "0L AS bundle"
    )
    documents_df = table(spark, list(enumerate(texts))).select("doc_id", "text")
    known_pairs_df = spark.createDataFrame([], "a bigint, b bigint")
    return near_dedup._find_links_in_tiles(
        tile_df, known_pairs_df, documents_df, SimilarityConfig()
    ).collect()


def test_dense_group_needs_one_comparison_per_document(spark):
    shared_text = " ".join(random_words(random.Random(5), 50))
    edges = verify_pairs_in_one_tile(
        spark, [f"{shared_text} {doc_id}" for doc_id in range(100)]
    )
    assert len(edges) == 99
    assert connected_components(range(100), edges) == dict.fromkeys(range(100), 0)


def test_false_positive_candidates_do_not_hide_true_edges(spark):
    edges = verify_pairs_in_one_tile(
        spark, [f"kind {doc_id % 3}" for doc_id in range(30)]
    )
    assert connected_components(range(30), edges) == {
        doc_id: doc_id % 3 for doc_id in range(30)
    }


@pytest.mark.parametrize("count", [0, 200, 201, 5_000])
def test_sparsify_pairs_preserves_connected_components(count):
    rng = np.random.default_rng(count)
    labels = rng.integers(-90, 90, 200)
    candidate_pairs = rng.integers(200, size=(2, count))
    pairs, is_sparsified = sparsify_pairs(
        iter(np.array_split(candidate_pairs, 7, axis=1)), labels
    )
    assert is_sparsified == (count > len(labels)) and pairs.shape[1] <= len(labels)
    assert connected_components(labels, labels[pairs].T) == connected_components(
        labels, labels[candidate_pairs].T
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = random.Random(2)
    word_lists = [random_words(rng, 44) for _ in range(1_000)]
    rows = list(
        enumerate(" ".join(words[:size]) for words in word_lists for size in (34, 44))
    )
    assert (
        sum(not is_kept for *_, is_kept in collect_duplicate_groups(spark, rows))
        >= 1_000 * SimilarityConfig().recall
    )


def test_meets_target_recall_when_documents_share_a_template(spark):
    rng = random.Random(3)
    template = random_words(rng, 58)
    # Each pair shares 60 of its 80 shingles. Any other two documents share 54 of 86, which is below the threshold.
    prefixes = [[*template, f"pair{i}", *random_words(rng, 5)] for i in range(1_500)]
    rows = list(
        enumerate(
            " ".join([*prefix, side, *random_words(rng, 9)])
            for prefix in prefixes
            for side in "xy"
        )
    )
    groups = collect_duplicate_groups(spark, rows)
    assert all(
        component in (doc_id, doc_id - doc_id % 2) for doc_id, _, component, _ in groups
    )
    assert (
        sum(not is_kept for *_, is_kept in groups)
        >= len(prefixes) * SimilarityConfig().recall
    )


def test_pairs_at_threshold_share_a_node_after_twenty_levels():
    rng = random.Random(4)
    config = SimilarityConfig()
    num_pairs = 2_000
    word_lists = [random_words(rng, 204) for _ in range(num_pairs)]
    sketches = compute_sketches(
        config,
        pa.array(
            [" ".join(words[:size]) for words in word_lists for size in (154, 204)]
        ),
    )
    tokens = to_token_matrix(sketches.field("tokens"))
    rows, nodes = np.repeat(np.arange(num_pairs), config.trees), np.tile(
        config.roots, num_pairs
    )
    for depth in np.arange(20):
        (rows, nodes), (_, other_nodes) = [
            expand_nodes(config, tokens[side::2], rows, nodes, depth) for side in (0, 1)
        ]
        rows, nodes = rows[nodes == other_nodes], nodes[nodes == other_nodes]
    assert len(np.unique(rows)) >= num_pairs * config.recall


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(percent=50),
        SimilarityConfig(percent=90, recall=0.9999),
    ],
)
def test_meets_target_recall_at_every_reachable_depth(similarity):
    max_depth = (
        near_dedup.MAX_COUNTS * near_dedup.LEVELS_PER_COUNT + LEVELS_PER_TASK - 1
    )
    assert (
        min(
            similarity.recall_with(similarity.trees, depth)
            for depth in range(max_depth + 1)
        )
        >= similarity.recall
    )


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
        < SimilarityConfig(recall=0.9999).trees
    )
    assert SimilarityConfig(percent=100).trees == 1


def test_keeps_only_smallest_id_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "c"),
        (4, "C"),
        (5, None),
        (6, ""),
        (None, "a b"),
    ]
    deduplicated = drop_near_duplicates(table(spark, rows)).collect()
    assert {row[:2] for row in deduplicated} == set(rows) - {(3, "a b"), (4, "C")}
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_duplicate_groups(spark, rows) == brute_force_dedup(rows)
