"""Tests that removing repeated word windows matches a brute-force scan of the corpus."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm import substring_dedup
from kinfold.llm.arrays import WordBuffer
from kinfold.llm.substring_dedup import WindowConfig, remove_repeated_windows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    random_words,
    table,
    split_words,
)


def brute_force_dedup(rows, window_size):
    first_occurrences, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if first_occurrences.setdefault(
                tuple(words[start : start + window_size]), (doc_id, start)
            ) != (doc_id, start):
                removed_positions.update(range(start, start + window_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, deduplicated_text, len(words), len(removed_positions)] += 1
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    passage = random_words(rng, 60)
    line = random_words(rng, 8)
    shared_spans = [passage, passage[9:40], line, []]
    word_lists = [
        random_words(rng, 25) + rng.choice(shared_spans) + random_words(rng, 9)
        for _ in range(90)
    ]
    word_lists += [
        passage[:19],
        passage[:20],
        passage * 3,
        ["same"] * 300,
        rng.choices("ab", k=3_000),
    ]
    word_lists += [
        random_words(rng, 30_000) + passage,
        ["語" * 50 + str(i % 25) for i in range(70)],
    ]
    texts = [rng.choice([" ", "\n", " \t\r\n"]).join(words) for words in word_lists]
    texts += [None, "", " \n ", " ".join(passage).upper(), "\xa0".join(passage)]
    ids = rng.sample(range(-50, 2**40), len(texts) - 1) + [-7]
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[1], " ".join(random_words(rng, 70))),
        (None, texts[0]),
    ]


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(),
        WindowConfig(bucket_words=1_500),
        WindowConfig(5, 5, 4_000),
        WindowConfig(3, 1, 900),
    ],
)
def test_matches_brute_force(spark, rows, windows):
    result_rows = remove_repeated_windows(table(spark, rows), windows).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result_rows
    )
    assert actual == brute_force_dedup(rows, windows.words)
    assert_extra_columns_preserved(result_rows)


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        WordBuffer,
        "hashes",
        lambda _, starts, stops: np.zeros(len(starts), dtype=np.uint64),
    )
    starts = np.arange(4)
    is_duplicate = substring_dedup._is_duplicate(
        WordBuffer(pa.array(["a b c a b"])), starts, starts + 2, starts
    )
    assert is_duplicate.tolist() == [False, False, False, True]


def test_line_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(1)
    config = WindowConfig(bucket_words=4_000)
    line = random_words(rng, 19)
    rows = [
        (doc_id, " ".join(random_words(rng, 3) + line + random_words(rng, 3)))
        for doc_id in range(2_000)
    ]
    texts_df = table(spark, rows).selectExpr("doc_id", "0 AS variant", "text")
    _, hot_minimisers = substring_dedup._find_hot_minimisers(texts_df, config)
    batches = texts_df.toArrow().combine_chunks().to_batches()
    (shuffle_blocks,) = substring_dedup._pack_shuffle_blocks(
        config, 20, SimpleNamespace(value=hot_minimisers), batches
    )
    sizes = [len(strings) for strings in shuffle_blocks["strings"].to_pylist()]
    assert len(sizes) == 20 and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    actual = (
        remove_repeated_windows(table(spark, rows))
        .select("doc_id", "text", "n_words", "n_removed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, 20)
