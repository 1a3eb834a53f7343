"""Tests that candidate filtering is lossless: leaks match a brute-force alignment of every passage with every text.

The benchmark items and their corrupted copies are synthetic.
"""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from kinfold.llm import decontamination
from kinfold.llm.decontamination import EXCERPTS, PassageConfig, find_leaks
from tests.llm.corpus import assert_extra_columns_preserved, random_words, table

ITEM_SCHEMA = "item_id bigint, text string"
SHORT_PASSAGES = PassageConfig(
    length=40, stride=15, min_length=12, edit_percent=15, q=4
)


def folded(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def min_edit_distance(passage, text):
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros_like(offsets)
    for char in passage:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (code_points != ord(char)))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_leaks(text, items, config):
    leaks = []
    for item_id, item in sorted({(item_id, folded(item)) for item_id, item in items}):
        length = min(len(item), config.length)
        starts = {*range(0, len(item) - length, config.stride), len(item) - length}
        distances = [
            min_edit_distance(item[start : start + length], folded(text))
            for start in starts
        ]
        matches = [
            distance
            for distance in distances
            if distance <= config.edit_budget(length) and length >= config.min_length
        ]
        leaks += [(item_id, len(matches), min(matches))] if matches else []
    return leaks


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "z", text[index] + "z"]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "passages",
    [
        PassageConfig(),
        EXCERPTS,
        SHORT_PASSAGES,
        replace(SHORT_PASSAGES, shard_characters=250),
    ],
)
def test_leaks_match_brute_force_alignment(spark, monkeypatch, passages):
    monkeypatch.setattr(decontamination, "CHUNK_HITS", 1_000)
    rng = random.Random(0)
    items = [
        *enumerate(
            " ".join(random_words(rng, num_words, "abcdé"))
            for num_words in (1, 4, 10, 20, 45)
        ),
        (5, "ab " * 30),
    ]
    corrupted_items = [
        apply_random_edits(rng, text, len(text) * rate // 100)
        for _, text in items
        for rate in range(0, 28, 3)
    ]
    texts = [
        " ".join([*random_words(rng, rng.choice([0, 12]), "abcdé"), text])
        for text in corrupted_items
    ]
    texts += [
        items[4][1][start:stop] for start, stop in ((0, 60), (60, 130), (35, 170))
    ]
    texts += [items[3][1].upper().replace(" ", ",\n"), None, ""]
    items += [items[3], (6, None), (7, "")]
    results = find_leaks(
        table(spark, [*enumerate(texts), (0, texts[0])]),
        table(spark, items, ITEM_SCHEMA),
        passages,
    ).collect()
    assert (
        len(results) == len(texts) + 1
        and 10 < sum(row.contaminated for row in results) < len(texts) - 10
    )
    for row in results:
        assert [leak[:3] for leak in row.leaks] == brute_force_leaks(
            row.text, items, passages
        )
    assert_extra_columns_preserved(results)


def test_detects_56_character_excerpt_at_any_offset(spark):
    item = "".join(random_words(random.Random(3), 50))
    rows = [
        (size, f"xyz{item[start : start + size]}xyz")
        for size in (55, 56, 75)
        for start in range(len(item) - size + 1)
    ]
    results = find_leaks(
        table(spark, rows), table(spark, [(1, item)], ITEM_SCHEMA)
    ).collect()
    assert {(row.doc_id, row.contaminated) for row in results} == {
        (55, False),
        (56, True),
        (75, True),
    }


def test_short_items_require_exact_whole_word_match(spark):
    items = ["Which river flows through Abcd?", "Q", "k" * 39, "m" * 40, "?", None]
    texts = [
        "So: which RIVER flows through abcd.",
        "q",
        "k" * 39,
        "m" * 40,
        "Which river flows through Abcde? qq",
        "",
    ]
    results = find_leaks(
        table(spark, list(enumerate(texts))),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
    ).collect()
    leaks = [
        (row.doc_id, *leak[:3], row.text[leak.start : leak.end])
        for row in results
        for leak in row.leaks
    ]
    assert sorted(leaks) == [
        (i, i, 1, 0, text) for i, text in enumerate([texts[0][4:-1], *texts[1:4]])
    ]


def test_detects_copy_when_every_excerpt_contains_all_edits(spark):
    item = "".join(random_words(random.Random(4), 50))[:100]
    rows = [(1, item[:46] + "z" * 8 + item[54:])]
    (leak,) = (
        find_leaks(table(spark, rows), table(spark, [(1, item)], ITEM_SCHEMA))
        .first()
        .leaks
    )
    assert leak[:3] == (1, 1, 8)


@pytest.mark.usefixtures("as_if_large")
def test_sharded_benchmark_does_not_materialize_document_text(spark, monkeypatch):
    rng = random.Random(2)
    materialized = []
    original_materialize = decontamination.materialize
    items = [" ".join(random_words(rng, 12)) for _ in range(6)]
    doc_items = [
        (1, [0, 1, 2, 3, 4, 5]),
        (2, [1]),
        (2, [1]),
        (2, [2, 3]),
        (2, []),
        (None, [0, 4]),
        (None, [5]),
        (None, []),
    ]
    rows = [
        (doc_id, " ".join(["unique", *[items[item_id] for item_id in item_ids]]))
        for doc_id, item_ids in doc_items
    ]

    def materialize_spy(df, name):
        result_df = original_materialize(df, name)
        materialized.append(repr(result_df.collect()))
        return result_df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark_df = table(spark, list(enumerate(items)), ITEM_SCHEMA)
    results = find_leaks(
        table(spark, rows), benchmark_df, PassageConfig(shard_characters=130)
    ).collect()
    leak_counts = Counter(
        (row.doc_id, *[leak.item_id for leak in row.leaks]) for row in results
    )
    assert leak_counts == Counter((doc_id, *item_ids) for doc_id, item_ids in doc_items)
    assert len(materialized) > 2 and "unique" not in "".join(materialized)


def test_leak_offsets_refer_to_original_text_in_long_document(spark):
    rng = random.Random(1)
    item = " ".join(random_words(rng, 50))
    prefix = " -- 😀 ".join(random_words(rng, 150_000))
    rows = [(None, f"{prefix}\n\n{item.title()}! The end.")]
    (leak,) = (
        find_leaks(table(spark, rows), table(spark, [(None, item)], ITEM_SCHEMA))
        .first()
        .leaks
    )
    assert (leak.item_id, leak.edits, rows[0][1][leak.start : leak.end]) == (
        None,
        0,
        item.title(),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "word " * 30)]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_tables_have_no_leaks(spark, rows, items):
    results = find_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA)).collect()
    assert [(row.contaminated, row.leaks) for row in results] == [(False, [])] * len(
        rows
    )
