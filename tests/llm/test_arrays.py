"""Tests that the array-backed text buffers match plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.arrays import CodePointBuffer, WordBuffer, slice_by_weight
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.text("aAbé語😀\0 \t\n\x0b\x1c\xa0.7", max_size=30), max_size=5
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_buffer_splits_on_ascii_whitespace(texts):
    words = WordBuffer(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(words.firsts[:-1], words.firsts[1:]) == [
        "".join(f"{word} " for word in split_words(text)).encode() for text in texts
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_ngram_hashes_match_iff_words_match(texts):
    words = WordBuffer(pa.array(texts * 2, pa.string()))
    starts = np.arange(len(words) - 1)
    strings = words.strings(starts, starts + 2)
    hashes = words.hashes(starts, starts + 2).tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_code_point_buffer_normalizes_text_and_maps_to_original_offsets(texts):
    code_points = CodePointBuffer(pa.array(texts, pa.string()), np.strings.isalnum)
    for row, text in enumerate(texts):
        positions = np.arange(*code_points.offsets[row : row + 2])
        normalized = "".join(map(chr, code_points.points[positions]))
        assert normalized == re.sub(r"\W+", " ", f" {text} ".lower())
        original_offsets = code_points.origins(
            row, positions[code_points.points[positions] != ord(" ")]
        )
        assert original_offsets.tolist() == [
            position for position, char in enumerate(text) if char.isalnum()
        ]


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slice_by_weight_covers_input_and_respects_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)
