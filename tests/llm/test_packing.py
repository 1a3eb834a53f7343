"""Tests that packing preserves token IDs exactly and produces sequences that need no padding."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinfold.llm.jobs import build_sequence_manifest
from kinfold.llm.packing import pack_documents, split_into_pieces
from kinfold.llm.tokens import BatchTokenizer
from tests.llm.corpus import random_words, table

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!7aZéя語😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return BatchTokenizer(
        Path(path).read_text(encoding="utf-8")
    ), make_reference_encoder(path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, num_words)) for num_words in (1, 7, 300, 900, 40_000)
    ]
    return [
        *enumerate([*texts, None, "", " \n", "a" + " a" * 2046, "語" * 900]),
        (2, texts[2]),
        (None, "no id"),
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunk_lookup_matches_whole_text_tokenization(encoders, texts):
    batch_tokenizer, reference_encode = encoders
    ((_, ids, offsets),) = batch_tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def test_splits_documents_into_power_of_two_pieces(spark, rows):
    encode = make_reference_encoder(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            expected[
                doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            ] += 1
            start += length

    pieces = (
        build_sequence_manifest(table(spark, rows), with_ids=True)
        .orderBy("sequence_id")
        .collect()
    )
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.doc_tokens, row.token_ids)
            for row in pieces
        )
        == expected
    )
    assert [row.sequence_id for row in pieces] == list(range(len(pieces)))
    assert [2**row.bucket for row in pieces] == sorted(
        (row.length for row in pieces), reverse=True
    )
    assert all(
        row.offset == 0 and row.ids_crc32 == zlib.crc32(row.token_ids) for row in pieces
    )


def test_sequence_ids_are_independent_of_partitioning_and_row_order(spark, rows):
    input_dfs = table(spark, rows[:4], partitions=1), table(spark, rows[:4][::-1])
    expected, actual = (
        set(pack_documents(df, get_tokenizer_path(), max_length=64).collect())
        for df in input_dfs
    )
    assert expected == actual


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert pack_documents(table(spark, []), get_tokenizer_path()).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(table(spark, []), get_tokenizer_path(), max_length=1000)
