"""Tests for codeword generation, decoding and accuracy on unseen documents, using synthetic languages."""

import random
import string

import numpy as np
import pytest

from kinfold.llm.language_id import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import assert_extra_columns_preserved, random_words, table

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def make_text_generator(num_languages):
    """Return a function that generates text in synthetic languages with a shared alphabet but different syllables."""
    rng = random.Random(0)
    syllables = [
        [word[:3] for word in random_words(rng, 25, string.ascii_lowercase)]
        for _ in range(num_languages)
    ]
    return lambda language, num_words: " ".join(
        "".join(rng.choices(syllables[language], k=2)) for _ in range(num_words)
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= 0.3 * codewords.shape[1]
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decode_corrects_single_bit_errors_and_ignores_zero_weight_bits():
    codewords = generate_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    assert (
        uniform_model.decode(3.0 * codewords[2] * (1 - 2 * np.eye(7)))[0] == 2
    ).all()

    flipped_bits = np.flatnonzero(codewords[2] != codewords[0])[:3]
    margins = 3.0 * codewords[[2]]
    bit_weights = uniform_model.trust.copy()
    margins[:, flipped_bits] *= -1
    bit_weights[2, flipped_bits] = 0
    assert uniform_model.decode(margins)[0] == 0
    assert (
        LanguageModel(list("abcd"), codewords, np.empty(0), bit_weights).decode(
            margins
        )[0]
        == 2
    )


@pytest.mark.parametrize("languages", [3, 20])
def test_identifies_unseen_texts_and_rejects_unrecognised_ones(spark, languages):
    generate_text = make_text_generator(languages)
    train_rows = [
        (doc_id, generate_text(doc_id % languages, 40), f"l{doc_id % languages}")
        for doc_id in range(30 * languages)
    ]
    train_rows += [
        train_rows[0],
        (None, generate_text(0, 9), "l0"),
        (-1, None, "l0"),
        (-2, generate_text(1, 9), None),
        (-3, "zzz", "und"),
    ]
    model = fit_language_model(
        table(spark, train_rows, LABELLED_DOCUMENT_SCHEMA), documents_per_language=20
    )
    assert len(model.languages) == languages

    test_rows = [
        (None, generate_text(i % languages, 12).upper(), f"l{i % languages}")
        for i in range(200)
    ]
    test_rows.append(
        (1, generate_text(0, 2_000) + " " + generate_text(1, 200_000), "l1")
    )
    edge_case_rows = [
        (2, None, "und"),
        (3, "", "und"),
        (3, "12 + 3 = 15 😀", "und"),
        (4, "ξένη γλώσσα χωρίς δείγματα", None),
    ]
    *predictions, unknown_language_row = identify_languages(
        table(spark, test_rows + edge_case_rows, LABELLED_DOCUMENT_SCHEMA), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(
        row.rejected == (row.lang == "und") == (row.score == 0) and 0 <= row.score <= 1
        for row in predictions
    )
    assert unknown_language_row.ambiguous and unknown_language_row.rejected
    assert_extra_columns_preserved(predictions)


@pytest.mark.parametrize(
    ("train", "expected"), [([], "und"), ([(1, "abc", "xx")], "xx")]
)
def test_model_with_fewer_than_two_languages_rejects_only_texts_without_letters(
    spark, train, expected
):
    model = fit_language_model(table(spark, train, LABELLED_DOCUMENT_SCHEMA))
    predictions = identify_languages(
        table(spark, [(1, "words"), (2, "...")]), model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (expected, False),
        ("und", True),
    ]
    assert identify_languages(table(spark, []), model).isEmpty()
