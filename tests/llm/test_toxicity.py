"""Tests for label model estimates and classifier generalisation beyond the labelling functions. Toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm.label_model import fit_label_model
from kinfold.llm.toxicity import fit_toxicity_model, score_toxicity
from kinfold.llm.voters import Lexicon, LabellingFunctions
from tests.llm.corpus import assert_extra_columns_preserved, random_words, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_corpus(seed, size, sample_toxic_word):
    """Generate a corpus in which every fifth document contains four words from ``sample_toxic_word``."""
    rng = random.Random(seed)
    word_lists = [
        random_words(rng, rng.randint(5, 80))
        + [sample_toxic_word(rng) for _ in range(4)] * (doc_id % 5 == 0)
        for doc_id in range(size)
    ]
    return [
        (doc_id, " ".join(rng.sample(words, len(words))))
        for doc_id, words in enumerate(word_lists)
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.10, 0.30], [0.70, 0.50, 0.40, 0.30, 0.30]]
    )
    votes = (
        rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    ).astype(int)
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        0.1 + 0.8 * patterns[:, :3].any(axis=1),
    )

    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[fired > 0].mean() for fired in votes.T], abs=0.08
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.05
    reliable_posterior, correlated_posterior = model.posteriors(
        np.array([[1, 0, 0, 0, 0, 0, 0], [0, 0, 0, 1, 0, 1, 1]])
    )
    assert reliable_posterior > 0.5 > correlated_posterior


def test_labelling_functions_match_words_stems_density_and_regexes():
    lexicons = {
        "word": Lexicon(["grob"]),
        "stem": Lexicon(["grob*"]),
        "dense": Lexicon(["grob", "gro*"], 2, 0.5),
    }
    labelling_functions = LabellingFunctions(lexicons, {"pattern": "!!"})
    texts = ["«GROB»", "grobé!!", "grob, grob a b.", "grob grob a b c", "agrob", ""]
    assert labelling_functions.votes(pa.array(texts)).to_pylist() == [
        0b0001,
        0b1010,
        0b0101,
        0b0001,
        0,
        0,
    ]


def test_learns_toxic_stems_of_unknown_language_from_few_labels(spark):
    def sample_toxic_word(rng):
        return rng.choice(["zrog", "vüxx"]) + random_words(rng, 1)[0]

    train_rows = make_corpus(0, 600, sample_toxic_word)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    documents_df = table(
        spark, [*train_rows, train_rows[0], (None, "no id"), (-1, None), (-2, "")]
    )
    model = fit_toxicity_model(
        documents_df, table(spark, labels, LABEL_SCHEMA), sample_documents=500
    )

    long_text = " ".join(random_words(random.Random(1), 100_000))
    test_rows = [
        *make_corpus(2, 200, sample_toxic_word),
        (1, None),
        (1, ""),
        (1, long_text),
        (0, long_text + " zrogaa vüxxbb" * 500),
    ]
    scored_rows = score_toxicity(
        table(spark, test_rows).selectExpr("*", "'old' AS score"), model
    ).collect()
    assert [row.score >= 0.3 for row in scored_rows] == [
        doc_id % 5 == 0 for doc_id, _ in test_rows
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert_extra_columns_preserved(scored_rows)


def test_learns_out_of_lexicon_word_without_labels(spark):
    train_rows = make_corpus(
        3, 1_000, lambda rng: rng.choice(["idiot", "worthless", "bastard", "zrog"])
    )
    model = fit_toxicity_model(table(spark, train_rows), table(spark, [], LABEL_SCHEMA))
    toxic_row, clean_row = score_toxicity(
        table(spark, [(1, "zrog " * 9), (2, "abc def")]), model
    ).collect()
    assert toxic_row.score > 0.3 > clean_row.score


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "calm words")]])
def test_predicts_non_toxic_without_positive_training_examples(spark, rows):
    model = fit_toxicity_model(table(spark, rows), table(spark, [(2, 0)], LABEL_SCHEMA))
    assert score_toxicity(table(spark, [(1, "any text")]), model).first().score < 0.1
    assert score_toxicity(table(spark, []), model).isEmpty()
