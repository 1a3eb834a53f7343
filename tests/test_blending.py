"""Compare weight search and stacking with single-machine reference implementations."""

import numpy as np
import pytest

from kinfold.operators.blending import sample_blend_weights
from kinfold.plans import blending, blending_sql
from kinfold.sources.schemas import STORED_MODELS
from kinfold.sources.tables import read_labelled_scores, read_table
from tests.helpers import (
    append_rows,
    assert_same_rows,
    fit_logistic,
    to_pandas_by_id,
    make_passenger,
    read_report,
    run_sql,
)

PROB_COLUMNS = [f"p_{model}" for model in STORED_MODELS]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sampled_weights_are_uniform_on_simplex():
    weights = sample_blend_weights(50_000, 4, seed=1)
    assert (weights >= 0).all()
    assert (weights.sum(axis=1) == 1).all()
    assert (weights > 0.5).mean(axis=0) == pytest.approx([0.5**3] * 4, abs=0.01)


def test_weight_search_selects_first_candidate_with_best_accuracy(spark, data_dir):
    scores = to_pandas_by_id(read_labelled_scores(spark, data_dir))
    weights = sample_blend_weights(20_000, 5, seed=42)
    accuracies = (
        (weights @ scores[PROB_COLUMNS].to_numpy().T >= 0.5)
        == scores.survived.to_numpy()
    ).mean(axis=1)
    actual = blending.random_weight_search(spark, data_dir).toPandas()
    assert list(zip(actual.model, actual.weight)) == list(
        zip(STORED_MODELS, weights[accuracies.argmax()])
    )
    assert set(zip(actual.passengers, actual.accuracy)) == {
        (len(scores), accuracies.max())
    }


def test_blend_stored_scores_uses_weights_from_random_search(spark, odd_dir):
    weights = (
        blending.random_weight_search(spark, odd_dir, draws=100)
        .toPandas()
        .weight.to_numpy()
    )
    test = to_pandas_by_id(read_table(spark, odd_dir, "test_scores"))
    assert np.allclose(
        to_pandas_by_id(blending.blend_stored_scores(spark, odd_dir, draws=100)).prob,
        test[PROB_COLUMNS] @ weights,
    )


def test_candidates_over_broadcast_limit_are_scored_in_batches(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("kinfold.operators.blending.MAX_BROADCAST_DRAWS", 15)
    expected = run_sql(odd_dir, blending_sql.SCORE_WEIGHT_DRAWS)
    assert_same_rows(blending.score_weight_draws(spark, odd_dir), expected)


def test_stack_matches_regularized_logistic_and_is_compared_with_best_blend(
    spark, data_dir, out
):
    scores = to_pandas_by_id(read_labelled_scores(spark, data_dir))
    test = to_pandas_by_id(read_table(spark, data_dir, "test_scores"))
    model = fit_logistic(scores[PROB_COLUMNS], scores.survived, cost=0.1)
    stacked = to_pandas_by_id(blending.stack_stored_scores(spark, data_dir, out))
    assert stacked.prob.to_numpy() == pytest.approx(model(test[PROB_COLUMNS]), abs=1e-6)
    assert (stacked.survived == (stacked.prob >= 0.5)).all()

    stack_accuracy = ((model(scores[PROB_COLUMNS]) >= 0.5) == scores.survived).mean()
    blend_accuracy = max(
        run_sql(data_dir, blending_sql.SCORE_WEIGHT_DRAWS)["accuracy"].to_pylist()
    )
    assert read_report(out)[0].endswith(f"accuracy={stack_accuracy}")
    assert blending.choose_blend_or_stack(spark, data_dir).collect() == [
        ("blend", len(scores), blend_accuracy, blend_accuracy >= stack_accuracy),
        ("stack", len(scores), stack_accuracy, stack_accuracy > blend_accuracy),
    ]


def test_missing_score_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="test_scores"):
        blending.blend_stored_scores(
            spark,
            append_rows(tmp_path, train_passengers=[make_passenger(1)], oof_scores=[]),
        )
