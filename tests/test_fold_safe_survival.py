"""Tests for column pruning and edge cases in fold-safe group survival. All passengers are synthetic."""

import re

from kinfold.plans.groups import fold_safe_group_survival
from tests.helpers import append_rows, make_passenger


def test_passenger_shuffles_exclude_ticket_totals_and_redundant_surname_column(
    spark, small_dir, as_if_large, capsys
):
    fold_safe_group_survival(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: \[(.*passenger_id.*)]", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 2
    assert not re.search(r"_rest_ticket_fold|\bsurname#", " ".join(shuffle_inputs))


def test_handles_null_keys_duplicate_ids_and_missing_folds_or_labels(spark, tmp_path):
    train = [
        *[make_passenger(1, ticket="twice", survived=1)] * 2,
        make_passenger(2, ticket=None, full_name=None, survived=1),
        make_passenger(3, ticket=None, full_name=None),
        make_passenger(4, full_name=", Mr. Given", survived=1),
        make_passenger(5, full_name=", Mr. Given"),
        make_passenger(6, ticket="pair", full_name="Ek, Mr. Given"),
        make_passenger(7, ticket="pair"),
        make_passenger(8, ticket=None, full_name="EK, Mr. Given", survived=1),
        make_passenger(9, full_name="Ek, Mr. Given", survived=1),
        make_passenger(10, full_name="Ek, Mr. Given", survived=None),
        make_passenger(11),
    ]
    first_repeat_folds = {1: 0, 2: 0, 3: 1, 4: 0, 5: 1, 8: 1, 9: 2, 10: 3}
    folds_by_id = {
        passenger_id: [fold, None, None]
        for passenger_id, fold in first_repeat_folds.items()
    }
    folds_by_id |= {6: [0, 0, 0], 7: [0, 1, 0], 11: None}
    scores = [
        {"passenger_id": passenger_id, "folds": folds}
        for passenger_id, folds in folds_by_id.items()
    ]
    result_df = fold_safe_group_survival(
        spark, append_rows(tmp_path, train_passengers=train, oof_scores=scores)
    )
    rows = result_df.collect()
    assert [(row.source, row.fold_safe) for row in rows if row.fold_no is None] == [
        ("none", 0.5)
    ] * 18
    assert sorted(row for row in rows if row.fold_no is not None) == [
        *[(1, 0, 0, "none", 0.5, 1.0)] * 2,
        (2, 0, 0, "none", 0.5, 0.5),
        (3, 0, 1, "none", 0.5, 0.5),
        (4, 0, 0, "none", 0.5, 0.5),
        (5, 0, 1, "none", 0.5, 0.5),
        (6, 0, 0, "surname", 1.0, 0.0),
        (6, 1, 0, "ticket", 0.0, 0.0),
        (6, 2, 0, "surname", 1.0, 0.0),
        (7, 0, 0, "none", 0.5, 0.0),
        (7, 1, 1, "ticket", 0.0, 0.0),
        (7, 2, 0, "none", 0.5, 0.0),
        (8, 0, 1, "surname", 0.5, 0.5),
        (9, 0, 2, "surname", 0.5, 0.5),
        (10, 0, 3, "surname", 2 / 3, 2 / 3),
    ]
