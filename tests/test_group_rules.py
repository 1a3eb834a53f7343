"""Example-based tests for group features and the edge cases of each rule. All passengers are synthetic."""

from kinfold.plans import groups
from tests.helpers import append_rows, collect_by_id, make_passenger, read_csv


def make_female_passenger(passenger_id, surname=None, **fields):
    full_name = f"{surname or passenger_id}, Mrs. Given"
    return make_passenger(passenger_id, sex="female", full_name=full_name, **fields)


def predicted(submission, survived, *passenger_ids):
    return [(passenger_id, submission, survived) for passenger_id in passenger_ids]


def test_group_survival_is_leave_one_out_with_surname_fallback(spark, tmp_path):
    train = [
        make_passenger(1, ticket="X", survived=1),
        make_passenger(2, ticket="X"),
        make_passenger(3, ticket="X"),
        make_female_passenger(4, "Ek", survived=1),
        make_female_passenger(5, " EK "),
        make_female_passenger(6, "Only", survived=1),
    ]
    test = [
        make_passenger(7, ticket="X"),
        make_female_passenger(8, "ek"),
        make_female_passenger(9, "Only"),
    ]
    result_df = groups.group_survival(
        spark, append_rows(tmp_path, train_passengers=train, test_passengers=test)
    )
    assert collect_by_id(result_df, "source", "evidence_count", "group_survival") == {
        1: ("ticket", 2, 0.0),
        2: ("ticket", 2, 0.5),
        3: ("ticket", 2, 0.5),
        4: ("surname", 1, 0.0),
        5: ("surname", 1, 1.0),
        6: ("none", 0, 0.5),
        7: ("ticket", 3, 1 / 3),
        8: ("surname", 2, 0.5),
        9: ("none", 0, 0.5),
    }
