"""Small synthetic test tables made up mostly of edge cases, with frequent group key collisions."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.helpers import append_rows

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
SURNAMES = [
    "",
    " ",
    "Ärd",
    "ÄRD",
    " ärd\t",
    "\u00a0Ärd",
    "Masters",
    "O'Tu",
    "a|1",
    "a_1",
    "Long" * 900,
]
TITLES = [
    "Mr",
    "Mr",
    "Mrs",
    "Miss",
    "Master",
    "Mlle",
    "the Countess",
    "Dr",
    "mr",
    "Mstr",
    "",
    " Ms ",
]
PREFIXES = ["", "", "", "A/5. ", "a/5\t", " PC  ", "./ ", "öb "]
# These values sum exactly in floating point, so many ensemble scores fall exactly on a threshold.
PROBABILITIES = [0.0, 0.125, 0.25, 0.375, 0.5, 0.5, 0.625, 0.75, 1.0]
INVALID_FIELD_VALUES = [
    "",
    "x",
    "-1",
    "+7",
    "1e3",
    "4",
    "1.5",
    "99999999999999999999",
    '"open',
    "a,b",
    " 1",
    '"1"',
]


def write_edge_case_tables(data_dir, seed=0):
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    train_ids = list(range(-5, 235))
    test_ids = [*range(300, 419), 2**63 - 1]
    scored_ids = train_ids[10:] + [900]
    return append_rows(
        data_dir,
        train_passengers=[
            _random_passenger(rng, passenger_id) for passenger_id in train_ids
        ],
        test_passengers=[
            _random_passenger(rng, passenger_id, only_in_test=True)
            for passenger_id in test_ids
        ],
        oof_scores=[
            (passenger_id, [rng.randrange(5) for _ in range(3)], *_random_scores(rng))
            for passenger_id in scored_ids
        ],
        test_scores=[
            (passenger_id, *_random_scores(rng))
            for passenger_id in test_ids[5:] + [901]
        ],
        fold_scores=_with_duplicates(
            rng, _random_fold_scores(rng, train_ids[:40], test_ids[:20] + [902])
        ),
        weight_draws=[(3 * i + 7, *_random_weights(rng)) for i in range(40)],
        submissions=_with_duplicates(
            rng, _random_submissions(rng, test_ids + [0, 903])
        ),
        outcome_reports=_with_duplicates(
            rng, _random_reports(rng, test_ids[:80] + [1, 904])
        ),
        manifest_lines=_with_duplicates(
            rng, _random_manifest_lines(rng, [*range(20), *range(410, 430)])
        ),
        log_files=[("good.log", "fold 1\r\n".encode("utf-16")), ("missing.log", None)],
    )


def _random_passenger(rng, passenger_id, only_in_test=False):
    surname = rng.choice(SURNAMES) if rng.random() < 0.3 else f"Kin{rng.randrange(70)}"
    title = rng.choice(TITLES + ["Dame"] * only_in_test)
    names = [f"{surname}, {title}. Given"] * 6 + [
        f"{surname},{title}, Jr.",
        f"{surname} Master",
        f"{surname},{title}",
    ]
    ticket_number = rng.randrange(170)
    return {
        "passenger_id": passenger_id,
        "survived": int(rng.random() < 0.35),
        "pclass": rng.choice([1, 2, 3, 3, 3]),
        "full_name": rng.choice(names),
        "sex": rng.choice(
            ["male", "male", "male", "female", "female", "female", "unknown", "Female"]
        ),
        "age": (
            None
            if title == "Dr"
            else rng.choice(
                [None, math.nan, 0.0, 11.5, 12.0, 13.9, 14.0, 30.0, 60.0, 61.0]
            )
        ),
        "sibsp": rng.choice([0, 0, 1, 3]),
        "parch": rng.choice([0, 0, 1]),
        "ticket": (
            "BLOCK 1"
            if ticket_number < 35
            else f"{PREFIXES[ticket_number % 8] or 'R' * (ticket_number % 9 == 0) + ' '}{ticket_number}"
        ),
        "fare": rng.choice([None, math.nan, 0.0, 7.25, 7.25, 7.2501, 80.0, 512.3292]),
        "cabin": rng.choice([None, None, "T", "B5 B7", "é1", " C"]),
        "embarked": rng.choice([None, "S", "C", "nan"] + ["Z"] * only_in_test),
    }


def _random_scores(rng):
    return rng.choices(PROBABILITIES, k=5)


def _random_weights(rng):
    cut_points = [0, *sorted(rng.randint(0, 16) for _ in range(4)), 16]
    return [(high - low) / 16 for low, high in zip(cut_points, cut_points[1:])]


def _random_fold_scores(rng, train_ids, test_ids):
    cv_splits = [(repeat, fold) for repeat in range(3) for fold in range(5)]
    ids_by_run = {
        0: train_ids + test_ids,
        1: train_ids[5:] + test_ids[5:],
        7: test_ids[:3],
    }
    return [
        (passenger_id, run, *cv_split, *_random_scores(rng))
        for run, ids in ids_by_run.items()
        for passenger_id in ids
        for cv_split in rng.sample(cv_splits, rng.choice([1, 2, 4]))
    ]


def _random_submissions(rng, ids):
    names = ["baseline", "candidate", "revised", "Revised", "a/b=c %"]
    predictions = [
        (passenger_id, name, int(rng.random() < 0.6))
        for name in names
        for passenger_id in ids
        if rng.random() < 0.9
    ]
    return [*predictions, (905, "strangers", 1)]


def _random_reports(rng, ids):
    timestamps = [
        START_TIME + timedelta(days=day, microseconds=-offset_us)
        for day in range(3)
        for offset_us in (0, 1)
    ]
    return [
        (
            report_id,
            rng.choice(ids),
            rng.choice([0, 0, 1, 1, None]),
            rng.choice(timestamps),
        )
        for report_id in range(200)
    ]


def _random_manifest_lines(rng, ids):
    lines = []
    for file_name, day in (
        ("train_b", 1),
        ("train_a", 1),
        ("test_a", 1),
        ("other", 0),
        ("test_b", 2),
    ):
        for line_no in range(1, 41):
            label = [rng.choice("01")] if file_name.startswith("train") else []
            fields = [
                str(rng.choice(ids)),
                *label,
                "3",
                '"Ärd, Mr. ""Bo"""',
                "male",
                rng.choice(["", "4.5"]),
            ]
            fields += ["0", "1", f" T {line_no}", "7.25", "", rng.choice(["", "S"])]
            if rng.random() < 0.5:
                fields[rng.randrange(len(fields))] = rng.choice(INVALID_FIELD_VALUES)
            raw_line = rng.choice([",".join(fields)] * 18 + ["", None])
            lines.append(
                (file_name, line_no, START_TIME + timedelta(days=day), raw_line)
            )
    return lines


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
