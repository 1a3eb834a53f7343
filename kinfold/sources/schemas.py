"""Explicit schemas for the input tables. Schema inference is never used."""

# Fields of a labelled passenger record in file order. Unlabelled records omit ``survived``.
PASSENGER_FIELDS = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

# Models with a probability column in the score tables, in column order.
STORED_MODELS = ("forest", "kernel", "boost_a", "boost_b", "boost_c")

PREDICTIONS_SCHEMA = "passenger_id bigint, survived int"

_PROBABILITY_FIELDS = ", ".join(f"p_{model} double" for model in STORED_MODELS)
_WEIGHT_FIELDS = ", ".join(f"w_{model} double" for model in STORED_MODELS)

TABLE_SCHEMAS = {
    "train_passengers": ", ".join(
        f"{name} {dtype}" for name, dtype in PASSENGER_FIELDS.items()
    ),
    "test_passengers": ", ".join(
        f"{name} {dtype}"
        for name, dtype in PASSENGER_FIELDS.items()
        if name != "survived"
    ),
    "manifest_lines": "file_name string, line_no bigint, exported_at timestamp, raw_line string",
    "oof_scores": f"passenger_id bigint, folds array<int>, {_PROBABILITY_FIELDS}",
    "test_scores": f"passenger_id bigint, {_PROBABILITY_FIELDS}",
    "fold_scores": f"passenger_id bigint, run_no int, repeat_no int, fold_no int, {_PROBABILITY_FIELDS}",
    "weight_draws": f"draw_id bigint, {_WEIGHT_FIELDS}",
    "submissions": "passenger_id bigint, submission string, survived int",
    "outcome_reports": "report_id bigint, passenger_id bigint, survived int, reported_at timestamp",
    "log_files": "file_name string, payload binary",
}
